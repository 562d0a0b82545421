"""Score texts under a hierarchical Pitman-Yor language model of the corpus itself.

Every word is a customer in the restaurant of the word before it, and every
previous word has a restaurant of its own. Tables there are customers of one
parent restaurant, which all contexts share and which falls back on a uniform
choice. Gibbs sweeps seat the customers anew; between rounds of sweeps the
restaurants learn how likely the parent finds each word. The predictive
probabilities are averaged over the later sweeps.

Counts cover all training text and scores all text. Chunks of documents and
buckets of restaurants exchange compact arrays; no task holds the vocabulary.
The few words that make up over 1/4096 of all tokens would fill a bucket with
their many followers, so their restaurants are spread over the buckets of the
followers, and only the totals of these restaurants are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.chunks import CHUNK_BYTES, chunk_count, chunk_of, pack, unpack, with_document
from lendlens.llm.text import mix, text_slices, word_hashes
from lendlens.llm.toxicity import id_remainder
from lendlens.session import reliable_checkpoint

ROUNDS = 2
SWEEPS = 3
SKIPPED_SWEEPS = 1
STRENGTH = 1.0
PARENT_DISCOUNT = 0.7
FREQUENT = 8192  # words with more than two of so many tokens are frequent; at most so many words can be

END = mix(np.array([0xE0D], dtype=np.uint64))[0]

# A cell is a word in a context, as one number: 24 bits for the context and 40 for the word. The context is a place among
# the bucket's words, the word the first 40 bits of its hash. For frequent contexts, these count from SPREAD on, and the
# word is a place among the bucket's words.
SHORT = np.uint64(24)
CONTEXT = np.uint64(40)
WORD = np.uint64((1 << 40) - 1)
SPREAD = 1 << 23


class Corpus(NamedTuple):
    """Facts of the training text: its frequent words, their customers and tables, and totals over all restaurants."""

    frequent: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    tokens: int
    words: int
    discount: float
    guests: float
    parent_tables: float

    def parent(self, left: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many customers there, less their discounts."""
        return (left + (STRENGTH + PARENT_DISCOUNT * self.parent_tables) / (self.words + 1)) / (STRENGTH + self.guests)


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish when its customers sit down one after another.

    fresh is the weight of a new table with that dish. After the first 32
    customers, those up to an eighth more are drawn together.
    """
    order = np.argsort(-customers, kind="stable")
    n, weight = customers[order], fresh[order]
    tables = np.minimum(n, 1).astype(np.float64)
    seated = 1
    while True:
        some = np.searchsorted(-n, -seated, side="left")  # dishes with customers still standing
        if not some:
            break
        step = max(1, seated // 8) if seated >= 32 else 1
        chance = weight[:some] / (weight[:some] + np.maximum(seated - discount * tables[:some], 1e-9))
        tables[:some] += rng.random(some) < chance if step == 1 else rng.binomial(np.minimum(step, n[:some] - seated), chance)
        seated += step
    out = np.empty(len(n))
    out[order] = tables
    return out


def _bucket(short: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of words, given the first 40 bits of their hashes; it rises with the hash."""
    return ((short * np.uint64(buckets)) >> CONTEXT).astype(np.int64)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


class _Chunk:
    """The tokens of a chunk of documents, as distinct words (in hash order) and distinct cells (by bucket)."""

    def __init__(self, table: pa.Table, frequent: np.ndarray, buckets: int):
        hashes, lengths = [], []
        for part in text_slices(table["text"]):
            words, found = word_hashes(part)
            hashes.append(np.insert(words, found.first[1:], END))
            lengths.append(np.diff(found.first) + 1)
        self.lengths = _joined(lengths, np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.words, self.word = np.unique(_joined(hashes, np.uint64), return_inverse=True)
        before = np.empty_like(self.word)
        before[1:] = self.word[:-1]
        before[self.first] = np.searchsorted(self.words, END)
        pairs, pair = np.unique(before * len(self.words) + self.word, return_inverse=True)
        context, word = np.divmod(pairs, len(self.words))

        self.rank = np.minimum(np.searchsorted(frequent, self.words), len(frequent) - 1)
        self.frequent = frequent[self.rank] == self.words
        home = _bucket(self.words >> SHORT, buckets)
        self.word_cuts = np.searchsorted(home, np.arange(buckets + 1))
        place = np.arange(len(self.words)) - self.word_cuts[home]
        spread = self.frequent[context]
        bucket = np.where(spread, home[word], home[context])
        order = np.argsort(bucket * 2 + spread, kind="stable")
        self.cell_cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        self.context, self.follower, spread = context[order], word[order], spread[order]
        self.cells = np.where(spread, SPREAD + self.rank[self.context], place[self.context]).astype(np.uint64) << CONTEXT
        self.cells |= np.where(spread, place[self.follower].astype(np.uint64), self.words[self.follower] >> SHORT)
        new = np.empty_like(order)
        new[order] = np.arange(len(order))
        self.cell = new[pair]


def _frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the end and of all words with over 2 of FREQUENT tokens (and none with under 1), in order.

    Slices of text report words that are frequent there. What a word loses in
    slices where it is rare is less than 1 of FREQUENT tokens.
    """
    def count(batches):
        for batch in batches:
            for part in text_slices(batch["text"]):
                words, _ = word_hashes(part)
                distinct, counts = np.unique(words, return_counts=True)
                often = counts * FREQUENT >= len(words)
                yield pa.RecordBatch.from_arrays([pa.array([None, *distinct[often].view(np.int64)], pa.int64()),
                                                  pa.array([len(words), *counts[often]], pa.int64())], names=["word", "n"])

    found = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word long, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.col("word").asc_nulls_first()).limit(FREQUENT + 1).toArrow())
    words, n = found["word"], found["n"].to_numpy()
    often = found.filter(pa.array(n * FREQUENT >= n.max(initial=0)))["word"].drop_null() if len(words) else words
    return np.unique(np.append(often.to_numpy().astype(np.int64).view(np.uint64), END))


_ASKED = "bucket int, chunk int, words binary, cells binary, counts binary"
_STATE = ("bucket int, words binary, cells binary, counts binary, chunks array<int>, "
          "asked_words array<binary>, asked_cells array<binary>")
_SEATED = "bucket int, source int, words binary, guests binary, cells binary, customers binary, tables binary, spread binary"
_ARROW_SEATED = pa.schema([("bucket", pa.int32()), ("source", pa.int32()), *((c, pa.binary()) for c in (
    "words", "guests", "cells", "customers", "tables", "spread"))])


def _merge(table: pa.Table) -> pa.Table:
    """Add up the training counts of one bucket, and note where each chunk finds its words and cells in it."""
    rows = table.to_pylist()
    own = [np.frombuffer(r["words"], np.uint64) for r in rows]
    words = np.unique(np.concatenate(own))
    places, cells = [], []
    for w, r in zip(own, rows, strict=True):
        place = np.searchsorted(words, w)
        asked = unpack(r["cells"], np.uint64)
        split = np.searchsorted(asked, np.uint64(SPREAD) << CONTEXT)
        places.append(place)
        place = place.astype(np.uint64)
        cells += [place[asked[:split] >> CONTEXT] << CONTEXT | asked[:split] & WORD,
                  asked[split:] & ~WORD | place[asked[split:] & WORD]]
    ends = np.cumsum([len(a) + len(b) for a, b in zip(cells[::2], cells[1::2], strict=True)])[:-1]
    cells, at = np.unique(np.concatenate(cells), return_inverse=True)
    counts = np.bincount(at, np.concatenate([unpack(r["counts"], np.int64) for r in rows]), len(cells)).astype(np.int64)
    return pa.table({"bucket": pa.array([rows[0]["bucket"]], pa.int32()), "words": [words.tobytes()], "cells": [pack(cells)],
                     "counts": [pack(counts)], "chunks": pa.array([[r["chunk"] for r in rows]], pa.list_(pa.int32())),
                     "asked_words": [[_steps(p) for p in places]], "asked_cells": [[_steps(p) for p in np.split(at, ends)]]})


def _steps(places: np.ndarray) -> bytes:
    return pack(np.diff(places, prepend=0).astype(np.int64))


def _places(steps: bytes) -> np.ndarray:
    return np.cumsum(unpack(steps, np.int64))


class Restaurants:
    """The restaurants of one bucket: customers of each cell that has any, and the words that the parent is asked about."""

    def __init__(self, row: dict, frequent: int):
        self.bucket, self.words = row["bucket"], np.frombuffer(row["words"], np.uint64)
        cells, self.all_counts = unpack(row["cells"], np.uint64), unpack(row["counts"], np.int64)
        self.live = np.flatnonzero(self.all_counts)
        self.counts, cells = self.all_counts[self.live], cells[self.live]
        context, word = (cells >> CONTEXT).astype(np.int64), cells & WORD
        split = np.searchsorted(context, SPREAD)
        self.context = context
        self.context[split:] += len(self.words) - SPREAD  # frequent contexts follow on the bucket's own
        self.contexts = len(self.words) + frequent
        word[split:] = self.words[word[split:]] >> SHORT
        self.dishes, self.dish = np.unique(word, return_inverse=True)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums per context: first those of the bucket's words, then those of frequent words."""
        return np.bincount(self.context, values, self.contexts)

    def letters(self, tables: np.ndarray, buckets: int) -> Iterator[dict]:
        """What the parent restaurant's buckets are told: tables per dish."""
        guests = np.bincount(self.dish, tables, len(self.dishes)).astype(np.int64)
        cuts = np.searchsorted(_bucket(self.dishes, buckets), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[b], cuts[b + 1])
            yield {"bucket": int(b), "source": self.bucket, "words": pack(self.dishes[part]), "guests": pack(guests[part])}

    def sweep(self, corpus: Corpus, likely: np.ndarray, sweeps: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Seat all customers sweeps times, given the parent's probability of each dish: the last tables, and their mean."""
        rng = np.random.default_rng([self.bucket, seed])
        several = np.flatnonzero(self.counts > 1)  # a single customer always has one table
        tables, mean = np.ones(len(self.counts)), np.zeros(len(self.counts))
        for k in range(sweeps):
            taken = self.total(tables)
            taken[len(self.words):] = corpus.tables
            fresh = (STRENGTH + corpus.discount * taken[self.context[several]]) * likely[self.dish[several]]
            tables[several] = seat(self.counts[several], fresh, corpus.discount, rng)
            if k >= SKIPPED_SWEEPS:
                mean += tables / (sweeps - SKIPPED_SWEEPS)
        return tables, mean


def _parent(table: pa.Table, corpus: Corpus) -> tuple[list[dict], list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Seat one bucket of the parent restaurant: the letters, their words, all words, their customers and tables."""
    rows = table.to_pylist()
    asked = [unpack(r["words"], np.uint64) for r in rows]
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    guests = np.bincount(at, np.concatenate([unpack(r["guests"], np.int64) for r in rows]), len(words)).astype(np.int64)
    base = (STRENGTH + PARENT_DISCOUNT * corpus.parent_tables) / (corpus.words + 1)
    tables = seat(guests, np.full(len(words), base), PARENT_DISCOUNT, np.random.default_rng(rows[0]["bucket"]))
    return rows, asked, words, guests, tables


def _sums(values: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.concatenate(values)
    some = np.flatnonzero(joined)
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(joined[some].astype(float))], names=["at", "value"])


def _summed(table: DataFrame, run, size: int) -> np.ndarray:
    """Sums of the arrays that run makes of each row; size is bounded by the number of frequent words."""
    def each(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _sums(run(row))

    rows = table.mapInArrow(each, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return out


def _round(restaurants: DataFrame, letters: DataFrame, corpus: Corpus, buckets: int, sweeps: int, seed: int) -> DataFrame:
    """Ask the parent about all words and seat the customers: a row of values for each bucket, and its letters to the parent."""
    def reply(table: pa.Table) -> pa.Table:
        rows, asked, words, guests, tables = _parent(table, corpus)
        left = (guests - PARENT_DISCOUNT * tables).astype(np.float32)
        return pa.table({"bucket": pa.array([r["source"] for r in rows], pa.int32()), "source": pa.array([r["bucket"] for r in rows], pa.int32()),
                         "left": pa.array([pack(left[np.searchsorted(words, w)]) for w in asked], pa.binary())})

    def sit(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = Restaurants(table.to_pylist()[0], len(corpus.frequent))
        left = _joined([unpack(r["left"], np.float32) for r in sorted(replies.to_pylist(), key=lambda r: r["source"])], np.float64)
        tables, mean = own.sweep(corpus, corpus.parent(left), sweeps, seed)
        kept = np.zeros(len(own.all_counts), np.float32)
        kept[own.live] = own.counts - corpus.discount * mean
        total, size = own.total(mean), len(own.words)
        values = {"bucket": own.bucket, "cells": pack(kept), "customers": pack(own.total(own.counts)[:size].astype(np.int64)),
                  "tables": pack(total[:size].astype(np.float32)), "spread": pack(total[size:])}
        return pa.Table.from_pylist([values, *own.letters(tables, buckets)], _ARROW_SEATED)

    replies = letters.groupBy("bucket").applyInArrow(reply, "bucket int, source int, left binary")
    return reliable_checkpoint(restaurants.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(sit, _SEATED))


def _parents(letters: DataFrame, corpus: Corpus) -> DataFrame:
    """The parent restaurant by bucket: its words, their customers less discounts, and totals."""
    def keep(table: pa.Table) -> pa.Table:
        rows, _, words, guests, tables = _parent(table, corpus)
        return pa.table({"bucket": pa.array([rows[0]["bucket"]], pa.int32()), "dishes": [pack(words)],
                         "left": [pack((guests - PARENT_DISCOUNT * tables).astype(np.float32))],
                         "guests": [float(guests.sum())], "taken": [float(tables.sum())]})

    return reliable_checkpoint(letters.groupBy("bucket").applyInArrow(
        keep, "bucket int, dishes binary, left binary, guests double, taken double"))


def _fit(state: DataFrame, frequent: np.ndarray, buckets: int, rounds: int, sweeps: int) -> tuple[Corpus, DataFrame, DataFrame]:
    """Seat all customers: facts of the corpus, the restaurants' values by bucket, and the parent's by bucket."""
    n = len(frequent)
    restaurants = state.select("bucket", "words", "cells", "counts")

    def facts(row: dict) -> list[np.ndarray]:
        own = Restaurants(row, n)
        customers, size = own.total(own.counts), len(own.words)
        return [customers[size:], own.total(np.ones(len(own.counts)))[size:],
                np.array([own.counts.sum(), (customers[:size] > 0).sum(), len(own.counts), *((own.counts == k).sum() for k in (1, 2))])]

    def first_letters(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = Restaurants(row, n)
                for letter in own.letters(np.ones(len(own.counts)), buckets):
                    yield pa.RecordBatch.from_pylist([letter], pa.schema(
                        [("bucket", pa.int32()), ("source", pa.int32()), ("words", pa.binary()), ("guests", pa.binary())]))

    found = _summed(restaurants, facts, 2 * n + 5)
    tokens, words, cells, once, twice = found[2 * n:]
    words += (found[:n] > 0).sum()
    corpus = Corpus(frequent, found[:n], found[n: 2 * n], int(tokens), int(words), (once + 1) / (once + 2 * twice + 2), cells, words)
    letters = restaurants.mapInArrow(first_letters, "bucket int, source int, words binary, guests binary")
    for k in range(rounds):
        seated = _round(restaurants, letters, corpus, buckets, sweeps, k)
        letters = seated.where("words is not null").select("bucket", "source", "words", "guests")
        values = seated.where("cells is not null").select("bucket", "cells", "customers", "tables", "spread")
        parents = _parents(letters, corpus)
        guests, taken = parents.agg(F.sum("guests"), F.sum("taken")).first()
        corpus = corpus._replace(tables=_summed(values.select("spread"), lambda row: [unpack(row["spread"], np.float64)], n),
                                 guests=guests or 0.0, parent_tables=taken or 0.0)
    return corpus, values.drop("spread"), parents.select("bucket", "dishes", "left")


_ANSWER = "chunk int, bucket int, customers binary, tables binary, likely binary, cells binary"


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, in the order it asked: customers, tables and parent's customers of words, customers of cells less discounts."""
    names = [c.split()[0] for c in _ANSWER.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            short = np.frombuffer(row["words"], np.uint64) >> SHORT
            dishes = unpack(row["dishes"], np.uint64) if row["dishes"] else np.zeros(0, np.uint64)
            left = np.append(unpack(row["left"], np.float32) if row["left"] else np.zeros(0, np.float32), np.float32(0))
            at = np.searchsorted(dishes, short)
            likely = np.where(np.append(dishes, ~np.uint64(0))[at] == short, left[at], np.float32(0))
            customers, tables = unpack(row["customers"], np.int64), unpack(row["tables"], np.float32)
            cells = unpack(row["seated"], np.float32)
            for chunk, words, asked in zip(row["chunks"], row["asked_words"], row["asked_cells"], strict=True):
                words = _places(words)
                parts = [customers[words], tables[words], likely[words], cells[_places(asked)]]
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([row["bucket"]], pa.int32()),
                                                  *(pa.array([pack(p)], pa.binary()) for p in parts)], names=names)


def score_texts(docs: DataFrame, learn: Column, rounds: int = ROUNDS, sweeps: int = SWEEPS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Learn from the texts for which learn is true, and score all.

    docs needs doc_id and text. The result has one row per input row: document
    (a struct of its columns other than text), n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under smoothed word counts) and score (log10 probability under
    the model). rounds must be above 0 and sweeps above SKIPPED_SWEEPS. Null
    and empty texts are an end alone. Without training text, every token is
    unknown.
    """
    chunks = chunk_count(docs, chunk_bytes)
    frequent = _frequent_words(docs)
    texts = docs.select(chunk_of("doc_id", "text", chunks).alias("chunk"), F.col("text").cast("string").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    by_chunk = texts.groupBy("chunk")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        own = _Chunk(table, frequent, chunks)
        learned = np.repeat(table["learn"].to_numpy().astype(bool), own.lengths)
        counts = np.bincount(own.cell[learned], minlength=len(own.cells))
        some = np.flatnonzero(np.diff(own.word_cuts))
        words, cells = own.word_cuts, own.cell_cuts
        return pa.table({
            "bucket": pa.array(some, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(some), pa.int32()),
            "words": pa.array([own.words[words[b]: words[b + 1]].tobytes() for b in some], pa.binary()),
            "cells": pa.array([pack(own.cells[cells[b]: cells[b + 1]]) for b in some], pa.binary()),
            "counts": pa.array([pack(counts[cells[b]: cells[b + 1]]) for b in some], pa.binary())})

    state = reliable_checkpoint(by_chunk.applyInArrow(ask, _ASKED).groupBy("bucket").applyInArrow(_merge, _STATE))
    corpus, seated, parents = _fit(state, frequent, chunks, rounds, sweeps)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, rows = _Chunk(table, frequent, chunks), sorted(answers.to_pylist(), key=lambda r: r["bucket"])
        customers = _joined([unpack(r["customers"], np.int64) for r in rows], np.int64)
        tables, likely, cells = (_joined([unpack(r[c], np.float32) for r in rows], np.float64) for c in ("tables", "likely", "cells"))
        customers[own.frequent] = corpus.customers[own.rank[own.frequent]]
        tables[own.frequent] = corpus.tables[own.rank[own.frequent]]
        fresh = (STRENGTH + corpus.discount * tables)[own.context] * corpus.parent(likely)[own.follower]
        cell = np.log10((cells + fresh) / (STRENGTH + customers[own.context]))
        base = np.log10((customers + 0.5) / (corpus.tokens + 0.5 * (corpus.words + 1)))
        sums = [np.add.reduceat(x, own.first) for x in (cell[own.cell], base[own.word], (customers > 0)[own.word].astype(np.int64))]
        return pa.table({"document": table["document"], "n_tokens": own.lengths, "n_known": sums[2],
                         "train_tokens": np.full(len(own.lengths), corpus.tokens), "base_score": sums[1], "score": sums[0]})

    answers = (state.select("bucket", "words", "chunks", "asked_words", "asked_cells")
               .join(seated.withColumnRenamed("cells", "seated"), "bucket").join(parents, "bucket", "left").mapInArrow(_answers, _ANSWER))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        score, with_document(texts, "n_tokens long, n_known long, train_tokens long, base_score double, score double"))

def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table; a fifth of the documents, by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    scored = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("document.doc_id", "document.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
