"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best-fit decreasing looks only at lengths, so the corpus is packed through the
histogram of its piece lengths: at most one count per length up to the
sequence size, however many documents there are. Pieces of one length are
placed together, always into the fullest open sequences that still have room;
a segment tree over the remaining capacities finds that group in logarithmic
time. The outcome is the one best-fit decreasing gives piece by piece, as a
short table of placements. Spark numbers the pieces of each length and looks
their places up in it; token ids are never moved.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlens.session import reliable_checkpoint

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_PER_BUCKET = 50_000
CACHED_WORDS = 400_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Placement(NamedTuple):
    """Pieces number first_piece.. of one length go, per_sequence at a time, into sequences from first_sequence on."""

    length: int
    first_piece: int
    last_piece: int
    per_sequence: int
    first_sequence: int
    offset: int


class CapacityTree:
    """Segment tree over remaining capacities 0..size: which of them have open sequences."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)

    def set(self, capacity: int, present: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = present
        while node > 1:
            node >>= 1
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least length that has an open sequence."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Place counts[length] pieces of each length; sequences are numbered from 0.

    open_runs[c] holds runs (first sequence, how many) that all have c tokens
    of room left, so a run of equal sequences is filled in one step.
    """
    tree, open_runs = CapacityTree(size), [[] for _ in range(size + 1)]
    placements, opened = [], 0

    def leave(capacity: int, first: int, many: int) -> None:
        if capacity and many:
            open_runs[capacity].append((first, many))
            tree.set(capacity, True)

    for length in sorted((n for n, k in counts.items() if k), reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room, first, many = size, opened, -(-(total - placed) // (size // length))
                opened += many
            else:
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            each = room // length
            full, rest = min(many, (total - placed) // each), 0
            if full < many:
                rest = total - placed - full * each
            taken = full * each + rest
            placements.append(Placement(length, placed, placed + taken, each, first, size - room))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + (rest > 0), many - full - (rest > 0))
            placed += taken
    return placements


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins text across white space.

    Each distinct word is tokenised once and kept while the worker lives; ids
    of a text are those of its words in a row. New words of letters only are
    tokenised in long lines, which costs a third of tokenising them singly, and
    told apart by the tokens that end a word.
    """

    _kept: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        key = hash(definition)
        if key not in cls._kept:
            cls._kept[key] = cls(definition)
        return cls._kept[key]

    def _learn_singly(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.words[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        # A full stop or comma after a letter is a token of its own; a letter may turn into one with a mark in lower case.
        bare = {w: w[:-1] for w in words if w[-1] in ".," and w[-2:-1].lower()[-1:].isalpha()}
        new = {b for b in (bare.get(w, w) for w in words) if b not in self.words} | {".", ","}
        lines = [w for w in new if w.isalpha()]
        self._learn_singly([w for w in new if not w.isalpha()])
        lines = [lines[k: k + 500] for k in range(0, len(lines), 500)]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) != len(line):
                self._learn_singly(line)
                continue
            data = ids.tobytes()
            self.words.update(zip(line, (data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)), strict=True))
        for word, own in bare.items():
            self.words[word] = self.words[own] + self.words[word[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more at the end)."""
        texts = pc.fill_null(texts, "")
        # The tokenizer ignores case, so fewer words have to be told apart in small letters; but special tokens have a case.
        if self.special:
            texts = pc.if_else(pc.match_substring_regex(texts, self.special, ignore_case=True), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [w for w in distinct if w not in self.words]
        if len(self.words) + len(missing) > CACHED_WORDS:
            self.words = {"": b""}
            missing = [w for w in distinct if w]
        if missing:
            self._learn(missing)
        known = [self.words[w] for w in distinct]
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        begins = np.cumsum(sizes) - sizes
        code = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[code]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(begins[code] - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[take], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every text, end it with id 0 and cut what is longer than size: one row per piece."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, starts = tokenizer.encode(part.column(1))
                rows = []
                for doc, start, end in zip(part.column(0).to_pylist(), starts[:-1], starts[1:], strict=True):
                    own = ids[start:end].tobytes() + b"\0\0\0\0"
                    for piece, at in enumerate(range(0, len(own), 4 * size)):
                        chunk = own[at: at + 4 * size]
                        rows.append((doc, piece, at // 4, len(chunk) // 4, zlib.crc32(chunk)))
                columns = list(zip(*rows, strict=True))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (any table with a length column of 1..size) its sequence_id and offset.

    pieces must be stored, so that reading it again gives the same rows. Each
    length is numbered in hash buckets, so a length that a third of all pieces
    share is still numbered by many tasks.
    """
    spark = pieces.sparkSession
    buckets = max(1, pieces.count() // PIECES_PER_BUCKET)
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    by_length: dict[int, list[Placement]] = {}
    for p in best_fit_decreasing(counts, size):
        by_length.setdefault(p.length, []).append(p)
    tables = spark.sparkContext.broadcast({n: np.array(ps, dtype=np.int64) for n, ps in by_length.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order])) + 1
            for own in np.split(order, cuts) if len(order) else []:
                table = tables.value[int(length[own[0]])]
                row = table[np.searchsorted(table[:, 1], number[own], side="right") - 1]
                at = number[own] - row[:, 1]
                sequence[own] = row[:, 4] + at // row[:, 3]
                offset[own] = row[:, 5] + at % row[:, 3] * row[:, 0]
            kept = [c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "_number"]
            names = [n for n in batch.schema.names if n != "_number"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])

    within = Window.partitionBy("length", "_bucket").orderBy(*[c for c in pieces.columns if c != "length"])
    numbered = (bucketed.withColumn("_row", F.row_number().over(within) - 1)
                .join(starts, ["length", "_bucket"])
                .select(*pieces.columns, (F.col("_row") + F.col("_before")).cast("long").alias("_number")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(look_up, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of at most size tokens.

    docs needs doc_id and text; other columns are ignored. A null or empty
    text is a document of the end token alone. Repeated rows are packed as
    often as they come, and a null doc_id stays null. An empty table gives no
    rows. The result has one row per piece: doc_id, piece, start, length,
    ids_crc32 (checksum of its ids as little-endian 32-bit values),
    sequence_id and offset.
    """
    return place_pieces(reliable_checkpoint(token_pieces(docs, tokenizer_path, size)), size)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table; the tokenizer's folder defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/{TOKENIZER_FILE}")
