"""Cut passages that an earlier document already holds, exactly and at byte level.

The text is parsed into phrases. A rolling hash is taken of every 16 bytes,
and the smallest one in each 50-byte string is its trigger; neighbouring
strings with the same trigger form one phrase. Every 50-byte string belongs to
exactly one phrase, and the choice depends on its own bytes alone, so copies of
a passage are parsed alike wherever they stand.

The parse of the corpus meets in hash buckets as a dictionary of distinct
phrases, each with the smallest document that holds it. That settles all
strings inside repeated passages at once. Where a passage begins or ends, its
phrases differ from document to document: only for such phrases, those that
share a trigger and the text on one side of it, are the single 50-byte
suffix prefixes ordered and compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.chunks import CHUNK_BYTES, chunk_count, chunk_of, groups, pack, unpack, with_document
from lendlens.llm.text import Slice, prefix_sums, range_hashes, rolling_hashes, text_slices

MATCH_BYTES = 50
TRIGGER_BYTES = 16

NO_DOC = np.iinfo(np.int64).max


class Phrases(NamedTuple):
    """Phrases of a slice: the strings that start at first..last, their document and their names.

    name holds 24 bits of the trigger and 40 of the phrase; rest holds 8 bits
    of the text left of the trigger, 8 of the text right of it and 16 more of
    the phrase.
    """

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    bucket: np.ndarray
    name: np.ndarray
    rest: np.ndarray


def phrases(part: Slice, buckets: int) -> Phrases:
    """Parse a slice into phrases."""
    sums = prefix_sums(part.data)
    n, width = len(part.data), MATCH_BYTES - TRIGGER_BYTES + 1
    if n < MATCH_BYTES:
        none = np.zeros(0, np.int64)
        return Phrases(none, none, none, none, none.astype(np.uint64), none.astype(np.uint32))
    order = rolling_hashes(sums, TRIGGER_BYTES) & np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(len(order), dtype=np.uint64)  # of equal hashes, the leftmost counts
    reach = 1
    while 2 * reach <= width:
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    if reach < width:
        order = np.minimum(order[: len(order) - (width - reach)], order[width - reach:])
    trigger = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)

    whole = np.ones(len(trigger) + 1, dtype=bool)  # strings that do not cross into the next document
    whole[-1] = False
    for end in part.offsets[1:-1]:
        whole[max(0, end - MATCH_BYTES + 1): end] = False
    same = np.zeros(len(trigger) + 1, dtype=bool)
    same[1:-1] = (trigger[1:] == trigger[:-1]) & whole[:-2] & whole[1:-1]
    first = np.flatnonzero(whole[:-1] & ~same[:-1])
    last = np.flatnonzero(whole[:-1] & ~same[1:])
    at = trigger[first]
    row = np.searchsorted(part.offsets, first, side="right") - 1

    half = (MATCH_BYTES - TRIGGER_BYTES + 1) // 2
    left = range_hashes(sums, np.maximum(at - half, part.offsets[row]), at)
    right = range_hashes(sums, at, np.minimum(at + TRIGGER_BYTES + half, part.offsets[row + 1]))
    mark = range_hashes(sums, at, at + TRIGGER_BYTES)
    own = range_hashes(sums, first, last + MATCH_BYTES)
    name = (mark & np.uint64(0xFFFFFF)) << np.uint64(40) | own >> np.uint64(24)
    rest = (left & np.uint64(255)) << np.uint64(24) | (right & np.uint64(255)) << np.uint64(16) | own & np.uint64(0xFFFF)
    return Phrases(first, last, row, ((mark >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64), name,
                   rest.astype(np.uint32))


def _smallest(order_keys: tuple[np.ndarray, ...], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the smallest document of each distinct key, and for every row the smallest document of its key."""
    order = np.lexsort((docs, *reversed(order_keys)))
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in order_keys], axis=0)
    heads = order[new]
    least = np.empty(len(order), dtype=np.int64)
    least[order] = docs[heads][np.cumsum(new) - 1]
    return heads, least


class _Chunk:
    """A chunk of documents parsed into phrases, with what the buckets answered."""

    def __init__(self, table: pa.Table, buckets: int):
        ids = table["doc_id"].combine_chunks()
        self.ids = np.asarray(ids.fill_null(NO_DOC))
        self.parts = []
        for part in text_slices(table["text"]):
            found = phrases(part, buckets)
            self.parts.append((part, found))
        joined = [np.concatenate([p[1][k] for p in self.parts]) if self.parts else np.zeros(0, t)
                  for k, t in ((3, np.int64), (4, np.uint64), (5, np.uint32))]
        self.bucket, self.name, self.rest = joined
        self.docs = np.concatenate([self.ids[p.first + f.row] for p, f in self.parts]) if self.parts else np.zeros(0, np.int64)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Hashes and documents of all strings of the chosen phrases, and their starts part by part."""
        hashes, docs, starts, at = [], [], [], 0
        for part, found in self.parts:
            own = chosen[at: at + len(found.first)]
            at += len(own)
            first, last, row = found.first[own], found.last[own], found.row[own]
            many = last - first + 1
            start = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
            starts.append(start)
            hashes.append(range_hashes(prefix_sums(part.data), start, start + MATCH_BYTES) if len(start) else np.zeros(0, np.uint64))
            docs.append(np.repeat(self.ids[part.first + row], many))
        return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.int64), *docs]), starts


def _rows(names: list[str], rows: list[tuple], types: list[pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(names, types, strict=True))})


def _look_up(keys: np.ndarray, asked: np.ndarray, values: np.ndarray, absent: int) -> np.ndarray:
    """The value of each key among asked, or absent."""
    if not len(asked):
        return np.full(len(keys), absent, dtype=np.int64)
    order = np.argsort(asked)
    at = np.minimum(np.searchsorted(asked[order], keys), len(asked) - 1)
    return np.where(asked[order][at] == keys, values[order][at], absent)


def _short(name: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """One 64-bit value per phrase, by which a chunk finds its own phrases again."""
    return name * np.uint64(0x9E3779B97F4A7C15) + (rest & np.uint32(0xFFFF)).astype(np.uint64)


def _shares(docs: np.ndarray, chunks: int) -> np.ndarray:
    """Ids of one chunk divided by the number of chunks; a missing id becomes one more than any id can."""
    return np.where(docs == NO_DOC, NO_DOC // chunks + 1, docs // chunks)


def _from_shares(shares: np.ndarray, chunks: int, chunk: int) -> np.ndarray:
    """The ids that _shares was given, all of this chunk."""
    return np.where(shares > NO_DOC // chunks, NO_DOC, shares * chunks + chunk)


_BY_BUCKET = "bucket int, chunk int, names binary, rests binary, docs binary"
_BY_CHUNK = "chunk int, level int, names binary, docs binary"
_CHUNK_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]


def widen_to_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Marks of removed bytes, with the rest of every character that lost some of its bytes."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(starts):
        return gone
    return np.repeat(np.maximum.reduceat(gone, starts), np.diff(starts, append=len(data)))


def without_repeated_text(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    docs needs doc_id and text. The result has one row per input row: document
    (a struct of its columns other than text, whatever their names), kept (the
    remaining bytes of the text as UTF-8) and removed (the maximal removed runs
    as start and end byte). Strings are judged on the input, and never cross
    documents. With whole_characters a character that loses some of its bytes
    goes entirely, so that kept is valid text. A null text stays null and loses
    nothing. Texts without an id lose nothing and rank behind all others; rows
    that share an id do not count as earlier than each other.
    """
    chunks = chunk_count(docs, chunk_bytes)
    texts = docs.select(chunk_of("doc_id", "text", chunks).alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))

    def parse(key: tuple, table: pa.Table) -> pa.Table:
        own = _Chunk(table, chunks)
        heads, _ = _smallest((own.bucket, own.name, own.rest & np.uint32(0xFFFF)), own.docs)
        at = np.searchsorted(own.bucket[heads], np.arange(chunks + 1))
        rows = []
        for bucket, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            if a < b:
                some = heads[a:b]
                rows.append((bucket, key[0].as_py(), own.name[some].tobytes(), own.rest[some].tobytes(), pack(_shares(own.docs[some], chunks))))
        return _rows(["bucket", "chunk", "names", "rests", "docs"], rows,
                     [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])

    def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk_ids = table["chunk"].to_pylist()
        names = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
        docs_of = [_from_shares(unpack(x, np.int64), chunks, c) for x, c in zip(table["docs"].to_pylist(), chunk_ids, strict=True)]
        return np.concatenate(names), np.concatenate(docs_of), np.repeat(np.arange(len(names)), [len(x) for x in names])

    def answers(table: pa.Table, source: np.ndarray, level: int, some: np.ndarray, names: np.ndarray, found: np.ndarray) -> list[tuple]:
        """One row for each asking chunk: the names among some, with the document found for each."""
        order, at = groups(source[some], table.num_rows)
        chosen, chunk_ids = some[order], table["chunk"].to_pylist()
        return [(chunk_ids[k], level, names[chosen[a:b]].tobytes(), pack(found[chosen[a:b]]))
                for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]

    def compare_phrases(table: pa.Table) -> pa.Table:
        """Level 0: phrases that a smaller document holds. Level 1: phrases whose strings must be compared one by one."""
        name, docs_of, source = gathered(table)
        rest = np.concatenate([np.frombuffer(x, np.uint32) for x in table["rests"].to_pylist()])
        heads, least = _smallest((name, rest & np.uint32(0xFFFF)), docs_of)
        trigger = name[heads] >> np.uint64(40)
        near = np.zeros(len(heads), dtype=bool)
        for shift in (24, 16):
            side = trigger << np.uint64(8) | (rest[heads] >> np.uint32(shift) & np.uint32(255)).astype(np.uint64)
            _, inverse, many = np.unique(side, return_inverse=True, return_counts=True)
            near |= many[inverse] > 1
        short = _short(name, rest)
        rows = answers(table, source, 0, np.flatnonzero(least < docs_of), short, least)
        return _rows(["chunk", "level", "names", "docs"], rows + answers(table, source, 1, heads[near], short, least), _CHUNK_TYPES)

    def ask_strings(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        asked = [np.frombuffer(r["names"], np.uint64) for r in found.to_pylist() if r["level"] == 1]
        rows = []
        if asked:
            own = _Chunk(table, chunks)
            hashes, docs_of, _ = own.strings(np.isin(_short(own.name, own.rest), np.concatenate(asked)))
            heads, _ = _smallest((hashes,), docs_of)
            order, at = groups((hashes[heads] % np.uint64(chunks)).astype(np.int64), chunks)
            for bucket, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                if a < b:
                    some = heads[order[a:b]]
                    rows.append((bucket, key[0].as_py(), hashes[some].tobytes(), pack(_shares(docs_of[some], chunks))))
        return _rows(["bucket", "chunk", "names", "docs"], rows, [pa.int32(), pa.int32(), pa.binary(), pa.binary()])

    def compare_strings(table: pa.Table) -> pa.Table:
        """Level 2: strings that a smaller document holds."""
        hashes, docs_of, source = gathered(table)
        _, least = _smallest((hashes,), docs_of)
        return _rows(["chunk", "level", "names", "docs"],
                     answers(table, source, 2, np.flatnonzero(least < docs_of), hashes, least), _CHUNK_TYPES)

    def cut(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        own, told = _Chunk(table, chunks), {0: [], 1: [], 2: []}
        for r in found.to_pylist():
            told[r["level"]].append((np.frombuffer(r["names"], np.uint64), unpack(r["docs"], np.int64)))
        names, least = zip(*[[np.concatenate([np.zeros(0, t), *[x[k] for x in told[level]]])
                              for k, t in ((0, np.uint64), (1, np.int64))] for level in range(3)], strict=True)
        short = _short(own.name, own.rest)
        _, near = _smallest((short,), own.docs)
        repeated = np.minimum(near, _look_up(short, names[0], least[0], NO_DOC)) < own.docs
        hashes, docs_of, starts = own.strings(np.isin(short, names[1]) & ~repeated)
        _, near = _smallest((hashes,), docs_of)
        again = np.minimum(near, _look_up(hashes, names[2], least[2], NO_DOC)) < docs_of

        kept, removed, at, string_at = [], [], 0, 0
        for (part, phrase), start in zip(own.parts, starts, strict=True):
            whole = repeated[at: at + len(phrase.first)] & (own.ids[part.first + phrase.row] != NO_DOC)
            some = start[again[string_at: string_at + len(start)] & (docs_of[string_at: string_at + len(start)] != NO_DOC)]
            at, string_at = at + len(phrase.first), string_at + len(start)
            change = np.zeros(len(part.data) + 1, dtype=np.int32)
            np.add.at(change, phrase.first[whole], 1)
            np.subtract.at(change, phrase.last[whole] + MATCH_BYTES, 1)
            np.add.at(change, some, 1)
            np.subtract.at(change, some + MATCH_BYTES, 1)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters:
                gone = widen_to_characters(part.data, gone)
            for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]]).astype(np.int8)))
                removed.append([{"start": s, "end": e} for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)])
                kept.append(part.data[a:b][~gone[a:b]].tobytes())
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table({"document": table["document"], "kept": pa.array(kept, pa.binary(), mask=table["text"].is_null().to_numpy()), "removed": spans})

    by_chunk = texts.groupBy("chunk")
    parsed = by_chunk.applyInArrow(parse, _BY_BUCKET)
    phrase_answers = parsed.groupBy("bucket").applyInArrow(compare_phrases, _BY_CHUNK)
    asked = by_chunk.cogroup(phrase_answers.where("level = 1").groupBy("chunk")).applyInArrow(
        ask_strings, "bucket int, chunk int, names binary, docs binary")
    string_answers = asked.groupBy("bucket").applyInArrow(compare_strings, _BY_CHUNK)
    return by_chunk.cogroup(phrase_answers.unionAll(string_answers).groupBy("chunk")).applyInArrow(
        cut, with_document(texts, "kept binary, removed array<struct<start: bigint, end: bigint>>"))


def repeated_text_summary(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document what without_repeated_text removes: bytes, runs and a checksum of the rest."""
    cut = without_repeated_text(docs.select("doc_id", "text"), chunk_bytes)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    cut = cut.withColumn("kept", F.coalesce("kept", F.lit(b"")))
    return cut.select("document.doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_text_summary(spark.read.parquet(f"{data_dir}/documents.parquet"))
