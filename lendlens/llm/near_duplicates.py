"""Near-duplicate documents by MinHash banding with exact verification.

Every document is reduced to a fast similarity sketch of its five-word
shingles. Documents that agree on a band of the sketch are candidates, and a
link counts only if the full shingle sets overlap enough. Large groups of
copies are never expanded into pairs: equal sets stand for one representative,
each band compares its members with one hub first, and only members that are
still apart after that are compared with the others, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.graph import components
from lendlens.llm.text import gram_hashes, mix, text_slices, word_hashes
from lendlens.session import reliable_checkpoint

SHINGLE_WORDS = 5
BINS = 128
ROWS_PER_BAND = 4
MIN_SIMILARITY_PCT = 75
BLOCK_TEXTS = 2000
BLOCK_SHINGLES = 2_000_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    for part in text_slices(texts):
        hashes, found = word_hashes(part)
        for start, end in zip(found.first[:-1], found.first[1:], strict=True):
            yield np.unique(gram_hashes(hashes[start:end], min(words, end - start))) if end > start else hashes[:0]


def similarity_sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of bins coordinates per non-empty set; two sets agree on a coordinate as often as they overlap.

    In each of the first rounds an element is thrown into one hashed bin; bins
    keep the earliest round's smallest value. After as many rounds as there are
    bins, round k throws every element into bin k, so that no bin stays empty.
    """
    sketch = np.full((len(sets), bins), np.iinfo(np.uint64).max, dtype=np.uint64)
    open_sets = np.arange(len(sets))
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(open_sets, [len(s) for s in sets])
    for k in range(2 * bins):
        drawn = mix(elements + np.uint64((k + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        target = drawn % np.uint64(bins) if k < bins else np.full(len(drawn), k - bins, dtype=np.uint64)
        np.minimum.at(sketch, (owner, target.astype(np.int64)), (drawn >> np.uint64(10)) | np.uint64(k << 54))
        empty = (sketch == np.iinfo(np.uint64).max).any(axis=1)
        if not empty.any():
            break
        if not empty[open_sets].all():
            keep = empty[owner]
            elements, owner, open_sets = elements[keep], owner[keep], np.flatnonzero(empty)
    return sketch


def band_keys(sketch: np.ndarray, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One hash per band of rows coordinates; bands at different places never share a hash by design."""
    bands = sketch.shape[1] // rows
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), bands))
    for k in range(rows):
        total = mix(total + sketch[:, k::rows][:, :bands])
    return total


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            sets = list(shingle_sets(part.column(1)))
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys = band_keys(similarity_sketches([sets[i] for i in filled]))
            counts = np.zeros(len(sets), np.int64)
            counts[filled] = keys.shape[1]
            marks = [np.array([mix(s + np.uint64(salt)).sum() for s in sets], dtype=np.uint64).view(np.int64)
                     for salt in (1, 2)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, marks),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "bands"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            sets = list(shingle_sets(part.column(1)))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))],
                names=["doc_id", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Pairs (a, b) with whether their full shingle sets overlap by min_pct percent of their union; stored."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    common = pairs.join(left, "a").join(right, "b").select(
        "a", "b", (F.size("sa") + F.size("sb")).alias("total"), F.size(F.array_intersect("sa", "sb")).alias("common"))
    return reliable_checkpoint(
        common.select("a", "b", (100 * F.col("common") >= min_pct * (F.col("total") - F.col("common"))).alias("linked")))


def _in_blocks(mixed: DataFrame) -> DataFrame:
    """Deal each bucket into blocks of bounded size, so that every stray meets every member in one of them.

    Strays are split into rows and all members into columns of blocks; a row of
    the result says in which role (asks, answers) a document is in a block.
    """
    def parts(column: str, texts: int, shingles: int) -> Column:
        own = F.col(column)
        return F.ceil(F.greatest(F.sum(own.cast("int")) / texts, F.sum(F.when(own, F.col("n_shingles"))) / shingles, F.lit(1)))

    counts = mixed.withColumn("all", F.lit(True)).groupBy("band").agg(
        parts("stray", BLOCK_TEXTS // 4, BLOCK_SHINGLES // 4).alias("rows"), parts("all", BLOCK_TEXTS, BLOCK_SHINGLES).alias("columns"))
    own = F.xxhash64("doc_id")
    return (mixed.join(counts, "band").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("rows") * F.col("columns") - 1)))
            .withColumn("asks", F.col("stray") & (F.floor(F.col("block") / F.col("columns")) == F.pmod(own, "rows")))
            .withColumn("answers", F.col("block") % F.col("columns") == F.pmod(own, "columns"))
            .where("asks OR answers").select("band", "block", "doc_id", "g", "asks", "answers"))


def _links(table: pa.Table, min_pct: int) -> pa.Table:
    """In one block, a link from each asking document to each other group that it overlaps enough with."""
    ids, group = table["doc_id"].to_numpy(), table["g"].to_numpy()
    shingles = table["shingles"].combine_chunks()
    starts, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
    size = np.diff(starts)
    asks, answers = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "answers"))
    if not len(asks) or not len(answers):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    wanted = np.concatenate([values[starts[i]: starts[i + 1]] for i in asks])
    owner = np.repeat(np.arange(len(asks)), size[asks])
    order = np.argsort(wanted, kind="stable")
    wanted, owner = wanted[order], owner[order]
    common = np.zeros((len(answers), len(asks)), dtype=np.int64)
    for k, i in enumerate(answers):
        own = values[starts[i]: starts[i + 1]]
        low, high = np.searchsorted(wanted, own), np.searchsorted(wanted, own, side="right")
        many = high - low
        at = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        common[k] = np.bincount(owner[at], minlength=len(asks))
    linked = 100 * common >= min_pct * (size[answers][:, None] + size[asks][None, :] - common)
    y, x = np.nonzero(linked & (group[answers][:, None] != group[asks][None, :]))
    _, once = np.unique(np.stack([x, group[answers][y]]), axis=1, return_index=True)
    return pa.table({"a": ids[asks][x[once]], "b": ids[answers][y[once]]})


def near_duplicate_components(docs: DataFrame, min_pct: int = MIN_SIMILARITY_PCT) -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle sets overlapping min_pct percent or more.

    docs needs doc_id and text; other columns are ignored. The result has one
    row per input row: doc_id, n_shingles (size of its shingle set),
    component_id (smallest doc_id of its group) and kept (whether it is that
    document). Null, empty and blank texts have no shingles and link with
    nothing. Rows without doc_id cannot be named by a group: they stay, with a
    null component_id. Rows that share a doc_id share its group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = reliable_checkpoint(texts.mapInArrow(_sketched, SKETCH_SCHEMA))

    same_set = ["set_high", "set_low", "n_shingles"]
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct = named.groupBy(*same_set).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub != other")
    buckets = reliable_checkpoint(members.join(hubs.drop("other"), "band"))
    sets = reliable_checkpoint(
        texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_shingled, "doc_id long, shingles array<long>"))

    # First each document against the hub it shares most bands with.
    shared = buckets.where("doc_id != hub").groupBy("doc_id", "hub").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("doc_id").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    tried = _verified(nearest.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), sets, min_pct)
    group = components(tried.where("linked"))

    def labelled(frame: DataFrame, doc: str, name: str) -> DataFrame:
        known = group.select(F.col("node").alias(doc), F.col("component").alias("_c"))
        return frame.join(known, doc, "left").withColumn(name, F.coalesce("_c", doc)).drop("_c")

    # Then against its other hubs, where that could still join two groups.
    apart = labelled(labelled(shared, "doc_id", "g"), "hub", "h").where("g != h")
    second = _verified(apart.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
                       .join(tried.select("a", "b"), ["a", "b"], "left_anti"), sets, min_pct)
    tried = tried.unionAll(second)
    group = components(tried.where("linked").select("a", "b"))

    # Last, what is still apart in a bucket: all members outside its largest group against all others, in blocks.
    placed = labelled(buckets.where("doc_id != hub").select("band", "doc_id", "n_shingles"), "doc_id", "g")
    largest = (placed.groupBy("band", "g").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("g", F.struct("n", "g")).alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    mixed = reliable_checkpoint(placed.join(largest, "band").withColumn("stray", F.col("g") != F.col("main")))
    final = reliable_checkpoint(_in_blocks(mixed).join(sets, "doc_id").groupBy("band", "block").applyInArrow(
        lambda table: _links(table, min_pct), "a long, b long"))
    group = components(tried.where("linked").select("a", "b").unionAll(final))

    # Every document follows the representative of its own set. That table is stored, so Spark can split the copies of one text.
    equal = reliable_checkpoint(named.groupBy(*same_set).agg(F.min("doc_id").alias("r")))
    placed = (sketches.join(equal, same_set, "left").withColumn("r", F.coalesce("r", "doc_id"))
              .join(group.select(F.col("node").alias("r"), "component"), "r", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "r"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
