"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. Every shard is one hash
prefix; only a shard that is too large is split on its next bit, until all
fit. A corpus that grows splits some shards and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.session import reliable_checkpoint

SHARD_BYTES = 64 << 20
DIRECTORY_BITS = 16
NEXT_BITS = 4
HASH_BITS = 64


def split_prefixes(cells: np.ndarray, sizes: np.ndarray, bits: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each directory cell (a prefix of bits bits) the depth of its shard, and whether even the full prefix is too large.

    A shard is the shortest prefix whose cells together fit the limit.
    """
    depth = np.full(len(cells), bits)
    for d in range(bits - 1, -1, -1):
        _, inverse = np.unique(cells >> (bits - d), return_inverse=True)
        depth[np.bincount(inverse, sizes)[inverse] <= limit] = d
    return depth, (depth == bits) & (sizes > limit)


def _split_directory(limit: int, bits: int, depth: int) -> Callable[[pa.Table], pa.Table]:
    """Cut one directory, the cells below a prefix of depth bits, into shards."""
    def split(table: pa.Table) -> pa.Table:
        cells, sizes = table["cell"].to_numpy(), table["n"].to_numpy()
        own, large = split_prefixes(cells, sizes, bits, limit)
        if depth:  # a prefix only comes here because it is too large as a whole
            own = np.maximum(own, 1)
        more = large & (table["lowest"].to_numpy() != table["highest"].to_numpy()) & (depth + bits + NEXT_BITS <= HASH_BITS)
        names = [f"{c:0{bits}b}"[:d] for c, d in zip(cells.tolist(), own.tolist(), strict=True)]
        return pa.table({"prefix": table["prefix"], "cell": table["cell"], "own": pa.array(names, pa.string()), "large": large, "more": more})
    return split


def _placed(docs: DataFrame, limit: int, bits: int) -> DataFrame:
    """One row per row of docs: doc_id, n_bytes, hash (equal for equal rows), shard and oversized."""
    keys = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _hash().alias("hash")))
    done, rest, depth = [], keys.withColumn("prefix", F.lit("")), 0
    while rest is not None:
        step = NEXT_BITS if depth else bits
        placed = rest.withColumn("cell", F.shiftrightunsigned(F.shiftleft("hash", depth), HASH_BITS - step))
        cells = placed.groupBy("prefix", "cell").agg(F.sum("n_bytes").alias("n"), F.min("hash").alias("lowest"), F.max("hash").alias("highest"))
        directory = reliable_checkpoint(cells.groupBy("prefix").applyInArrow(
            _split_directory(limit, step, depth), "prefix string, cell long, own string, large boolean, more boolean"))
        found = placed.join(directory, ["prefix", "cell"]).withColumn("prefix", F.concat("prefix", "own"))
        done.append(found.where("NOT more").select(*keys.columns, F.col("prefix").alias("shard"), F.col("large").alias("oversized")))
        rest = None if directory.where("more").isEmpty() else reliable_checkpoint(found.where("more").select(*keys.columns, "prefix"))
        depth += step
    return reduce(DataFrame.unionAll, done)


def _hash() -> Column:
    return F.xxhash64(F.col("doc_id"), F.xxhash64("text"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The shard of every document, so that no shard holds more than limit bytes of text.

    docs needs doc_id and text. The result has one row per input row: doc_id,
    n_bytes, shard (its hash prefix as 0s and 1s, empty for a single shard) and
    oversized. Sizes are summed per directory cell; cells that stay too large
    get a small directory of their own on the next bits, and each directory is
    cut into shards by one task. What no hash can split, one text above the
    limit or copies of one row that are together above it, is a shard of its
    own marked oversized. Null texts take no bytes.
    """
    return _placed(docs, limit, bits).drop("hash")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write every row of docs, in one folder per shard, under path (a new folder).

    The folders are named shard=..., or with more underscores behind shard
    where docs has a column of that name.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    shards = _placed(docs, limit, DIRECTORY_BITS).select(F.col("hash").alias("_row_hash"), F.col("shard").alias(name)).distinct()
    (docs.withColumn("_row_hash", _hash()).join(shards, "_row_hash").drop("_row_hash")
     .repartition(name).write.partitionBy(name).parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the documents table."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
