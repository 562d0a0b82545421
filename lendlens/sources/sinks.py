"""Table sinks: overwrite a named Parquet (or CSV) table, or publish a set of tables at once."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Overwrite the table at ``path`` with ``df`` and return the path.

    CSV output carries a header row. Partitioning columns, when given, become
    folders, so later reads prune by them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


class Publication:
    """A new version of a folder's tables, which readers see only once all of them are written.

    Tables go to a folder of their own. ``finish`` appends them to the folder's
    manifest, from which readers take the newest version. A run that fails
    before that leaves the version before in place, and versions that somebody
    still reads are never deleted here. For readers that do not know the
    manifest, ``finish`` then replaces a plain copy of each table, at its name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version = uuid.uuid4().hex[:12]
        self.rows: list[tuple[str, int, str]] = []

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this version and return it as stored."""
        stored = self.spark.read.parquet(write_table(df, f"{self.folder}/version-{self.version}/{name}"))
        self.rows.append((name, stored.count(), f"version-{self.version}/{name}"))
        return stored

    def finish(self) -> None:
        listed = self.spark.createDataFrame(self.rows, "output string, rows long, path string").withColumn("published_at", F.current_timestamp())
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")
        with ThreadPoolExecutor(4) as pool:  # most tables are small, so their jobs run side by side
            list(pool.map(lambda t: write_table(self.spark.read.parquet(f"{self.folder}/{t[2]}"), f"{self.folder}/{t[0]}"), self.rows))


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of the newest version in a publication's folder: output, rows, path and published_at."""
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    newest = manifest.agg(F.max(F.struct("published_at", F.substring_index("path", "/", 1).alias("version"))).alias("newest"))
    return manifest.join(F.broadcast(newest), F.substring_index("path", "/", 1) == F.col("newest.version")).drop("newest")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the newest version."""
    (row,) = published(spark, folder).where(F.col("output") == name).select("path").collect()
    return spark.read.parquet(f"{folder.rstrip('/')}/{row['path']}")
