"""Invoice versions arriving as a stream, merged into a table keyed by invoice id.

Each invoice is issued once and usually changes later (paid, credited,
cancelled...). Versions arrive in arrival order, sometimes twice, and an old
version can arrive after a newer one. The target table holds, per invoice,
the version with the latest ``updated_at`` as delivered (no cleaning) and the
number of distinct versions seen.

Two tables under one store folder, both partitioned by a hash bucket of
``invoice_id`` so a micro-batch reads and rewrites only the buckets its
invoices fall in:

``versions`` append-only log of distinct versions, partitioned by
             (bucket, batch). A delivered version already held is skipped.
``invoices`` the target, one row per invoice_id; each bucket the batch
             touched is rebuilt from the log, so an older version that
             arrives late never replaces a newer one.

Both writes overwrite only the partitions they own and neither reads what it
writes, so replaying an uncommitted micro-batch after a restart rewrites the
same partitions with the same rows: no version is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendlens.sources.invoices import INVOICE_COLUMNS, latest_versions
from lendlens.sources.tables import SCHEMAS
from lendlens.streaming.tables import distinct_values, in_values, overwrite_partitions, read_or_empty

DEFAULT_BUCKETS = 64
UPSERT_COLUMNS = (*INVOICE_COLUMNS, "versions")

_INVOICE_FIELDS = list(SCHEMAS["invoices"].fields)
LOG_SCHEMA = T.StructType([*_INVOICE_FIELDS, T.StructField("bucket", T.IntegerType()),
                           T.StructField("batch", T.LongType())])
TARGET_SCHEMA = T.StructType([*_INVOICE_FIELDS, T.StructField("versions", T.LongType()),
                              T.StructField("bucket", T.IntegerType())])


def invoice_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("invoice_id"), F.lit(buckets)).cast("int")


def _paths(store_dir: str) -> tuple[str, str]:
    root = store_dir.rstrip("/")
    return f"{root}/versions", f"{root}/invoices"


def apply_invoice_batch(batch: DataFrame, batch_id: int, store_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch of invoice versions into the target (idempotent per ``batch_id``)."""
    spark = batch.sparkSession
    log_path, target_path = _paths(store_dir)
    rows = (batch.select(*INVOICE_COLUMNS).dropDuplicates(["invoice_id", "updated_at"])
            .withColumn("bucket", invoice_bucket(buckets)).persist())
    try:
        touched = distinct_values(rows, "bucket")
        if not touched:
            return
        held = (read_or_empty(spark, log_path, LOG_SCHEMA)
                .where(in_values("bucket", touched) & (F.col("batch") != F.lit(batch_id))))
        fresh = (rows.join(held.select("invoice_id", "updated_at"), ["invoice_id", "updated_at"], "left_anti")
                 .withColumn("batch", F.lit(batch_id)))
        overwrite_partitions(fresh.select(*[f.name for f in LOG_SCHEMA]), log_path, ["bucket", "batch"])
    finally:
        rows.unpersist()

    log = read_or_empty(spark, log_path, LOG_SCHEMA).where(in_values("bucket", touched))
    merged = latest_versions(log.select(*INVOICE_COLUMNS)).withColumn("bucket", invoice_bucket(buckets))
    overwrite_partitions(merged.select(*[f.name for f in TARGET_SCHEMA]), target_path, ["bucket"])


def start_invoice_upsert_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int = 1, available_now: bool = True,
                                buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start merging the invoice files in ``source_dir`` (oldest first) into the keyed table."""
    stream = (spark.readStream.schema(SCHEMAS["invoices"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_invoice_batch(df, batch_id, store_dir, buckets))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_invoice_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current keyed invoice table."""
    return read_or_empty(spark, _paths(store_dir)[1], TARGET_SCHEMA).select(*UPSERT_COLUMNS)


def run_invoice_upsert_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge every invoice file now in ``source_dir`` and return the keyed table."""
    query = start_invoice_upsert_stream(spark, source_dir, store_dir, checkpoint_dir, max_files_per_trigger,
                                        buckets=buckets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_invoice_table(spark, store_dir)
