"""Session construction and shared-storage helpers.

Lineage is cut with reliable checkpoints or written tables, always under the
folder the session names in ``spark.checkpoint.dir`` (a shared file system on
a cluster). Only a local-mode session without that setting gets a private
folder, as a test would.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lendlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext or ``spark.checkpoint.dir``. A local-mode
    session with neither gets a fresh private folder; a cluster session must
    name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lendlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_folder(spark: SparkSession) -> str:
    """The folder for what later sessions read again: the configured one itself, not this session's part of it."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or checkpoint_root(spark)).rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result is read more than once and must not change between
    reads (for example ranks derived from partition positions), and where a
    lost executor must not force a recomputation through a long lineage. A
    written table costs one pass (an eager RDD checkpoint computes its input
    twice unless cached) and reads back column by column, so later scans prune
    columns and push filters. Frames with a column of void type, which Parquet
    cannot hold, use Spark's reliable RDD checkpoint instead.
    """
    spark = df.sparkSession
    if any(isinstance(f.dataType, T.NullType) for f in df.schema.fields):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_by_key(df: DataFrame, key: str, rows_per_task: int = 50_000) -> DataFrame:
    """df shuffled by key into tasks of about ``rows_per_task`` rows.

    A task's sorts and hash tables then stay the same size however large the
    table grows; joins and groupings by the key that follow use the same tasks.
    df should be a stored table, whose files tell how many rows they hold. One
    that few tasks can hold is left to Spark to deal out.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def join_by_key(df: DataFrame, key: str, *tables: DataFrame, how: str = "left") -> DataFrame:
    """df joined with tables that have rows for every key, each task holding its own keys only.

    Stored columns compress well, so Spark may take such a table for a small one
    and copy it whole, many times larger in memory, into every task.
    """
    for table in tables:
        df = df.join(table.hint("merge"), key, how)
    return df


class _SharedRun:
    """The folder of a run's intermediate tables, and the tables that its jobs share."""

    def __init__(self, folder: str):
        self.folder = folder
        self.tables: dict[Hashable, DataFrame] = {}


_RUN: ContextVar[_SharedRun | None] = ContextVar("shared_run", default=None)


@contextmanager
def shared_run(spark: SparkSession) -> Iterator[None]:
    """Let the jobs inside share their clean tables, and delete all intermediate tables at the end.

    Results have to be written to a folder made before the run, or elsewhere,
    and read from there afterwards. A run inside another one joins it.
    """
    if _RUN.get() is not None:
        yield
        return
    run = _SharedRun(run_folder(spark, "shared"))
    token = _RUN.set(run)
    try:
        yield
    finally:
        _RUN.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(run.folder)  # made above under a new name
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shared_table(key: Hashable, build: Callable[[], DataFrame], read_often: bool = True) -> DataFrame:
    """A stored table: within a shared run the same one for every job that asks for key, else a new one.

    A job that reads the table only once, and so has no use for storing it
    outside a run, says so with ``read_often``.
    """
    run = _RUN.get()
    if run is None:
        return reliable_checkpoint(build()) if read_often else build()
    if key not in run.tables:
        run.tables[key] = reliable_checkpoint(build())
    return run.tables[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the written tables of one job, in the shared run if there is one, else under the checkpoint root."""
    run = _RUN.get()
    base = run.folder if run else f"{checkpoint_root(spark).rstrip('/')}/lendlens-runs"
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
