"""Lineage cuts: a stored frame reads back the same rows and schema, void columns included."""

from functools import partial

from pyspark.sql import functions as F

from lendlens.plans import cashflow
from lendlens.session import reliable_checkpoint, shared_run, spread_by_key
from lendlens.sources.tables import SCHEMAS


def test_stored_frame_round_trips(spark):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "k bigint, s string, x double")
    out = reliable_checkpoint(df.withColumn("t", F.lit("2024-01-02 03:04:05").cast("timestamp_ntz")))
    assert out.schema.simpleString() == "struct<k:bigint,s:string,x:double,t:timestamp_ntz>"
    assert sorted(out.collect()) == sorted(df.withColumn(
        "t", F.lit("2024-01-02 03:04:05").cast("timestamp_ntz")).collect())


def test_void_column_falls_back_to_checkpoint(spark):
    df = spark.range(3).withColumn("nothing", F.lit(None))
    out = reliable_checkpoint(df)
    assert out.count() == 3
    assert out.where(F.col("nothing").isNull()).count() == 3


def test_tasks_hold_no_more_rows_when_a_table_grows(spark):
    def largest_task(rows: int) -> int:
        dealt = spread_by_key(spark.range(rows), "id", rows_per_task=100)
        return dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert largest_task(20_000) < 1.5 * largest_task(2_000) < 300
    assert spread_by_key(spark.range(20_000), "id", rows_per_task=100).distinct().count() == 20_000


def write_book(spark, folder: str) -> None:
    """2,000 borrowers, each with one row in every table that their features come from."""
    def book_of(name: str, **given) -> None:
        nothing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS[name]}
        rows = spark.range(2_000).select(*[given.get(c, e).cast(SCHEMAS[name][c].dataType).alias(c) for c, e in nothing.items()])
        rows.write.parquet(f"{folder}/{name}.parquet")

    book_of("fin_statements", borrower_id=F.col("id"), period=F.lit("FY0"), facility_type=F.lit("Bank Guarantee"))
    for name in ("bureau_reports", "bank_months", "underwriting"):
        book_of(name, borrower_id=F.col("id"))
    book_of("industry_scores", industry_name=F.lit("Retail Trade"))


def test_borrower_join_spreads_over_more_tasks_when_the_book_grows(spark, tmp_path, monkeypatch):
    write_book(spark, str(tmp_path))
    monkeypatch.setattr(cashflow, "spread_by_key", partial(spread_by_key, rows_per_task=100))
    with shared_run(spark):
        joined = cashflow.borrower_base(spark, str(tmp_path)).eligibility
        tasks = [r["count"] for r in joined.groupBy(F.input_file_name()).count().collect()]  # a task writes one file
    assert sum(tasks) == 2_000 and max(tasks) < 150


def test_no_task_gets_a_whole_borrower_table(spark, tmp_path, capsys):
    write_book(spark, str(tmp_path))
    joined = cashflow.borrower_base(spark, str(tmp_path)).eligibility
    capsys.readouterr()
    joined.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [borrower_id" not in plan and plan.count("SortMergeJoin [borrower_id") == 3
    assert joined.count() == 2_000
