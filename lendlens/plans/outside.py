"""Jobs over CSV files of other parties, landed as rows of the ``outside_csv`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.session import run_folder
from lendlens.sources import foreign
from lendlens.sources.sinks import write_table
from lendlens.sources.tables import read_table


def outside_csv_scan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Conform every file to the book's layouts and report, per file, what was loaded from it.

    Writes the usable records as the tables ``statements``, ``transactions`` and
    ``invoices``, each naming its source file.
    """
    out = output_dir or run_folder(spark, "outside_csv_scan")
    files = read_table(spark, data_dir, "outside_csv")
    parsed = foreign.parse_files(files)
    conformed = (("statements", foreign.company_statements(parsed), "revenue"),
                 ("transactions", foreign.transactions(parsed), "amount"),
                 ("invoices", foreign.receivables(parsed), "invoice_amount"))
    amounts = spark.createDataFrame([], "file_id bigint, amount double")
    for name, records, amount in conformed:
        stored = spark.read.parquet(write_table(records, f"{out}/{name}"))
        amounts = amounts.unionByName(stored.select("file_id", F.col(amount).alias("amount")))
    return foreign.file_report(files, parsed, amounts)


def financials_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of outside companies in one standard form, ready for industry benchmarks."""
    files = read_table(spark, data_dir, "outside_csv").where(F.col("folder") == "companies")
    return foreign.company_statements(foreign.parse_files(files)).drop("file_id")
