"""Publish the cash-flow line's result tables to one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.plans import cashflow, ingest
from lendlens.session import run_folder, shared_run
from lendlens.sources.sinks import Publication


def cashflow_results_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every result table of the cash-flow line, and list each with its rows.

    Each raw table is ingested once and one fitted scorecard serves all tables;
    what they share is deleted at the end. Readers of output_dir (see
    ``sources.sinks.read_published``) keep the version before until every table
    is written. source_provenance is published beside the listed tables.
    """
    out = Publication(spark, output_dir or run_folder(spark, "cashflow_results"))
    with shared_run(spark):
        out.add("statement_ingest", ingest.statements(spark, data_dir).select(*ingest.STATEMENT_COLUMNS))
        out.add("ledger_ingest", ingest.clean_ledger(spark, data_dir).select(*ingest.LEDGER_COLUMNS))
        out.add("invoice_ingest", ingest.clean_invoices(spark, data_dir))
        for job in (ingest.listed_benchmarks, ingest.transaction_benchmarks, ingest.invoice_benchmarks, ingest.industry_profiles,
                    cashflow.bank_statement_summary, cashflow.borrower_snapshot, cashflow.feature_assembly,
                    cashflow.product_eligibility, cashflow.product_family_summary, cashflow.scorecard_fit,
                    cashflow.attach_policy, cashflow.cashflow_final_pd, cashflow.final_pd_summary, cashflow.final_pd_checks):
            out.add(job.__name__, job(spark, data_dir))
        listed = [(name, rows) for name, rows, _ in out.rows]
        out.add("source_provenance", ingest.source_provenance(spark, data_dir))
    out.finish()
    return spark.createDataFrame(listed, "output string, rows bigint")
