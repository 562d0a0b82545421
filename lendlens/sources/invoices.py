"""Receivables-ledger ingest: merge invoice versions, validate, derive delay and dilution flags.

The ledger is repartitioned once by ``invoice_id``; the de-duplication of
repeated versions and the latest-version pick both reuse that partitioning,
so the whole merge costs a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import contains_any
from lendlens.functions.industry import canonical_or_all
from lendlens.sources.ledger import POOLED_PROXY, parse_date_text

# Dilution markers: substrings of the lower-cased status, and of the lower-cased type.
DILUTION_STATUS_WORDS = ("credit", "revers", "cancel", "adjust")
DILUTION_TYPE_WORDS = ("credit", "adjust", "return")

INVOICE_COLUMNS = ("invoice_id", "seller_borrower_id", "customer_id", "invoice_amount", "issue_date", "due_date",
                   "payment_date", "status", "type", "industry", "updated_at")

CLEAN_COLUMNS = ("invoice_id", "seller_borrower_id", "customer_id", "invoice_amount", "due_date", "payment_date",
                 "status", "delay_days", "late", "severe", "dilution", "industry", "versions", "updated_at")


def latest_versions(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per invoice_id: its newest version, plus the count of distinct versions.

    Rows identical in every column count once; versions are told apart by
    ``updated_at``.
    """
    parts = [num_partitions] if num_partitions else []
    by_invoice = raw.repartition(*parts, "invoice_id").dropDuplicates(["invoice_id", "updated_at"])
    newest = F.max_by(F.struct(*[F.col(c) for c in INVOICE_COLUMNS if c != "invoice_id"]), F.col("updated_at"))
    return (by_invoice.groupBy("invoice_id")
            .agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
            .select("invoice_id", "_v.*", "versions"))


def check_versions(latest: DataFrame) -> DataFrame:
    """Adds ``_reason``: why an invoice cannot be used, null for a valid one."""
    return latest.withColumn("_reason", F.when(F.col("invoice_amount").isNull(), F.lit("missing invoice_amount"))
                             .when(parse_date_text(F.col("due_date")).isNull(), F.lit("invalid due_date")))


def clean_versions(checked: DataFrame, *extra: str) -> DataFrame:
    """The valid invoices in the clean-invoice layout, after any ``extra`` columns."""
    paid = parse_date_text(F.col("payment_date"))
    due = parse_date_text(F.col("due_date"))
    return checked.where(F.col("_reason").isNull()).withColumns({
        "customer_id": F.coalesce(F.col("customer_id"), F.lit(POOLED_PROXY)),
        "delay_days": F.coalesce(F.datediff(paid, due), F.lit(0)).cast("int"),
        "dilution": contains_any(F.col("status"), DILUTION_STATUS_WORDS)
        | contains_any(F.col("type"), DILUTION_TYPE_WORDS),
        "industry": canonical_or_all(F.col("industry")),
    }).withColumns({
        "late": F.col("delay_days") > 0,
        "severe": F.col("delay_days") > 90,
        "due_date": due,
        "payment_date": paid,
    }).select(*extra, *CLEAN_COLUMNS)


@dataclass
class InvoiceIngest:
    clean: DataFrame
    quarantine: DataFrame


def ingest_invoices(latest: DataFrame) -> InvoiceIngest:
    """Split the latest versions of all invoices into clean invoices and quarantined ones with a reason."""
    checked = check_versions(latest)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        *INVOICE_COLUMNS, "versions", F.col("_reason").alias("reason"))
    return InvoiceIngest(clean_versions(checked), quarantine)
