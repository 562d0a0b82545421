"""Credit-bureau pulls: latest report per borrower with free-text flags read as booleans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import truthy_text

FLAG_COLUMNS = {
    "tax_arrears_flag": "tax_arrears",
    "writs_judgements_flag": "writs_judgements",
    "external_administration_flag": "external_administration",
    "director_adverse_history_flag": "director_adverse_history",
}

LATEST_COLUMNS = ("borrower_id", "report_id", "pulled_at", "bureau_score", "commercial_defaults_24m",
                  "recent_credit_inquiries_6m", "days_beyond_terms_avg", "tax_arrears", "writs_judgements",
                  "external_administration", "director_adverse_history", "tax_arrears_clear", "reports")


def latest_bureau_report(reports: DataFrame) -> DataFrame:
    """Latest pulled_at per borrower (ties to the larger report_id), one aggregate with max_by."""
    others = [c for c in reports.columns if c != "borrower_id"]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("pulled_at", "report_id"))
    kept = (reports.groupBy("borrower_id").agg(newest.alias("_v"), F.count(F.lit(1)).alias("reports"))
            .select("borrower_id", "_v.*", "reports"))
    flags = {new: truthy_text(F.col(old)) for old, new in FLAG_COLUMNS.items()}
    flags["tax_arrears_clear"] = F.coalesce(F.col("tax_arrears_flag") == "No", F.lit(False))
    return kept.withColumns(flags).select(*LATEST_COLUMNS)
