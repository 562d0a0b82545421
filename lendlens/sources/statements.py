"""Financial-statement ingest: restated statements merge to the latest version per borrower period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.industry import canonical_industry


def merge_statements(raw: DataFrame) -> DataFrame:
    """One row per (borrower_id, period): the latest received_at, ties to the larger statement_id.

    Every source column of the kept row is carried, plus ``canonical_industry``
    and ``versions`` (rows the pair had). A single grouped aggregate with
    ``max_by`` does the merge, so the only shuffle is on the pair's key.
    """
    others = [c for c in raw.columns if c not in ("borrower_id", "period")]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("received_at", "statement_id"))
    merged = (raw.groupBy("borrower_id", "period")
              .agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
              .select("borrower_id", "period", "_v.*", "versions"))
    return merged.withColumn("canonical_industry", canonical_industry(F.col("industry")))
