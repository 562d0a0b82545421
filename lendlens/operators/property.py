"""Property lending: market reference matching, exit-risk grading and watchlist / override flags.

The market reference has one row per (region, segment) and is broadcast; the
two fallback tiers (first region of the segment, first row overall) are
pre-reduced to one row per segment and one row, so each loan is matched with
broadcast joins and no shuffle of the loan book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import lit_double, pos_or_zero

# Completion-stage weights in the exit-risk signal (trimmed, case-insensitive); anything else 0.08.
STAGE_WEIGHTS = {"early stage": 0.20, "mid stage": 0.12, "practical completion": 0.05,
                 "completed / sale pending": 0.03, "stabilised": 0.0}
UNKNOWN_STAGE_WEIGHT = 0.08
# Exit-risk bands by signal floor, highest first.
EXIT_BANDS = ((2.10, "High"), (1.30, "Elevated"), (0.70, "Medium"))

MATCHED_COLUMNS = ("region", "property_segment", "region_group", "region_risk_score", "market_softness_score",
                   "cycle_stage", "region_risk_band", "market_softness_band")


def reference_join(loans: DataFrame, markets: DataFrame, housing_risk_score: float) -> DataFrame:
    """Attach market attributes: exact (segment, region), else the segment's first region, else the first row.

    ``housing_risk_score`` describes the arrears environment of all loans.

    The market table comes from the user, so Spark broadcasts it only if it is small.
    """
    mk = markets.dropDuplicates(["property_segment", "region"])
    payload = F.struct(*[F.col(c) for c in MATCHED_COLUMNS])
    exact = mk.select(F.col("property_segment").alias("_s"), F.col("region").alias("_r"), payload.alias("_exact"))
    by_segment = mk.groupBy("property_segment").agg(F.min_by(payload, F.col("region")).alias("_seg")).select(
        F.col("property_segment").alias("_s2"), "_seg")
    first = mk.agg(F.min_by(payload, F.struct("property_segment", "region")).alias("_first"))
    joined = (loans.join(exact, (loans["property_segment"] == F.col("_s"))
                         & (loans["region"] == F.col("_r")), "left")
              .join(by_segment, loans["property_segment"] == F.col("_s2"), "left")
              .crossJoin(F.broadcast(first)))
    chosen = F.coalesce(F.col("_exact"), F.col("_seg"), F.col("_first"))
    level = (F.when(F.col("_exact").isNotNull(), "segment_region").when(F.col("_seg").isNotNull(), "segment")
             .when(F.col("_first").isNotNull(), "fallback"))
    return joined.select(
        *loans.columns,
        chosen.region.alias("matched_region"), chosen.property_segment.alias("matched_segment"),
        chosen.region_group.alias("region_group"), chosen.region_risk_score.alias("region_risk_score"),
        chosen.market_softness_score.alias("market_softness_score"), chosen.cycle_stage.alias("cycle_stage"),
        chosen.region_risk_band.alias("region_risk_band"), chosen.market_softness_band.alias("market_softness_band"),
        lit_double(housing_risk_score).alias("macro_housing_risk_score"), level.alias("match_level"))


def stage_weight(stage) -> F.Column:
    key = F.lower(F.trim(stage))
    expr = None
    for k, w in STAGE_WEIGHTS.items():
        expr = F.when(key == k, lit_double(w)) if expr is None else expr.when(key == k, lit_double(w))
    return expr.otherwise(lit_double(UNKNOWN_STAGE_WEIGHT))


def exit_risk_band(df: DataFrame) -> DataFrame:
    """Hinge-sum exit-risk signal and its band; a term with a null input adds 0."""
    c = F.col
    signal = (lit_double(4.0) * pos_or_zero(c("current_lvr") - lit_double(0.65))
              + lit_double(0.9) * pos_or_zero(lit_double(1.2) - c("dscr"))
              + lit_double(1.6) * pos_or_zero(lit_double(0.65) - c("presales_ratio"))
              + lit_double(0.8) * pos_or_zero(c("market_softness_score") - lit_double(2.5))
              + lit_double(3.0) * c("stage_weight")
              + F.when(c("product_type") == "Bridging Loan", lit_double(0.30)).otherwise(lit_double(0.0))
              + F.when(c("product_type") == "Development Facility", lit_double(0.45)).otherwise(lit_double(0.0))
              - lit_double(0.25) * F.coalesce(c("guarantor_support_flag").cast("double"), lit_double(0.0)))
    out = df.withColumn("stage_weight", stage_weight(c("completion_stage"))).withColumn("signal", signal)
    band = None
    for floor_, name in EXIT_BANDS:
        band = F.when(c("signal") >= floor_, name) if band is None else band.when(c("signal") >= floor_, name)
    return out.withColumn("exit_risk_band", band.otherwise("Low"))


def property_risk_flags(df: DataFrame) -> DataFrame:
    """Watchlist and policy-override flags as 0/1; a comparison with null is false."""
    c = F.col

    def t(x):
        return F.coalesce(x, F.lit(False))

    early_dev = (t(c("product_type") == "Development Facility") & t(F.lower(F.trim(c("completion_stage"))) == "early stage")
                 & t(c("presales_ratio") < 0.35))
    watch = t(c("arrears_days") >= 30) | t(c("fund_to_complete_flag") == 1) | t(c("exit_risk_band") == "High") | early_dev
    override = (t(c("current_lvr") >= 0.80) | t(c("ltc") >= 0.75) | t(c("presales_ratio") < 0.45)
                | t(c("arrears_days") >= 60) | t(c("exit_risk_band") == "High"))
    return df.withColumns({"watchlist_flag": watch.cast("int"), "policy_override_flag": override.cast("int")})
