"""Reference dimensions: industry scores and overlays, downturn scenarios and property markets.

These tables are small and bounded (a row per industry, scenario or market
segment). They are prepared once and joined onto the large tables with
broadcast joins whose size is fixed by the number of industries or segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.exprs import ladder
from lendlens.functions.industry import ALL_INDUSTRIES, canonical_industry

# Built-in industry scores: classification, macro and final score, and risk level.
DEFAULT_INDUSTRY_SCORES = (
    ("Accommodation and Food Services", 2.75, 2.60, 2.56, "Medium"),
    ("Agriculture, Forestry and Fishing", 3.75, 3.20, 3.09, "Elevated"),
    ("Construction - Trade Services", 2.75, 2.60, 2.56, "Medium"),
    ("Health Care and Social Assistance", 1.75, 2.80, 2.27, "Medium"),
    ("Manufacturing", 3.75, 3.20, 3.09, "Elevated"),
    ("Professional, Scientific and Technical Services", 2.00, 2.40, 2.24, "Medium"),
    ("Retail Trade", 3.25, 3.20, 2.91, "Medium"),
    ("Transport, Postal and Warehousing", 2.25, 2.00, 2.20, "Medium"),
    ("Wholesale Trade", 3.25, 3.20, 2.91, "Medium"),
)

# Risk level from an industry score when the source gives none (inclusive ceilings).
RISK_LEVEL_CEILINGS = ((2.0, "Low"), (2.75, "Medium"), (3.5, "Elevated"))

# Built-in property market segments, all in the default region:
# segment, group, region risk score, region risk band, cycle stage, softness score, softness band.
DEFAULT_REGION = "Australia"
DEFAULT_PROPERTY_SEGMENTS = (
    ("Offices", "Commercial", 4.03, "High", "downturn", 4.30, "High"),
    ("Education buildings", "Social infrastructure", 3.38, "Elevated", "slowing", 3.25, "Elevated"),
    ("Retail and wholesale trade buildings", "Commercial", 2.95, "Medium", "neutral", 3.15, "Elevated"),
    ("Short term accommodation buildings", "Accommodation", 2.55, "Medium", "growth", 2.85, "Medium"),
    ("Aged care facilities", "Social infrastructure", 2.73, "Medium", "neutral", 2.70, "Medium"),
    ("Health buildings", "Social infrastructure", 1.82, "Low", "growth", 1.65, "Low"),
    ("Industrial Buildings - Total", "Industrial", 2.45, "Medium", "neutral", 2.40, "Medium"),
    ("Warehouses", "Industrial", 2.35, "Medium", "neutral", 2.20, "Medium"),
)

# Default housing-arrears setting: level, direction, housing risk score and band.
DEFAULT_ARREARS_SETTING = ("Low", "Improving", 1.75, "Low")

# Default downturn scenarios: PD, LGD and CCF multipliers and the property value haircut.
DEFAULT_SCENARIOS = (
    ("base", 1.0, 1.0, 1.0, 0.0),
    ("mild", 1.2, 1.1, 1.05, 0.05),
    ("moderate", 1.5, 1.2, 1.1, 0.10),
    ("severe", 2.0, 1.3, 1.2, 0.20),
)

SCAN_COLUMNS = ("industry", "classification_score", "macro_score", "industry_risk_score", "risk_level",
                "ebitda_margin_pct_latest", "employment_yoy_growth_pct", "demand_yoy_growth_pct", "cash_rate_pct",
                "updated_at")
MACRO_FIELDS = ("macro_score", "employment_yoy_growth_pct", "demand_yoy_growth_pct", "cash_rate_pct")


def risk_level_from_score(score) -> F.Column:
    return F.when(score.isNotNull(), ladder(score, RISK_LEVEL_CEILINGS, "High"))


def industry_score_scan(scores: DataFrame) -> DataFrame:
    """Latest usable upstream score per canonical industry, with a filled risk level."""
    usable = scores.withColumn("industry", canonical_industry(F.col("industry_name"))).where(
        F.col("industry").isNotNull() & F.col("industry_risk_score").isNotNull())
    others = [c for c in scores.columns]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("updated_at", "industry_name"))
    kept = usable.groupBy("industry").agg(newest.alias("_v")).select("industry", "_v.*")
    level = F.coalesce(F.trim(F.col("risk_level")), risk_level_from_score(F.col("industry_risk_score")))
    return kept.withColumn("risk_level", level).select(*SCAN_COLUMNS)


def macro_enrich(scan: DataFrame, scores: DataFrame) -> DataFrame:
    """Fill null macro fields from the latest non-null value of the same industry, else the first overall."""
    if scores.isEmpty():
        raise ValueError("industry scores table has no rows")
    tagged = scores.withColumn("industry", canonical_industry(F.col("industry_name")))
    latest = tagged.groupBy("industry").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("updated_at"))).alias(f"_ind_{f}")
          for f in MACRO_FIELDS])
    first = scores.agg(
        *[F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("updated_at"))).alias(f"_all_{f}")
          for f in MACRO_FIELDS])
    joined = scan.join(latest, "industry", "left").crossJoin(F.broadcast(first))
    return joined.select("industry", *[F.coalesce(F.col(f), F.col(f"_ind_{f}"), F.col(f"_all_{f}")).alias(f)
                                       for f in MACRO_FIELDS])


def default_industry_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(DEFAULT_INDUSTRY_SCORES),
        "industry string, classification_score double, macro_score double, industry_risk_score double, "
        "risk_level string")


def industry_overlay(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Nine industries: defaults, overridden column by column by the upstream scan where it has values."""
    d = default_industry_scores(spark).alias("d")
    u = scan.select("industry", "classification_score", "macro_score", "industry_risk_score", "risk_level",
                    F.lit(True).alias("_up")).alias("u")
    joined = d.join(F.broadcast(u), "industry", "left")
    cols = ["classification_score", "macro_score", "industry_risk_score", "risk_level"]
    return joined.select("industry", *[F.coalesce(F.col(f"u.{c}"), F.col(f"d.{c}")).alias(c) for c in cols],
                         F.when(F.col("_up"), "upstream").otherwise("default").alias("industry_overlay_source"))


def industry_profiles(overlay: DataFrame, listed: DataFrame, txn: DataFrame, inv: DataFrame) -> DataFrame:
    """Overlay joined to the three benchmark tables by canonical industry; All Industries never attaches."""
    keep = F.col("industry") != ALL_INDUSTRIES
    return (overlay
            .join(F.broadcast(listed.where(keep).select("industry", "companies", "median_ebitda_margin",
                                                        "median_current_ratio", "median_debt_to_ebitda")),
                  "industry", "left")
            .join(F.broadcast(txn.where(keep).select("industry", "account_count", "median_credit_cv",
                                                     "median_cash_advance_rate")), "industry", "left")
            .join(F.broadcast(inv.where(keep).select("industry", "invoices", "median_delay_days", "severe_late_rate",
                                                     "dilution_rate", "top_customer_share")), "industry", "left"))


def clean_scenarios(overlays: DataFrame) -> DataFrame:
    """Latest usable row per cleaned scenario name (trimmed, lower-cased; null PD multiplier dropped)."""
    cleaned = overlays.withColumn("_raw", F.col("scenario")).withColumn(
        "scenario", F.lower(F.trim(F.col("scenario")))).where(F.col("pd_multiplier").isNotNull())
    cols = ["pd_multiplier", "lgd_multiplier", "ccf_multiplier", "property_value_haircut", "notes", "as_of_date",
            "updated_at"]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("updated_at", "_raw"))
    return cleaned.groupBy("scenario").agg(newest.alias("_v")).select("scenario", "_v.*")


def scenario_table_scan(overlays: DataFrame) -> DataFrame:
    scenarios = clean_scenarios(overlays)
    if scenarios.isEmpty():
        raise ValueError("no usable downturn scenario")
    return scenarios


def default_scenarios(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(n, p, lg, c, h, "built-in default", None, None) for n, p, lg, c, h in DEFAULT_SCENARIOS],
        "scenario string, pd_multiplier double, lgd_multiplier double, ccf_multiplier double, "
        "property_value_haircut double, notes string, as_of_date string, updated_at timestamp_ntz")


MARKET_COLUMNS = ("region", "property_segment", "region_group", "region_risk_score", "region_risk_band",
                  "cycle_stage", "market_softness_score", "market_softness_band")


def default_markets(spark: SparkSession) -> DataFrame:
    rows = [(DEFAULT_REGION, s, g, rs, rb, c, ss, sb) for s, g, rs, rb, c, ss, sb in DEFAULT_PROPERTY_SEGMENTS]
    return spark.createDataFrame(
        rows, "region string, property_segment string, region_group string, region_risk_score double, "
              "region_risk_band string, cycle_stage string, market_softness_score double, "
              "market_softness_band string")


def reference_table_scan(spark: SparkSession, markets: DataFrame | None) -> DataFrame:
    """The given market table with source 'upstream', or the built-in segments with source 'default'."""
    if markets is not None and not markets.isEmpty():
        return markets.select(*MARKET_COLUMNS, F.lit("upstream").alias("source"))
    return default_markets(spark).withColumn("source", F.lit("default"))


DEFAULT_HOUSING_RISK_SCORE = 1.75
EMPTY_HOUSING_RISK_SCORE = 2.20  # an arrears table was supplied, but says nothing


def housing_risk_score(arrears: DataFrame | None) -> float:
    """The arrears environment's score: the supplied one, or a default where the table or its value is missing."""
    if arrears is None:
        return DEFAULT_HOUSING_RISK_SCORE
    score = arrears.agg(F.max("macro_housing_risk_score")).first()[0]
    return EMPTY_HOUSING_RISK_SCORE if score is None else score


def property_segment_reference(region_risk: DataFrame, cycle: DataFrame) -> DataFrame:
    """Region risk joined to cycle data on (region, segment); cycle date and note fall back to the region's."""
    r = region_risk.alias("r")
    c = cycle.alias("c")
    joined = r.join(c, ["region", "property_segment"], "left")
    return joined.select(
        "region", "property_segment", "r.region_group", "r.region_risk_score", "r.region_risk_band",
        "c.cycle_stage", "c.market_softness_score", "c.market_softness_band",
        F.coalesce(F.col("c.as_of_date"), F.col("r.as_of_date")).alias("cycle_as_of_date"),
        F.coalesce(F.col("c.note"), F.col("r.note")).alias("cycle_note"))
