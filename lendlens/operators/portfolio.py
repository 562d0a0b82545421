"""Portfolio risk analytics over a facility book.

Every operator is a projection or a single grouped aggregate over the book, so
the scan, the feature arithmetic and the partial aggregates run in one
whole-stage-codegen pipeline and only the (small) summaries shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import (clip, ladder, lit_double, map_lookup, pos, round_half_even, safe_div,
                                      safe_div_or_zero)

# Heuristic grade ceilings on the estimated PD (inclusive): RG1..RG4, else RG5.
HEURISTIC_GRADE_CEILINGS = ((0.01, "RG1"), (0.025, "RG2"), (0.05, "RG3"), (0.09, "RG4"))

# Base credit conversion factors by product type; anything else takes 0.40.
BASE_CCF = {
    "term_loan": 0.0,
    "overdraft": 0.65,
    "commercial_mortgage": 0.20,
    "revolving_working_capital": 0.55,
    "trade_finance": 0.45,
    "guarantee": 0.30,
}
OTHER_PRODUCT_CCF = 0.40

# Expected-loss scenarios: name, probability weight, PD multiplier, LGD multiplier.
ECL_SCENARIOS = (("base", 0.60, 1.0, 1.0), ("mild", 0.25, 1.3, 1.08), ("severe", 0.15, 1.7, 1.18))

# Column-name tokens that mark a risk measure which must never be negative.
RISK_MEASURE_TOKENS = ("pd", "lgd", "ccf", "utilisation", "risk_weight", "margin", "ratio", "ead",
                       "exposure", "capital", "loss", "rwa", "recovery", "collateral")

CAPITAL_RATIO = 0.105
INDUSTRY_REVIEW_SHARE = 0.30


def facility_features(book: DataFrame) -> DataFrame:
    """Twelve utilisation, coverage and working-capital measures; undefined gives 0."""
    days = {
        "receivable_days": safe_div_or_zero("receivables", "revenue") * lit_double(365.0),
        "inventory_days": safe_div_or_zero(F.col("inventory"), lit_double(0.65) * F.col("revenue"))
        * lit_double(365.0),
        "payable_days": safe_div_or_zero(F.col("payables"), lit_double(0.7) * F.col("revenue"))
        * lit_double(365.0),
    }
    rounded = {k: round_half_even(v, 1) for k, v in days.items()}
    return book.withColumns({
        "undrawn": F.coalesce(F.col("limit") - F.col("drawn"), lit_double(0.0)),
        "utilisation": clip(safe_div_or_zero("drawn", "limit"), 0.0, 1.5),
        "collateral_coverage": safe_div_or_zero("collateral", "ead"),
        "margin": safe_div_or_zero("ebitda", "revenue"),
        "dscr": safe_div_or_zero("ebitda", "debt_service"),
        "leverage": safe_div_or_zero("net_debt", "ebitda"),
        "working_capital_ratio": safe_div_or_zero("current_assets", "current_liabilities"),
        "quick_ratio": safe_div_or_zero(F.col("current_assets") - F.col("inventory"), F.col("current_liabilities")),
        **rounded,
    }).withColumn("cash_conversion_cycle",
                  F.col("receivable_days") + F.col("inventory_days") - F.col("payable_days"))


FACILITY_FEATURE_COLUMNS = ("undrawn", "utilisation", "collateral_coverage", "margin", "dscr", "leverage",
                            "working_capital_ratio", "quick_ratio", "receivable_days", "inventory_days",
                            "payable_days", "cash_conversion_cycle")


def qualitative_risk_flags(features: DataFrame) -> DataFrame:
    flags = F.concat_ws("; ",
                        F.when(F.col("dscr") < 1.25, F.lit("low_dscr")),
                        F.when(F.col("leverage") > 3.5, F.lit("high_leverage")),
                        F.when(F.col("quick_ratio") < 1, F.lit("weak_liquidity")))
    return features.withColumn("risk_flags", F.coalesce(F.nullif(flags, F.lit("")), F.lit("no_major_flag")))


def segment_diagnostics(features: DataFrame) -> DataFrame:
    return (features.groupBy("segment", "industry")
            .agg(F.count(F.lit(1)).alias("facilities"), F.avg("dscr").alias("mean_dscr"),
                 F.avg("margin").alias("mean_margin"), F.avg("leverage").alias("mean_leverage"))
            .withColumn("status", F.when(F.col("mean_dscr") < 1.25, "elevated").otherwise("stable")))


def industry_risk_scores(features: DataFrame) -> DataFrame:
    agg = (features.groupBy("industry")
           .agg(F.count(F.lit(1)).alias("facilities"), F.sum("ead").alias("exposure"),
                F.avg("dscr").alias("mean_dscr"), F.avg("margin").alias("mean_margin"),
                F.avg("utilisation").alias("mean_utilisation")))
    raw = (lit_double(5.0) - clip("mean_dscr", 0.0, 2.5) + lit_double(2.0) * F.col("mean_utilisation")
           - clip("mean_margin", 0.0, 0.3))
    return agg.withColumn("industry_score", clip(raw, 1.0, 5.0))


def industry_stress_overlays(scores: DataFrame) -> DataFrame:
    return scores.select(
        "industry", "industry_score",
        (lit_double(1.0) + lit_double(0.08) * F.col("industry_score")).alias("pd_multiplier"),
        (lit_double(0.015) * F.col("industry_score")).alias("lgd_addon"),
        F.when((F.col("mean_utilisation") > 0.75) | (F.col("mean_margin") < 0.09), "soft")
        .otherwise("normal").alias("market"))


def industry_concentration(book: DataFrame) -> DataFrame:
    """Industry share of total EAD; the one-row total is broadcast onto the per-industry sums."""
    per_industry = book.groupBy("industry").agg(F.sum("ead").alias("exposure"))
    total = book.agg(F.sum("ead").alias("_total"))
    share = safe_div("exposure", "_total")
    return (per_industry.crossJoin(F.broadcast(total))
            .select("industry", "exposure", share.alias("ead_share"),
                    F.when(share > INDUSTRY_REVIEW_SHARE, "review").otherwise("within_demo_limit").alias("status")))


def heuristic_pd(features: DataFrame) -> DataFrame:
    """Heuristic PD estimate, score and grade from the input PD, debt service and utilisation."""
    estimate = clip(F.col("pd") * (lit_double(1.0) + lit_double(0.2) * pos(lit_double(1.25) - F.col("dscr"))
                                   + lit_double(0.1) * clip("utilisation", 0.0, 1.0)), 0.002, 0.35)
    scored = features.withColumn("pd_estimate", estimate)
    score = (lit_double(720.0) - lit_double(2500.0) * F.col("pd_estimate")
             + lit_double(18.0) * clip("dscr", 0.0, 3.0) + lit_double(100.0) * clip("margin", 0.0, 0.4)
             - lit_double(9.0) * clip("leverage", 0.0, 8.0))
    return scored.withColumns({
        "score": round_half_even(score, 0).cast("long"),
        "risk_grade": ladder("pd_estimate", HEURISTIC_GRADE_CEILINGS, "RG5"),
    })


def heuristic_decisions(scored: DataFrame) -> DataFrame:
    pe, dscr = F.col("pd_estimate"), F.col("dscr")
    return scored.withColumn(
        "decision",
        F.when((pe >= 0.085) | (dscr < 1), "Decline").when((pe >= 0.04) | (dscr < 1.25), "Refer").otherwise("Approve"))


def grade_summary(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("risk_grade")
            .agg(F.count_distinct("borrower_id").alias("borrowers"), F.count(F.lit(1)).alias("facilities"),
                 F.sum("ead").alias("exposure"), F.avg("pd_estimate").alias("mean_pd"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.min("pd_estimate").alias("min_pd"), F.max("pd_estimate").alias("max_pd")))


def lgd_waterfall(book: DataFrame) -> DataFrame:
    recovery = pos(F.col("collateral") * (lit_double(1.0) - F.col("haircut")) - lit_double(0.06) * F.col("ead"))
    with_rec = book.withColumn("recovery", recovery)
    raw_lgd = F.when((F.col("ead") <= 0) | F.col("recovery").isNull(), lit_double(1.0)).otherwise(
        lit_double(1.0) - safe_div("recovery", "ead"))
    with_lgd = with_rec.withColumn("lgd_model", clip(raw_lgd, 0.10, 0.90))
    return with_lgd.withColumn(
        "downturn_lgd",
        F.least(F.col("lgd_model") + lit_double(0.08) + lit_double(0.1) * F.col("haircut"), lit_double(0.95)))


def lgd_segment_summary(lgd: DataFrame) -> DataFrame:
    return (lgd.groupBy("segment", "product_type")
            .agg(F.count(F.lit(1)).alias("facilities"), F.sum("ead").alias("exposure"),
                 F.avg("lgd_model").alias("mean_lgd"), F.avg("downturn_lgd").alias("mean_downturn_lgd")))


def ead_by_facility(features: DataFrame) -> DataFrame:
    base = map_lookup("product_type", BASE_CCF, OTHER_PRODUCT_CCF).cast("double")
    addon = (F.when(F.col("utilisation") > 0.85, lit_double(0.10))
             .when(F.col("utilisation") > 0.65, lit_double(0.05)).otherwise(lit_double(0.02)))
    out = features.withColumn("base_ccf", base)
    out = out.withColumn("downturn_ccf", F.least(F.col("base_ccf") + addon, lit_double(1.0)))
    out = out.withColumns({
        "ead_central": F.col("drawn") + F.col("undrawn") * F.col("base_ccf"),
        "ead_downturn": F.col("drawn") + F.col("undrawn") * F.col("downturn_ccf"),
    })
    return out.withColumn("ead_uplift", F.col("ead_downturn") - F.col("ead_central"))


def ccf_by_product(ead: DataFrame) -> DataFrame:
    return (ead.groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("facilities"), F.avg("utilisation").alias("mean_utilisation"),
                 F.avg("base_ccf").alias("mean_base_ccf"), F.avg("downturn_ccf").alias("mean_downturn_ccf")))


def expected_loss(book: DataFrame) -> DataFrame:
    lifetime_pd = F.least(lit_double(1.15) * F.col("pd") * F.col("maturity"), lit_double(0.75))
    return book.withColumns({
        "el_12m": F.col("pd") * F.col("lgd") * F.col("ead"),
        "lifetime_pd": lifetime_pd,
    }).withColumn("lifetime_el", F.col("lifetime_pd") * F.col("lgd") * F.col("ead"))


def expected_loss_rollup(el: DataFrame) -> DataFrame:
    """Borrower, segment and portfolio totals in one Expand + aggregate (a single shuffle)."""
    agg = (el.groupingSets([["borrower_id"], ["segment"], []], "borrower_id", "segment")
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facilities"), F.sum("ead").alias("ead"),
                F.sum("el_12m").alias("el_12m"), F.sum("lifetime_el").alias("lifetime_el")))
    level = (F.when(F.col("_gid") == 1, "borrower").when(F.col("_gid") == 2, "segment").otherwise("portfolio"))
    key = (F.when(F.col("_gid") == 1, F.col("borrower_id").cast("string"))
           .when(F.col("_gid") == 2, F.col("segment")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), key.alias("group_key"), "facilities", "ead", "el_12m", "lifetime_el")


def scenario_weighted_ecl(el: DataFrame) -> DataFrame:
    """All scenario losses in one pass over the book, then three literal rows."""
    sums = [F.sum("el_12m").alias("portfolio_el")]
    for name, _, pdm, lgdm in ECL_SCENARIOS:
        sums.append(F.sum((F.col("pd") * lit_double(pdm)) * (F.col("lgd") * lit_double(lgdm)) * F.col("ead"))
                    .alias(f"_el_{name}"))
    totals = el.agg(*sums)
    total_weighted = None
    for name, w, _, _ in ECL_SCENARIOS:
        term = lit_double(w) * F.col(f"_el_{name}")
        total_weighted = term if total_weighted is None else total_weighted + term
    totals = totals.withColumn("total_weighted_el", total_weighted)
    stack = F.expr("stack({}, {})".format(
        len(ECL_SCENARIOS),
        ", ".join(f"'{n}', cast({w} as double), cast({p} as double), cast({g} as double), _el_{n}"
                  for n, w, p, g in ECL_SCENARIOS)))
    rows = totals.select("portfolio_el", "total_weighted_el",
                         stack.alias("scenario", "weight", "pd_multiplier", "lgd_multiplier", "scenario_el"))
    return rows.select("scenario", "weight", "pd_multiplier", "lgd_multiplier", "portfolio_el", "scenario_el",
                       (F.col("weight") * F.col("scenario_el")).alias("weighted_el"), "total_weighted_el")


def rwa_by_facility(el: DataFrame) -> DataFrame:
    rw = clip(lit_double(0.45) + lit_double(8.0) * F.col("pd") + lit_double(0.5) * F.col("lgd")
              + lit_double(0.03) * F.col("maturity"), 0.35, 1.5)
    out = el.withColumn("risk_weight", rw).withColumn("rwa", F.col("ead") * F.col("risk_weight"))
    out = out.withColumn("capital", lit_double(CAPITAL_RATIO) * F.col("rwa"))
    return out.withColumn("capital_after_el", F.greatest(F.col("capital") - F.col("el_12m"), lit_double(0.0)))


def capital_summary(rwa: DataFrame) -> DataFrame:
    agg = (rwa.rollup("segment")
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facilities"), F.sum("ead").alias("ead"),
                F.sum("rwa").alias("rwa"), F.sum("capital").alias("capital"), F.sum("el_12m").alias("el_12m")))
    return agg.select(F.when(F.col("_gid") == 0, F.col("segment")).alias("segment"),
                      "facilities", "ead", "rwa", "capital", "el_12m")


def _check_rows(agg_row: DataFrame, checks: list[str]) -> DataFrame:
    stack = F.expr("stack({}, {})".format(len(checks), ", ".join(f"'{c}', `{c}`" for c in checks)))
    return agg_row.select(stack.alias("check", "failing_rows")).select(
        "check", (F.col("failing_rows") == 0).alias("passed"), F.col("failing_rows").cast("long"))


def lgd_ead_checks(lgd: DataFrame, ead: DataFrame) -> DataFrame:
    """Five bound and ordering checks; a null counts as a failure."""
    joined = lgd.select("facility_id", "lgd_model", "downturn_lgd").join(
        ead.select("facility_id", "downturn_ccf", "ead_central", "drawn", "limit"), "facility_id")

    def broken(cond):
        return F.count_if(~F.coalesce(cond, F.lit(False)))

    agg = joined.agg(
        broken(F.col("lgd_model").between(0, 1)).alias("lgd_in_unit"),
        broken(F.col("downturn_lgd") >= F.col("lgd_model")).alias("downturn_lgd_not_lower"),
        broken(F.col("downturn_ccf").between(0, 1)).alias("downturn_ccf_in_unit"),
        broken(F.col("ead_central") >= F.col("drawn")).alias("ead_at_least_drawn"),
        broken(F.col("ead_central") <= F.col("limit")).alias("ead_at_most_limit"))
    return _check_rows(agg, ["lgd_in_unit", "downturn_lgd_not_lower", "downturn_ccf_in_unit",
                             "ead_at_least_drawn", "ead_at_most_limit"])


def risk_measure_columns(df: DataFrame, tokens=RISK_MEASURE_TOKENS) -> list[str]:
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [n for n, t in df.dtypes
            if (t in numeric or t.startswith("decimal")) and any(tok in n.lower() for tok in tokens)]


def output_contract_checks(outputs: dict[str, DataFrame], tokens=RISK_MEASURE_TOKENS) -> DataFrame:
    """Presence and non-negativity checks over named outputs, one aggregate per output."""
    parts = []
    for name, df in outputs.items():
        cols = risk_measure_columns(df, tokens)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(~F.coalesce(F.col(c) >= 0, F.lit(False))).alias(f"_bad_{i}") for i, c in enumerate(cols)]
        row = df.agg(*aggs)
        entries = ["'', 'has_rows', _rows > 0, cast(if(_rows > 0, 0, 1) as bigint)"]
        entries += [f"'{c}', 'non_negative', _bad_{i} = 0, cast(_bad_{i} as bigint)" for i, c in enumerate(cols)]
        stack = F.expr(f"stack({len(entries)}, {', '.join(entries)})")
        parts.append(row.select(F.lit(name).alias("output"),
                                stack.alias("column", "check", "passed", "failing_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
