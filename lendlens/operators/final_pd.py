"""Final 12-month PD layers: conduct signals, overlays, calibration, summaries and sanity checks.

All overlays are projections; summaries are single grouped aggregates; the
checks reduce the layer to one row of conditional aggregates, then compare a
handful of means (never more than five per check) inside that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.exprs import clip, lit_double, number_or_zero, round_half_even, truthy_number
from lendlens.operators.validation import BANDS, GRADES, grade_of_band

CASHFLOW_SCALAR = 1.10
PROPERTY_SCALAR = 1.05
WATCHLIST_UPLIFT = 0.25
ARREARS_UPLIFTS = ((60, 0.40), (30, 0.20))
OVERRIDE_UPLIFT = 0.15

# Property overlays: LVR floors, completion stages and exit-risk bands with their uplifts.
LVR_UPLIFTS = ((0.80, 0.25), (0.70, 0.12), (0.60, 0.04))
STAGE_UPLIFTS = {"early stage": 0.20, "mid stage": 0.12, "practical completion": 0.05,
                 "completed / sale pending": 0.03}
EXIT_UPLIFTS = {"High": 0.20, "Elevated": 0.12, "Medium": 0.05}
PROPERTY_WATCHLIST_UPLIFT = 0.20


def _false(c) -> F.Column:
    return F.coalesce(c, F.lit(False))


def conduct_signals(df: DataFrame) -> DataFrame:
    """Watchlist flag, arrears-days proxy and policy-override flag; missing inputs count as false or 0."""
    c = F.col
    defaults = F.coalesce(c("commercial_defaults_24m"), F.lit(0))
    watch = (_false(c("tax_arrears")) | _false(c("writs_judgements")) | _false(c("external_administration"))
             | (defaults > 0) | _false(c("conduct_flag") == "Red")
             | _false(c("eligibility_status") == "Outside Criteria"))
    arrears = F.greatest(
        number_or_zero("days_beyond_terms_avg"), number_or_zero("card_days_past_due_12m"),
        F.when(_false(c("unpaid_direct_debits_12m") >= 2) | _false(c("nsf_count_12m") >= 2), lit_double(30.0))
        .otherwise(lit_double(0.0)),
        F.when(_false(c("aged_receivables_90dpd_pct") >= 0.10), lit_double(60.0)).otherwise(lit_double(0.0)),
        F.when(_false(c("external_administration")) | (defaults > 0), lit_double(90.0)).otherwise(lit_double(0.0)),
        lit_double(0.0))
    override = (~_false(c("eligibility_status") == "Eligible")
                | (F.coalesce(c("hard_fail_count"), F.lit(0)) + F.coalesce(c("soft_fail_count"), F.lit(0)) > 0)
                | _false(c("director_adverse_history")) | truthy_number(c("guarantee_call_flag")))
    return df.withColumns({"watchlist_flag": watch, "arrears_days": round_half_even(arrears, 0).cast("long"),
                           "policy_override_flag": override})


def cashflow_final_pd(df: DataFrame, calibration_scalar: float = CASHFLOW_SCALAR, default_horizon_months: int = 12,
                      pd_model_name: str = "cashflow_pd_scorecard", pd_model_version: str = "1.0",
                      as_of_date: str = "2025-06-30") -> DataFrame:
    """Raw PD x (1 + watchlist + arrears + override uplifts) x scalar, clipped to [0, 1].

    The grade follows the raw score band, not the final PD; a null raw PD
    becomes 0 (and its band, from a null PD, is E).
    """
    c = F.col
    arrears_uplift = F.when(c("arrears_days") >= ARREARS_UPLIFTS[0][0], lit_double(ARREARS_UPLIFTS[0][1])) \
        .when(c("arrears_days") >= ARREARS_UPLIFTS[1][0], lit_double(ARREARS_UPLIFTS[1][1])).otherwise(lit_double(0.0))
    out = df.withColumns({
        "pd_raw": F.coalesce(c("predicted_pd"), lit_double(0.0)),
        "watchlist_uplift": F.when(_false(c("watchlist_flag")), lit_double(WATCHLIST_UPLIFT)).otherwise(lit_double(0.0)),
        "arrears_uplift": F.coalesce(arrears_uplift, lit_double(0.0)),
        "override_uplift": F.when(_false(c("policy_override_flag")), lit_double(OVERRIDE_UPLIFT))
        .otherwise(lit_double(0.0)),
    })
    out = out.withColumn("pd_adjusted", c("pd_raw") * (lit_double(1.0) + c("watchlist_uplift") + c("arrears_uplift")
                                                       + c("override_uplift")))
    return out.withColumns({
        "pd_final": clip(c("pd_adjusted") * lit_double(calibration_scalar), 0.0, 1.0),
        "pd_grade": grade_of_band(c("score_band")),
        "default_horizon_months": F.lit(default_horizon_months).cast("int"),
        "pd_model_name": F.lit(pd_model_name),
        "pd_model_version": F.lit(pd_model_version),
        "as_of_date": F.lit(as_of_date).cast("date"),
    })


def exit_uplift_expr(band) -> F.Column:
    expr = None
    for b, u in EXIT_UPLIFTS.items():
        expr = F.when(band == b, lit_double(u)) if expr is None else expr.when(band == b, lit_double(u))
    return expr.otherwise(lit_double(0.0))


def stage_key(stage) -> F.Column:
    return F.lower(F.trim(stage))


def property_final_pd(df: DataFrame, calibration_scalar: float = PROPERTY_SCALAR) -> DataFrame:
    c = F.col
    lvr = c("current_lvr")
    lvr_uplift = (F.when(lvr >= LVR_UPLIFTS[0][0], lit_double(LVR_UPLIFTS[0][1]))
                  .when(lvr >= LVR_UPLIFTS[1][0], lit_double(LVR_UPLIFTS[1][1]))
                  .when(lvr >= LVR_UPLIFTS[2][0], lit_double(LVR_UPLIFTS[2][1])).otherwise(lit_double(0.0)))
    stage = stage_key(c("completion_stage"))
    stage_uplift = None
    for k, u in STAGE_UPLIFTS.items():
        stage_uplift = F.when(stage == k, lit_double(u)) if stage_uplift is None else stage_uplift.when(
            stage == k, lit_double(u))
    stage_uplift = stage_uplift.otherwise(lit_double(0.0))
    watch = (_false(c("watchlist_flag").cast("int") == 1) | _false(c("arrears_days") >= 30)
             | _false(c("fund_to_complete_flag") == 1) | _false(c("exit_risk_band") == "High"))
    out = df.withColumns({
        "pd_raw": F.coalesce(c("predicted_pd"), lit_double(0.0)),
        "lvr_uplift": lvr_uplift,
        "stage_uplift": stage_uplift,
        "exit_uplift": exit_uplift_expr(c("exit_risk_band")),
        "watchlist_uplift": F.when(watch, lit_double(PROPERTY_WATCHLIST_UPLIFT)).otherwise(lit_double(0.0)),
    })
    out = out.withColumn("pd_adjusted", c("pd_raw") * (lit_double(1.0) + c("lvr_uplift") + c("stage_uplift")
                                                       + c("exit_uplift") + c("watchlist_uplift")))
    return out.withColumns({"pd_final": clip(c("pd_adjusted") * lit_double(calibration_scalar), 0.0, 1.0),
                            "pd_grade": grade_of_band(c("score_band"))})


def weighted_summary(df: DataFrame, keys: list[str], weight_col: str, extra_flags: dict[str, str],
                     weighted_name: str) -> DataFrame:
    """Counts, mean raw / final PD, flag shares and a positive-weight weighted PD per key."""
    c = F.col
    w = F.when(c(weight_col) > 0, c(weight_col))
    aggs = [F.count(F.lit(1)).alias("facilities"), F.avg("pd_raw").alias("mean_pd_raw"),
            F.avg("pd_final").alias("mean_pd_final")]
    aggs += [F.avg(F.coalesce(c(src).cast("boolean"), F.lit(False)).cast("double")).alias(name)
             for name, src in extra_flags.items()]
    aggs += [F.sum(w * c("pd_final")).alias("_wp"), F.sum(F.when(w.isNotNull() & c("pd_final").isNotNull(), w))
             .alias("_w")]
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.withColumn(weighted_name, F.coalesce(F.try_divide(c("_wp"), c("_w")), c("mean_pd_final"))).drop(
        "_wp", "_w")


def _monotone(means: list) -> F.Column:
    present = F.filter(F.array(*means), lambda x: x.isNotNull())
    return F.coalesce(present == F.array_sort(present), F.lit(True))


def pd_layer_checks(df: DataFrame, lvr_col: str | None = None) -> DataFrame:
    """Bounds, band and grade monotonicity, watchlist ordering (and optionally LVR ordering), one pass."""
    c = F.col
    p = c("pd_final")
    wl = F.coalesce(c("watchlist_flag").cast("boolean"), F.lit(False))
    aggs = [F.count_if(~F.coalesce(p >= 0, F.lit(False))).alias("_neg"),
            F.count_if(~F.coalesce(p <= 1, F.lit(False))).alias("_gt1"),
            F.min(p).alias("_min"), F.max(p).alias("_max")]
    aggs += [F.avg(F.when(c("score_band") == b, p)).alias(f"_b{b}") for b in BANDS]
    aggs += [F.avg(F.when(c("pd_grade") == g, p)).alias(f"_g{g}") for g in GRADES]
    aggs += [F.avg(F.when(wl, p)).alias("_wl"), F.avg(F.when(~wl, p)).alias("_nwl"),
             F.count_if(wl).alias("_nw"), F.count_if(~wl).alias("_nn")]
    if lvr_col:
        aggs += [F.avg(F.when(c(lvr_col) >= 0.70, p)).alias("_hi"), F.avg(F.when(c(lvr_col) < 0.60, p)).alias("_lo"),
                 F.count_if(c(lvr_col) >= 0.70).alias("_nhi"), F.count_if(c(lvr_col) < 0.60).alias("_nlo")]
    row = df.agg(*aggs)
    checks = [
        ("pd_non_negative", c("_neg") == 0, F.format_string("%d rows below 0; minimum %s", c("_neg"), c("_min"))),
        ("pd_at_most_one", c("_gt1") == 0, F.format_string("%d rows above 1; maximum %s", c("_gt1"), c("_max"))),
        ("band_monotone", _monotone([c(f"_b{b}") for b in BANDS]),
         F.concat_ws(", ", *[F.format_string(f"{b}=%s", c(f"_b{b}")) for b in BANDS])),
        ("grade_monotone", _monotone([c(f"_g{g}") for g in GRADES]),
         F.concat_ws(", ", *[F.format_string(f"{g}=%s", c(f"_g{g}")) for g in GRADES])),
        ("watchlist_higher", F.coalesce((c("_nw") > 0) & (c("_nn") > 0) & (c("_wl") >= c("_nwl")), F.lit(False)),
         F.format_string("watchlist mean %s over %d rows; others %s over %d rows", c("_wl"), c("_nw"), c("_nwl"),
                         c("_nn"))),
    ]
    if lvr_col:
        checks.append(("lvr_higher",
                       F.coalesce((c("_nhi") > 0) & (c("_nlo") > 0) & (c("_hi") >= c("_lo")), F.lit(False)),
                       F.format_string("LVR >= 0.70 mean %s over %d rows; LVR < 0.60 mean %s over %d rows",
                                       c("_hi"), c("_nhi"), c("_lo"), c("_nlo"))))
    rows = F.array(*[F.struct(F.lit(n).alias("check"), ok.alias("passed"), detail.alias("detail"))
                     for n, ok, detail in checks])
    return row.select(F.inline(rows))
