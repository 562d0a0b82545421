"""Property lending jobs: market matching, exit risk, scorecard, final and stressed PD.

Two scorecard views are offered. ``property_scorecard_fit`` is the production
fit: all twenty candidates, bins fitted on train facilities only. The
step-by-step jobs (``quantile_binning`` through ``pd_predict``) expose each
stage of a scorecard over the loan table's own columns, so every stage can be
inspected and tested on its own. Both are saved as tables, so later jobs and
sessions load them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.exprs import collapse_spaces
from lendlens.operators import binning
from lendlens.operators import final_pd as fp
from lendlens.operators import property as pr
from lendlens.operators import scorecard as sc
from lendlens.session import run_folder
from lendlens.sources import reference as ref
from lendlens.sources.sinks import write_table
from lendlens.sources.tables import read_table, table_exists, table_path, table_versions

CATEGORICAL_FEATURES = ["product_type", "loan_purpose", "security_type", "property_segment", "region_group",
                        "completion_stage_clean", "exit_risk_band"]
NUMERIC_FEATURES = ["region_risk_score", "market_softness_score", "macro_housing_risk_score", "current_lvr", "ltc",
                    "dscr", "interest_cover", "presales_ratio", "arrears_days", "fund_to_complete_flag",
                    "guarantor_support_flag", "watchlist_flag", "policy_override_flag"]
FALLBACK_TOP = 12

ARREARS_TABLE = "property_arrears_environment"

STEP_NUMERIC = ["current_lvr", "ltc", "dscr", "interest_cover", "presales_ratio", "arrears_days"]
STEP_CATEGORICAL = ["product_type", "loan_purpose", "security_type", "property_segment", "completion_stage"]


def _t(spark, d, name):
    return read_table(spark, d, name)


def supplied(spark, data_dir, name: str) -> DataFrame | None:
    return _t(spark, data_dir, name) if table_exists(spark, data_dir, name) else None


def with_markets(spark, data_dir) -> DataFrame:
    """Loans with the attributes of their market and the arrears environment."""
    markets = ref.reference_table_scan(spark, supplied(spark, data_dir, "property_markets"))
    return pr.reference_join(_t(spark, data_dir, "property_loans"), markets, ref.housing_risk_score(supplied(spark, data_dir, ARREARS_TABLE)))


def property_reference_provenance(spark, data_dir):
    """For each reference set of the property line: supplied or built-in defaults, how many rows, and from where."""
    markets, overlays, arrears = (supplied(spark, data_dir, t) for t in ("property_markets", "downturn_overlays", ARREARS_TABLE))
    sets = [("property_region_risk", "property_markets", markets, len(ref.DEFAULT_PROPERTY_SEGMENTS)),
            ("property_cycle", "property_markets", markets, len(ref.DEFAULT_PROPERTY_SEGMENTS)),
            ("property_downturn_overlays", "downturn_overlays", None if overlays is None else ref.clean_scenarios(overlays), len(ref.DEFAULT_SCENARIOS)),
            ("property_arrears_environment", ARREARS_TABLE, arrears, 1)]
    rows = []
    for name, table, df, defaults in sets:
        records = 0 if df is None else df.count()
        loaded = records > 0 or (name == ARREARS_TABLE and df is not None)
        score = ref.housing_risk_score(df) if name == ARREARS_TABLE else None
        note = f"{table} as supplied" if records else f"{table} has no rows; a cautious score is used" if loaded else f"{table} has no usable rows; built-in defaults are used"
        rows.append((name, "loaded" if loaded else "fallback", records if loaded else defaults,
                     table_path(data_dir, table) if loaded else "", note, score))
    return spark.createDataFrame(rows, "dataset_name string, status string, records_loaded bigint, source_path string, notes string, "
                                       "macro_housing_risk_score double")


def enriched_loans(spark, data_dir) -> DataFrame:
    """Loans with matched market attributes, exit-risk band and risk flags."""
    return pr.property_risk_flags(pr.exit_risk_band(with_markets(spark, data_dir))).withColumn(
        "completion_stage_clean", F.lower(collapse_spaces(F.col("completion_stage"))))


def property_reference_join(spark, data_dir):
    return with_markets(spark, data_dir).select(
        "facility_id", "matched_region", "matched_segment", "region_group", "region_risk_score",
        "market_softness_score", "cycle_stage", "macro_housing_risk_score", "match_level")


def exit_risk_band(spark, data_dir):
    return enriched_loans(spark, data_dir).select("facility_id", "stage_weight", "signal", "exit_risk_band")


def property_risk_flags(spark, data_dir):
    return enriched_loans(spark, data_dir).select("facility_id", "watchlist_flag", "policy_override_flag")


# --- production scorecard ---------------------------------------------------------

_INPUTS = ["property_loans", "property_markets", ARREARS_TABLE]


def saved_scorecard(spark: SparkSession, data_dir: str) -> str:
    """The folder of the scorecard fitted from the present tables: bins, WoE, terms, scored loans, validation."""
    def fit(out: str) -> None:
        population = _t(spark, data_dir, "property_loans").select("facility_id", "default_12m")
        split = sc.stratified_split(enriched_loans(spark, data_dir), "facility_id", "default_12m", population=population)
        stored = spark.read.parquet(write_table(split, f"{out}/split_dataset"))
        card = sc.fit_scorecard(stored, "default_12m", NUMERIC_FEATURES, CATEGORICAL_FEATURES, FALLBACK_TOP)
        scored = spark.read.parquet(write_table(card.score(stored), f"{out}/scored"))
        sc.write_fit_tables(card, scored, "facility_id", "score", out)

    return sc.saved_scorecard(spark, "property", table_versions(spark, data_dir, _INPUTS), fit)


def scored_loans(spark, data_dir) -> DataFrame:
    return spark.read.parquet(f"{saved_scorecard(spark, data_dir)}/scored")


def property_scorecard_fit(spark, data_dir):
    return scored_loans(spark, data_dir).select(
        "facility_id", "data_split", F.col("default_12m").cast("int"), "predicted_pd", "score", "score_band")


def scorecard_metadata(spark, data_dir):
    return spark.read.parquet(f"{saved_scorecard(spark, data_dir)}/metadata")


# --- step-by-step scorecard over the loan table's own columns ---------------------

def step_scorecard(spark, data_dir) -> sc.Scorecard:
    """Bins and WoE over all loans, and a regression of the selected numeric features on the train loans."""
    def fit(out: str) -> None:
        loans = _t(spark, data_dir, "property_loans")
        card = sc.fit_bins_and_woe(loans, "default_12m", STEP_NUMERIC, STEP_CATEGORICAL, FALLBACK_TOP)
        chosen = [f for f in card.selected if f in STEP_NUMERIC]
        train = card.woe(loans, chosen, ["facility_id", "default_12m"]).join(data_split(spark, data_dir), "facility_id").where("data_split = 'train'")
        card.model = sc.logistic_fit(train, chosen, "default_12m")
        card.save(out)

    return sc.Scorecard.load(spark, sc.saved_scorecard(spark, "property-steps", table_versions(spark, data_dir, _INPUTS), fit))


def data_split(spark, data_dir) -> DataFrame:
    return spark.read.parquet(f"{saved_scorecard(spark, data_dir)}/split_dataset").select("facility_id", "data_split")


def quantile_binning(spark, data_dir):
    card = step_scorecard(spark, data_dir)
    loans, counts = _t(spark, data_dir, "property_loans"), card.woe_table.select("feature", "bin_label", (F.col("goods") + F.col("bads")).alias("rows"))
    numeric = [fb for fb in card.bins if fb.feature in STEP_NUMERIC]
    columns = ["feature", "bin_id", "lower", "upper", "is_missing", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")]
    table = binning.bin_table(spark, [fb for fb in numeric if fb.bins]).join(counts, ["feature", "bin_label"], "left").select(*columns)
    single = [fb.feature for fb in numeric if not fb.bins]
    return table.unionByName(binning.value_bin_table(loans, single)) if single else table


def woe_iv_table(spark, data_dir):
    return step_scorecard(spark, data_dir).woe_table.select(
        "feature", "bin_label", F.col("goods").cast("long"), F.col("bads").cast("long"), "good_share", "bad_share",
        "woe", "iv")


def iv_feature_selection(spark, data_dir):
    return spark.createDataFrame(step_scorecard(spark, data_dir).selection, "feature string, iv double, rank int, selected boolean")


def woe_transform(spark, data_dir):
    return step_scorecard(spark, data_dir).woe(_t(spark, data_dir, "property_loans"), STEP_NUMERIC, ["facility_id"])


def logistic_fit(spark, data_dir):
    return step_scorecard(spark, data_dir).model.terms(spark)


def coefficient_table(spark, data_dir):
    return sc.coefficient_table(step_scorecard(spark, data_dir).model, spark)


def points_table(spark, data_dir):
    card = step_scorecard(spark, data_dir)
    return sc.points_table(card.woe_table.where(F.col("feature").isin(*card.model.coefficients)), card.model)


def pd_predict(spark, data_dir):
    card = step_scorecard(spark, data_dir)
    return sc.score(card.woe(_t(spark, data_dir, "property_loans"), keep=["facility_id"]), card.model).select("facility_id", "linear", "predicted_pd")


def scored_portfolio_union(spark, data_dir):
    """Train and test loans, each scored by the step model, stacked into one table tagged by split."""
    scored = pd_predict(spark, data_dir).join(data_split(spark, data_dir), "facility_id")
    train = scored.where(F.col("data_split") == "train")
    test = scored.where(F.col("data_split") == "test")
    return train.unionByName(test).select("facility_id", "data_split", "predicted_pd")


# --- final PD and stress --------------------------------------------------------------

FINAL_COLUMNS = ("facility_id", "score_band", "pd_raw", "lvr_uplift", "stage_uplift", "exit_uplift",
                 "watchlist_uplift", "pd_adjusted", "pd_final", "pd_grade")


def final_layer(spark, data_dir, calibration_scalar: float = fp.PROPERTY_SCALAR) -> DataFrame:
    return fp.property_final_pd(scored_loans(spark, data_dir), calibration_scalar)


def property_final_pd(spark, data_dir):
    return final_layer(spark, data_dir).select(*FINAL_COLUMNS)


def property_final_pd_summary(spark, data_dir):
    return fp.weighted_summary(final_layer(spark, data_dir), ["product_type", "property_segment"], "current_balance",
                               {"watchlist_share": "watchlist_flag"}, "weighted_pd_final").select(
        "product_type", "property_segment", "facilities", "mean_pd_raw", "mean_pd_final", "watchlist_share",
        "weighted_pd_final")


def property_final_pd_checks(spark, data_dir):
    return fp.pd_layer_checks(final_layer(spark, data_dir), lvr_col="current_lvr")


def downturn(layer: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every facility under every scenario; the scenario table is small and broadcast."""
    s = scenarios.select("scenario", "pd_multiplier", "lgd_multiplier", "ccf_multiplier", "property_value_haircut",
                         F.col("as_of_date").alias("scenario_as_of_date"))
    out = layer.select("facility_id", "pd_final").crossJoin(F.broadcast(s))
    stressed = F.least(F.greatest(F.col("pd_final") * F.col("pd_multiplier"), F.lit(0.0)), F.lit(1.0))
    return out.select("facility_id", "scenario", "pd_final", "pd_multiplier",
                      F.when(F.col("pd_final").isNotNull() & F.col("pd_multiplier").isNotNull(), stressed)
                      .alias("stressed_pd"),
                      "lgd_multiplier", "ccf_multiplier", "property_value_haircut",
                      F.col("scenario_as_of_date").alias("as_of_date"))


def downturn_scenarios(spark, data_dir):
    scen = ref.scenario_table_scan(_t(spark, data_dir, "downturn_overlays"))
    return downturn(final_layer(spark, data_dir), scen)


def property_stress_run(spark, data_dir):
    """Security values, shortfalls and losses under every downturn scenario, by segment and market bands."""
    layer = final_layer(spark, data_dir)
    scenarios = ref.scenario_table_scan(_t(spark, data_dir, "downturn_overlays"))
    loans = layer.select("facility_id", "property_segment", "region_risk_band", "market_softness_band", "property_value", "current_balance")
    value = F.col("property_value") * (F.lit(1.0) - F.coalesce("property_value_haircut", F.lit(0.0)))
    short = F.greatest(F.col("current_balance") - F.col("stressed_value"), F.lit(0.0))
    rows = downturn(layer, scenarios).join(loans, "facility_id").withColumn("stressed_value", value).withColumn("short", short)
    return rows.groupBy("scenario", "property_segment", "region_risk_band", "market_softness_band").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("current_balance").alias("balance"),
        F.try_divide(F.sum("current_balance"), F.sum("stressed_value")).alias("stressed_lvr"),
        F.count_if(F.col("short") > 0).alias("short_facilities"), F.sum("short").alias("shortfall"),
        F.sum(F.col("stressed_pd") * F.col("short")).alias("stressed_loss"))


VALIDATION_TABLES = ("decile_table", "ks_table", "calibration_table", "band_default_rates", "psi_table")


def property_scorecard_validation(spark, data_dir):
    """The five validation tables of the fitted property scorecard, stacked."""
    folder = saved_scorecard(spark, data_dir)
    decile, ks, calibration, band, psi = (spark.read.parquet(f"{folder}/{name}") for name in VALIDATION_TABLES)
    test = spark.read.parquet(f"{folder}/scored").where("data_split = 'test'")
    defaults = test.groupBy(F.col("score_band").alias("band")).agg(F.sum("default_12m").alias("bads"))
    rows = [
        ("decile", decile, "decile", "obs", "bads", "bad_rate"),
        ("ks", ks, "bucket", "total", "bads", "ks"),
        ("calibration", calibration.withColumn("bads", F.coalesce(F.round(F.col("count") * F.col("observed_default_rate")), F.lit(0))),
         "bucket", "count", "bads", "mean_pd"),
        ("band", band, "band", "obs", "bads", "default_rate"),
        ("psi", psi.join(F.broadcast(defaults), "band", "left"), "band", "actual_count", "bads", "component"),  # a row per band
    ]
    out = None
    for section, table, bucket, obs, bads, value in rows:
        part = table.select(F.lit(section).alias("section"), F.col(bucket).cast("string").alias("bucket"), F.col(obs).cast("long").alias("obs"),
                            F.coalesce(F.col(bads).cast("long"), F.lit(0)).alias("bads"), F.col(value).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def property_portfolio_kpis(spark, data_dir):
    """Headline indicators of the property book as (section, item, value) rows, one grouping-sets pass."""
    layer = final_layer(spark, data_dir)
    c = F.col
    agg = layer.groupingSets(
        [[], ["product_type"], ["property_segment", "region_risk_band", "market_softness_band"]],
        "product_type", "property_segment", "region_risk_band", "market_softness_band").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facilities"),
        F.avg(c("default_12m").cast("double")).alias("default_rate"), F.avg("current_lvr").alias("mean_lvr"),
        F.avg("market_softness_score").alias("mean_softness"), F.avg("pd_raw").alias("mean_pd_raw"),
        F.avg("pd_final").alias("mean_pd_final"), F.avg(c("watchlist_flag").cast("double")).alias("watchlist_share"))
    section = (F.when(c("_gid") == 15, "portfolio").when(c("product_type").isNotNull() & (c("_gid") == 7), "product")
               .otherwise("segment_band_softness"))
    item = (F.when(c("_gid") == 15, F.lit("all")).when(c("_gid") == 7, c("product_type"))
            .otherwise(F.concat_ws(" / ", "property_segment", "region_risk_band", "market_softness_band")))
    return agg.select(section.alias("section"), item.alias("item"), "facilities", "default_rate", "mean_lvr",
                      "mean_softness", "mean_pd_raw", "mean_pd_final", "watchlist_share")


def property_rating_run(spark, data_dir, output_dir: str | None = None):
    """Loans and market data to scores, final PD, stressed PD and checks, all written."""
    out = output_dir or run_folder(spark, "property_rating_run")
    write_table(final_layer(spark, data_dir), f"{out}/final_pd_layer")
    stored = spark.read.parquet(f"{out}/final_pd_layer")
    write_table(fp.weighted_summary(stored, ["product_type", "property_segment"], "current_balance",
                                    {"watchlist_share": "watchlist_flag"}, "weighted_pd_final"),
                f"{out}/final_pd_summary")
    write_table(fp.pd_layer_checks(stored, lvr_col="current_lvr"), f"{out}/final_pd_checks")
    scen = ref.scenario_table_scan(_t(spark, data_dir, "downturn_overlays"))
    write_table(downturn(stored, scen), f"{out}/downturn_scenarios")
    return stored.select("facility_id", "product_type", "property_segment", "score", "score_band", "exit_risk_band",
                         "pd_raw", "pd_final", "pd_grade", "watchlist_flag")


# --- plain SQL statements of the property rules --------------------------------------
# Written directly from the rules for DuckDB over the raw tables; the tests compare the jobs with them.

_SQL_MATCHED_LOANS = """
markets AS (SELECT DISTINCT ON (property_segment, region) * FROM property_markets
            ORDER BY property_segment, region),
first_of_segment AS (SELECT DISTINCT ON (property_segment) * FROM markets ORDER BY property_segment, region),
first_row AS (SELECT * FROM markets ORDER BY property_segment, region LIMIT 1),
matched AS (
  SELECT l.*,
    coalesce(e.region, s.region, f.region) AS matched_region,
    coalesce(e.property_segment, s.property_segment, f.property_segment) AS matched_segment,
    CASE WHEN e.region IS NOT NULL THEN e.region_group WHEN s.region IS NOT NULL THEN s.region_group
         ELSE f.region_group END AS region_group,
    CASE WHEN e.region IS NOT NULL THEN e.region_risk_score WHEN s.region IS NOT NULL THEN s.region_risk_score
         ELSE f.region_risk_score END AS region_risk_score,
    CASE WHEN e.region IS NOT NULL THEN e.market_softness_score
         WHEN s.region IS NOT NULL THEN s.market_softness_score ELSE f.market_softness_score END
      AS market_softness_score,
    CASE WHEN e.region IS NOT NULL THEN e.cycle_stage WHEN s.region IS NOT NULL THEN s.cycle_stage
         ELSE f.cycle_stage END AS cycle_stage,
    1.75 AS macro_housing_risk_score,
    CASE WHEN e.region IS NOT NULL THEN 'segment_region' WHEN s.region IS NOT NULL THEN 'segment'
         ELSE 'fallback' END AS match_level
  FROM property_loans l
  LEFT JOIN markets e ON e.property_segment = l.property_segment AND e.region = l.region
  LEFT JOIN first_of_segment s ON s.property_segment = l.property_segment
  CROSS JOIN first_row f),
staged AS (
  SELECT *,
    CASE lower(trim(completion_stage)) WHEN 'early stage' THEN 0.20 WHEN 'mid stage' THEN 0.12
      WHEN 'practical completion' THEN 0.05 WHEN 'completed / sale pending' THEN 0.03 WHEN 'stabilised' THEN 0.0
      ELSE 0.08 END AS stage_weight
  FROM matched),
signalled AS (
  SELECT *,
    4 * coalesce(greatest(current_lvr - 0.65, 0), 0) + 0.9 * coalesce(greatest(1.2 - dscr, 0), 0)
    + 1.6 * coalesce(greatest(0.65 - presales_ratio, 0), 0)
    + 0.8 * coalesce(greatest(market_softness_score - 2.5, 0), 0) + 3 * stage_weight
    + CASE WHEN product_type = 'Bridging Loan' THEN 0.30 ELSE 0 END
    + CASE WHEN product_type = 'Development Facility' THEN 0.45 ELSE 0 END
    - 0.25 * coalesce(guarantor_support_flag, 0) AS signal
  FROM staged),
banded AS (
  SELECT *, CASE WHEN signal >= 2.10 THEN 'High' WHEN signal >= 1.30 THEN 'Elevated'
                 WHEN signal >= 0.70 THEN 'Medium' ELSE 'Low' END AS exit_risk_band
  FROM signalled)
"""

PROPERTY_REFERENCE_JOIN_SQL = f"""
WITH {_SQL_MATCHED_LOANS}
SELECT facility_id, matched_region, matched_segment, region_group, region_risk_score, market_softness_score,
  cycle_stage, macro_housing_risk_score, match_level
FROM matched
"""

EXIT_RISK_BAND_SQL = f"""
WITH {_SQL_MATCHED_LOANS}
SELECT facility_id, CAST(stage_weight AS DOUBLE) AS stage_weight, CAST(signal AS DOUBLE) AS signal, exit_risk_band
FROM banded
"""

PROPERTY_RISK_FLAGS_SQL = f"""
WITH {_SQL_MATCHED_LOANS}
SELECT facility_id,
  CAST(coalesce(arrears_days >= 30, false) OR coalesce(fund_to_complete_flag = 1, false)
       OR exit_risk_band = 'High'
       OR (coalesce(product_type = 'Development Facility', false)
           AND coalesce(lower(trim(completion_stage)) = 'early stage', false)
           AND coalesce(presales_ratio < 0.35, false)) AS INTEGER) AS watchlist_flag,
  CAST(coalesce(current_lvr >= 0.80, false) OR coalesce(ltc >= 0.75, false) OR coalesce(presales_ratio < 0.45, false)
       OR coalesce(arrears_days >= 60, false) OR exit_risk_band = 'High' AS INTEGER) AS policy_override_flag
FROM banded
"""
