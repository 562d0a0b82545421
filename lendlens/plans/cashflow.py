"""Cash-flow lending jobs: borrower features, eligibility, scorecard, policy and final PD.

The borrower tables are joined once per job on ``borrower_id``; bureau, bank
and underwriting data are reduced to one row per borrower before any join, so
each join is one-to-one and no borrower's rows can fan out. The scorecard's
split dataset and scored output are written to a run folder under the
session's checkpoint root and read back, which cuts the lineage before the
iterative fit and lets every policy job reuse one fit within a session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import borrower as bo
from lendlens.operators import final_pd as fp
from lendlens.operators import policy as po
from lendlens.operators import scorecard as sc
from lendlens.operators.benchmarks import listed_benchmarks as listed_bm
from lendlens.operators.eligibility import eligibility_checks, with_product_terms
from lendlens.operators.validation import band_of
from lendlens.plans.ingest import sql_truthy_text, statements
from lendlens.session import join_by_key, run_folder, shared_run, shared_table, spread_by_key
from lendlens.sources import reference as ref
from lendlens.sources.bureau import latest_bureau_report
from lendlens.sources.sinks import write_table
from lendlens.sources.statements import merge_statements
from lendlens.sources.tables import RUN_SCHEMAS, read_table, table_path, table_versions

# The 40 candidate features of the cash-flow scorecard.
CATEGORICAL_FEATURES = ["product_family", "funding_type", "facility_type", "security_type", "eligibility_status",
                        "tax_arrears_flag", "wc_flag"]
NUMERIC_FEATURES = [
    "industry_risk_score", "years_trading", "gst_registered_years", "requested_limit_to_revenue", "dscr",
    "debt_to_ebitda", "current_ratio", "free_cash_flow_margin", "revenue_cagr_2y",
    "bureau_score", "commercial_defaults_24m", "recent_credit_inquiries_6m", "days_beyond_terms_avg",
    "months_negative_net_cash", "nsf_count_12m", "avg_end_balance_to_turnover",
    "clean_down_days_12m", "peak_limit_utilisation_pct", "excess_days_12m", "eligible_receivables_pct",
    "aged_receivables_90dpd_pct", "top_5_debtor_concentration_pct", "dilution_pct", "card_utilisation_avg_pct",
    "card_cash_advance_pct", "card_days_past_due_12m", "trade_cycle_days", "supplier_concentration_pct",
    "documentary_discrepancies_12m", "fx_exposure_pct", "guarantee_tenor_months", "counterparty_strength_score",
    "guarantee_call_flag",
]
FALLBACK_TOP = 10

# Measures filled with 0 when a borrower has no bureau or bank data, after eligibility has run.
ZERO_FILLED = ("avg_end_balance_to_turnover", "credit_turnover_cv", "months_negative_net_cash", "nsf_count_12m",
               "recent_credit_inquiries_6m", "commercial_defaults_24m", "hard_fail_count", "soft_fail_count")

UNDERWRITING_COLUMNS = ("accounting_software_months", "linked_bank_account_months", "bas_lodgement_days_avg",
                        "clean_down_days_12m", "peak_limit_utilisation_pct", "excess_days_12m", "debtor_book_value",
                        "eligible_receivables_pct", "aged_receivables_90dpd_pct", "top_5_debtor_concentration_pct",
                        "dilution_pct", "card_utilisation_avg_pct", "card_cash_advance_pct", "card_days_past_due_12m",
                        "trade_cycle_days", "supplier_concentration_pct", "documentary_discrepancies_12m",
                        "fx_exposure_pct", "guarantee_tenor_months", "counterparty_strength_score",
                        "guarantee_call_flag")


@dataclass
class BorrowerBase:
    statements: DataFrame
    ratios: DataFrame
    fy0: DataFrame
    trends: DataFrame
    overlay: DataFrame
    snapshot: DataFrame
    bureau: DataFrame
    bank: DataFrame
    underwriting: DataFrame
    eligibility: DataFrame
    features: DataFrame


def _t(spark, d, name):
    return read_table(spark, d, name)


def borrower_base(spark: SparkSession, data_dir: str) -> BorrowerBase:
    # the merged statements feed ratios, trends, the snapshot and the benchmarks: stored once, read by each
    stmts = statements(spark, data_dir)
    ratios = bo.financial_ratios(stmts)
    by_borrower = spread_by_key(ratios, "borrower_id")
    fy0 = ratios.where(F.col("period") == "FY0")
    # a row per borrower each, stored so that no task holds their sorts and hash tables along with those of the joins
    trends = shared_table(("trends", data_dir), lambda: bo.trend_features(by_borrower))
    overlay = ref.industry_overlay(spark, ref.industry_score_scan(_t(spark, data_dir, "industry_scores")))
    snapshot = shared_table(("snapshot", data_dir), lambda: bo.borrower_snapshot(by_borrower, trends, overlay))
    bureau = shared_table(("bureau", data_dir), lambda: latest_bureau_report(
        spread_by_key(_t(spark, data_dir, "bureau_reports"), "borrower_id")))
    bank = shared_table(("bank summary", data_dir), lambda: bo.bank_statement_summary(_t(spark, data_dir, "bank_months")))
    uw = _t(spark, data_dir, "underwriting").select("borrower_id", *UNDERWRITING_COLUMNS)
    # stored tables have lost their tasks: the snapshot sets the number for the joins, the others are shuffled to match
    joined = join_by_key(spread_by_key(snapshot.drop("borrower_name"), "borrower_id"), "borrower_id", bureau, bank, uw)
    elig = shared_table(("eligibility", data_dir), lambda: eligibility_checks(with_product_terms(joined)), read_often=False)
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILLED}
    fills.update({
        "eligibility_status": F.coalesce(F.col("eligibility_status"), F.lit("Eligible")),
        "eligible_flag": F.coalesce(F.col("eligible_flag"), F.lit(True)),
        "tax_arrears_flag": F.when(F.col("tax_arrears"), "Yes").when(F.col("report_id").isNotNull(), "No"),
    })
    features = elig.withColumns(fills)
    return BorrowerBase(stmts, ratios, fy0, trends, overlay, snapshot, bureau, bank, uw, elig, features)


# --- feature jobs ---------------------------------------------------------------

def financial_ratios(spark, data_dir):
    return bo.financial_ratios(merge_statements(_t(spark, data_dir, "fin_statements"))).select(
        "borrower_id", "period", *bo.RATIO_COLUMNS)


def trend_features(spark, data_dir):
    return bo.trend_features(bo.financial_ratios(merge_statements(_t(spark, data_dir, "fin_statements"))))


def borrower_snapshot(spark, data_dir):
    b = borrower_base(spark, data_dir)
    return b.snapshot.select("borrower_id", "facility_id", F.col("canonical_industry").alias("industry"),
                             "industry_risk_score", "risk_level", "industry_overlay_source", "working_capital",
                             "current_ratio", "dscr", "revenue_cagr_2y", "wc_flag")


def bank_statement_summary(spark, data_dir):
    return bo.bank_statement_summary(_t(spark, data_dir, "bank_months"))


def floored_balance(spark, data_dir):
    fy0 = merge_statements(_t(spark, data_dir, "fin_statements")).where(F.col("period") == "FY0")
    return bo.floored_balance(_t(spark, data_dir, "bank_months"), fy0)


def policy_gap_features(spark, data_dir):
    return bo.policy_gap_features(_t(spark, data_dir, "underwriting"))


def eligible_receivables(spark, data_dir):
    return bo.eligible_receivables(_t(spark, data_dir, "underwriting"))


def product_eligibility(spark, data_dir):
    return borrower_base(spark, data_dir).eligibility.select(
        "borrower_id", "facility_type", "eligibility_status", "eligible_flag", "hard_fail_count", "soft_fail_count",
        "failed_checks", "reasons")


def feature_assembly(spark, data_dir):
    b = borrower_base(spark, data_dir)
    return b.features.select("borrower_id", "facility_id", F.col("canonical_industry").alias("industry"),
                             *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "credit_turnover_cv", "hard_fail_count",
                             "soft_fail_count", "eligible_flag")


def benchmark_blend(spark, data_dir):
    """Nine borrower measures moved halfway to their industry benchmarks and clipped, as new columns.

    Margin, leverage, debtor days and liquidity take their benchmark from the
    borrower's own industry only; conduct and receivables measures take the
    transaction and invoice benchmark rows chosen with fallbacks.
    """
    from lendlens.operators.benchmarks import BLEND_COLUMNS, blend_measures
    from lendlens.plans import ingest
    b = borrower_base(spark, data_dir)
    listed = listed_bm(b.statements).select(F.col("industry").alias("canonical_industry"), "median_ebitda_margin",
                                            "median_debt_to_ebitda", "median_current_ratio")
    scores = ref.industry_score_scan(_t(spark, data_dir, "industry_scores")).select(
        F.col("industry").alias("canonical_industry"), "ebitda_margin_pct_latest")
    bench = ingest.benchmark_fallback_join(spark, data_dir, b.statements).drop("industry")
    base = join_by_key(b.features.join(F.broadcast(listed), "canonical_industry", "left")
                       .join(F.broadcast(scores), "canonical_industry", "left"), "borrower_id", bench)
    return blend_measures(base).select("borrower_id", F.col("canonical_industry").alias("industry"), *BLEND_COLUMNS)


# --- scorecard --------------------------------------------------------------------

_INPUTS = ["fin_statements", "bureau_reports", "bank_months", "underwriting", "industry_scores", "default_flags"]


def labels(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "default_flags").select("borrower_id", F.col("default_12m").cast("int").alias("default_12m"))


def labelled_dataset(spark, data_dir, seed: int = sc.DEFAULT_SEED) -> DataFrame:
    """Borrowers with an FY0 statement and a default label, split 70 / 30 within each class."""
    b, known = borrower_base(spark, data_dir), spread_by_key(labels(spark, data_dir), "borrower_id")
    population = join_by_key(b.statements.where(F.col("period") == "FY0").select("borrower_id"), "borrower_id", known, how="inner")
    return sc.stratified_split(join_by_key(b.features, "borrower_id", known, how="inner"), "borrower_id", "default_12m", seed, population=population)


def saved_scorecard(spark: SparkSession, data_dir: str) -> str:
    """The folder of the scorecard fitted from the present tables: bins, WoE, terms, scored borrowers, validation."""
    def fit(out: str) -> None:
        stored = spark.read.parquet(write_table(labelled_dataset(spark, data_dir), f"{out}/split_dataset"))
        card = sc.fit_scorecard(stored, "default_12m", NUMERIC_FEATURES, CATEGORICAL_FEATURES, FALLBACK_TOP)
        scored = spark.read.parquet(write_table(card.score(stored), f"{out}/scored"))
        sc.write_fit_tables(card, scored, "borrower_id", "predicted_pd", out)

    return sc.saved_scorecard(spark, "cashflow", table_versions(spark, data_dir, _INPUTS), fit)


def scored_borrowers(spark, data_dir) -> DataFrame:
    return spark.read.parquet(f"{saved_scorecard(spark, data_dir)}/scored")


def scorecard_fit(spark, data_dir):
    return scored_borrowers(spark, data_dir).select(
        "borrower_id", "data_split", F.col("default_12m").cast("int"), "predicted_pd", "score", "score_band")


# --- policy -----------------------------------------------------------------------

def policy_frame(spark, data_dir) -> DataFrame:
    """Scored borrowers with their terms, conduct and eligibility, ready for the policy rules."""
    return with_current_terms(scored_borrowers(spark, data_dir))


def with_current_terms(scored: DataFrame) -> DataFrame:
    """The product terms of today's rules in place of those stored with the scores."""
    return with_product_terms(scored.drop(
        "min_years_trading", "min_turnover", "max_turnover", "min_accounting_months", "pricing_addon", "product_ccf",
        "product_family_rule", "funding_rule"))


def risk_based_pricing(spark, data_dir, cash_rate_pct: float = po.DEFAULT_CASH_RATE_PCT):
    return po.risk_based_pricing(policy_frame(spark, data_dir), cash_rate_pct).select(
        "borrower_id", "predicted_pd", "score_band", "facility_type", "margin_pct", "all_in_rate_pct")


def limit_sizing(spark, data_dir):
    return po.limit_sizing(policy_frame(spark, data_dir)).select(
        "borrower_id", "score_band", "product_family", "requested_limit", "recommended_limit", "weighted_exposure")


def credit_decision(spark, data_dir):
    return po.credit_decision(policy_frame(spark, data_dir)).select(
        "borrower_id", "score_band", "eligibility_status", "decision", "review_frequency", "authority")


def facility_conditions(spark, data_dir):
    return po.facility_conditions(policy_frame(spark, data_dir)).select(
        "borrower_id", "score_band", "facility_type", "eligibility_status", "conditions")


def policy_overlay(spark, data_dir, cash_rate_pct: float = po.DEFAULT_CASH_RATE_PCT) -> DataFrame:
    def decided() -> DataFrame:
        f = po.risk_based_pricing(policy_frame(spark, data_dir), cash_rate_pct)
        return po.facility_conditions(po.credit_decision(po.limit_sizing(f)))

    return shared_table(("policy overlay", data_dir, cash_rate_pct), decided, read_often=False)


def attach_policy(spark, data_dir):
    return policy_overlay(spark, data_dir).select(
        "borrower_id", "predicted_pd", "score_band", "recommended_limit", "decision", "review_frequency", "authority",
        "margin_pct", "all_in_rate_pct")


# --- final PD -----------------------------------------------------------------------

def conduct_signals(spark, data_dir):
    return fp.conduct_signals(borrower_base(spark, data_dir).eligibility).select(
        "borrower_id", "watchlist_flag", "arrears_days", "policy_override_flag")


FINAL_COLUMNS = ("borrower_id", "score_band", "pd_raw", "watchlist_uplift", "arrears_uplift", "override_uplift",
                 "pd_adjusted", "pd_final", "pd_grade", "default_horizon_months", "pd_model_name",
                 "pd_model_version", "as_of_date")


def final_layer(spark, data_dir, **params) -> DataFrame:
    scored = policy_overlay(spark, data_dir)
    return fp.cashflow_final_pd(fp.conduct_signals(scored), **params)


def cashflow_final_pd(spark, data_dir, **params):
    return final_layer(spark, data_dir, **params).select(*FINAL_COLUMNS)


def final_pd_summary(spark, data_dir):
    layer = final_layer(spark, data_dir).withColumn("product_type", F.col("product_family"))
    return fp.weighted_summary(layer, ["product_type", "facility_type"], "recommended_limit",
                               {"watchlist_share": "watchlist_flag", "override_share": "policy_override_flag"},
                               "weighted_pd_final").select(
        "product_type", "facility_type", "facilities", "mean_pd_raw", "mean_pd_final", "watchlist_share",
        "override_share", "weighted_pd_final")


def final_pd_checks(spark, data_dir):
    return fp.pd_layer_checks(final_layer(spark, data_dir))


def product_family_summary(spark, data_dir):
    b = borrower_base(spark, data_dir)
    labels = _t(spark, data_dir, "default_flags").select("borrower_id", "default_12m")
    data = join_by_key(b.eligibility, "borrower_id", labels, how="inner")
    return (data.groupBy("product_family", "facility_type", "eligibility_status")
            .agg(F.count(F.lit(1)).alias("borrowers"), F.avg(F.col("default_12m").cast("double")).alias("default_rate"),
                 F.avg("requested_limit").alias("mean_requested_limit")))


def cashflow_portfolio_kpis(spark, data_dir):
    """Headline indicators of the cash-flow book as (section, item, value) rows."""
    layer = final_layer(spark, data_dir)
    c = F.col
    one = layer.agg(
        F.count(F.lit(1)).alias("borrowers"), F.avg(c("default_12m").cast("double")).alias("default_rate"),
        F.count_distinct("product_family").alias("families"),
        F.avg(c("eligible_flag").cast("double")).alias("pass_rate"),
        F.count_if(c("decision") == "Approve").alias("approve"),
        F.count_if(c("decision").isin("Refer", "Refer with conditions")).alias("refer"),
        F.count_if(c("decision") == "Decline").alias("decline"),
        F.avg("pd_raw").alias("mean_pd_raw"), F.avg("pd_final").alias("mean_pd_final"),
        F.avg(c("watchlist_flag").cast("double")).alias("watchlist_share"))
    items = ["borrowers", "default_rate", "families", "pass_rate", "approve", "refer", "decline", "mean_pd_raw",
             "mean_pd_final", "watchlist_share"]
    overall = one.select(F.inline(F.array(*[F.struct(F.lit("portfolio").alias("section"), F.lit(i).alias("item"),
                                                     c(i).cast("double").alias("value")) for i in items])))
    by_family = layer.groupBy("product_family").agg(F.avg(c("default_12m").cast("double")).alias("value")).select(
        F.lit("default_rate_by_family").alias("section"), c("product_family").alias("item"), "value")
    mix = layer.groupBy("product_family", "eligibility_status").agg(F.count(F.lit(1)).cast("double").alias("value"))\
        .select(F.lit("family_by_eligibility").alias("section"),
                F.concat_ws(" / ", "product_family", "eligibility_status").alias("item"), "value")
    return overall.unionByName(by_family).unionByName(mix)


def cashflow_rating_run(spark, data_dir, output_dir: str | None = None):
    """Statements, bureau, bank and underwriting data to scores, decisions and final PD, all written."""
    out = output_dir or run_folder(spark, "cashflow_rating_run")
    with shared_run(spark):
        write_table(final_layer(spark, data_dir), f"{out}/final_pd_layer")
    stored = spark.read.parquet(f"{out}/final_pd_layer")
    write_table(fp.weighted_summary(stored.withColumn("product_type", F.col("product_family")),
                                    ["product_type", "facility_type"], "recommended_limit",
                                    {"watchlist_share": "watchlist_flag", "override_share": "policy_override_flag"},
                                    "weighted_pd_final"), f"{out}/final_pd_summary")
    write_table(fp.pd_layer_checks(stored), f"{out}/final_pd_checks")
    return stored.select("borrower_id", "facility_id", "product_family", "facility_type", "score", "score_band",
                         "decision", "recommended_limit", "margin_pct", "all_in_rate_pct", "pd_raw", "pd_final",
                         "pd_grade", "watchlist_flag")


def final_pd_rebuild(spark, data_dir, calibration_scalar: float = 1.10, as_of_date: str = "2025-06-30",
                     saved_scores: str | None = None, output_dir: str | None = None):
    """Restate final PD from saved scores under a new scalar or date, without refitting.

    ``saved_scores`` names a stored scored-borrower table (as written by the
    scorecard fit); by default the session's own fit is used.
    """
    out = output_dir or run_folder(spark, "final_pd_rebuild")
    scored = spark.read.parquet(saved_scores) if saved_scores else scored_borrowers(spark, data_dir)
    f = po.limit_sizing(with_current_terms(scored))
    layer = fp.cashflow_final_pd(fp.conduct_signals(f), calibration_scalar=calibration_scalar, as_of_date=as_of_date)
    write_table(layer.select(*FINAL_COLUMNS), f"{out}/final_pd_layer")
    stored = spark.read.parquet(f"{out}/final_pd_layer")
    summary = fp.weighted_summary(layer.withColumn("product_type", F.col("product_family")),
                                  ["product_type", "facility_type"], "recommended_limit",
                                  {"watchlist_share": "watchlist_flag", "override_share": "policy_override_flag"},
                                  "weighted_pd_final")
    write_table(summary, f"{out}/final_pd_summary")
    write_table(fp.pd_layer_checks(layer), f"{out}/final_pd_checks")
    return stored


# Columns that saved scores must have; policy columns may be missing.
SCORE_COLUMNS = ("facility_id", "borrower_id", "product_family", "facility_type", "industry", "score", "score_band", "predicted_pd")


def scored_portfolio_reload(spark, data_dir, calibration_scalar: float = fp.CASHFLOW_SCALAR):
    """Final PD restated from the latest saved run, train and test rows alike, without fitting anything.

    Saved columns come back as saved, a missing policy column as nulls; for the
    final PD alone, a missing PD, flag or number of arrears days counts as 0.
    Without run dates all rows are of one run.
    """
    path, schema = table_path(data_dir, "saved_scores"), RUN_SCHEMAS["saved_scores"]
    given = set(spark.read.parquet(path).columns)
    missing = [c for c in SCORE_COLUMNS if c not in given]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    saved = spark.read.schema(schema).parquet(path)  # columns that the table lacks are null
    latest = saved.agg(F.max("run_date")).first()[0]
    rows = saved.where(F.col("run_date").eqNullSafe(F.lit(latest))).dropDuplicates(["facility_id"])
    used = rows.select(
        F.struct("*").alias("saved"), "score_band", F.greatest(F.least(F.coalesce("predicted_pd", F.lit(0.0)), F.lit(1.0)), F.lit(0.0)).alias("predicted_pd"),
        *[(F.coalesce(c, F.lit(0)) == 1).alias(c) for c in ("watchlist_flag", "policy_override_flag")],
        F.coalesce("arrears_days", F.lit(0)).alias("arrears_days"))
    return fp.cashflow_final_pd(used, calibration_scalar).select("saved.*", "pd_final")


SCORED_PORTFOLIO_RELOAD_SQL = """
SELECT DISTINCT s.*,
  least(greatest(least(greatest(coalesce(predicted_pd, 0), 0), 1)
    * (1 + CASE WHEN watchlist_flag = 1 THEN 0.25 ELSE 0 END
         + CASE WHEN arrears_days >= 60 THEN 0.40 WHEN arrears_days >= 30 THEN 0.20 ELSE 0 END
         + CASE WHEN policy_override_flag = 1 THEN 0.15 ELSE 0 END) * 1.10, 0), 1) AS pd_final
FROM saved_scores s WHERE run_date = (SELECT max(run_date) FROM saved_scores)
"""


def band_from_pd(pd_col: str = "predicted_pd") -> F.Column:
    return band_of(F.col(pd_col))


def stratified_split(spark, data_dir, seed: int = sc.DEFAULT_SEED):
    """Every labelled borrower tagged train or test, 30% of each default class in test."""
    labels = _t(spark, data_dir, "default_flags").select(
        "borrower_id", F.col("default_12m").cast("int").alias("default_12m"))
    return sc.stratified_split(labels, "borrower_id", "default_12m", seed).select(
        "borrower_id", "default_12m", "data_split")


# --- plain SQL statements of the borrower features ---------------------------------
# Written directly from the rules for DuckDB over the raw tables; the tests compare the jobs with them.

_SQL_LATEST_STATEMENTS = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id, period
                                              ORDER BY received_at DESC, statement_id DESC) AS rn
                 FROM fin_statements) WHERE rn = 1),
ratios AS (
  SELECT *,
    ebitda / nullif(revenue, 0) AS ebitda_margin, ebit / nullif(revenue, 0) AS ebit_margin,
    operating_cash_flow / nullif(revenue, 0) AS ocf_margin,
    (operating_cash_flow - capex - dividends) / nullif(revenue, 0) AS free_cash_flow_margin,
    requested_limit / nullif(revenue, 0) AS requested_limit_to_revenue,
    total_debt / nullif(ebitda, 0) AS debt_to_ebitda,
    total_debt / nullif(operating_cash_flow, 0) AS debt_to_cashflow,
    current_assets / nullif(current_liabilities, 0) AS current_ratio,
    (cash + debtors) / nullif(current_liabilities, 0) AS quick_ratio,
    ebit / nullif(interest_expense, 0) AS icr,
    operating_cash_flow / nullif(interest_expense + scheduled_principal, 0) AS dscr,
    ebitda / nullif(interest_expense + lease_expense + tax_expense + scheduled_principal, 0) AS fccr,
    current_assets - current_liabilities AS working_capital,
    operating_cash_flow - capex - dividends AS free_cash_flow,
    net_worth - intangibles AS tangible_net_worth
  FROM latest)
"""

FINANCIAL_RATIOS_SQL = f"""
WITH {_SQL_LATEST_STATEMENTS}
SELECT borrower_id, period, ebitda_margin, ebit_margin, ocf_margin, free_cash_flow_margin,
  requested_limit_to_revenue, debt_to_ebitda, debt_to_cashflow, current_ratio, quick_ratio, icr, dscr, fccr,
  working_capital, free_cash_flow, tangible_net_worth
FROM ratios
"""

TREND_FEATURES_SQL = f"""
WITH {_SQL_LATEST_STATEMENTS},
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY borrower_id ORDER BY fiscal_year, period) AS DOUBLE)
                     AS pos FROM ratios),
agg AS (
  SELECT borrower_id, count(*) AS periods, arg_min_null(revenue, pos) AS first_rev, arg_max_null(revenue, pos) AS last_rev,
    CASE WHEN count(ebitda_margin) >= 2 THEN regr_slope(ebitda_margin, pos) END AS ebitda_margin_slope,
    CASE WHEN count(operating_cash_flow) >= 2 THEN regr_slope(operating_cash_flow, pos) END AS ocf_slope,
    CASE WHEN count(debt_to_ebitda) >= 2 THEN regr_slope(debt_to_ebitda, pos) END AS debt_to_ebitda_slope,
    CASE WHEN count(dscr) >= 2 THEN regr_slope(dscr, pos) END AS dscr_slope
  FROM placed GROUP BY borrower_id)
SELECT borrower_id, periods,
  CASE WHEN first_rev IS NULL OR first_rev <= 0 THEN 0.0
       WHEN last_rev IS NOT NULL THEN
         CASE WHEN last_rev >= 0 THEN sqrt(last_rev / first_rev) - 1 ELSE CAST('nan' AS DOUBLE) END
  END AS revenue_cagr_2y,
  ebitda_margin_slope, ocf_slope, debt_to_ebitda_slope, dscr_slope
FROM agg
"""

BANK_STATEMENT_SUMMARY_SQL = """
WITH months AS (SELECT DISTINCT * FROM bank_months),
agg AS (
  SELECT borrower_id, count(*) AS bank_statement_months, avg(monthly_credits) AS avg_monthly_credits,
    avg(monthly_debits) AS avg_monthly_debits, avg(end_balance) AS avg_end_balance,
    min(end_balance) AS min_end_balance,
    count(*) FILTER (WHERE net_cash_movement < 0) AS months_negative_net_cash,
    count(*) FILTER (WHERE end_balance < 0) AS months_overdrawn,
    sum(unpaid_direct_debits) AS unpaid_direct_debits_12m, sum(nsf_count) AS nsf_count_12m,
    stddev_samp(monthly_credits) AS credit_sd, max(utilisation_pct) AS peak_utilisation
  FROM months GROUP BY borrower_id)
SELECT *,
  coalesce(credit_sd / nullif(avg_monthly_credits, 0), 0.0) AS credit_turnover_cv,
  coalesce(avg_end_balance / nullif(avg_monthly_credits, 0), 0.0) AS avg_end_balance_to_turnover,
  CASE WHEN months_overdrawn <= 1 AND nsf_count_12m = 0 THEN 'Green'
       WHEN months_overdrawn <= 3 AND nsf_count_12m <= 2 THEN 'Amber' ELSE 'Red' END AS conduct_flag
FROM agg
"""

FLOORED_BALANCE_SQL = f"""
WITH RECURSIVE {_SQL_LATEST_STATEMENTS},
terms AS (
  SELECT borrower_id, requested_limit AS lim,
    greatest(0.55 * coalesce(cash, 0.0), 0.02 * requested_limit) AS b0,
    CASE WHEN facility_type = 'Business Overdraft' THEN -requested_limit ELSE -0.10 * requested_limit END AS fl
  FROM latest WHERE period = 'FY0'),
months AS (
  SELECT DISTINCT m.borrower_id, m.month_index, m.net_cash_movement,
    row_number() OVER (PARTITION BY m.borrower_id ORDER BY m.month_index) AS step
  FROM (SELECT DISTINCT borrower_id, month_index, net_cash_movement FROM bank_months) m
  JOIN terms t ON t.borrower_id = m.borrower_id),
roll(borrower_id, step, month_index, bal) AS (
  SELECT m.borrower_id, m.step, m.month_index, greatest(t.b0 + m.net_cash_movement, t.fl)
  FROM months m JOIN terms t USING (borrower_id) WHERE m.step = 1
  UNION ALL
  SELECT m.borrower_id, m.step, m.month_index, greatest(r.bal + m.net_cash_movement, t.fl)
  FROM roll r JOIN months m ON m.borrower_id = r.borrower_id AND m.step = r.step + 1
  JOIN terms t ON t.borrower_id = r.borrower_id)
SELECT r.borrower_id, r.month_index, r.bal AS floored_balance,
  CASE WHEN t.lim = 0 THEN 0.0 ELSE greatest(-r.bal, 0) / t.lim END AS utilisation
FROM roll r JOIN terms t USING (borrower_id)
"""

ELIGIBLE_RECEIVABLES_SQL = """
SELECT borrower_id, share AS borrowing_base_share, share * debtor_book_value AS borrowing_base
FROM (SELECT borrower_id, debtor_book_value,
        CASE WHEN top_5_debtor_concentration_pct IS NOT NULL AND aged_receivables_90dpd_pct IS NOT NULL
               AND dilution_pct IS NOT NULL
             THEN least(greatest(0.88 - 0.20 * top_5_debtor_concentration_pct - 0.45 * aged_receivables_90dpd_pct
                                 - 0.30 * dilution_pct, 0.35), 0.92) END AS share
      FROM underwriting)
"""

POLICY_GAP_FEATURES_SQL = """
SELECT borrower_id,
  coalesce(greatest((30 - clean_down_days_12m) / 30, 0), 0) AS clean_down_gap,
  coalesce(greatest(0.60 - eligible_receivables_pct, 0), 0) + coalesce(greatest(aged_receivables_90dpd_pct - 0.15, 0), 0)
    + coalesce(greatest(top_5_debtor_concentration_pct - 0.60, 0), 0) AS receivables_gap,
  coalesce(greatest(card_utilisation_avg_pct - 0.85, 0), 0) + coalesce(greatest(card_cash_advance_pct - 0.20, 0), 0)
    + coalesce(card_days_past_due_12m / 10, 0) AS card_gap,
  coalesce(greatest(trade_cycle_days - 150, 0) / 150, 0) + coalesce(greatest(supplier_concentration_pct - 0.70, 0), 0)
    + coalesce(documentary_discrepancies_12m / 10, 0) AS trade_gap,
  coalesce(guarantee_call_flag, 0) + coalesce(greatest(2 - counterparty_strength_score, 0) / 2, 0) AS contingent_gap
FROM underwriting
"""

# Product terms: facility type, family, minimum years trading, turnover range, minimum accounting months.
_SQL_ELIGIBILITY = f"""
{_SQL_LATEST_STATEMENTS},
terms(facility_type, family, min_years, min_turnover, max_turnover, min_accounting) AS (VALUES
  ('Business Overdraft', 'Revolving Liquidity', 1, 75000.0, 75000000.0, 0),
  ('Working Capital Revolver', 'Revolving Liquidity', 1, 100000.0, 75000000.0, 6),
  ('Unsecured Term Loan', 'Term Cash Flow', 2, 100000.0, 75000000.0, 6),
  ('Trade Finance Line', 'Trade Finance', 1, 250000.0, 100000000.0, 6),
  ('Invoice Finance', 'Receivables Finance', 1, 250000.0, 100000000.0, 6),
  ('Trade Receivables Finance', 'Receivables Finance', 1, 250000.0, 150000000.0, 6),
  ('Business Credit Card', 'Business Cards', 1, 75000.0, 25000000.0, 0),
  ('Bank Guarantee', 'Contingent Facilities', 2, 150000.0, 150000000.0, 6)),
bureau AS (
  SELECT borrower_id, commercial_defaults_24m, bureau_score, coalesce(tax_arrears_flag = 'No', false) AS tax_clear
  FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY pulled_at DESC, report_id DESC) AS rn
        FROM bureau_reports) WHERE rn = 1),
bank AS (
  SELECT borrower_id, sum(nsf_count) AS nsf, count(*) FILTER (WHERE net_cash_movement < 0) AS negative_months
  FROM (SELECT DISTINCT * FROM bank_months) GROUP BY borrower_id),
j AS (
  SELECT r.borrower_id, r.facility_type, t.family, r.years_trading, r.gst_registered_years, r.revenue, r.dscr,
    r.funding_type, t.min_years, t.min_turnover, t.max_turnover, t.min_accounting,
    b.commercial_defaults_24m, b.bureau_score, b.tax_clear, k.nsf, k.negative_months,
    u.linked_bank_account_months, u.accounting_software_months, u.clean_down_days_12m,
    u.peak_limit_utilisation_pct, u.eligible_receivables_pct, u.aged_receivables_90dpd_pct,
    u.top_5_debtor_concentration_pct, u.dilution_pct, u.card_utilisation_avg_pct, u.card_cash_advance_pct,
    u.card_days_past_due_12m, u.trade_cycle_days, u.supplier_concentration_pct, u.documentary_discrepancies_12m,
    u.guarantee_call_flag, u.counterparty_strength_score, u.guarantee_tenor_months
  FROM ratios r JOIN terms t USING (facility_type)
  LEFT JOIN bureau b USING (borrower_id) LEFT JOIN bank k USING (borrower_id)
  LEFT JOIN underwriting u USING (borrower_id)
  WHERE r.period = 'FY0'),
f AS (
  SELECT borrower_id, facility_type,
    NOT coalesce(years_trading >= min_years, false) AS f1,
    NOT coalesce(gst_registered_years >= 1, false) AS f2,
    NOT coalesce(revenue >= min_turnover, false) AS f3,
    NOT coalesce(revenue <= max_turnover, false) AS f4,
    NOT coalesce(linked_bank_account_months >= 6, false) AS f5,
    NOT coalesce(accounting_software_months >= min_accounting, false) AS f6,
    NOT coalesce(dscr >= CASE WHEN funding_type = 'Funded' THEN 1.10 ELSE 1.00 END, false) AS f7,
    NOT coalesce(commercial_defaults_24m = 0 AND bureau_score >= 520, false) AS f8,
    NOT coalesce(tax_clear, false) AS f9,
    NOT coalesce(nsf <= 2 AND negative_months <= 7, false) AS f10,
    facility_type = 'Business Overdraft'
      AND NOT coalesce(clean_down_days_12m >= 30 AND peak_limit_utilisation_pct <= 1.10, false) AS f11,
    family = 'Receivables Finance'
      AND NOT coalesce(eligible_receivables_pct >= 0.60 AND aged_receivables_90dpd_pct <= 0.15
                       AND top_5_debtor_concentration_pct <= 0.60 AND dilution_pct <= 0.12, false) AS f12,
    family = 'Business Cards'
      AND NOT coalesce(card_utilisation_avg_pct <= 0.85 AND card_cash_advance_pct <= 0.20
                       AND card_days_past_due_12m <= 1, false) AS f13,
    family = 'Trade Finance'
      AND NOT coalesce(trade_cycle_days <= 150 AND supplier_concentration_pct <= 0.70
                       AND documentary_discrepancies_12m <= 3, false) AS f14,
    family = 'Contingent Facilities'
      AND NOT coalesce(guarantee_call_flag = 0 AND counterparty_strength_score >= 2
                       AND guarantee_tenor_months <= 24, false) AS f15
  FROM j),
counted AS (
  SELECT *,
    CAST(f1::INT + f2::INT + f3::INT + f4::INT + f7::INT + f8::INT + f9::INT + f10::INT + f11::INT + f12::INT
         + f13::INT AS INTEGER) AS hard_fail_count,
    CAST(f5::INT + f6::INT + f14::INT + f15::INT AS INTEGER) AS soft_fail_count
  FROM f),
elig AS (
SELECT borrower_id, facility_type,
  CASE WHEN hard_fail_count > 0 THEN 'Outside Criteria' WHEN soft_fail_count > 0 THEN 'Conditional'
       ELSE 'Eligible' END AS eligibility_status,
  hard_fail_count = 0 AND soft_fail_count = 0 AS eligible_flag, hard_fail_count, soft_fail_count,
  list_filter([CASE WHEN f1 THEN 1 END, CASE WHEN f2 THEN 2 END, CASE WHEN f3 THEN 3 END, CASE WHEN f4 THEN 4 END,
               CASE WHEN f5 THEN 5 END, CASE WHEN f6 THEN 6 END, CASE WHEN f7 THEN 7 END, CASE WHEN f8 THEN 8 END,
               CASE WHEN f9 THEN 9 END, CASE WHEN f10 THEN 10 END, CASE WHEN f11 THEN 11 END,
               CASE WHEN f12 THEN 12 END, CASE WHEN f13 THEN 13 END, CASE WHEN f14 THEN 14 END,
               CASE WHEN f15 THEN 15 END], lambda x: x IS NOT NULL) AS failed_checks,
  concat_ws('; ',
    CASE WHEN f1 THEN 'below minimum years trading' END, CASE WHEN f2 THEN 'below minimum GST history' END,
    CASE WHEN f3 THEN 'turnover below product minimum' END, CASE WHEN f4 THEN 'turnover above product maximum' END,
    CASE WHEN f5 THEN 'too few months of bank statements' END,
    CASE WHEN f6 THEN 'too few months of accounting data' END,
    CASE WHEN f7 THEN 'debt service cover below threshold' END,
    CASE WHEN f8 THEN 'recent commercial default or bureau score below 520' END,
    CASE WHEN f9 THEN 'tax arrears not clear' END, CASE WHEN f10 THEN 'weak statement conduct' END,
    CASE WHEN f11 THEN 'clean-down or peak utilisation outside policy' END,
    CASE WHEN f12 THEN 'receivables quality outside borrowing-base policy' END,
    CASE WHEN f13 THEN 'card utilisation or payment behaviour outside policy' END,
    CASE WHEN f14 THEN 'trade cycle or document controls outside policy' END,
    CASE WHEN f15 THEN 'guarantee tenor, call history or counterparty outside policy' END) AS reasons
FROM counted)
"""

PRODUCT_ELIGIBILITY_SQL = f"""
WITH {_SQL_ELIGIBILITY}
SELECT * FROM elig
"""

CONDUCT_SIGNALS_SQL = f"""
WITH {_SQL_ELIGIBILITY},
flags AS (
  SELECT borrower_id, days_beyond_terms_avg, {sql_truthy_text("tax_arrears_flag")} AS tax_arrears,
    {sql_truthy_text("writs_judgements_flag")} AS writs, {sql_truthy_text("external_administration_flag")} AS ext,
    {sql_truthy_text("director_adverse_history_flag")} AS director
  FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY pulled_at DESC, report_id DESC) AS rn
        FROM bureau_reports) WHERE rn = 1),
conduct AS (
  SELECT borrower_id, sum(unpaid_direct_debits) AS unpaid, sum(nsf_count) AS nsf,
    CASE WHEN count(*) FILTER (WHERE end_balance < 0) <= 1 AND sum(nsf_count) = 0 THEN 'Green'
         WHEN count(*) FILTER (WHERE end_balance < 0) <= 3 AND sum(nsf_count) <= 2 THEN 'Amber'
         ELSE 'Red' END AS conduct_flag
  FROM (SELECT DISTINCT * FROM bank_months) GROUP BY borrower_id)
SELECT e.borrower_id,
  coalesce(fl.tax_arrears, false) OR coalesce(fl.writs, false) OR coalesce(fl.ext, false)
    OR coalesce(j.commercial_defaults_24m, 0) > 0 OR coalesce(cd.conduct_flag = 'Red', false)
    OR e.eligibility_status = 'Outside Criteria' AS watchlist_flag,
  CAST(round_even(greatest(coalesce(fl.days_beyond_terms_avg, 0), coalesce(j.card_days_past_due_12m, 0),
    CASE WHEN coalesce(cd.unpaid >= 2, false) OR coalesce(cd.nsf >= 2, false) THEN 30 ELSE 0 END,
    CASE WHEN coalesce(j.aged_receivables_90dpd_pct >= 0.10, false) THEN 60 ELSE 0 END,
    CASE WHEN coalesce(fl.ext, false) OR coalesce(j.commercial_defaults_24m, 0) > 0 THEN 90 ELSE 0 END, 0), 0)
    AS BIGINT) AS arrears_days,
  e.eligibility_status <> 'Eligible' OR e.hard_fail_count + e.soft_fail_count > 0 OR coalesce(fl.director, false)
    OR coalesce(abs(j.guarantee_call_flag) >= 1, false) AS policy_override_flag
FROM elig e JOIN j USING (borrower_id) LEFT JOIN flags fl USING (borrower_id) LEFT JOIN conduct cd USING (borrower_id)
"""
