"""Portfolio jobs over the facility book: features, heuristic grading, LGD, EAD, expected loss and capital.

Each job takes a SparkSession and the folder holding the book's Parquet
tables and returns a lazy DataFrame. The SQL constants beside them state the
same results in plain SQL over views named after the tables; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import portfolio as ops
from lendlens.sources.sinks import write_table
from lendlens.sources.tables import read_table
from lendlens.session import run_folder


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_book")


def _features(spark, data_dir):
    return ops.facility_features(_book(spark, data_dir))


def _graded(spark, data_dir):
    return ops.heuristic_decisions(ops.heuristic_pd(_features(spark, data_dir)))


def facility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("facility_id", *ops.FACILITY_FEATURE_COLUMNS)


def qualitative_risk_flags(spark, data_dir):
    return ops.qualitative_risk_flags(_features(spark, data_dir)).select(
        "facility_id", "dscr", "leverage", "quick_ratio", "risk_flags")


def segment_diagnostics(spark, data_dir):
    return ops.segment_diagnostics(_features(spark, data_dir)).select(
        "segment", "industry", "facilities", "mean_dscr", "mean_margin", "mean_leverage", "status")


def industry_risk_scores(spark, data_dir):
    return ops.industry_risk_scores(_features(spark, data_dir)).select(
        "industry", "facilities", "exposure", "mean_dscr", "mean_margin", "mean_utilisation", "industry_score")


def industry_stress_overlays(spark, data_dir):
    return ops.industry_stress_overlays(ops.industry_risk_scores(_features(spark, data_dir)))


def industry_concentration(spark, data_dir):
    return ops.industry_concentration(_book(spark, data_dir))


def heuristic_pd(spark, data_dir):
    return ops.heuristic_pd(_features(spark, data_dir)).select(
        "facility_id", "borrower_id", "pd_estimate", "score", "risk_grade")


def heuristic_decisions(spark, data_dir):
    return _graded(spark, data_dir).select("facility_id", "pd_estimate", "dscr", "decision")


def grade_summary(spark, data_dir):
    return ops.grade_summary(ops.heuristic_pd(_features(spark, data_dir))).select(
        "risk_grade", "borrowers", "facilities", "exposure", "mean_pd", "min_score", "max_score", "min_pd", "max_pd")


def lgd_waterfall(spark, data_dir):
    return ops.lgd_waterfall(_book(spark, data_dir)).select("facility_id", "recovery", "lgd_model", "downturn_lgd")


def lgd_segment_summary(spark, data_dir):
    return ops.lgd_segment_summary(ops.lgd_waterfall(_book(spark, data_dir))).select(
        "segment", "product_type", "facilities", "exposure", "mean_lgd", "mean_downturn_lgd")


def ead_by_facility(spark, data_dir):
    return ops.ead_by_facility(_features(spark, data_dir)).select(
        "facility_id", "product_type", "utilisation", "base_ccf", "downturn_ccf", "ead_central", "ead_downturn",
        "ead_uplift")


def ccf_by_product(spark, data_dir):
    return ops.ccf_by_product(ops.ead_by_facility(_features(spark, data_dir))).select(
        "product_type", "facilities", "mean_utilisation", "mean_base_ccf", "mean_downturn_ccf")


def expected_loss(spark, data_dir):
    return ops.expected_loss(_book(spark, data_dir)).select(
        "facility_id", "borrower_id", "segment", "el_12m", "lifetime_pd", "lifetime_el")


def expected_loss_rollup(spark, data_dir):
    return ops.expected_loss_rollup(ops.expected_loss(_book(spark, data_dir)))


def scenario_weighted_ecl(spark, data_dir):
    return ops.scenario_weighted_ecl(ops.expected_loss(_book(spark, data_dir)))


def rwa_by_facility(spark, data_dir):
    return ops.rwa_by_facility(ops.expected_loss(_book(spark, data_dir))).select(
        "facility_id", "segment", "risk_weight", "rwa", "capital", "capital_after_el")


def capital_summary(spark, data_dir):
    return ops.capital_summary(ops.rwa_by_facility(ops.expected_loss(_book(spark, data_dir))))


def lgd_ead_checks(spark, data_dir):
    book = _book(spark, data_dir)
    return ops.lgd_ead_checks(ops.lgd_waterfall(book), ops.ead_by_facility(ops.facility_features(book)))


def portfolio_outputs(spark, data_dir) -> dict[str, DataFrame]:
    return {
        "facility_features": facility_features(spark, data_dir),
        "heuristic_pd": heuristic_pd(spark, data_dir),
        "grade_summary": grade_summary(spark, data_dir),
    }


def output_contract_checks(spark, data_dir):
    return ops.output_contract_checks(portfolio_outputs(spark, data_dir))


def _rounded(df: DataFrame, places: int = 4) -> DataFrame:
    from lendlens.functions.exprs import round_half_even
    return df.select(*[round_half_even(c, places).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def portfolio_grading_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grade the whole book, write graded facilities, grade summary and checks, return the graded facilities.

    Written numbers are rounded half to even to 4 places. The graded table is
    written first and re-read, so the summary and checks do not recompute the
    features and a lost executor does not replay the whole lineage.
    """
    out = output_dir or run_folder(spark, "portfolio_grading")
    graded = _graded(spark, data_dir).select("facility_id", "borrower_id", "pd_estimate", "score", "risk_grade",
                                             "decision", "dscr", "ead")
    write_table(graded, f"{out}/graded_facilities_full")
    stored = spark.read.parquet(f"{out}/graded_facilities_full")
    result = stored.select("facility_id", "borrower_id", "pd_estimate", "score", "risk_grade", "decision")
    write_table(_rounded(result), f"{out}/graded_facilities")
    summary = ops.grade_summary(stored).select(
        "risk_grade", "borrowers", "facilities", "exposure", "mean_pd", "min_score", "max_score", "min_pd", "max_pd")
    write_table(_rounded(summary), f"{out}/grade_summary")
    checks = ops.output_contract_checks({
        "facility_features": facility_features(spark, data_dir),
        "heuristic_pd": stored.select("facility_id", "borrower_id", "pd_estimate", "score", "risk_grade"),
        "grade_summary": summary,
    })
    write_table(checks, f"{out}/output_contract_checks")
    return result


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, over views named after the tables.
# ---------------------------------------------------------------------------

FACILITY_FEATURES_CTE = """
WITH f AS (
  SELECT *,
    COALESCE("limit" - drawn, 0.0) AS undrawn,
    CASE WHEN COALESCE(drawn / NULLIF("limit", 0), 0.0) IS NULL THEN NULL
         ELSE LEAST(GREATEST(COALESCE(drawn / NULLIF("limit", 0), 0.0), 0.0), 1.5) END AS utilisation,
    COALESCE(collateral / NULLIF(ead, 0), 0.0) AS collateral_coverage,
    COALESCE(ebitda / NULLIF(revenue, 0), 0.0) AS margin,
    COALESCE(ebitda / NULLIF(debt_service, 0), 0.0) AS dscr,
    COALESCE(net_debt / NULLIF(ebitda, 0), 0.0) AS leverage,
    COALESCE(current_assets / NULLIF(current_liabilities, 0), 0.0) AS working_capital_ratio,
    COALESCE((current_assets - inventory) / NULLIF(current_liabilities, 0), 0.0) AS quick_ratio,
    round_even(COALESCE(receivables / NULLIF(revenue, 0), 0.0) * 365.0 * 10.0, 0) / 10.0 + 0.0 AS receivable_days,
    round_even(COALESCE(inventory / NULLIF(0.65::DOUBLE * revenue, 0), 0.0) * 365.0 * 10.0, 0) / 10.0 + 0.0
      AS inventory_days,
    round_even(COALESCE(payables / NULLIF(0.7::DOUBLE * revenue, 0), 0.0) * 365.0 * 10.0, 0) / 10.0 + 0.0
      AS payable_days
  FROM facility_book
), ff AS (
  SELECT *, receivable_days + inventory_days - payable_days AS cash_conversion_cycle FROM f
)
"""

HEURISTIC_PD_CTE = FACILITY_FEATURES_CTE.rstrip() + """
, hp AS (
  SELECT *,
    LEAST(GREATEST(pd * (1.0 + 0.2::DOUBLE * GREATEST(1.25::DOUBLE - dscr, 0.0)
                        + 0.1::DOUBLE * LEAST(GREATEST(utilisation, 0.0), 1.0)), 0.002::DOUBLE), 0.35::DOUBLE)
      AS pd_estimate
  FROM ff
), hs AS (
  SELECT *,
    CAST(round_even(720.0 - 2500.0 * pd_estimate + 18.0 * LEAST(GREATEST(dscr, 0.0), 3.0)
         + 100.0 * LEAST(GREATEST(margin, 0.0), 0.4::DOUBLE) - 9.0 * LEAST(GREATEST(leverage, 0.0), 8.0), 0)
         AS BIGINT) AS score,
    CASE WHEN pd_estimate <= 0.01::DOUBLE THEN 'RG1' WHEN pd_estimate <= 0.025::DOUBLE THEN 'RG2'
         WHEN pd_estimate <= 0.05::DOUBLE THEN 'RG3' WHEN pd_estimate <= 0.09::DOUBLE THEN 'RG4' ELSE 'RG5' END
      AS risk_grade,
    CASE WHEN pd_estimate >= 0.085::DOUBLE OR dscr < 1 THEN 'Decline'
         WHEN pd_estimate >= 0.04::DOUBLE OR dscr < 1.25::DOUBLE THEN 'Refer' ELSE 'Approve' END AS decision
  FROM hp
)
"""

FACILITY_FEATURES_SQL = FACILITY_FEATURES_CTE + """
SELECT facility_id, undrawn, utilisation, collateral_coverage, margin, dscr, leverage, working_capital_ratio,
       quick_ratio, receivable_days, inventory_days, payable_days, cash_conversion_cycle
FROM ff
"""

QUALITATIVE_RISK_FLAGS_SQL = FACILITY_FEATURES_CTE + """
SELECT facility_id, dscr, leverage, quick_ratio,
  COALESCE(NULLIF(concat_ws('; ',
     CASE WHEN dscr < 1.25::DOUBLE THEN 'low_dscr' END,
     CASE WHEN leverage > 3.5::DOUBLE THEN 'high_leverage' END,
     CASE WHEN quick_ratio < 1 THEN 'weak_liquidity' END), ''), 'no_major_flag') AS risk_flags
FROM ff
"""

SEGMENT_DIAGNOSTICS_SQL = FACILITY_FEATURES_CTE + """
SELECT segment, industry, COUNT(*) AS facilities, AVG(dscr) AS mean_dscr, AVG(margin) AS mean_margin,
       AVG(leverage) AS mean_leverage,
       CASE WHEN AVG(dscr) < 1.25::DOUBLE THEN 'elevated' ELSE 'stable' END AS status
FROM ff GROUP BY segment, industry
"""

INDUSTRY_RISK_SCORES_SQL = FACILITY_FEATURES_CTE + """
, agg AS (
  SELECT industry, COUNT(*) AS facilities, SUM(ead) AS exposure, AVG(dscr) AS mean_dscr,
         AVG(margin) AS mean_margin, AVG(utilisation) AS mean_utilisation
  FROM ff GROUP BY industry
)
SELECT *, LEAST(GREATEST(5.0 - LEAST(GREATEST(mean_dscr, 0.0), 2.5) + 2.0 * mean_utilisation
                         - LEAST(GREATEST(mean_margin, 0.0), 0.3::DOUBLE), 1.0), 5.0) AS industry_score
FROM agg
"""

INDUSTRY_STRESS_OVERLAYS_SQL = INDUSTRY_RISK_SCORES_SQL.replace(
    "SELECT *, LEAST(", ", s AS (SELECT *, LEAST(").rstrip().removesuffix("FROM agg") + """FROM agg)
SELECT industry, industry_score, 1.0 + 0.08::DOUBLE * industry_score AS pd_multiplier,
       0.015::DOUBLE * industry_score AS lgd_addon,
       CASE WHEN mean_utilisation > 0.75::DOUBLE OR mean_margin < 0.09::DOUBLE THEN 'soft' ELSE 'normal' END AS market
FROM s
"""

INDUSTRY_CONCENTRATION_SQL = """
WITH t AS (SELECT SUM(ead) AS total FROM facility_book),
     i AS (SELECT industry, SUM(ead) AS exposure FROM facility_book GROUP BY industry)
SELECT industry, exposure, exposure / NULLIF(total, 0) AS ead_share,
       CASE WHEN exposure / NULLIF(total, 0) > 0.30::DOUBLE THEN 'review' ELSE 'within_demo_limit' END AS status
FROM i, t
"""

HEURISTIC_PD_SQL = HEURISTIC_PD_CTE + """
SELECT facility_id, borrower_id, pd_estimate, score, risk_grade FROM hs
"""

HEURISTIC_DECISIONS_SQL = HEURISTIC_PD_CTE + """
SELECT facility_id, pd_estimate, dscr, decision FROM hs
"""

PORTFOLIO_GRADING_RUN_SQL = HEURISTIC_PD_CTE + """
SELECT facility_id, borrower_id, pd_estimate, score, risk_grade, decision FROM hs
"""

GRADE_SUMMARY_SQL = HEURISTIC_PD_CTE + """
SELECT risk_grade, COUNT(DISTINCT borrower_id) AS borrowers, COUNT(*) AS facilities, SUM(ead) AS exposure,
       AVG(pd_estimate) AS mean_pd, MIN(score) AS min_score, MAX(score) AS max_score,
       MIN(pd_estimate) AS min_pd, MAX(pd_estimate) AS max_pd
FROM hs GROUP BY risk_grade
"""

LGD_WATERFALL_CTE = """
WITH r AS (
  SELECT *, CASE WHEN collateral IS NULL THEN NULL
                 ELSE GREATEST(collateral * (1.0 - haircut) - 0.06::DOUBLE * ead, 0.0) END AS recovery
  FROM facility_book
), l AS (
  SELECT *, LEAST(GREATEST(CASE WHEN ead <= 0 OR recovery IS NULL THEN 1.0 ELSE 1.0 - recovery / ead END,
                           0.10::DOUBLE), 0.90::DOUBLE) AS lgd_model
  FROM r
), lw AS (
  SELECT *, LEAST(lgd_model + 0.08::DOUBLE + 0.1::DOUBLE * haircut, 0.95::DOUBLE) AS downturn_lgd FROM l
)
"""

LGD_WATERFALL_SQL = LGD_WATERFALL_CTE + """
SELECT facility_id, recovery, lgd_model, downturn_lgd FROM lw
"""

LGD_SEGMENT_SUMMARY_SQL = LGD_WATERFALL_CTE + """
SELECT segment, product_type, COUNT(*) AS facilities, SUM(ead) AS exposure, AVG(lgd_model) AS mean_lgd,
       AVG(downturn_lgd) AS mean_downturn_lgd
FROM lw GROUP BY segment, product_type
"""

EAD_CTE = FACILITY_FEATURES_CTE.rstrip() + """
, e0 AS (
  SELECT *, CASE product_type WHEN 'term_loan' THEN 0.0 WHEN 'overdraft' THEN 0.65::DOUBLE
              WHEN 'commercial_mortgage' THEN 0.20::DOUBLE WHEN 'revolving_working_capital' THEN 0.55::DOUBLE
              WHEN 'trade_finance' THEN 0.45::DOUBLE WHEN 'guarantee' THEN 0.30::DOUBLE
              ELSE 0.40::DOUBLE END AS base_ccf
  FROM ff
), e1 AS (
  SELECT *, LEAST(base_ccf + CASE WHEN utilisation > 0.85::DOUBLE THEN 0.10::DOUBLE
                                  WHEN utilisation > 0.65::DOUBLE THEN 0.05::DOUBLE ELSE 0.02::DOUBLE END, 1.0)
              AS downturn_ccf
  FROM e0
), e2 AS (
  SELECT *, drawn + undrawn * base_ccf AS ead_central, drawn + undrawn * downturn_ccf AS ead_downturn FROM e1
)
"""

EAD_BY_FACILITY_SQL = EAD_CTE + """
SELECT facility_id, product_type, utilisation, base_ccf, downturn_ccf, ead_central, ead_downturn,
       ead_downturn - ead_central AS ead_uplift
FROM e2
"""

CCF_BY_PRODUCT_SQL = EAD_CTE + """
SELECT product_type, COUNT(*) AS facilities, AVG(utilisation) AS mean_utilisation, AVG(base_ccf) AS mean_base_ccf,
       AVG(downturn_ccf) AS mean_downturn_ccf
FROM e2 GROUP BY product_type
"""

EXPECTED_LOSS_CTE = """
WITH el0 AS (
  SELECT *, pd * lgd * ead AS el_12m, LEAST(1.15::DOUBLE * pd * maturity, 0.75::DOUBLE) AS lifetime_pd
  FROM facility_book
), el AS (SELECT *, lifetime_pd * lgd * ead AS lifetime_el FROM el0)
"""

EXPECTED_LOSS_SQL = EXPECTED_LOSS_CTE + """
SELECT facility_id, borrower_id, segment, el_12m, lifetime_pd, lifetime_el FROM el
"""

EXPECTED_LOSS_ROLLUP_SQL = EXPECTED_LOSS_CTE + """
SELECT 'borrower' AS level, CAST(borrower_id AS VARCHAR) AS group_key, COUNT(*) AS facilities, SUM(ead) AS ead,
       SUM(el_12m) AS el_12m, SUM(lifetime_el) AS lifetime_el
FROM el GROUP BY borrower_id
UNION ALL
SELECT 'segment', segment, COUNT(*), SUM(ead), SUM(el_12m), SUM(lifetime_el) FROM el GROUP BY segment
UNION ALL
SELECT 'portfolio', 'all', COUNT(*), SUM(ead), SUM(el_12m), SUM(lifetime_el) FROM el
"""

SCENARIO_WEIGHTED_ECL_SQL = EXPECTED_LOSS_CTE + """
, s(scenario, weight, pd_multiplier, lgd_multiplier) AS (
  VALUES ('base', 0.60::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE), ('mild', 0.25::DOUBLE, 1.3::DOUBLE, 1.08::DOUBLE),
         ('severe', 0.15::DOUBLE, 1.7::DOUBLE, 1.18::DOUBLE)
), per AS (
  SELECT s.scenario, s.weight, s.pd_multiplier, s.lgd_multiplier,
         (SELECT SUM(el_12m) FROM el) AS portfolio_el,
         SUM((el.pd * s.pd_multiplier) * (el.lgd * s.lgd_multiplier) * el.ead) AS scenario_el
  FROM s CROSS JOIN el GROUP BY s.scenario, s.weight, s.pd_multiplier, s.lgd_multiplier
)
SELECT scenario, weight, pd_multiplier, lgd_multiplier, portfolio_el, scenario_el, weight * scenario_el AS weighted_el,
       SUM(weight * scenario_el) OVER () AS total_weighted_el
FROM per
"""

RWA_CTE = EXPECTED_LOSS_CTE.rstrip() + """
, rw AS (
  SELECT *, LEAST(GREATEST(0.45::DOUBLE + 8.0 * pd + 0.5::DOUBLE * lgd + 0.03::DOUBLE * maturity, 0.35::DOUBLE),
                  1.5::DOUBLE) AS risk_weight
  FROM el
), rw2 AS (SELECT *, ead * risk_weight AS rwa FROM rw),
   rw3 AS (SELECT *, 0.105::DOUBLE * rwa AS capital FROM rw2)
"""

RWA_BY_FACILITY_SQL = RWA_CTE + """
SELECT facility_id, segment, risk_weight, rwa, capital, GREATEST(capital - el_12m, 0.0) AS capital_after_el FROM rw3
"""

CAPITAL_SUMMARY_SQL = RWA_CTE + """
SELECT segment, COUNT(*) AS facilities, SUM(ead) AS ead, SUM(rwa) AS rwa, SUM(capital) AS capital,
       SUM(el_12m) AS el_12m
FROM rw3 GROUP BY segment
UNION ALL
SELECT NULL, COUNT(*), SUM(ead), SUM(rwa), SUM(capital), SUM(el_12m) FROM rw3
"""

LGD_EAD_CHECKS_SQL = """
WITH lg AS (
""" + LGD_WATERFALL_CTE.strip() + """
SELECT facility_id, lgd_model, downturn_lgd FROM lw
), ed AS (
""" + EAD_CTE.strip() + """
SELECT facility_id, downturn_ccf, ead_central, drawn, "limit" FROM e2
), j AS (SELECT * FROM lg JOIN ed USING (facility_id)),
c AS (
  SELECT COUNT_IF(NOT COALESCE(lgd_model BETWEEN 0 AND 1, false)) AS lgd_in_unit,
         COUNT_IF(NOT COALESCE(downturn_lgd >= lgd_model, false)) AS downturn_lgd_not_lower,
         COUNT_IF(NOT COALESCE(downturn_ccf BETWEEN 0 AND 1, false)) AS downturn_ccf_in_unit,
         COUNT_IF(NOT COALESCE(ead_central >= drawn, false)) AS ead_at_least_drawn,
         COUNT_IF(NOT COALESCE(ead_central <= "limit", false)) AS ead_at_most_limit
  FROM j
)
SELECT 'lgd_in_unit' AS "check", lgd_in_unit = 0 AS passed, CAST(lgd_in_unit AS BIGINT) AS failing_rows FROM c
UNION ALL SELECT 'downturn_lgd_not_lower', downturn_lgd_not_lower = 0, downturn_lgd_not_lower FROM c
UNION ALL SELECT 'downturn_ccf_in_unit', downturn_ccf_in_unit = 0, downturn_ccf_in_unit FROM c
UNION ALL SELECT 'ead_at_least_drawn', ead_at_least_drawn = 0, ead_at_least_drawn FROM c
UNION ALL SELECT 'ead_at_most_limit', ead_at_most_limit = 0, ead_at_most_limit FROM c
"""
