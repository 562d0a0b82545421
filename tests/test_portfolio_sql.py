"""Portfolio and validation jobs against their plain-SQL statements, on the sf0.01 tables."""

import pytest

from lendlens.plans import portfolio as P
from lendlens.plans import validation as V
from tests.conftest import sf_dir
from tests.oracle import compare, run_sql

CASES = [
    (P.facility_features, P.FACILITY_FEATURES_SQL, ["facility_id"]),
    (P.qualitative_risk_flags, P.QUALITATIVE_RISK_FLAGS_SQL, ["facility_id"]),
    (P.segment_diagnostics, P.SEGMENT_DIAGNOSTICS_SQL, ["segment", "industry"]),
    (P.industry_risk_scores, P.INDUSTRY_RISK_SCORES_SQL, ["industry"]),
    (P.industry_stress_overlays, P.INDUSTRY_STRESS_OVERLAYS_SQL, ["industry"]),
    (P.industry_concentration, P.INDUSTRY_CONCENTRATION_SQL, ["industry"]),
    (P.heuristic_pd, P.HEURISTIC_PD_SQL, ["facility_id"]),
    (P.heuristic_decisions, P.HEURISTIC_DECISIONS_SQL, ["facility_id"]),
    (P.grade_summary, P.GRADE_SUMMARY_SQL, ["risk_grade"]),
    (P.lgd_waterfall, P.LGD_WATERFALL_SQL, ["facility_id"]),
    (P.lgd_segment_summary, P.LGD_SEGMENT_SUMMARY_SQL, ["segment", "product_type"]),
    (P.ead_by_facility, P.EAD_BY_FACILITY_SQL, ["facility_id"]),
    (P.ccf_by_product, P.CCF_BY_PRODUCT_SQL, ["product_type"]),
    (P.expected_loss, P.EXPECTED_LOSS_SQL, ["facility_id"]),
    (P.expected_loss_rollup, P.EXPECTED_LOSS_ROLLUP_SQL, ["level", "group_key"]),
    (P.scenario_weighted_ecl, P.SCENARIO_WEIGHTED_ECL_SQL, ["scenario"]),
    (P.rwa_by_facility, P.RWA_BY_FACILITY_SQL, ["facility_id"]),
    (P.capital_summary, P.CAPITAL_SUMMARY_SQL, ["segment"]),
    (P.lgd_ead_checks, P.LGD_EAD_CHECKS_SQL, ["check"]),
    (P.portfolio_grading_run, P.PORTFOLIO_GRADING_RUN_SQL, ["facility_id"]),
    (V.score_bands, V.SCORE_BANDS_SQL, ["facility_id"]),
    (V.score_scaling, V.SCORE_SCALING_SQL, ["facility_id"]),
    (V.auc_gini, V.AUC_GINI_SQL, []),
    (V.decile_table, V.DECILE_TABLE_SQL, ["decile"]),
    (V.ks_table, V.KS_TABLE_SQL, ["bucket"]),
    (V.calibration_table, V.CALIBRATION_TABLE_SQL, ["bucket"]),
    (V.band_default_rates, V.BAND_DEFAULT_RATES_SQL, ["band"]),
    (V.psi_table, V.PSI_TABLE_SQL, ["band"]),
    (V.pd_ratio_calibration, V.PD_RATIO_CALIBRATION_SQL, ["facility_id"]),
    (V.pd_intercept_calibration, V.PD_INTERCEPT_CALIBRATION_SQL, []),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys):
    d = sf_dir("0.01")
    compare(job(spark, d), run_sql(d, sql), keys)
