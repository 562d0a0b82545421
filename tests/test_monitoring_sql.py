"""Portfolio monitoring jobs against plain SQL statements of their rules."""

import pytest

from lendlens.plans import monitoring as M
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (M.cross_line_exposure, M.CROSS_LINE_EXPOSURE_SQL, ["borrower_id"]),
    (M.declared_figures_check, M.DECLARED_FIGURES_CHECK_SQL, ["borrower_id", "measure"]),
    (M.debtor_failure_impact, M.DEBTOR_FAILURE_IMPACT_SQL, ["customer_id"]),
    (M.pd_backtest, M.PD_BACKTEST_SQL, ["run_date", "score_band"]),
    (M.point_in_time_panel, M.POINT_IN_TIME_PANEL_SQL, ["run_date", "facility_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    expected = run_sql(d, sql)
    compare(job(spark, d).select(*expected.columns), expected, keys, rel=1e-7)
