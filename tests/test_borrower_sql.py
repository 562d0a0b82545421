"""Borrower feature jobs against plain-SQL statements of their rules, on the sf0.01 and the odd tables."""

import pytest

from lendlens.plans import cashflow as C
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (C.financial_ratios, C.FINANCIAL_RATIOS_SQL, ["borrower_id", "period"]),
    (C.trend_features, C.TREND_FEATURES_SQL, ["borrower_id"]),
    (C.bank_statement_summary, C.BANK_STATEMENT_SUMMARY_SQL, ["borrower_id"]),
    (C.floored_balance, C.FLOORED_BALANCE_SQL, ["borrower_id", "month_index"]),
    (C.product_eligibility, C.PRODUCT_ELIGIBILITY_SQL, ["borrower_id"]),
    (C.conduct_signals, C.CONDUCT_SIGNALS_SQL, ["borrower_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=1e-7)
