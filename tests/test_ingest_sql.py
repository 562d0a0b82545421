"""Ingest jobs against plain-SQL statements of their rules, on the sf0.01 and the odd tables."""

import pytest

from lendlens.plans import ingest as I
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (I.industry_canonicalise, I.INDUSTRY_CANONICALISE_SQL, ["raw_industry"]),
    (I.ledger_ingest, I.LEDGER_INGEST_SQL, ["txn_id"]),
    (I.running_balance, I.RUNNING_BALANCE_SQL, ["txn_id"]),
    (I.account_monthly_cashflow, I.ACCOUNT_MONTHLY_CASHFLOW_SQL, ["industry", "account_id", "month"]),
    (I.account_conduct, I.ACCOUNT_CONDUCT_SQL, ["industry", "account_id"]),
    (I.invoice_ingest, I.INVOICE_INGEST_SQL, ["invoice_id"]),
    (I.customer_concentration, I.CUSTOMER_CONCENTRATION_SQL, ["industry"]),
    (I.statement_ingest, I.STATEMENT_INGEST_SQL, ["borrower_id", "period"]),
    (I.bureau_latest_report, I.BUREAU_LATEST_REPORT_SQL, ["borrower_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=1e-7)
