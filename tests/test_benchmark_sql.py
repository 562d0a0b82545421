"""Benchmark jobs against plain-SQL statements of their rules, on the sf0.01 and the odd tables."""

import pytest

from lendlens.plans import ingest as I
from tests.conftest import data_root
from tests.oracle import compare, run_sql

CASES = [
    (I.transaction_benchmarks, I.TRANSACTION_BENCHMARKS_SQL, ["industry"], 1e-7),
    (I.invoice_benchmarks, I.INVOICE_BENCHMARKS_SQL, ["industry"], 1e-7),
    (I.listed_benchmarks, I.LISTED_BENCHMARKS_SQL, ["industry"], 1e-7),
    # the customer count comes from a sketch: within 5% of the exact count
    (I.approx_invoice_customer_counts, I.APPROX_INVOICE_CUSTOMER_COUNTS_SQL, ["industry", "seller_borrower_id"],
     0.05),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, keys, rel, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=rel)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_medians_are_near_rank_values(spark, folder):
    d = f"{data_root()}/{folder}"
    conduct = I.account_conduct(spark, d).toPandas()
    approx = I.approx_transaction_benchmarks(spark, d).toPandas().set_index("industry")
    exact = I.transaction_benchmarks(spark, d).toPandas().set_index("industry")
    measures = {"median_monthly_credits": "mean_monthly_credits", "median_monthly_debits": "mean_monthly_debits",
                "median_negative_net_months": "negative_net_months",
                "median_failed_month_share": "failed_month_share",
                "median_cash_advance_rate": "cash_advance_month_share", "median_credit_cv": "credit_cv"}
    assert (approx["account_count"] == exact.loc[approx.index, "account_count"]).all()
    for industry, group in conduct.groupby("industry"):
        n = len(group)
        slack = max(1, int(0.01 * n))
        for out, measure in measures.items():
            values = sorted(group[measure].astype(float).tolist())
            got = approx.loc[industry, out]
            assert got in values
            lo_rank = values.index(got) + 1
            hi_rank = n - values[::-1].index(got)
            mid = (n + 1) / 2
            assert lo_rank - slack <= mid + 0.5 and hi_rank + slack >= mid - 0.5, (industry, out, got)


PROFILE_CASES = [
    (I.industry_profiles, I.INDUSTRY_PROFILES_SQL, ["industry"]),
    (I.industry_profile_join, I.INDUSTRY_PROFILE_JOIN_SQL, ["borrower_id", "period"]),
    (I.benchmark_fallback_join, I.BENCHMARK_FALLBACK_JOIN_SQL, ["borrower_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", PROFILE_CASES, ids=[c[0].__name__ for c in PROFILE_CASES])
def test_profiles_match_sql(spark, job, sql, keys, folder):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), keys, rel=1e-7)
