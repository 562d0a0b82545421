"""Assembled tables against the tables that they are made of, worked out again in pandas."""

import numpy as np
import pandas as pd

from lendlens.plans import cashflow, ingest, property_lending
from lendlens.sources.tables import read_table
from tests.conftest import sf_dir

BOOK = sf_dir("0.01")


def rows(spark, job):
    return (read_table(spark, BOOK, job) if isinstance(job, str) else job(spark, BOOK)).toPandas()


def test_snapshot_holds_the_latest_ratios_trends_and_industry(spark):
    out = rows(spark, cashflow.borrower_snapshot).set_index("borrower_id").sort_index()
    ratios, profile = (rows(spark, j).query("period == 'FY0'").set_index("borrower_id").sort_index() for j in (cashflow.financial_ratios, ingest.industry_profile_join))
    trends = rows(spark, cashflow.trend_features).set_index("borrower_id")
    assert out.index.equals(ratios.index) and out.facility_id.is_unique and out.facility_id.str.startswith("CFL-").all()
    for c in ("working_capital", "current_ratio", "dscr"):
        pd.testing.assert_series_equal(out[c], ratios[c])
    pd.testing.assert_series_equal(out.revenue_cagr_2y, trends.revenue_cagr_2y.reindex(out.index))
    known = profile.industry_risk_score.notna()
    pd.testing.assert_series_equal(out.industry_risk_score[known], profile.industry_risk_score[known])
    positive = (out.working_capital > 0).to_numpy()
    assert list(out.wc_flag) == list(np.where(positive & (out.current_ratio >= 1.2), "Green", np.where(positive, "Amber", "Red")))


def test_features_take_each_source_and_fill_counts_with_zero(spark):
    out = rows(spark, cashflow.feature_assembly).set_index("borrower_id")
    bureau, bank, uw = (rows(spark, j).set_index("borrower_id") for j in (ingest.bureau_latest_report, cashflow.bank_statement_summary, "underwriting"))
    assert set(cashflow.NUMERIC_FEATURES + cashflow.CATEGORICAL_FEATURES) <= set(out.columns) and len(cashflow.NUMERIC_FEATURES + cashflow.CATEGORICAL_FEATURES) == 40
    for source, column, fill in ((bureau, "bureau_score", None), (bureau, "commercial_defaults_24m", 0), (bank, "nsf_count_12m", 0), (uw, "dilution_pct", None)):
        want = source[column].reindex(out.index)
        assert np.allclose(out[column].astype(float), (want if fill is None else want.fillna(fill)).astype(float), equal_nan=True), column


def test_families_count_labelled_borrowers(spark):
    out = rows(spark, cashflow.product_family_summary)
    flags = rows(spark, "default_flags")
    data = rows(spark, cashflow.product_eligibility).merge(flags, on="borrower_id").merge(
        rows(spark, "fin_statements").sort_values(["received_at", "statement_id"]).query("period == 'FY0'").drop_duplicates("borrower_id", keep="last")
        [["borrower_id", "product_family", "requested_limit"]], on="borrower_id")
    keys = ["product_family", "facility_type", "eligibility_status"]
    want = data.groupby(keys).agg(borrowers=("borrower_id", "size"), default_rate=("default_12m", "mean"), mean_requested_limit=("requested_limit", "mean")).reset_index()
    pd.testing.assert_frame_equal(out.sort_values(keys).reset_index(drop=True), want, check_dtype=False)


def test_indicators_count_the_rated_book(spark):
    out = rows(spark, cashflow.cashflow_portfolio_kpis).set_index(["section", "item"]).value
    policy, final = rows(spark, cashflow.attach_policy), rows(spark, cashflow.cashflow_final_pd)
    portfolio = out["portfolio"]
    assert portfolio["borrowers"] == len(final) and np.isclose(portfolio["mean_pd_final"], final.pd_final.mean())
    assert portfolio["approve"] == (policy.decision == "Approve").sum() and portfolio[["approve", "refer", "decline"]].sum() == len(policy)
    assert out["family_by_eligibility"].sum() == len(final)


def test_metadata_measures_the_scored_loans(spark):
    (out,), scored = rows(spark, property_lending.scorecard_metadata).to_dict("records"), rows(spark, property_lending.property_scorecard_fit)
    for split in ("train", "test"):
        own = scored[scored.data_split == split]
        bad, good = (own.predicted_pd[own.default_12m == k].to_numpy() for k in (1, 0))
        auc = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
        assert np.isclose(out[f"{split}_auc"], auc) and np.isclose(out[f"{split}_gini"], 2 * auc - 1)
    assert out["train_auc"] >= 0.6 and out["feature_count"] == len(out["features"].split("|")) and np.isclose(out["default_rate"], scored.default_12m.mean())


def test_segments_take_the_cycle_date_or_else_the_region_date(spark):
    out = rows(spark, ingest.property_segment_reference).set_index(["region", "property_segment"]).sort_index()
    markets = rows(spark, "property_markets").drop_duplicates(["region", "property_segment"]).set_index(["region", "property_segment"]).sort_index()
    assert out.index.equals(markets.index) and out.cycle_as_of_date.equals(markets.as_of_date)
    assert (out.cycle_note.str.startswith("cycle") == markets.cycle_stage.notna()).all()


def test_blended_measures_lie_between_borrower_and_benchmark(spark):
    """EBITDA margins move halfway to the median of the borrower's own industry, within 3% to 35%."""
    out = rows(spark, cashflow.benchmark_blend)
    assert out.borrower_id.is_unique and len(out) == len(rows(spark, cashflow.borrower_snapshot))
    own = rows(spark, cashflow.financial_ratios).query("period == 'FY0'").set_index("borrower_id").ebitda_margin.reindex(out.borrower_id).to_numpy()
    bench = rows(spark, ingest.listed_benchmarks).set_index("industry").median_ebitda_margin.reindex(out.industry).to_numpy()
    known = ~np.isnan(own) & ~np.isnan(bench)
    assert known.any() and np.allclose(out.blended_ebitda_margin.to_numpy()[known], np.clip((own + bench)[known] / 2, 0.03, 0.35))
