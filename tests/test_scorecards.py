"""Laws of the fitted scorecards and of everything built on their scores, on the sampled book."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import binning
from lendlens.plans import cashflow, combined, ingest, property_lending
from tests.conftest import sf_dir

BOOK = sf_dir("0.01")


def rows(job, spark):
    return job(spark, BOOK).toPandas()


@pytest.mark.parametrize("job", [cashflow.scorecard_fit, property_lending.property_scorecard_fit])
def test_scored_rows_are_split_in_each_class_and_banded_by_pd(spark, job):
    out = rows(job, spark)
    for _, own in out.groupby("default_12m"):
        assert abs((own.data_split == "test").sum() - 0.3 * len(own)) <= 1
    order = out.sort_values("predicted_pd")
    assert (order.score.diff().dropna() <= 1e-9).all() and list(order.score_band) == sorted(order.score_band)
    assert out.predicted_pd.between(0, 1).all()


def test_stratified_split_is_reproducible(spark):
    one, two = (rows(cashflow.stratified_split, spark).sort_values("borrower_id").reset_index(drop=True) for _ in range(2))
    assert one.equals(two) and one.borrower_id.is_unique


def test_bins_woe_and_points_fit_together(spark):
    bins, woe = rows(property_lending.quantile_binning, spark), rows(property_lending.woe_iv_table, spark)
    loans = ingest._t(spark, BOOK, "property_loans").count()
    assert (bins.groupby("feature")["rows"].sum() == loans).all()
    chosen = rows(property_lending.iv_feature_selection, spark)
    best = woe.groupby("feature")["iv"].first()
    assert np.allclose(chosen.set_index("feature").iv, best.reindex(chosen.feature), atol=1e-9)
    points, terms = rows(property_lending.points_table, spark), rows(property_lending.logistic_fit, spark)
    beta = dict(zip(terms.iloc[:, 0], terms.iloc[:, 1]))
    scored = rows(property_lending.pd_predict, spark)
    assert np.allclose(scored.predicted_pd, 1 / (1 + np.exp(-scored.linear)))
    # Points of any one bin per feature add up to the score of that linear value.
    first = points.groupby("feature").first()
    linear = beta["intercept"] + (first.woe * first.beta).sum()
    factor = 20 / math.log(2)
    assert abs(first.points.sum() - (600 - factor * math.log(20) - factor * linear)) < 1e-6
    coefficients = rows(property_lending.coefficient_table, spark)
    assert np.allclose(np.exp(coefficients.beta), coefficients.odds_ratio)
    transformed = rows(property_lending.woe_transform, spark)
    assert len(transformed) == loans and not transformed.isna().any().any()


def test_the_logistic_fit_has_no_slope_left(spark):
    step = property_lending.step_scorecard(spark, BOOK)
    split = rows(property_lending.scored_portfolio_union, spark)
    data = rows(property_lending.woe_transform, spark).merge(split, on="facility_id")
    labels = ingest._t(spark, BOOK, "property_loans").select("facility_id", "default_12m").toPandas()
    data = data[data.data_split == "train"].merge(labels, on="facility_id", suffixes=("", "_given"))
    rest = data.predicted_pd - data["default_12m"]
    assert abs(rest.sum()) < 1e-3
    for feature, beta in step.model.coefficients.items():
        assert abs((rest * data[f"woe_{feature}"]).sum() + beta) < 1e-3


def test_policy_tables_cover_every_scored_borrower(spark):
    scored = set(rows(cashflow.scorecard_fit, spark).borrower_id)
    for job in (cashflow.risk_based_pricing, cashflow.limit_sizing, cashflow.credit_decision, cashflow.facility_conditions, cashflow.attach_policy):
        out = rows(job, spark)
        assert set(out.borrower_id) == scored and len(out) == len(scored), job.__name__
    assert (rows(cashflow.facility_conditions, spark).conditions.str.len() > 0).all()


def test_final_pds_and_their_summaries_agree(spark):
    for final, summary, checks in ((cashflow.cashflow_final_pd, cashflow.final_pd_summary, cashflow.final_pd_checks),
                                   (property_lending.property_final_pd, property_lending.property_final_pd_summary,
                                    property_lending.property_final_pd_checks)):
        layer, total = rows(final, spark), rows(summary, spark)
        assert layer.pd_final.between(0, 1).all() and total.facilities.sum() == len(layer)
        assert abs((total.mean_pd_final * total.facilities).sum() / len(layer) - layer.pd_final.mean()) < 1e-9
        assert len(rows(checks, spark)) > 0


def test_stress_covers_the_whole_book_in_every_scenario(spark):
    out, loans = rows(property_lending.property_stress_run, spark), ingest._t(spark, BOOK, "property_loans")
    n, balance = loans.agg(F.count("*"), F.sum("current_balance")).first()
    own = out.groupby("scenario")[["facilities", "balance"]].sum()
    assert (own.facilities == n).all() and np.allclose(own.balance, balance)
    assert (out.stressed_loss >= 0).all() and (out.stressed_loss <= out.shortfall + 1e-9).all()
    single = rows(property_lending.downturn_scenarios, spark)
    assert len(single) == out.facilities.sum() and np.allclose(
        single.stressed_pd, np.clip(single.pd_final * single.pd_multiplier, 0, 1))


def test_property_validation_sections_add_up(spark):
    out, scored = rows(property_lending.property_scorecard_validation, spark), rows(property_lending.property_scorecard_fit, spark)
    test = scored[scored.data_split == "test"]
    for section, own in out.groupby("section"):
        full = scored if section == "band" else test
        assert (own.obs.sum(), own.bads.sum()) == (len(full), full.default_12m.sum()), section


def test_reports_and_combined_feed_cover_both_lines(spark):
    feed, kpis = rows(combined.combined_pd_feed, spark), rows(combined.combined_portfolio_kpis, spark)
    lines = len(rows(cashflow.cashflow_final_pd, spark)) + len(rows(property_lending.property_final_pd, spark))
    assert len(feed) == lines and kpis.facilities.max() == lines
    book = rows(property_lending.property_portfolio_kpis, spark)
    own = book.groupby("section").facilities.sum()
    assert (own == own["portfolio"]).all()
    for job in (cashflow.cashflow_portfolio_kpis, cashflow.product_family_summary, property_lending.scorecard_metadata,
                cashflow.borrower_snapshot, cashflow.feature_assembly, cashflow.benchmark_blend, ingest.property_segment_reference):
        assert len(rows(job, spark)) > 0, job.__name__


def test_a_changed_table_gives_a_new_property_fit(spark, tmp_path):
    for name in ("property_loans", "property_markets"):
        ingest._t(spark, sf_dir("0.001"), name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = property_lending.saved_scorecard(spark, str(tmp_path))
    assert property_lending.saved_scorecard(spark, str(tmp_path)) == before
    ingest._t(spark, sf_dir("0.01"), "property_loans").write.mode("overwrite").parquet(f"{tmp_path}/property_loans.parquet")
    assert property_lending.saved_scorecard(spark, str(tmp_path)) != before


def test_bins_are_fitted_in_one_pass_over_the_rows(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(400).selectExpr("CAST(id % 40 AS DOUBLE) AS many", "CAST(id % 3 AS DOUBLE) AS few")
    bins = {b.feature: b.bins for b in binning.fit_bins(rows.mapInArrow(count, rows.schema), ["many", "few"], [])}
    assert seen.value == 400
    assert np.allclose([b.upper for b in bins["many"]], np.quantile(np.arange(400) % 40, [0.2, 0.4, 0.6, 0.8, 1])) and len(bins["few"]) == 3
