"""Rules worked by hand on small tables: ranking, calibration, source checks and lending policy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import final_pd, ranking, validation
from lendlens.plans import cashflow, ingest, migration, publishing
from tests.conftest import data_root
from tests.oracle import compare, run_sql


@pytest.mark.parametrize("n,zeros", [(91, 0), (4000, 3800), (1, 0)])
def test_quantiles_equal_numpy_with_repeated_values(spark, n, zeros):
    values = np.concatenate([np.zeros(zeros), np.arange(n - zeros) * 1.5])
    probs = [k / 10 for k in range(11)]
    out = {r["q_index"]: r["value"] for r in ranking.grouped_quantiles(
        spark.createDataFrame([(None, float(v)) for v in values], "g string, v double"), ["g"], "v", probs).collect()}
    assert np.allclose([out[k] for k in range(11)], np.quantile(values, probs))


def test_deciles_of_91_rows_hold_nine_each(spark):
    book = spark.range(91).select(F.col("id").cast("double").alias("pd"), (F.col("id") % 7 == 0).cast("int").alias("default_12m"))
    totals = [r["total"] for r in validation.ks_table(book).orderBy("bucket").collect()]
    assert totals == [10] + [9] * 9


def test_equal_values_are_ranked_once(spark):
    counts = spark.createDataFrame([(0.0, 950), (1.0, 20), (2.0, 30)], "v double, n long")
    out = {r["v"]: (r["a"], r["b"]) for r in ranking.value_ranks(counts, ["v"], "n", "a", "b").collect()}
    assert out == {0.0: (1, 950), 1.0: (951, 970), 2.0: (971, 1000)}


def test_certain_pds_count_in_the_mean_of_the_intercept_calibration(spark):
    book = spark.createDataFrame([(0.0,), (1.0,), (0.2,), (0.05,), (None,)], "pd double")
    row = validation.pd_intercept_calibration(book, 0.4).first()
    moved = 1 / (1 + np.exp(-(np.log([0.25, 0.05 / 0.95]) + row["shift"])))
    assert row["facilities"] == 4 and abs((1 + moved.sum()) / 4 - 0.4) < 1e-8


def test_ready_made_benchmarks_need_a_known_industry(spark, tmp_path):
    ready = spark.createDataFrame([("no such trade", 3), ("Retail Trade", 5)], "industry string, account_count long")
    ready.write.parquet(f"{tmp_path}/good/transaction_benchmarks.parquet")
    ready.limit(1).write.parquet(f"{tmp_path}/bad/transaction_benchmarks.parquet")
    book = f"{data_root()}/sf0.001"
    good = ingest.precomputed_benchmark_scan(spark, book, f"{tmp_path}/good").collect()
    used = [r for r in good if r["benchmark"] == "transaction_benchmarks"]
    assert {(r["industry"], r["benchmark_source"]) for r in used} == {("Retail Trade", "precomputed")}
    assert {r["measure"]: r["value"] for r in used if r["value"] is not None} == {"account_count": 5.0}
    assert {r["benchmark"] for r in good if r["benchmark_source"] == "raw_records"} == {
        "listed_benchmarks", "invoice_benchmarks"}
    bad = ingest.precomputed_benchmark_scan(spark, book, f"{tmp_path}/bad").select("benchmark_source").distinct().collect()
    assert [r[0] for r in bad] == ["raw_records"]


def test_ready_made_company_and_invoice_benchmarks(spark, tmp_path):
    made = "All Industries", 0.25  # made up for the test
    spark.createDataFrame([made], "industry string, median_ebitda_margin double").write.parquet(
        f"{tmp_path}/listed_benchmarks.parquet")
    spark.createDataFrame([made], "industry string, late_rate double").write.parquet(
        f"{tmp_path}/invoice_benchmarks.parquet")
    rows = ingest.precomputed_benchmark_scan(spark, f"{data_root()}/sf0.001", str(tmp_path)).where(
        "benchmark_source = 'precomputed' and value is not null").collect()
    assert sorted(tuple(r)[:4] for r in rows) == [
        ("invoice_benchmarks", "All Industries", "late_rate", 0.25),
        ("listed_benchmarks", "All Industries", "median_ebitda_margin", 0.25)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_migration_matches_sql(spark, folder):
    d = f"{data_root()}/{folder}"
    compare(migration.rating_migration(spark, d), run_sql(d, migration.RATING_MIGRATION_SQL),
            ["from_run", "to_run", "from_band", "to_band"])


POLICY_ROWS = [
    # band, industry score, add-on, family, facility, status, requested, receivables share, card use, strength, ccf, fx, tax, writs
    ("A", 2.0, 0.0, "Term", "Term Loan", "Pass", 100_000.0, None, None, None, 1.0, None, False, False),
    ("C", 4.0, 0.5, "Receivables Finance", "Invoice Finance", "Pass", 200_000.0, 0.4, None, None, 0.5, None, True, False),
    ("B", None, 0.0, "Business Cards", "Card", "Conditional", 50_000.0, None, 0.9, None, 1.0, None, False, True),
    ("E", 1.0, 0.0, "Contingent Facilities", "Guarantee", "Outside Criteria", 80_000.0, None, None, 2.0, 0.5, None, False, False),
]


def test_property_final_pd_adds_its_uplifts(spark):
    rows = spark.createDataFrame([(0.02, 0.5, "Stabilised", "Low", 0, 0, 0, "A"), (0.02, 0.5, "Stabilised", "Low", 0, 45, 0, "A"),
                                  (None, 0.5, None, "Low", 0, 0, 0, "B")],
                                 "predicted_pd double, current_lvr double, completion_stage string, exit_risk_band string, "
                                 "watchlist_flag int, arrears_days int, fund_to_complete_flag int, score_band string")
    plain, late, unscored = final_pd.property_final_pd(rows, 1.0).collect()
    total = 1 + sum(plain[c] for c in ("lvr_uplift", "stage_uplift", "exit_uplift"))
    assert plain["watchlist_uplift"] == 0 and abs(plain["pd_final"] - 0.02 * total) < 1e-12
    assert late["watchlist_uplift"] == final_pd.PROPERTY_WATCHLIST_UPLIFT
    assert abs(late["pd_final"] - 0.02 * (total + late["watchlist_uplift"])) < 1e-12 and unscored["pd_final"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (cashflow.scored_portfolio_reload, cashflow.SCORED_PORTFOLIO_RELOAD_SQL, "facility_id"),
    (ingest.receivables_borrowing_base, ingest.RECEIVABLES_BORROWING_BASE_SQL, "seller_borrower_id")])
def test_saved_scores_and_borrowing_bases_match_sql(spark, folder, job, sql, key):
    d = f"{data_root()}/{folder}"
    compare(job(spark, d), run_sql(d, sql), [key], rel=1e-8)


def test_published_tables_share_one_fit_and_are_replaced(spark, tmp_path):
    for _ in range(2):
        out = {r["output"]: r["rows"] for r in publishing.cashflow_results_publish(spark, f"{data_root()}/sf0.01", str(tmp_path)).collect()}
        bands = [{tuple(r) for r in spark.read.parquet(f"{tmp_path}/{n}").select("borrower_id", "score_band").collect()}
                 for n in ("scorecard_fit", "attach_policy", "cashflow_final_pd")]
        assert len(out) == 17 and bands[0] == bands[1] == bands[2] and len(bands[0]) == out["scorecard_fit"]
        assert out["feature_assembly"] == out["borrower_snapshot"]
