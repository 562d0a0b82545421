"""Whole runs: every written table is read back, and every check has a case in which it fails."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import final_pd as fp
from lendlens.operators import portfolio as ops
from lendlens.plans import cashflow, combined, ingest, portfolio, property_lending, publishing
from lendlens.session import checkpoint_root, shared_run, shared_table
from lendlens.sources import ledger
from lendlens.sources.sinks import Publication, published, read_published
from lendlens.sources.tables import RUN_SCHEMAS, read_table
from tests.conftest import sf_dir

BOOK = sf_dir("0.01")


def folders(spark):
    root = checkpoint_root(spark).replace("file:", "")
    return set(os.listdir(f"{root}/lendlens-runs")) if os.path.isdir(f"{root}/lendlens-runs") else set()


def test_publication_ingests_the_ledger_once_and_leaves_no_intermediates(spark, tmp_path, monkeypatch):
    cashflow.saved_scorecard(spark, BOOK)
    calls, plain = [], ledger.ingest_ledger
    monkeypatch.setattr(ingest, "ingest_ledger", lambda raw: calls.append(1) or plain(raw))
    before = folders(spark)
    listed = {r["output"]: r["rows"] for r in publishing.cashflow_results_publish(spark, BOOK, str(tmp_path)).collect()}
    assert len(calls) == 1 and folders(spark) == before and len(listed) == 17
    for name, rows in listed.items():
        assert read_published(spark, str(tmp_path), name).count() == rows
    bands = [read_published(spark, str(tmp_path), t).select("borrower_id", "score_band") for t in ("scorecard_fit", "attach_policy", "cashflow_final_pd")]
    assert bands[0].exceptAll(bands[1]).isEmpty() and bands[0].exceptAll(bands[2]).isEmpty() and bands[2].exceptAll(bands[0]).isEmpty()
    provenance = {r["dataset"]: r["rows_kept"] for r in read_published(spark, str(tmp_path), "source_provenance").collect()}
    assert provenance["ledger_txns"] == listed["ledger_ingest"] and provenance["invoices"] == listed["invoice_ingest"]


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    for value in (1, 2):
        version = Publication(spark, str(tmp_path))
        version.add("t", spark.range(value))
        if value == 1:
            version.finish()
        assert read_published(spark, str(tmp_path), "t").count() == 1  # the second version is not finished yet
    version.finish()
    assert read_published(spark, str(tmp_path), "t").count() == 2 and published(spark, str(tmp_path)).count() == 1


def test_shared_tables_are_built_once_in_a_run(spark):
    built = []

    def build():
        built.append(1)
        return spark.range(3)

    with shared_run(spark):
        assert shared_table("x", build).count() == shared_table("x", build).count() == 3
        with shared_run(spark):
            shared_table("x", build)
    assert len(built) == 1
    shared_table("x", build)
    assert len(built) == 2


def test_rating_runs_write_what_the_single_jobs_return(spark, tmp_path):
    feed = combined.combined_rating_run(spark, BOOK, str(tmp_path))
    cash, prop = cashflow.cashflow_final_pd(spark, BOOK), property_lending.property_final_pd(spark, BOOK)
    stored = {t: spark.read.parquet(f"{tmp_path}/{t}") for t in (
        "cashflow/final_pd_layer", "cashflow/final_pd_summary", "cashflow/final_pd_checks", "property/final_pd_layer", "property/final_pd_summary",
        "property/final_pd_checks", "property/downturn_scenarios", "combined_pd_feed", "combined_portfolio_kpis")}
    for single, table in ((cash, "cashflow/final_pd_layer"), (prop, "property/final_pd_layer")):
        written = stored[table].select(*single.columns)
        assert single.exceptAll(written).isEmpty() and written.exceptAll(single).isEmpty()
    assert feed.count() == cash.count() + prop.count() == stored["combined_pd_feed"].count()
    assert {r["check"] for r in stored["cashflow/final_pd_checks"].collect() if r["passed"]} >= {"pd_non_negative", "pd_at_most_one", "band_monotone"}
    assert stored["property/downturn_scenarios"].count() == prop.count() * stored["property/downturn_scenarios"].select("scenario").distinct().count()
    total = stored["combined_portfolio_kpis"].where("pd_model_stream = 'all'").first()
    assert total["facilities"] == feed.count() and total["mean_pd_final"] == pytest.approx(feed.agg(F.avg("pd_final")).first()[0])


def test_rebuild_scales_the_final_pd_without_a_fit(spark, tmp_path, monkeypatch):
    cashflow.saved_scorecard(spark, BOOK)
    monkeypatch.setattr(cashflow.sc, "fit_scorecard", None)
    out = cashflow.final_pd_rebuild(spark, BOOK, calibration_scalar=0.55, as_of_date="2025-12-31", output_dir=str(tmp_path)).toPandas()
    before = cashflow.cashflow_final_pd(spark, BOOK).toPandas().set_index("borrower_id").loc[out.borrower_id]
    open_ended = (before.pd_final < 1).to_numpy()
    assert np.allclose(out.pd_final[open_ended] * 2, before.pd_final[open_ended]) and set(map(str, out.as_of_date)) == {"2025-12-31"}
    assert spark.read.parquet(f"{tmp_path}/final_pd_summary").agg(F.sum("facilities")).first()[0] == len(out)


LAYER = [("A", "RG1", 0.01, 0, 0.5), ("B", "RG2", 0.04, 0, 0.5), ("C", "RG3", 0.08, 1, 0.8), ("E", "RG5", 0.4, 1, 0.8)]  # made-up final PDs


@pytest.mark.parametrize("change,failed", [
    ({}, set()), ({0: ("A", "RG1", -0.01, 0, 0.5)}, {"pd_non_negative"}), ({3: ("E", "RG5", 1.2, 1, 0.8)}, {"pd_at_most_one"}),
    ({0: ("B", "RG1", 0.01, 0, 0.5), 1: ("A", "RG2", 0.04, 0, 0.5)}, {"band_monotone"}),
    ({0: ("A", "RG2", 0.01, 0, 0.5), 1: ("B", "RG1", 0.04, 0, 0.5)}, {"grade_monotone"}),
    ({2: ("C", "RG3", 0.08, 0, 0.8), 3: ("E", "RG5", 0.4, 0, 0.8), 0: ("A", "RG1", 0.01, 1, 0.5)}, {"watchlist_higher"}),
    ({2: ("C", "RG3", 0.08, 1, 0.5), 3: ("E", "RG5", 0.4, 1, 0.5), 0: ("A", "RG1", 0.01, 0, 0.8)}, {"lvr_higher"}),
    ({0: ("A", "RG1", None, 0, 0.5)}, {"pd_non_negative", "pd_at_most_one"})])
def test_each_check_of_the_final_pd_can_fail(spark, change, failed):
    rows = [change.get(i, r) for i, r in enumerate(LAYER)]
    layer = spark.createDataFrame(rows, "score_band string, pd_grade string, pd_final double, watchlist_flag int, lvr double")
    checks = {r["check"]: r["passed"] for r in fp.pd_layer_checks(layer, lvr_col="lvr").collect()}
    assert len(checks) == 6 and {c for c, passed in checks.items() if not passed} == failed


def test_output_checks_name_the_column_that_breaks(spark):
    book = {(r["output"], r["column"]): r["failing_rows"] for r in portfolio.output_contract_checks(spark, BOOK).collect()}
    margin = portfolio.facility_features(spark, BOOK).where("margin < 0 OR margin IS NULL").count()
    assert margin > 0 and {k for k, n in book.items() if n} == {("facility_features", "margin")} and book[("facility_features", "margin")] == margin
    bad = spark.createDataFrame([(1, -0.5), (2, None), (3, 0.1)], "facility_id int, pd_estimate double")
    rows = {(r["output"], r["column"], r["check"]): (r["passed"], r["failing_rows"]) for r in ops.output_contract_checks({"t": bad, "empty": bad.limit(0)}).collect()}
    assert rows[("t", "pd_estimate", "non_negative")] == (False, 2) and rows[("empty", "", "has_rows")] == (False, 1)


def test_reload_takes_whichever_policy_columns_exist(spark, tmp_path):
    saved = read_table(spark, BOOK, "saved_scores")
    saved.select(*cashflow.SCORE_COLUMNS, "run_date", "arrears_days").write.parquet(f"{tmp_path}/saved_scores.parquet")
    out = cashflow.scored_portfolio_reload(spark, str(tmp_path))
    assert out.columns == [*RUN_SCHEMAS["saved_scores"].names, "pd_final"] and out.where("decision IS NOT NULL").isEmpty()
    assert out.count() == cashflow.scored_portfolio_reload(spark, BOOK).count()
    saved.drop("score", "industry").write.parquet(f"{tmp_path}/less/saved_scores.parquet")
    with pytest.raises(ValueError, match="industry, score"):
        cashflow.scored_portfolio_reload(spark, f"{tmp_path}/less")


def test_property_references_say_where_they_come_from(spark, tmp_path):
    def sets(folder):
        return {r["dataset_name"]: r for r in property_lending.property_reference_provenance(spark, str(folder)).collect()}

    given, nothing = sets(BOOK), sets(tmp_path)
    assert [r["status"] for r in nothing.values()] == ["fallback"] * 4 and [r["records_loaded"] for r in nothing.values()] == [8, 8, 4, 1]
    assert given["property_cycle"]["records_loaded"] == read_table(spark, BOOK, "property_markets").count()
    assert nothing["property_arrears_environment"]["macro_housing_risk_score"] == 1.75
    arrears = spark.createDataFrame([(3.1,)], "macro_housing_risk_score double")
    for rows, score in ((arrears, 3.1), (arrears.limit(0), 2.2)):
        rows.write.mode("overwrite").parquet(f"{tmp_path}/property_arrears_environment.parquet")
        own = sets(tmp_path)
        changed = own.pop("property_arrears_environment")
        assert (changed["status"], changed["macro_housing_risk_score"], changed["records_loaded"]) == ("loaded", score, rows.count())
        assert all(own[k] == nothing[k] for k in own)
    for table in ("property_loans", "property_markets"):
        read_table(spark, sf_dir("0.001"), table).write.parquet(f"{tmp_path}/{table}.parquet")
    joined = property_lending.property_reference_join(spark, str(tmp_path))
    assert joined.select("macro_housing_risk_score").distinct().collect() == [(2.2,)]


def test_features_join_stored_bank_and_trend_summaries(spark):
    plan = cashflow.borrower_base(spark, BOOK).eligibility._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "month_index" not in plan


def test_jobs_of_a_run_assemble_the_features_once(spark, monkeypatch):
    calls, plain = [], cashflow.eligibility_checks
    monkeypatch.setattr(cashflow, "eligibility_checks", lambda df: calls.append(1) or plain(df))
    with shared_run(spark):
        assert cashflow.feature_assembly(spark, BOOK).count() == cashflow.product_eligibility(spark, BOOK).count()
    assert len(calls) == 1
