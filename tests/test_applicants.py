"""The saved scorecard on new borrowers, and its cross-validation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import scorecard as sc
from lendlens.plans import applicants, cashflow
from lendlens.sources.tables import read_table
from tests.conftest import sf_dir

BOOK = sf_dir("0.01")


def test_a_loaded_scorecard_scores_as_the_fit_did(spark):
    folder = cashflow.saved_scorecard(spark, BOOK)
    card = sc.Scorecard.load(spark.newSession(), folder)
    again = card.score(spark.read.parquet(f"{folder}/split_dataset")).select("borrower_id", F.col("predicted_pd").alias("again"))
    both = again.join(cashflow.scorecard_fit(spark, BOOK), "borrower_id").toPandas()
    assert len(both) == cashflow.scorecard_fit(spark, BOOK).count() and np.allclose(both.again, both.predicted_pd, rtol=1e-12)


def test_applicants_are_borrowers_without_a_label(spark, tmp_path, monkeypatch):
    folder = cashflow.saved_scorecard(spark, BOOK)
    monkeypatch.setattr(sc, "logistic_fit", None)  # nothing may be fitted from here on
    out = applicants.applicant_scoring_run(spark, BOOK, folder, str(tmp_path)).toPandas()
    ids = {r[0] for r in read_table(spark, BOOK, "fin_statements").where("period = 'FY0'").select("borrower_id").collect()}
    known = {r[0] for r in read_table(spark, BOOK, "default_flags").select("borrower_id").collect()}
    assert set(out.borrower_id) == ids - known and out.borrower_id.is_unique and len(out) > 0
    assert out.predicted_pd.between(0, 1, inclusive="neither").all() and out.decision.notna().all() and (out.all_in_rate_pct > out.margin_pct).all()
    assert spark.read.parquet(f"{tmp_path}/applicants").count() == len(out)


def test_folds_hold_every_borrower_out_once(spark, tmp_path):
    out = applicants.scorecard_cross_validation(spark, BOOK, output_dir=str(tmp_path)).toPandas()
    fitted = cashflow.scorecard_fit(spark, BOOK).toPandas()
    assert sorted(out.fold) == [1, 2, 3, 4, 5] and (out.features >= 8).all()
    assert (out.held_out.sum(), out.defaults.sum()) == (len(fitted), fitted.default_12m.sum())
    assert out.defaults.max() - out.defaults.min() <= 1 and out.held_out.max() - out.held_out.min() <= 2
    held = spark.read.parquet(f"{tmp_path}/held_out").toPandas()
    assert held.borrower_id.is_unique
    for fold, own in held.groupby("fold"):
        bad, good = (own.predicted_pd[own.default_12m == k].to_numpy() for k in (1, 0))
        pairs = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
        assert out.set_index("fold").auc[fold] == pytest.approx(pairs)


@pytest.mark.parametrize("share", [0.3, 0.0, 1.0, 0.5])
def test_smallest_share_counts_exactly(spark, share):
    rows = [(i, i % 7 == 0) for i in range(5000)] + [(5001, None)]
    keys = spark.createDataFrame(rows, "id long, label boolean")
    inside = sc.in_smallest_share(keys, "id", "label", share, seed=1)
    counts = {r["label"]: (r["n"], r["many"]) for r in keys.groupBy("label").agg(F.count("*").alias("n"), F.count_if(inside).alias("many")).collect()}
    assert all(many == int(n * share + 0.5) for n, many in counts.values())


def test_a_feature_of_many_values_keeps_the_woe_of_each(spark):
    """Made-up borrowers with 20,000 employers, one of which most of them share; unseen and missing values have their own WoE."""
    n = 30_000
    rows = spark.range(n).select(
        "id", F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).when(F.col("id") % 100 != 1, "common").alias("employer"),
        (F.col("id") % 5 == 0).cast("int").alias("bad"))
    card = sc.fit_bins_and_woe(rows, "bad", [], ["employer"], 10)
    asked = spark.createDataFrame([(1, "common"), (2, None), (3, "30"), (4, "never seen")], "id long, employer string")
    got = {r["id"]: r["woe_employer"] for r in card.woe(asked, ["employer"]).collect()}
    values = {}
    for i in range(n):
        employer = str(i) if i % 3 == 0 else "common" if i % 100 != 1 else None
        values.setdefault(employer, [0, 0])[i % 5 == 0] += 1
    good, bad, k = (sum(v[0] for v in values.values()), sum(v[1] for v in values.values()), len(values))
    want = {i: np.log(((values[v][0] + 0.5) / (good + 0.5 * k)) / ((values[v][1] + 0.5) / (bad + 0.5 * k))) for i, v in ((1, "common"), (2, None), (3, "30"))}
    assert got == pytest.approx(want | {4: 0.0})
