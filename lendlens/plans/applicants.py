"""Use and test of the saved cash-flow scorecard on borrowers that it has not seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import policy
from lendlens.operators import scorecard as sc
from lendlens.operators.validation import grouped_auc
from lendlens.plans import cashflow
from lendlens.session import run_folder
from lendlens.sources.sinks import write_table
from lendlens.sources.tables import read_table

FOLDS = 5


def applicant_scoring_run(spark: SparkSession, data_dir: str, scorecard_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Score borrowers without a default label, and give each a decision, limit and price; nothing is fitted on them.

    ``scorecard_dir`` names a saved scorecard. By default it is the one that
    belongs to the tables in data_dir, saved first if no session has done so.
    The result is written to output_dir as ``applicants``.
    """
    card = sc.Scorecard.load(spark, scorecard_dir or cashflow.saved_scorecard(spark, data_dir))
    known = read_table(spark, data_dir, "default_flags").select("borrower_id")
    applicants = cashflow.borrower_base(spark, data_dir).features.join(known, "borrower_id", "left_anti")
    rated = policy.credit_decision(policy.limit_sizing(policy.risk_based_pricing(cashflow.with_current_terms(card.score(applicants)))))
    out = write_table(rated.select(
        "borrower_id", "facility_type", "requested_limit", "eligibility_status", "predicted_pd", "score", "score_band",
        "recommended_limit", "decision", "margin_pct", "all_in_rate_pct"), f"{output_dir or run_folder(spark, 'applicants')}/applicants")
    return spark.read.parquet(out)


def scorecard_cross_validation(spark: SparkSession, data_dir: str, seed: int = sc.DEFAULT_SEED, output_dir: str | None = None) -> DataFrame:
    """Fit the scorecard five times, each time without a fifth of the borrowers, and rank those by it.

    Writes every borrower's held-out PD as ``held_out`` and the features of each
    fold as ``features``. The fits are independent, so their Spark jobs run side
    by side.
    """
    out = output_dir or run_folder(spark, "cross_validation")
    data = spark.read.parquet(f"{cashflow.saved_scorecard(spark, data_dir)}/split_dataset").drop("data_split")
    folds = spark.read.parquet(write_table(sc.stratified_folds(data, "borrower_id", "default_12m", FOLDS, seed), f"{out}/folds"))

    def held_out(fold: int) -> list[tuple[int, str, int]]:
        split = folds.withColumn("data_split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        card = sc.fit_scorecard(split, "default_12m", cashflow.NUMERIC_FEATURES, cashflow.CATEGORICAL_FEATURES, cashflow.FALLBACK_TOP)
        scored = card.score(folds.where(F.col("fold") == fold))
        write_table(scored.select("borrower_id", "fold", "default_12m", "predicted_pd"), f"{out}/held_out/part={fold}")
        return [(fold, feature, place) for place, feature in enumerate(card.selected, 1)]

    with ThreadPoolExecutor(FOLDS) as pool:
        chosen = [row for rows in pool.map(held_out, range(1, FOLDS + 1)) for row in rows]
    features = spark.createDataFrame(chosen, "fold int, feature string, place int")
    write_table(features, f"{out}/features")
    scored = spark.read.parquet(f"{out}/held_out").drop("part")
    return (scored.groupBy("fold").agg(F.count(F.lit(1)).alias("held_out"), F.sum("default_12m").alias("defaults"), F.avg("predicted_pd").alias("mean_pd"))
            .join(features.groupBy("fold").agg(F.count(F.lit(1)).cast("int").alias("features")), "fold", "left")
            .join(grouped_auc(scored, ["fold"], "predicted_pd"), "fold")
            .select("fold", "held_out", "defaults", F.coalesce("features", F.lit(0)).alias("features"), "mean_pd", "auc"))
