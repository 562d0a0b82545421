"""How booked facilities move between score bands from one scoring run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.sources.tables import read_table


def band_migration(scores: DataFrame) -> DataFrame:
    """Facilities, limits and shares per pair of neighbouring runs and pair of bands.

    scores has facility_id, run_date, score_band and recommended_limit; a row
    written twice counts once. A facility that a run lacks is new or exited.
    """
    runs = scores.select("run_date").distinct().withColumn("next", F.lead("run_date").over(Window.orderBy("run_date")))  # a few rows
    pairs = F.broadcast(runs.where("next IS NOT NULL").select(F.col("run_date").alias("from_run"), F.col("next").alias("to_run")))
    rows = scores.dropDuplicates(["facility_id", "run_date"]).select(
        "facility_id", "run_date", F.coalesce("score_band", F.lit("unknown")).alias("band"),
        F.coalesce("recommended_limit", F.lit(0.0)).alias("limit"))
    before = rows.join(pairs, rows["run_date"] == F.col("from_run")).select(
        "facility_id", "from_run", "to_run", F.col("band").alias("from_band"), F.col("limit").alias("from_limit"))
    after = rows.join(pairs, rows["run_date"] == F.col("to_run")).select(
        "facility_id", "from_run", "to_run", F.col("band").alias("to_band"), F.col("limit").alias("to_limit"))
    moved = before.join(after, ["facility_id", "from_run", "to_run"], "full").groupBy(
        "from_run", "to_run", F.coalesce("from_band", F.lit("new")).alias("from_band"),
        F.coalesce("to_band", F.lit("exited")).alias("to_band")).agg(
        F.count(F.lit(1)).alias("facilities"), F.sum(F.coalesce("to_limit", "from_limit")).alias("exposure"))
    same_origin = Window.partitionBy("from_run", "to_run", "from_band")  # at most one row per band
    return moved.withColumn("share", F.col("facilities") / F.sum("facilities").over(same_origin))


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band migration between the saved cash-flow scoring runs."""
    return band_migration(read_table(spark, data_dir, "saved_scores"))


RATING_MIGRATION_SQL = """
WITH s AS (SELECT DISTINCT facility_id, run_date, coalesce(score_band, 'unknown') AS band,
                  coalesce(recommended_limit, 0) AS amount FROM saved_scores),
pairs AS (SELECT a AS from_run, min(b) AS to_run
          FROM (SELECT DISTINCT run_date AS a FROM s) x, (SELECT DISTINCT run_date AS b FROM s) y WHERE b > a GROUP BY a),
booked AS (SELECT DISTINCT from_run, to_run, facility_id FROM pairs JOIN s ON run_date IN (from_run, to_run)),
moved AS (SELECT b.from_run, b.to_run, coalesce(o.band, 'new') AS from_band, coalesce(n.band, 'exited') AS to_band,
                 count(*) AS facilities, sum(coalesce(n.amount, o.amount)) AS exposure
          FROM booked b LEFT JOIN s o ON o.facility_id = b.facility_id AND o.run_date = b.from_run
          LEFT JOIN s n ON n.facility_id = b.facility_id AND n.run_date = b.to_run GROUP BY ALL)
SELECT *, facilities / sum(facilities) OVER (PARTITION BY from_run, to_run, from_band) AS share FROM moved
"""
