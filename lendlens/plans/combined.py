"""Both lending lines together: the combined final PD feed and its portfolio indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.plans import cashflow
from lendlens.plans import property_lending as prop
from lendlens.session import run_folder
from lendlens.sources.sinks import write_table

FEED_COLUMNS = ("pd_model_stream", "facility_id", "borrower_id", "product_type", "industry", "property_segment",
                "score_band", "pd_grade", "pd_raw", "pd_adjusted", "pd_final", "watchlist_flag",
                "default_horizon_months", "pd_model_name", "as_of_date")


def align_feed(cash: DataFrame | None, prop_layer: DataFrame | None,
               property_model_name: str = "property_pd_scorecard", horizon: int = 12) -> DataFrame:
    """Both final layers aligned to one 15-column schema and stacked; either side may be absent."""
    parts = []
    if cash is not None:
        parts.append(cash.select(
            F.lit("cashflow").alias("pd_model_stream"), "facility_id", "borrower_id",
            F.col("product_family").alias("product_type"), F.col("canonical_industry").alias("industry"),
            F.lit(None).cast("string").alias("property_segment"), "score_band", "pd_grade", "pd_raw", "pd_adjusted",
            "pd_final", F.col("watchlist_flag").cast("boolean").alias("watchlist_flag"),
            F.col("default_horizon_months").cast("int"), "pd_model_name", F.col("as_of_date").cast("date")))
    if prop_layer is not None:
        parts.append(prop_layer.select(
            F.lit("property").alias("pd_model_stream"), "facility_id", "borrower_id", "product_type",
            F.lit(None).cast("string").alias("industry"), "property_segment", "score_band", "pd_grade", "pd_raw",
            "pd_adjusted", "pd_final", (F.col("watchlist_flag") == 1).alias("watchlist_flag"),
            F.lit(horizon).cast("int").alias("default_horizon_months"),
            F.lit(property_model_name).alias("pd_model_name"), F.to_date("as_of_date").alias("as_of_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FEED_COLUMNS)


def combined_pd_feed(spark, data_dir):
    return align_feed(cashflow.final_layer(spark, data_dir), prop.final_layer(spark, data_dir))


def portfolio_kpis(feed: DataFrame) -> DataFrame:
    agg = feed.rollup("pd_model_stream").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facilities"), F.avg("pd_final").alias("mean_pd_final"),
        F.count_distinct("product_type").alias("products"))
    return agg.select(F.when(F.col("_gid") == 1, F.lit("all")).otherwise(F.col("pd_model_stream"))
                      .alias("pd_model_stream"), "facilities", "mean_pd_final", "products")


def combined_portfolio_kpis(spark, data_dir):
    return portfolio_kpis(combined_pd_feed(spark, data_dir))


def combined_rating_run(spark, data_dir, output_dir: str | None = None):
    """Run both lines, write the combined feed and its indicators, return the feed as stored."""
    out = output_dir or run_folder(spark, "combined_rating_run")
    cashflow.cashflow_rating_run(spark, data_dir, f"{out}/cashflow")
    prop.property_rating_run(spark, data_dir, f"{out}/property")
    feed = align_feed(spark.read.parquet(f"{out}/cashflow/final_pd_layer"),
                      spark.read.parquet(f"{out}/property/final_pd_layer"))
    write_table(feed, f"{out}/combined_pd_feed")
    stored = spark.read.parquet(f"{out}/combined_pd_feed")
    write_table(portfolio_kpis(stored), f"{out}/combined_portfolio_kpis")
    return stored
