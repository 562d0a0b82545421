"""Judge web captures by the block lists that were in force when they were fetched.

List entries are dated changes: a domain or address is put on a list or taken
off it. They become validity intervals, and every capture is compared with the
interval that holds at its fetch time, never with a later list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def list_intervals(changes: DataFrame) -> DataFrame:
    """When each target was listed: target, valid_from and valid_to (exclusive; null while it still is).

    changes has target, listed (true: put on, false: taken off) and dated. Of
    several changes at one instant, being listed wins. Changes without target,
    state or date are ignored, as are those that change nothing.
    """
    at = changes.where("target IS NOT NULL AND listed IS NOT NULL AND dated IS NOT NULL").groupBy(
        F.lower(F.trim("target")).alias("target"), "dated").agg(F.max("listed").alias("listed"))
    by_date = Window.partitionBy("target").orderBy("dated")
    turns = at.withColumn("before", F.lag("listed").over(by_date)).where("before IS NULL OR before != listed")
    return (turns.withColumn("valid_to", F.lead("dated").over(by_date)).where("listed")
            .select("target", F.col("dated").alias("valid_from"), "valid_to"))


def url_targets(url: Column) -> Column:
    """What a list may name to hit a URL: its host, each parent domain, and its host with each leading part of its path."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"[?#].*$", ""), r"^[^/@]*@", "")
    host = F.regexp_replace(F.split_part(rest, F.lit("/"), F.lit(1)), r"(:\d*|\.)$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_replace(rest, r"^[^/]*/?", ""), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda k: F.concat_ws("/", host, F.when(k > 0, F.array_join(F.slice(steps, 1, k), "/"))))
    return F.array_distinct(F.concat(parents, paths))


def check_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture (a struct of all columns of captures), and whether its URL was listed when it was fetched.

    captures needs url and fetched_at. blocked_by is the longest target in
    force, listed_since the start of its interval; both are null for a clean
    capture. Captures without URL or time are never blocked. Intervals are cut
    at month ends, so that target and month are a plain join key: a popular
    host is split like any skewed key, and a long history is met one month at a
    time.
    """
    intervals = list_intervals(changes)
    fetched = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    latest = F.lit(fetched.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    months = F.sequence(F.date_trunc("month", "valid_from"), F.date_trunc("month", F.least("valid_to", latest)),
                        F.expr("INTERVAL 1 MONTH"))
    monthly = intervals.where(F.col("valid_from") <= latest).withColumn("month", F.explode(months))
    asked = fetched.withColumn("month", F.date_trunc("month", "fetched_at")).withColumn("target", F.explode(url_targets(F.col("url"))))
    hits = (asked.join(monthly, ["target", "month"]).where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
            .groupBy("url", "fetched_at")
            .agg(F.max(F.struct(F.length("target").alias("n"), "target", "valid_from")).alias("hit")))
    given = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), F.struct("*").alias("capture"))
    return given.join(hits, (F.col("_url") == F.col("url")) & (F.col("_at") == F.col("fetched_at")), "left").select(
        "capture", F.col("hit").isNotNull().alias("blocked"), F.col("hit.target").alias("blocked_by"),
        F.col("hit.valid_from").alias("listed_since"))
