"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of edges (a long, b long): node, component.

    Each pass hangs every node's larger neighbours on its smallest neighbour,
    then every node's smaller neighbours likewise, which at least halves long
    chains. It ends when every tree is a star. Nodes without edges, or with
    edges to themselves only, are absent from the result. Each pass is stored,
    so a lost executor repeats one pass at most.
    """
    links = reliable_checkpoint(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        parents = links.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        unfinished = parents.where("n > 1").select("a").limit(1).unionAll(
            links.select("b").join(links.select(F.col("a").alias("b")), "b", "left_semi").limit(1))
        if unfinished.isEmpty():
            break
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = reliable_checkpoint(smaller.unionAll(lowest.withColumnRenamed("m", "b")).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
