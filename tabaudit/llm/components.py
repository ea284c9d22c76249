"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabaudit.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of links, for every node in ``links`` (a, b).

    Each round ties every node's neighbours to the smallest of them, first the larger ones and then
    the smaller ones, until every node points at its root.  Nodes are longs without nulls.
    """
    spark = links.sparkSession
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), spark, "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = materialize(small.select("e.*").where("a != b").distinct(), spark, "links")
        # Done when no node has two parents and no parent has one itself.
        chained = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        doubled = after.groupBy("a").count().where("count > 1").select("a")
        edges = after
        if chained.isEmpty() and doubled.isEmpty():
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
