"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.work import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every node points its larger neighbours, then its smaller ones, at the
    smallest node it knows, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. The minima are written before
    they are joined, so that the links of a node with very many neighbours
    can be split over tasks.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = saved(both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least")), "least")
        large = (both.join(least, "high").filter("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        large = saved(large.filter("high <> low"), "links")
        least = saved(large.groupBy("high").agg(F.min("low").alias("least")), "least")
        joined = large.join(least, "high")
        small = saved(joined.filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                      .unionAll(least.select("high", F.col("least").alias("low"))).distinct(), "links")
        # Done when every node has one link and no node that is pointed at points on.
        heads = small.select(F.col("low").alias("high")).distinct()
        if small.count() == small.select("high").distinct().count() and small.join(heads, "high", "left_semi").isEmpty():
            break
        edges = small
    return small.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        small.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
