"""Connected components of very large graphs as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.support import stored


def _is_done(rows: DataFrame) -> bool:
    """Whether all nodes of `rows` (v, m) hang on one node each, which hangs on none."""
    ends = rows.select("v", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        rows.select("m", F.lit(0), F.lit(1)))
    count = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return count.where("up > 1 or up = 1 and down = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of all nodes of `edges` (a, b).

    Alternates two steps that hang neighbours on their smallest neighbour until
    every component is a star; the number of rounds grows with the logarithm of
    its size, and is 0 for edges that form stars. Nodes of many edges stay
    spread: minima are aggregated before the shuffle, and only joins against one
    row per node follow. Nulls and loops are dropped.
    """
    rows = stored(edges.dropna(subset=["a", "b"]).select(
        F.greatest("a", "b").cast("long").alias("v"), F.least("a", "b").cast("long").alias("m")
    ).where("v > m").distinct(), "links")
    while not _is_done(rows):
        # Larger neighbours of each node move to the smallest one around it.
        both = rows.union(rows.select("m", "v"))
        least = both.groupBy("v").agg(F.min("m").alias("low")).select(
            "v", F.least("v", "low").alias("low"))
        rows = both.join(least, "v").where("m > v").select(F.col("m").alias("v"),
                                                          F.col("low").alias("m")).distinct()
        # Smaller neighbours of each node, and the node, move to the smallest.
        low = rows.groupBy("v").agg(F.min("m").alias("low"))
        moved = rows.join(low, "v").where("m > low").select(F.col("m").alias("v"),
                                                           F.col("low").alias("m"))
        rows = stored(moved.union(low.toDF("v", "m")).distinct(), "links")
    return rows.select(F.col("v").alias("node"), F.col("m").alias("component")).union(
        rows.select("m", "m").distinct())
