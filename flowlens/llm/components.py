"""Connected components of an edge table by repeated contraction onto smallest ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``src`` has one edge, and none of them is a ``dst``."""
    ends = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
            .union(edges.select("dst", F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 - into").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``src, dst``.

    Each step links every node to the smallest neighbour of its neighbourhood, first for
    its larger neighbours, then for its smaller ones, until only stars are left.  Smallest
    neighbours are pre-aggregated per task, and edges meet them in joins that split hot
    hubs.  Every step is checkpointed, so a lost executor repeats one step at most.
    """
    current = materialize(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        keep_in_memory=False)
    while not _only_stars(current):
        both = current.union(current.select("dst", "src"))
        smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (current.select(F.col("dst").alias("at"), F.col("src").alias("far"))
                 .join(smallest, F.col("at") == smallest["src"]).select(F.col("far").alias("src"), "low")
                 .union(smallest.select("src", "low"))
                 .where("src != low").withColumnRenamed("low", "dst").distinct())
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(lowest.select("src", "low")).where("src != dst").distinct())
        current = materialize(small, keep_in_memory=False)
    return (current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(current.select("dst", "dst").distinct()))
