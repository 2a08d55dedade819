"""Bursts of attack connections as incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import LABEL

#: The longest pause within an incident, in microseconds: ten minutes.
GAP = 600_000_000


def attack_incidents(conns: DataFrame, gap: int = GAP) -> DataFrame:
    """``dst_addr, label, first_start, last_start, n_connections, n_sources`` of each incident.

    ``conns`` has one row per connection with ``dst_addr``, ``src_addr``, ``label`` and
    ``start_ts``.  Connections to a host with the same label belong together as long as each
    starts at most ``gap`` microseconds after the one before.  Those within one stretch of
    length ``gap`` always do, so they are counted before any are put in order: a task
    sees the stretches of a host, not its connections.
    """
    host = ["dst_addr", LABEL]
    at = F.unix_micros("start_ts")
    sources = conns.groupBy(*host, F.floor(at / max(gap, 1)).alias("stretch"), "src_addr").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy(*host).orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    stretches = (sources.groupBy(*host, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                 .withColumn("begins", begins)
                 .select(*host, "stretch", F.max(F.when(F.col("begins"), F.col("first"))).over(in_order).alias("incident")))
    return sources.join(stretches, [*host, "stretch"]).groupBy(*host, "incident", "src_addr").agg(
        F.max("last").alias("last"), F.sum("n").alias("n")).groupBy(*host, "incident").agg(
        F.max("last").alias("last"), F.sum("n").alias("n_connections"), F.count("*").alias("n_sources")).select(
        *host, F.timestamp_micros("incident").alias("first_start"), F.timestamp_micros("last").alias("last_start"),
        "n_connections", "n_sources")
