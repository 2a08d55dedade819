"""Traffic features of connections: what the same host and service saw shortly before.

Counts over the past need the rows before each connection, and one busy host can have a third
of all of them.  Its rows are therefore cut into stretches of time, or of connections, and each
stretch also gets the few rows before it that its own rows look back on.  A task holds a
stretch, never a host.  Counts are differences of running totals, so a row costs the same
however many others lie in its window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows
from flowlens.schema import RECORD_ID

#: How far back the host and service features look, in microseconds.
PAST_TIME = 2_000_000
#: How many connections to the host the others look back on, the connection itself included.
PAST_CONNECTIONS = 100
#: Length of a stretch: ten seconds, or so many connections.
STRETCH_TIME, STRETCH_CONNECTIONS = 10_000_000, 50_000


def trailing_counts(rows: DataFrame, key: str, at: str, back: int, stretch: int,
                    counts: dict[str, tuple[Sequence[str], Column]]) -> DataFrame:
    """Add counts of rows with the same ``key`` whose ``at`` is own ``at - back`` to own ``at``.

    ``counts`` gives for each new column further columns that the rows must have in common,
    and the condition that they must meet.  ``at`` is a whole number and ``stretch``, more than
    ``back``, the length of the pieces that one key is cut into.
    """
    own = F.floor(F.col(at) / stretch)
    reaches_on = F.pmod(F.col(at), F.lit(stretch)) >= stretch - back
    out = rows.withColumn("_stretch", F.explode(F.when(reaches_on, F.array(own, own + 1)).otherwise(F.array(own))))
    for name, (same, condition) in counts.items():
        window = Window.partitionBy(key, "_stretch", *same).orderBy(at)
        total = F.sum(F.when(condition, 1).otherwise(0))
        upto = total.over(window.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        before = total.over(window.rangeBetween(Window.unboundedPreceding, -back - 1))
        out = out.withColumn(name, upto - F.coalesce(before, F.lit(0)))
    return out.where(F.col("_stretch") == own).drop("_stretch")


def traffic_features(conns: DataFrame, key: str = RECORD_ID) -> DataFrame:
    """Counts and rates over the past two seconds and the past hundred connections to the host.

    ``conns`` has one row per connection with ``dst_addr``, ``service`` (null is a service of
    its own), ``flag`` and ``start_ts``.  Every set includes the connection itself, and those
    of equal time count for the first two seconds.
    """
    refused, unanswered, every = F.col("_refused"), F.col("_unanswered"), F.lit(True)
    rows = conns.select(key, "dst_addr", "service", F.unix_micros("start_ts").alias("_time"),
                        (F.col("flag") == "REJ").alias("_refused"),
                        F.col("flag").isin("S0", "S1", "S2", "S3").alias("_unanswered"))
    # One sequence for all hosts, one host after the other, so places in it are consecutive for each.
    # It comes first, as a sort computes its input twice.
    rows = dense_rank_rows(rows, [F.col("dst_addr"), F.col("_time"), F.col(key)], "_place", kind="long")
    rows = trailing_counts(rows, "dst_addr", "_time", PAST_TIME, STRETCH_TIME, {
        "_host": ([], every), "_host_s": ([], unanswered), "_host_r": ([], refused), "_both": (["service"], every)})
    rows = trailing_counts(rows, "service", "_time", PAST_TIME, STRETCH_TIME, {
        "_srv": ([], every), "_srv_s": ([], unanswered), "_srv_r": ([], refused)})
    rows = trailing_counts(rows, "dst_addr", "_place", PAST_CONNECTIONS - 1, STRETCH_CONNECTIONS, {
        "_last": ([], every), "_last_s": ([], unanswered), "_last_r": ([], refused), "_last_srv": (["service"], every)})

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.col(whole)

    columns = {
        "count": F.col("_host"), "srv_count": F.col("_srv"),
        "serror_rate": share("_host_s", "_host"), "srv_serror_rate": share("_srv_s", "_srv"),
        "rerror_rate": share("_host_r", "_host"), "srv_rerror_rate": share("_srv_r", "_srv"),
        "same_srv_rate": share("_both", "_host"), "srv_diff_host_rate": (F.col("_srv") - F.col("_both")) / F.col("_srv"),
        "dst_host_count": F.col("_last"), "dst_host_srv_count": F.col("_last_srv"),
        "dst_host_same_srv_rate": share("_last_srv", "_last"),
        "dst_host_serror_rate": share("_last_s", "_last"), "dst_host_rerror_rate": share("_last_r", "_last"),
    }
    return rows.select(key, *[value.cast("double").alias(name) for name, value in columns.items()])
