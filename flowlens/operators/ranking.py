"""Distributed dense ranking (1, 2, 3, ... with no gaps or shared ranks).

A window with no partition would move every row into one task.  Instead the
rows are range-partitioned by the sort order, each row takes its index within
its partition, and a small table of the rows that each partition holds of each
group turns local indexes into ranks.  The sorted frame is checkpointed first
so that the sizes and the final pass see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

_ROW = "_row_id"
_PART = "_part"


def dense_rank_rows(df: DataFrame, order_by: Sequence[Column], name: str = "rank",
                    partition_by: Sequence[str] = (), kind: str = "int",
                    size: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` must order rows totally (break every tie), so positions are
    deterministic.  With ``partition_by``, positions restart at 1 in each group.
    ``kind`` is the type of the positions; ``size`` names a column for the
    number of rows in the group.
    """
    keys = list(partition_by)
    part = F.shiftright(F.col(_ROW), 33)
    pinned = materialize(
        df.orderBy(*keys, *order_by).withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, part), keep_in_memory=False)
    # as rows are sorted by group, this has a row a partition and a row a group at most
    pieces = pinned.groupBy(_PART, *keys).agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first"))
    before = (Window.partitionBy(*keys).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(
        F.col(_PART).alias("_piece"), *[F.col(k).alias(f"_group_{k}") for k in keys], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_rows"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys],
                  F.col(_PART) == F.col("_piece"))
    # without groups there is one row a partition, however much data there is
    numbered = pinned.join(offsets if keys else F.broadcast(offsets), same).withColumn(
        name, (F.col("_offset") + F.col(_ROW) - F.col("_first") + 1).cast(kind))
    if size:
        numbered = numbered.withColumn(size, F.col("_rows"))
    return numbered.drop(_ROW, _PART, *offsets.columns)
