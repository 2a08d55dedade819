"""Exact quantiles of columns too large to sort in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows

#: Half the width, as a share of the rows, of the band in which the quantile is looked for.
BAND = 0.001


def exact_quantile(rows: DataFrame, column: str, share: float) -> float | None:
    """The smallest value that at least ``share`` of the non-null values don't exceed.

    An approximate quantile narrows the search to a thin band of values.  Only its rows are
    sorted, over all tasks.  None if there are no values.
    """
    values = rows.select(F.col(column).alias("v")).where("v is not null")
    band = F.percentile_approx("v", [max(share - BAND, 0.0), min(share + BAND, 1.0)], round(10 / BAND))
    found = values.agg(F.count("*").alias("n"), band.alias("band")).first()
    if not found["n"]:
        return None
    low, high = found["band"]
    wanted = max(math.ceil(share * found["n"] - 1e-9), 1) - values.where(F.col("v") < low).count()
    ranked = dense_rank_rows(values.where(F.col("v").between(low, high)), [F.col("v")], "place", kind="long")
    return ranked.where(F.col("place") == wanted).first()["v"]
