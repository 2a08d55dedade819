"""Feature moments and standardization.

The moments of all features come from one aggregate pass with map-side partial
aggregation; only 2 numbers per feature reach the driver.  Standardizing is
then a narrow projection with the moments as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.vectors import sql_double, sql_name
from flowlens.schema import NUMERIC_FEATURES


@dataclass(frozen=True)
class Moments:
    """Fitted scaler: row count, mean and sample deviation per feature."""

    features: tuple[str, ...]
    n: int
    means: tuple[float | None, ...]
    stddevs: tuple[float | None, ...]


def _moment_columns(features: Sequence[str]):
    cols = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        cols.append(F.avg(F.col(c).cast("double")).alias(f"mean_{i}"))
        cols.append(F.stddev_samp(F.col(c).cast("double")).alias(f"std_{i}"))
    return cols


def feature_moments(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """``position, feature, n, mean, stddev``: one row per feature, lazily.

    ``stddev`` divides by n - 1 and is null for fewer than two rows.
    """
    wide = df.agg(*_moment_columns(features))
    rows = ", ".join(f"{i}, '{c}', mean_{i}, std_{i}" for i, c in enumerate(features))
    return wide.selectExpr(
        "n", f"stack({len(features)}, {rows}) AS (position, feature, mean, stddev)"
    ).select(F.col("position").cast("int"), "feature", F.col("n").cast("bigint"),
             "mean", "stddev")


def fit_moments(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> Moments:
    """Collect the moments of ``features`` over ``df`` (one aggregate pass)."""
    row = df.agg(*_moment_columns(features)).first()
    return Moments(
        features=tuple(features),
        n=int(row["n"]),
        means=tuple(row[f"mean_{i}"] for i in range(len(features))),
        stddevs=tuple(row[f"std_{i}"] for i in range(len(features))),
    )


def standardized_columns(moments: Moments, prefix: str = "z_"):
    """``(x - mean) / stddev`` per feature, 0.0 when the deviation is 0 or null."""
    out = []
    for i, (c, m, s) in enumerate(zip(moments.features, moments.means, moments.stddevs)):
        if m is None or s is None or s == 0.0:
            out.append(F.expr(f"0.0D AS {prefix}{i}"))
        else:
            out.append(F.expr(f"(CAST({sql_name(c)} AS DOUBLE) - {sql_double(m)}) / {sql_double(s)}"
                              f" AS {prefix}{i}"))
    return out


def z_names(count: int, prefix: str = "z_") -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]
