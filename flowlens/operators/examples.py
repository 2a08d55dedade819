"""Repeated training examples as one weighted row each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import LABEL, LINE_ID, MIXED_FEATURES


def distinct_examples(rows: DataFrame, key: str = LINE_ID, features: Sequence[str] = MIXED_FEATURES,
                      label: str = LABEL) -> DataFrame:
    """One row for each set of rows that agree in ``features`` and ``label``.

    ``key`` is the smallest of the set, ``n`` its size and ``n_conflicting`` the rows with the
    same features but another label.  Numbers are compared by value, so 0 and -0 are the same,
    and texts exactly.  Repeats are counted before the shuffle; the second step only sees the
    different labels of each set of features.
    """
    alike = rows.groupBy(*features, label).agg(F.min(key).alias(key), F.count("*").alias("n"))
    same_features = Window.partitionBy(*features)
    return alike.select(key, *features, label, "n", (F.sum("n").over(same_features) - F.col("n")).alias("n_conflicting"))
