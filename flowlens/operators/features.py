"""Feature projections: numeric vectors, binary targets and mixed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import binary_target
from flowlens.operators.records import example_rows, numeric_rows
from flowlens.schema import (
    CATEGORICAL_FEATURES, LABEL, MIXED_FEATURES, NORMAL_LABEL, NUMERIC_FEATURES, RECORD_ID,
)


def feature_array(features=NUMERIC_FEATURES):
    return F.array(*[F.col(c).cast("double") for c in features])


def numeric_features(conns: DataFrame, key: str = RECORD_ID) -> DataFrame:
    """``key, features``: the 38 numeric features of each numeric row, in order."""
    return numeric_rows(conns).select(key, feature_array().alias("features"))


def named_vectors(conns: DataFrame, key: str = RECORD_ID) -> DataFrame:
    """``key, label, features``: class name as stored (null allowed) and numeric vector."""
    return numeric_rows(conns).select(key, LABEL, feature_array().alias("features"))


def binary_labels(conns: DataFrame, key: str = RECORD_ID,
                  positive: str = NORMAL_LABEL) -> DataFrame:
    """``key, target``: 1.0 for exactly the positive class name, else 0.0."""
    return conns.where(F.col(LABEL).isNotNull()).select(
        key, binary_target(LABEL, positive).alias("target"))


def labeled_examples(conns: DataFrame, key: str = RECORD_ID,
                     positive: str = NORMAL_LABEL) -> DataFrame:
    """``key, target, features``: the input of the numeric classifiers."""
    return example_rows(conns).select(
        key, binary_target(LABEL, positive).alias("target"), feature_array().alias("features"))


def mixed_examples(encoded: DataFrame, key: str = RECORD_ID,
                   positive: str = NORMAL_LABEL) -> DataFrame:
    """``key, target, features``: the 41 fields in line order, categories as codes.

    ``encoded`` must carry ``<column>_code`` for each categorical field (see
    :func:`flowlens.operators.encoding.encode_categories`).
    """
    cols = [f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in MIXED_FEATURES]
    return example_rows(encoded).select(
        key, binary_target(LABEL, positive).alias("target"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
