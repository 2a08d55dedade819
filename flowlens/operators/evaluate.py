"""Holdout evaluation of scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correct_predictions(scored: DataFrame, truth: str = "target",
                        prediction: str = "prediction") -> DataFrame:
    """Scored rows whose prediction equals the truth."""
    return scored.where(F.col(truth) == F.col(prediction))


def accuracy_columns(truth: Column, prediction: Column, prefix: str = ""):
    """``n_test, n_correct, accuracy_pct`` aggregate columns (null pct when empty)."""
    n_test = F.count(F.lit(1))
    n_correct = F.count_if(truth == prediction)
    pct = F.try_divide(F.lit(100.0) * n_correct, n_test)
    return [n_test.alias(f"{prefix}n_test"), n_correct.alias(f"{prefix}n_correct"),
            pct.alias(f"{prefix}accuracy_pct")]


def accuracy(scored: DataFrame, truth: str = "target", prediction: str = "prediction",
             n_train: int | None = None) -> DataFrame:
    """One row: ``[n_train,] n_test, n_correct, accuracy_pct``."""
    out = scored.agg(*accuracy_columns(F.col(truth), F.col(prediction)))
    if n_train is not None:
        out = out.select(F.lit(n_train).cast("bigint").alias("n_train"), "*")
    return out
