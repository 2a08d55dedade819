"""Holdout experiments: split, fit on training rows, score test rows, count.

These work on any table that has a unique-ish key, a class-name column and
feature columns, so the same code serves typed records, parsed capture lines
and any stand-in table.  Rows go to training when ``u(key, 'split:<seed>:')
< train_fraction``.  Fitting and scoring are timed separately; scoring is one
aggregate pass that counts training rows, test rows and correct test rows.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import binary_target
from flowlens.operators.classify import (
    LinearModel, fit_decision_tree, fit_linear_svm, fit_logistic, fit_random_forest,
    forest_vote, positive_margin, positive_probability, tree_predictions,
)
from flowlens.operators.encoding import arities, category_dictionary, encode_categories
from flowlens.operators.sampling import hash_split
from flowlens.operators.scaling import fit_moments, standardized_columns
from flowlens.schema import LABEL, NORMAL_LABEL
from flowlens.session import materialize

METRICS_SCHEMA = "n_train bigint, n_test bigint, n_correct bigint, accuracy_pct double"


@dataclass
class HoldoutResult:
    """Counts of one holdout run, with its timings and fitted model."""

    n_train: int
    n_test: int
    n_correct: int
    accuracy_pct: float | None
    fit_seconds: float
    score_seconds: float
    model: object = field(default=None, repr=False)

    def metrics(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.n_train, self.n_test, self.n_correct, self.accuracy_pct)], METRICS_SCHEMA)


def split_counts(data: DataFrame, prediction: Column, truth: str = "target",
                 is_train: str = "is_train") -> dict:
    """Training rows, test rows and correct test rows in one aggregate pass."""
    test = ~F.col(is_train)
    row = data.agg(
        F.count_if(F.col(is_train)).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & (F.col(truth) == prediction)).alias("n_correct"),
    ).first()
    n_test = int(row["n_test"])
    n_correct = int(row["n_correct"])
    return {"n_train": int(row["n_train"]), "n_test": n_test, "n_correct": n_correct,
            "accuracy_pct": (100.0 * n_correct / n_test) if n_test else None}


def prepare_examples(df: DataFrame, key: str, columns: Sequence[str], label: str = LABEL,
                     positive: str = NORMAL_LABEL, seed: int = 42,
                     train_fraction: float = 0.7) -> DataFrame:
    """``key, target, is_train`` and ``columns``, for rows with a class name."""
    examples = df.where(F.col(label).isNotNull()).select(
        key, binary_target(label, positive).alias("target"), *columns)
    return hash_split(examples, key, seed=seed, train_fraction=train_fraction).drop("u")


def _timed(fn):
    start = time.perf_counter()
    out = fn()
    return out, time.perf_counter() - start


def _finish(data: DataFrame, prediction: Column, model, fit_seconds: float) -> HoldoutResult:
    counts, score_seconds = _timed(lambda: split_counts(data, prediction))
    data.unpersist()
    return HoldoutResult(**counts, fit_seconds=fit_seconds, score_seconds=score_seconds,
                         model=model)


def svm_holdout(df: DataFrame, key: str, features: Sequence[str], label: str = LABEL,
                standardize: bool = False, seed: int = 42, iterations: int = 10) -> HoldoutResult:
    """Linear SVM by subgradient steps; optional standardization fitted on all rows."""
    features = tuple(features)
    data = prepare_examples(df, key, features, label, seed=seed)
    if standardize:
        moments = fit_moments(df, features)
        data = data.select(key, "target", "is_train",
                           *standardized_columns(moments, prefix="_z"))
        features = tuple(f"_z{i}" for i in range(len(moments.features)))
    data = materialize(data)
    model, fit_seconds = _timed(lambda: fit_linear_svm(
        data.where(F.col("is_train")), features, iterations=iterations))
    return _finish(data, positive_margin(model.margin()), model, fit_seconds)


def logistic_holdout(df: DataFrame, key: str, features: Sequence[str], label: str = LABEL,
                     seed: int = 42) -> HoldoutResult:
    """Unregularized logistic regression without intercept."""
    data = materialize(prepare_examples(df, key, features, label, seed=seed))
    model, fit_seconds = _timed(lambda: fit_logistic(data.where(F.col("is_train")), features))
    return _finish(data, positive_probability(model.margin()), model, fit_seconds)


def forest_holdout(df: DataFrame, key: str, features: Sequence[str], label: str = LABEL,
                   seed: int = 42, forest_seed: int | None = None) -> HoldoutResult:
    """Three bagged Gini trees, scored by majority vote."""
    data = materialize(prepare_examples(df, key, features, label, seed=seed))
    model, fit_seconds = _timed(lambda: fit_random_forest(
        data.where(F.col("is_train")), features, seed=forest_seed))
    voted = forest_vote(model, data, features, out="_prediction")
    counts, score_seconds = _timed(lambda: split_counts(voted, F.col("_prediction")))
    data.unpersist()
    return HoldoutResult(**counts, fit_seconds=fit_seconds, score_seconds=score_seconds,
                         model=model)


def tree_holdout(df: DataFrame, key: str, features: Sequence[str], categorical: Sequence[str],
                 label: str = LABEL, seed: int = 42, reserve_unseen: bool = False,
                 max_bins: int = 100) -> HoldoutResult:
    """Depth-4 Gini tree; ``categorical`` columns become alphabetical codes.

    The dictionaries come from all rows of ``df``.  With ``reserve_unseen`` a
    null or unknown value gets its own extra category.
    """
    dictionary = category_dictionary(df, categorical)
    sizes = arities(dictionary, categorical)
    encoded = encode_categories(df, dictionary, categorical, sizes)
    coded = [f"{c}_code" if c in categorical else c for c in features]
    data = materialize(prepare_examples(encoded, key, coded, label, seed=seed))
    arity = {f"{c}_code": sizes[c] + (1 if reserve_unseen else 0) for c in categorical}
    model, fit_seconds = _timed(lambda: fit_decision_tree(
        data.where(F.col("is_train")), coded, categorical=arity, max_bins=max_bins))
    scored = tree_predictions(model, data, coded, out="_prediction", categorical=arity)
    counts, score_seconds = _timed(lambda: split_counts(scored, F.col("_prediction")))
    data.unpersist()
    return HoldoutResult(**counts, fit_seconds=fit_seconds, score_seconds=score_seconds,
                         model=model)


__all__ = ["HoldoutResult", "LinearModel", "split_counts", "prepare_examples", "svm_holdout",
           "logistic_holdout", "forest_holdout", "tree_holdout"]
