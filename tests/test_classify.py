"""Linear SVM steps, linear scoring and the forest's majority vote."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.classify import (
    LinearModel, fit_linear_svm, fit_random_forest, forest_vote, positive_margin,
    positive_probability, tree_predictions,
)


def svm_by_hand(x, y, iterations=10, reg=0.01, tol=0.001):
    """The subgradient recurrence on numpy arrays, as a brute-force reference."""
    s = 2 * y - 1
    w = np.zeros(x.shape[1])
    steps = 0
    for t in range(1, iterations + 1):
        active = s * (x @ w) < 1
        g = (np.where(active[:, None], -s[:, None] * x, 0.0)).sum(axis=0) / len(y)
        new = w * (1 - reg / math.sqrt(t)) - g / math.sqrt(t)
        steps = t
        diff, norm = np.linalg.norm(new - w), np.linalg.norm(new)
        w = new
        if t >= 2 and diff < tol * max(norm, 1.0):
            break
    return w, steps


def test_svm_first_steps_by_hand(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (0.0, 1.0, 0.0)], "a double, b double, target double")
    one = fit_linear_svm(df, ["a", "b"], iterations=1)
    assert one.weights == pytest.approx((0.5, -0.5))
    two = fit_linear_svm(df, ["a", "b"], iterations=2)
    assert two.weights == pytest.approx((0.850018, -0.850018), abs=1e-6)


def test_svm_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4)) * [1.0, 3.0, 0.5, 0.0]
    y = (x[:, 0] + 0.3 * x[:, 1] > 0.2).astype(float)
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, target double")
    model = fit_linear_svm(df.repartition(3), ["a", "b", "c", "d"])
    expect, steps = svm_by_hand(x, y)
    assert model.steps == steps
    assert np.allclose(model.weights, expect, rtol=1e-9, atol=1e-12)


def test_zero_margin_predicts_attack(spark):
    model = LinearModel(("a", "b"), (1.0, -1.0))
    df = spark.createDataFrame([(2.0, 2.0), (3.0, 1.0)], "a double, b double")
    rows = df.select(positive_margin(model.margin()).alias("svm"),
                     positive_probability(model.margin()).alias("logistic")).collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0), (1.0, 1.0)]


def test_forest_vote_is_majority_of_tree_classes(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    rows = [(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, target double")
    features = ["a", "b", "c"]
    forest = fit_random_forest(df, features, seed=11)
    voted = {r["id"]: r["prediction"] for r in forest_vote(forest, df, features).collect()}
    per_tree = []
    for tree in forest.trees:
        scored = tree_predictions(tree, df, features, out="p")
        per_tree.append({r["id"]: r["p"] for r in scored.collect()})
    for i in voted:
        votes = sum(t[i] for t in per_tree)
        assert voted[i] == (1.0 if votes >= 2 else 0.0)
    assert df.where(F.col("target") == 1.0).count() > 0
