"""Distinct weighted examples, correlations and the optimum of the logistic fit."""

from collections import Counter

import numpy as np
import pytest

from flowlens.operators.correlation import feature_correlations
from flowlens.operators.examples import distinct_examples
from flowlens.plans import lines, records
from flowlens.schema import LINE_FIELDS, NUMERIC_FEATURES


def test_distinct_examples_count_repeats_and_conflicts(spark, small_dir):
    rows = lines.valid_lines(spark, small_dir).collect()
    alike, features, first = Counter(), Counter(), {}
    for r in rows:
        fields = tuple(r[c] for c in LINE_FIELDS)
        alike[fields] += 1
        features[fields[:-1]] += 1
        first[fields] = min(first.get(fields, r["line_id"]), r["line_id"])
    got = {tuple(r[c] for c in LINE_FIELDS): r for r in lines.distinct_line_examples(spark, small_dir).collect()}
    assert got.keys() == alike.keys()
    for fields, r in got.items():
        assert (r["line_id"], r["n"], r["n"] + r["n_conflicting"]) == (first[fields], alike[fields], features[fields[:-1]])


def test_numbers_are_alike_by_value_and_texts_exactly(spark):
    rows = [(1, 0.0, "a", "x"), (2, -0.0, "a", "x"), (3, 0.0, "a ", "x"), (4, 0.0, "a", "X")]
    df = spark.createDataFrame(rows, "line_id long, v double, t string, label string")
    got = {tuple(r)[0]: (r["n"], r["n_conflicting"]) for r in distinct_examples(df, features=["v", "t"]).collect()}
    assert got == {1: (2, 1), 3: (1, 0), 4: (1, 2)}


def test_correlations_match_numpy(spark, small_dir):
    rows = np.array([r["features"] for r in records.numeric_features(spark, small_dir).collect()])
    with np.errstate(invalid="ignore", divide="ignore"):
        want = np.corrcoef(rows.T)
    got = records.feature_correlations(spark, small_dir).collect()
    assert len(got) == 703
    for r in got:
        i, j = NUMERIC_FEATURES.index(r["feature_a"]), NUMERIC_FEATURES.index(r["feature_b"])
        assert i < j
        constant = np.ptp(rows[:, i]) == 0 or np.ptp(rows[:, j]) == 0
        assert r["correlation"] is None if constant else r["correlation"] == pytest.approx(want[i, j], abs=1e-9)


def test_correlations_of_large_means_and_few_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    data = np.column_stack([x + 1e9, 1e9 - 2 * x + rng.normal(size=200), np.full(200, 0.1)])
    df = spark.createDataFrame(data.tolist(), "a double, b double, c double").repartition(5)
    got = [r["correlation"] for r in feature_correlations(df, ["a", "b", "c"]).collect()]
    assert got[0] == pytest.approx(np.corrcoef(data[:, 0], data[:, 1])[0, 1], abs=1e-6) and got[1:] == [None, None]
    assert [r["correlation"] for r in feature_correlations(df.limit(1), ["a", "b"]).collect()] == [None]


def test_logistic_weights_are_an_optimum(spark, small_dir):
    weights = np.array([r["weight"] for r in records.logistic_regression_weights(spark, small_dir).orderBy("position").collect()])
    train = records._split_examples(spark, small_dir).where("is_train").collect()
    x, y = np.array([[r[c] for c in NUMERIC_FEATURES] for r in train]), np.array([r["target"] for r in train])

    def loss(w):
        margin = x @ w
        return (np.logaddexp(0, margin) - y * margin).mean()

    # far below the loss without weights, and no small step along the gradient improves it much
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    slope = ((1 / (1 + np.exp(-np.clip(x @ weights, -500, 500))) - y) @ x / len(y)) / scale
    assert loss(weights) < 0.2 * loss(np.zeros(38)) and np.abs(slope).max() < 0.01
