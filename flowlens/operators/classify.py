"""Binary classifiers of connections: linear SVM, logistic regression, trees.

Only model-sized state (weights, a tree) ever reaches the driver.  The linear
SVM is fitted here as full-batch subgradient descent: the training rows are
packed once, each step is one pass over them, and its 38 sums plus a count
come back to the driver.
Logistic regression and trees use ``pyspark.ml``; linear models are scored by
a plain column expression rather than a vector UDF.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.vectors import dot
from flowlens.operators.points import pack_points, unpack_points
from flowlens.session import scratch_path

# Executors run the gradient's function without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinearModel:
    """Weights of a linear model without intercept, in feature order."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    steps: int = 0

    def margin(self) -> Column:
        return dot(self.features, self.weights)

    def weight_table(self, spark) -> DataFrame:
        rows = [(i, f, float(w), int(self.steps))
                for i, (f, w) in enumerate(zip(self.features, self.weights))]
        return spark.createDataFrame(rows, "position int, feature string, weight double, steps int")


def positive_margin(margin: Column) -> Column:
    """1.0 when the margin is strictly positive, else 0.0."""
    return F.when(margin > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0))


def positive_probability(margin: Column) -> Column:
    """1.0 when the logistic probability 1/(1+exp(-margin)) exceeds 0.5 strictly."""
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def fit_linear_svm(train: DataFrame, features: Sequence[str], target: str = "target",
                   iterations: int = 10, step: float = 1.0, reg_param: float = 0.01,
                   tolerance: float = 0.001) -> LinearModel:
    """Linear SVM by full-batch subgradient steps on L2-regularized hinge loss.

    With ``s = 2*target - 1`` and ``w_0 = 0``, step ``t`` computes
    ``g = mean over rows of (-s*x if s*(w.x) < 1 else 0)`` and sets
    ``w_t = w_(t-1) * (1 - step*reg/sqrt(t)) - step*g/sqrt(t)``.  From the
    second step on it stops once ``|w_t - w_(t-1)| < tolerance * max(|w_t|, 1)``.
    No intercept; every step uses every training row, so the fit is
    deterministic.
    """
    features = tuple(features)
    d = len(features)
    signed = train.withColumn("_s", F.lit(2.0) * F.col(target).cast("double") - F.lit(1.0))
    packed = pack_points(signed, [*features, "_s"])
    w = [0.0] * d
    steps = 0
    for t in range(1, iterations + 1):
        n, total = _hinge_gradient(packed, w)
        if n == 0:
            break
        grad = [g / n for g in total]
        root = math.sqrt(t)
        shrink = 1.0 - (step * reg_param) / root
        new = [wj * shrink - (step * gj) / root for wj, gj in zip(w, grad)]
        steps = t
        diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
        norm = math.sqrt(sum(a * a for a in new))
        w = new
        if t >= 2 and diff < tolerance * max(norm, 1.0):
            break
    return LinearModel(features, tuple(w), steps)


def _hinge_gradient(packed: DataFrame, w: Sequence[float]) -> tuple[int, list[float]]:
    """Row count, and per feature the sum of ``-s*x`` over the rows with ``s*(w.x) < 1``.

    ``s`` is the last coordinate of each packed point.  ``w.x`` is added in feature order.
    """
    d = len(w)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(d)
        for pdf in batches:
            if pdf.empty:
                continue
            points = unpack_points(pdf, d + 1)
            s = points[:, d]
            margin = np.zeros(len(points))
            for j in range(d):
                margin += points[:, j] * w[j]
            active = s * margin < 1.0
            n += len(points)
            total -= (points[active, :d] * s[active, None]).sum(axis=0)
        yield pd.DataFrame([[n, *total]], columns=["n", *[f"g{j}" for j in range(d)]])

    schema = ", ".join(["n long", *[f"g{j} double" for j in range(d)]])
    row = packed.mapInPandas(partials, schema).agg(
        F.sum("n").alias("n"), *[F.sum(f"g{j}").alias(f"g{j}") for j in range(d)]).first()
    return int(row["n"] or 0), [row[f"g{j}"] for j in range(d)] if row["n"] else []


def assemble(df: DataFrame, features: Sequence[str], out: str = "_features",
             categorical: dict[str, int] | None = None) -> DataFrame:
    """Add a vector column ``out``; categorical features get nominal metadata.

    ``categorical`` maps a feature to its number of categories, which trees
    read to make category-subset splits on it.
    """
    typed = df.withColumns({c: F.col(c).cast("double") for c in features})
    assembled = VectorAssembler(inputCols=list(features), outputCol=out,
                                handleInvalid="error").transform(typed)
    if not categorical:
        return assembled
    numeric = [{"idx": i, "name": c} for i, c in enumerate(features) if c not in categorical]
    nominal = [{"idx": i, "name": c, "num_vals": int(categorical[c])}
               for i, c in enumerate(features) if c in categorical]
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(features)}}
    return assembled.withMetadata(out, meta)


def binary_label_column(df: DataFrame, target: str = "target", out: str = "_label",
                        classes: int = 2) -> DataFrame:
    """Copy of the target 0, 1, ... marked as a label of so many classes for the estimators."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": classes, "name": out}}
    return df.withColumn(out, F.col(target).cast("double")).withMetadata(out, meta)


def fit_logistic(train: DataFrame, features: Sequence[str], target: str = "target",
                 max_iter: int = 100, tolerance: float = 1e-6) -> LinearModel:
    """Unregularized binary logistic regression without intercept (L-BFGS)."""
    data = binary_label_column(assemble(train, features), target)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, tol=tolerance,
                            fitIntercept=False, standardization=True, family="binomial")
    model = lr.fit(data)
    return LinearModel(tuple(features), tuple(float(x) for x in model.coefficients.toArray()),
                       int(model.summary.totalIterations) if model.hasSummary else 0)


def tree_bins(categorical: dict[str, int], max_bins: int) -> int:
    """Bins a tree needs: ``max_bins``, raised to cover the largest category count."""
    return max([max_bins, *categorical.values()]) if categorical else max_bins


def fit_decision_tree(train: DataFrame, features: Sequence[str], target: str = "target",
                      categorical: dict[str, int] | None = None, max_depth: int = 4,
                      max_bins: int = 100, seed: int = 42, classes: int = 2):
    """Gini tree over ``classes``; ``categorical`` features split by category subsets."""
    categorical = categorical or {}
    data = binary_label_column(assemble(train, features, categorical=categorical), target, classes=classes)
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="gini",
                                  maxDepth=max_depth, maxBins=tree_bins(categorical, max_bins),
                                  minInstancesPerNode=1, minInfoGain=0.0, seed=seed)
    return tree.fit(data)


def fit_random_forest(train: DataFrame, features: Sequence[str], target: str = "target",
                      num_trees: int = 3, max_depth: int = 4, max_bins: int = 32,
                      seed: int | None = None):
    """Bagged Gini trees; each node considers sqrt(#features) candidate features."""
    from flowlens.operators.sampling import fresh_seed

    data = binary_label_column(assemble(train, features), target)
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", featureSubsetStrategy="auto", bootstrap=True,
        subsamplingRate=1.0, seed=seed if seed is not None else fresh_seed())
    return forest.fit(data)


def tree_predictions(model, df: DataFrame, features: Sequence[str], out: str = "prediction",
                     categorical: dict[str, int] | None = None) -> DataFrame:
    """Add ``out``: the class of the leaf each row falls in."""
    assembled = assemble(df, features, categorical=categorical)
    model = model.copy()
    model.setFeaturesCol("_features").setPredictionCol(out)
    model.setRawPredictionCol("").setProbabilityCol("")
    return model.transform(assembled).drop("_features")


def forest_vote(model, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Add ``out``: the class most trees predict (a majority vote of their classes).

    ``pyspark.ml`` averages the trees' class probabilities instead, which can
    disagree with the vote; each tree here adds its own class column in the
    same projection, and the vote is their sum against half the tree count.
    """
    scored = assemble(df, features)
    votes = []
    for i, tree in enumerate(model.trees):
        col = f"_vote_{i}"
        tree.setFeaturesCol("_features").setPredictionCol(col)
        tree.setRawPredictionCol("").setProbabilityCol("")
        scored = tree.transform(scored)
        votes.append(F.col(col))
    total = votes[0]
    for v in votes[1:]:
        total = total + v
    majority = F.when(total * F.lit(2.0) > F.lit(float(len(votes))), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.withColumn(out, majority).drop("_features", *[f"_vote_{i}" for i in range(len(votes))])


def tree_structure(spark, model, features: Sequence[str]) -> DataFrame:
    """One row per node of a fitted tree, read from the model's saved node table.

    ``node_id`` numbers nodes in pre-order; a split node has ``feature`` and
    either ``threshold`` (values <= threshold go left) or ``left_categories``
    (codes that go left); every node has its majority ``prediction``, Gini
    ``impurity`` and class counts of its training rows.
    """
    path = scratch_path(spark, "tree-model")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    names = F.array(*[F.lit(f) for f in features])
    split = F.col("split")
    is_leaf = F.col("leftChild") < F.lit(0)
    categorical = split.getField("numCategories") >= F.lit(0)
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, split.getField("featureIndex")).cast("int").alias("feature_index"),
        F.when(~is_leaf, F.get(names, split.getField("featureIndex"))).alias("feature"),
        F.when(~is_leaf & ~categorical,
               F.get(split.getField("leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.when(~is_leaf & categorical,
               split.getField("leftCategoriesOrThreshold")).alias("left_categories"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.col("impurityStats").alias("class_counts"),
        F.when(~is_leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).cast("int").alias("right_child"),
    )
