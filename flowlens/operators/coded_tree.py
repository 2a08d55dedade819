"""A decision tree kept together with the category codes that it was fitted on."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.classify import fit_decision_tree, tree_predictions
from flowlens.operators.encoding import arities, category_dictionary, encode_categories
from flowlens.schema import CATEGORICAL_FEATURES, MIXED_FEATURES

CODED_FEATURES = [f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in MIXED_FEATURES]


@dataclass(frozen=True)
class CodedTree:
    """A tree over the 41 mixed features and the dictionary of its categories."""

    model: DecisionTreeClassificationModel
    dictionary: DataFrame
    sizes: dict[str, int]

    def save(self, path: str) -> None:
        """Store tree and codes under ``path``; earlier ones are replaced."""
        self.dictionary.write.mode("overwrite").parquet(os.path.join(path, "codes"))
        self.model.write().overwrite().save(os.path.join(path, "tree"))

    def classify(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep``, ``has_unseen`` and ``prediction`` of rows with the 41 features.

        A category that is null or not in the dictionary counts as unseen and takes the
        code that the tree reserves for such values.
        """
        coded = with_unseen(rows, self.dictionary, self.sizes)
        return tree_predictions(self.model, coded, CODED_FEATURES, categorical=_code_counts(self.sizes)).select(
            *keep, "has_unseen", "prediction")


def _code_counts(sizes: dict[str, int]) -> dict[str, int]:
    return {f"{c}_code": sizes[c] + 1 for c in CATEGORICAL_FEATURES}


def with_unseen(rows: DataFrame, dictionary: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """``rows`` with category codes and ``has_unseen``: whether any of them is the extra code."""
    unseen = [F.col(f"{c}_code") == sizes[c] for c in CATEGORICAL_FEATURES]
    return encode_categories(rows, dictionary, CATEGORICAL_FEATURES, sizes).withColumn(
        "has_unseen", reduce(lambda a, b: a | b, unseen))


def fit_coded_tree(examples: DataFrame, target: str = "target") -> CodedTree:
    """A depth-4 Gini tree and its category codes, both from ``examples`` alone.

    ``examples`` must have rows and is read several times, so it should be materialized.
    """
    dictionary = category_dictionary(examples, CATEGORICAL_FEATURES)
    sizes = arities(dictionary)
    model = fit_decision_tree(encode_categories(examples, dictionary, CATEGORICAL_FEATURES, sizes), CODED_FEATURES,
                              target, categorical=_code_counts(sizes))
    return CodedTree(model, dictionary, sizes)


def load_coded_tree(spark: SparkSession, path: str) -> CodedTree:
    """The tree that :meth:`CodedTree.save` stored under ``path``."""
    dictionary = spark.read.parquet(os.path.join(path, "codes"))
    return CodedTree(DecisionTreeClassificationModel.load(os.path.join(path, "tree")), dictionary, arities(dictionary))
