"""Choose the size of the random forest by cross-validation, and keep the chosen forest."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import unit_hash
from flowlens.operators.classify import fit_random_forest, forest_vote
from flowlens.plans.holdout import prepare_examples, split_counts
from flowlens.schema import LINE_ID, NUMERIC_FEATURES
from flowlens.session import materialize, output_path
from flowlens.sources.lines import typed_lines
from flowlens.sources.tables import read_lines

log = logging.getLogger(__name__)

SIZES = (3, 9, 27)
FOLDS = 3


@dataclass
class TunedForest:
    """Scores of each number of trees, where the best forest is stored, and its test accuracy."""

    scores: DataFrame
    path: str
    accuracy_pct: float | None

    def forest(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.path)


def tune_forest(lines: DataFrame, out: str, sizes: Sequence[int] = SIZES, folds: int = FOLDS, seed: int = 42,
                forest_seed: int | None = None) -> TunedForest:
    """Fit and score a forest of each size on folds of the training lines; store the best one at ``out``.

    Every training line is predicted once, by a forest that didn't see its fold.  The size
    with the most right predictions wins, the smaller one on ties; its forest is fitted again
    on all training lines.  Test lines only serve to report its accuracy.
    """
    spark = lines.sparkSession
    fold = F.floor(F.lit(folds) * unit_hash(LINE_ID, f"fold:{seed}:")).cast("int")
    data = materialize(prepare_examples(lines, LINE_ID, NUMERIC_FEATURES, seed=seed).withColumn("fold", fold))
    train = data.where("is_train")
    present = sorted(r["fold"] for r in train.select("fold").distinct().collect())
    results = []
    for size in sizes:
        n, correct = 0, 0
        for own in present:
            others, held = train.where(F.col("fold") != own), train.where(F.col("fold") == own)
            # lines of a single fold leave nothing to learn from but themselves
            forest = fit_random_forest(others if len(present) > 1 else held, NUMERIC_FEATURES, num_trees=size, seed=forest_seed)
            right = F.count_if(F.col("target") == F.col("prediction"))
            row = forest_vote(forest, held, NUMERIC_FEATURES).agg(F.count("*"), right).first()
            n, correct = n + row[0], correct + row[1]
        results.append((size, n, correct))
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    accuracy = None
    if present:
        forest = fit_random_forest(train, NUMERIC_FEATURES, num_trees=best, seed=forest_seed)
        forest.write().overwrite().save(out)
        accuracy = split_counts(forest_vote(forest, data, NUMERIC_FEATURES), F.col("prediction"))["accuracy_pct"]
    data.unpersist()
    log.info("forest of %d trees, accuracy on test lines %s%%, stored at %s", best, accuracy, out)
    scores = spark.createDataFrame(
        [(size, n, correct, 100.0 * correct / n if n else None, size == best) for size, n, correct in results],
        "n_trees int, n_scored bigint, n_correct bigint, accuracy_pct double, is_best boolean")
    return TunedForest(scores, out, accuracy)


def forest_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_trees, n_scored, n_correct, accuracy_pct, is_best`` over the training lines of ``conn_lines``."""
    return tune_forest(typed_lines(read_lines(spark, data_dir)), output_path(spark, "tuned_forest", data_dir)).scores
