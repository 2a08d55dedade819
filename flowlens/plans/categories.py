"""Which category of attack a connection belongs to: a tree over several classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.classify import fit_decision_tree, tree_predictions
from flowlens.operators.encoding import arities, category_dictionary, encode_categories
from flowlens.operators.sampling import hash_split
from flowlens.schema import CATEGORICAL_FEATURES, LABEL, LINE_ID, MIXED_FEATURES
from flowlens.session import materialize
from flowlens.sources.lines import typed_lines
from flowlens.sources.tables import read_attack_classes, read_lines


def category_report(lines: DataFrame, classes: DataFrame, seed: int = 42) -> DataFrame:
    """``category, n_train, n_test, n_predicted, n_correct`` of a depth-4 Gini tree.

    ``lines`` are typed lines and ``classes`` maps each ``label`` to its ``category``.  Lines
    with a label that it doesn't list are left out.  The tree is fitted on the training lines;
    every category has a row, also those without lines.
    """
    names = [r[0] for r in classes.select("category").distinct().orderBy("category").collect()]
    codes = F.create_map(*[part for i, name in enumerate(names) for part in (F.lit(name), F.lit(float(i)))])
    dictionary = category_dictionary(lines, CATEGORICAL_FEATURES)
    sizes = arities(dictionary, CATEGORICAL_FEATURES)
    known = lines.join(classes.select(LABEL, codes[F.col("category")].alias("target")), LABEL)
    features = [f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in MIXED_FEATURES]
    encoded = encode_categories(known, dictionary, CATEGORICAL_FEATURES, sizes).select(LINE_ID, "target", *features)
    data = materialize(hash_split(encoded, LINE_ID, seed=seed).drop("u"))
    arity = {f"{c}_code": sizes[c] for c in CATEGORICAL_FEATURES}
    train, test = data.where("is_train"), data.where("not is_train")
    trained = {r["target"]: r["n"] for r in train.groupBy("target").agg(F.count("*").alias("n")).collect()}
    counts = {}
    if trained:
        tree = fit_decision_tree(train, features, categorical=arity, classes=len(names))
        scored = tree_predictions(tree, test, features, categorical=arity)
        counts = {(r["target"], r["prediction"]): r["n"] for r in
                  scored.groupBy("target", "prediction").agg(F.count("*").alias("n")).collect()}
    data.unpersist()
    rows = [(name, trained.get(float(i), 0), sum(n for (truth, _), n in counts.items() if truth == i),
             sum(n for (_, said), n in counts.items() if said == i), counts.get((float(i), float(i)), 0))
            for i, name in enumerate(names)]
    return lines.sparkSession.createDataFrame(
        rows, "category string, n_train bigint, n_test bigint, n_predicted bigint, n_correct bigint")


def attack_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each category of attack is recognized on the test lines of ``conn_lines``."""
    return category_report(typed_lines(read_lines(spark, data_dir)), read_attack_classes(spark, data_dir))
