"""Jobs over the typed connection records (``conn_records``).

Every job reads the record table from ``data_dir`` and first keeps one row per
connection id, because sensors redeliver records.  Spark prunes the scan to
the columns a job uses and deduplicates with a map-side partial aggregate, so
a connection delivered many times costs one row per input task in the shuffle.

Examples are records with a class name and all 38 numeric features; a record
trains when ``u(conn_id, 'split:42:') < 0.7``.  Clustering works on the
standardized numeric rows (moments over all numeric rows, labelled or not).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import kmeans_salt
from flowlens.functions.text import binary_target
from flowlens.operators import classify, cluster, traffic
from flowlens.operators.cluster_store import StoredClusters, flag_unusual, load_clusters
from flowlens.operators.correlation import feature_correlations as correlations
from flowlens.operators.encoding import (
    arities, category_arity as arity_table, category_dictionary as dictionary_of,
    encode_categories as encode,
)
from flowlens.operators.evaluate import correct_predictions
from flowlens.operators.features import (
    binary_labels, labeled_examples as labeled, mixed_examples as mixed,
    named_vectors as named, numeric_features as numeric,
)
from flowlens.operators.profiling import (
    category_counts, ranking, series_distance as distance_of_series, unknown_values,
    value_counts,
)
from flowlens.operators.quantile import exact_quantile
from flowlens.operators.records import all_present, connections
from flowlens.operators.sampling import (
    fresh_seed, hash_sample, hash_split, random_sample, random_split,
)
from flowlens.operators.scaling import (
    feature_moments as moments_table, fit_moments, standardized_columns, z_names,
)
from flowlens.schema import (
    CATEGORICAL_FEATURES, LABEL, MIXED_FEATURES, NUMERIC_FEATURES, RECORD_ID,
)
from flowlens.session import materialize, output_path, store
from flowlens.sources.sinks import write_table
from flowlens.sources.tables import (
    read_attack_classes, read_records, read_service_catalog,
)

KEY = RECORD_ID
SEED = 42
DEFAULT_K = 10


def _conns(spark: SparkSession, data_dir: str, columns=None, where=None) -> DataFrame:
    """One row per connection id, with ``columns``, among the records that pass ``where``.

    Copies of a connection are identical, so filtering before deduplication
    keeps the same connections as filtering after it, while the filter reaches
    the Parquet scan and the shuffle carries only the rows that pass.
    """
    rows = read_records(spark, data_dir)
    if where is not None:
        rows = rows.where(where)
    return connections(rows, KEY, columns)


def _numeric(spark: SparkSession, data_dir: str, columns=NUMERIC_FEATURES) -> DataFrame:
    """Numeric rows: connections whose 38 features are all present."""
    return _conns(spark, data_dir, columns, all_present(NUMERIC_FEATURES))


EXAMPLE_COLUMNS = (LABEL, *NUMERIC_FEATURES)


def _examples(spark: SparkSession, data_dir: str, columns=EXAMPLE_COLUMNS) -> DataFrame:
    """Examples: numeric rows with a class name."""
    return _conns(spark, data_dir, columns, all_present([LABEL, *NUMERIC_FEATURES]))


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dictionary of all records; copies do not change distinct values."""
    return dictionary_of(read_records(spark, data_dir).select(*CATEGORICAL_FEATURES))


# ---------------------------------------------------------------- cleaning

def dedup_conn_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the records with one row per connection id and return the written table."""
    out = out or output_path(spark, "conn_records_dedup", data_dir)
    write_table(_conns(spark, data_dir), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- profiles

def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n``: connections per exact class name (null is its own row)."""
    return value_counts(_conns(spark, data_dir, [LABEL]).select(LABEL), LABEL)


def label_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, rank``: class names from most to least frequent, ties by name."""
    return ranking(label_counts(spark, data_dir), LABEL)


def label_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, n``: connections per attack category of the class taxonomy."""
    return category_counts(label_counts(spark, data_dir), read_attack_classes(spark, data_dir))


def unknown_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """``service, n``: service values the catalog does not list, with connection counts."""
    conns = _conns(spark, data_dir, ["service"], F.col("service").isNotNull()).select("service")
    return unknown_values(conns, "service", read_service_catalog(spark, data_dir), "service")


def series_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_pairs, distance``: Euclidean distance of bytes sent and received per connection."""
    both = F.col("src_bytes").isNotNull() & F.col("dst_bytes").isNotNull()
    return distance_of_series(_conns(spark, data_dir, ["src_bytes", "dst_bytes"], both),
                              "src_bytes", "dst_bytes")


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 host and service features of each connection, from the connections before it."""
    return traffic.traffic_features(_conns(spark, data_dir, ["dst_addr", "service", "flag", "start_ts"]), KEY)


# ---------------------------------------------------------------- splits and samples

def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``conn_id, u, is_train`` for every connection id."""
    ids = read_records(spark, data_dir).select(KEY).distinct()
    return hash_split(ids, KEY, seed=seed).select(KEY, "u", "is_train")


def split_label_counts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``is_train, target, n``: class balance on each side of the split."""
    ex = hash_split(_examples(spark, data_dir, [LABEL]).select(KEY, LABEL), KEY, seed=seed)
    return ex.groupBy("is_train", binary_target(LABEL).alias("target")).agg(
        F.count(F.lit(1)).alias("n"))


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, is_train`` drawn independently per example, seed free."""
    return random_split(_examples(spark, data_dir, []), KEY).select(KEY, "is_train")


def sample_assignments(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``conn_id, v``: the reproducible 5% sample of numeric rows."""
    rows = _numeric(spark, data_dir, [])
    return hash_sample(rows, KEY, fraction=0.05, seed=seed).select(KEY, "v")


def random_sample_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id``: a seed-free Bernoulli 5% sample of numeric rows."""
    rows = _numeric(spark, data_dir, [])
    return random_sample(rows, KEY, fraction=0.05)


# ---------------------------------------------------------------- features

def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_labels(_conns(spark, data_dir, [LABEL], F.col(LABEL).isNotNull()), KEY)


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric(_numeric(spark, data_dir), KEY)


def named_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return named(_numeric(spark, data_dir, EXAMPLE_COLUMNS), KEY)


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled(_examples(spark, data_dir), KEY)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column, value, code`` over all connections."""
    return _dictionary(spark, data_dir)


def category_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    return arity_table(category_dictionary(spark, data_dir))


def _encoded(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """``rows`` (default: all connections) with codes from the dictionary of all records."""
    dictionary = _dictionary(spark, data_dir)
    sizes = arities(dictionary)
    rows = rows if rows is not None else _conns(spark, data_dir, CATEGORICAL_FEATURES)
    return encode(rows, dictionary, CATEGORICAL_FEATURES, sizes), sizes


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, protocol_code, service_code, flag_code``."""
    encoded, _ = _encoded(spark, data_dir)
    return encoded.select(KEY, F.col("protocol_type_code").alias("protocol_code"),
                          F.col("service_code"), F.col("flag_code"))


def mixed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, _ = _encoded(spark, data_dir,
                          _examples(spark, data_dir, (*EXAMPLE_COLUMNS, *CATEGORICAL_FEATURES)))
    return mixed(encoded, KEY)


# ---------------------------------------------------------------- scaling

def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, feature, n, mean, stddev`` over the numeric rows."""
    return moments_table(_numeric(spark, data_dir))


def standardized(spark: SparkSession, data_dir: str, keep_label: bool = False):
    """``conn_id, z_0..z_37`` of the numeric rows, and their moments.

    The numeric rows are stored once as a table; ``z`` is a projection over it.
    """
    columns = [LABEL, *NUMERIC_FEATURES] if keep_label else list(NUMERIC_FEATURES)
    rows = store(_numeric(spark, data_dir, columns))
    moments = fit_moments(rows)
    z = rows.select(KEY, *([LABEL] if keep_label else []), *standardized_columns(moments))
    return z, moments


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, z``: the 38 standardized features of each numeric row."""
    z, moments = standardized(spark, data_dir)
    return z.select(KEY, F.array(*z_names(len(moments.features))).alias("z"))


# ---------------------------------------------------------------- linear SVM

def _split_examples(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    ex = _examples(spark, data_dir).select(KEY, LABEL, *NUMERIC_FEATURES)
    ex = ex.withColumn("target", binary_target(LABEL))
    return hash_split(ex, KEY, seed=seed).drop("u")


def fit_svm(spark: SparkSession, data_dir: str, seed: int = SEED) -> classify.LinearModel:
    """The linear SVM on unscaled training examples."""
    train = _split_examples(spark, data_dir, seed).where(F.col("is_train"))
    return classify.fit_linear_svm(train, NUMERIC_FEATURES)


def linear_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, feature, weight, steps`` of the unscaled linear SVM."""
    return fit_svm(spark, data_dir).weight_table(spark)


def linear_svm_predictions(spark: SparkSession, data_dir: str,
                           model: classify.LinearModel | None = None) -> DataFrame:
    """``conn_id, target, margin, prediction`` for every test example."""
    model = model or fit_svm(spark, data_dir)
    test = _split_examples(spark, data_dir).where(~F.col("is_train"))
    margin = model.margin()
    return test.select(KEY, "target", margin.alias("margin"),
                       classify.positive_margin(margin).alias("prediction"))


def svm_correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows whose prediction equals the truth."""
    return correct_predictions(linear_svm_predictions(spark, data_dir)).select(
        KEY, "target", "prediction")


def svm_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_train, n_test, n_correct, accuracy_pct`` of the unscaled linear SVM."""
    model = fit_svm(spark, data_dir)
    split = _split_examples(spark, data_dir)
    prediction = classify.positive_margin(model.margin())
    test = ~F.col("is_train")
    return split.agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & (F.col("target") == prediction)).alias("n_correct"),
    ).select("n_train", "n_test", "n_correct",
             F.try_divide(F.lit(100.0) * F.col("n_correct"), F.col("n_test")).alias("accuracy_pct"))


def _standardized_split(spark: SparkSession, data_dir: str, seed: int = SEED):
    """Training/test examples with z features; moments over all numeric rows."""
    moments = fit_moments(_numeric(spark, data_dir))
    ex = _examples(spark, data_dir).select(KEY, binary_target(LABEL).alias("target"),
                                    *standardized_columns(moments))
    return hash_split(ex, KEY, seed=seed).drop("u"), moments


def fit_standardized_svm(spark: SparkSession, data_dir: str):
    split, moments = _standardized_split(spark, data_dir)
    z = z_names(len(NUMERIC_FEATURES))
    model = classify.fit_linear_svm(split.where(F.col("is_train")), z)
    return model, split


def standardized_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, feature, weight, steps`` of the SVM on standardized features."""
    model, _ = fit_standardized_svm(spark, data_dir)
    named_model = classify.LinearModel(NUMERIC_FEATURES, model.weights, model.steps)
    return named_model.weight_table(spark)


def score_unlabelled_connections(spark: SparkSession, data_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Predict normal (1.0) or attack (0.0) for connections without a class name.

    The predictions are written as a table at ``out``; the written table is returned.
    """
    model = fit_svm(spark, data_dir)
    rows = _conns(spark, data_dir, NUMERIC_FEATURES,
                  F.col(LABEL).isNull() & all_present(NUMERIC_FEATURES))
    margin = model.margin()
    scored = rows.select(KEY, margin.alias("margin"),
                         classify.positive_margin(margin).alias("prediction"))
    out = out or output_path(spark, "unlabelled_predictions", data_dir)
    write_table(scored, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- logistic regression

def fit_logistic_model(spark: SparkSession, data_dir: str) -> classify.LinearModel:
    train = materialize(_split_examples(spark, data_dir).where(F.col("is_train")))
    try:
        return classify.fit_logistic(train, NUMERIC_FEATURES)
    finally:
        train.unpersist()


def logistic_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, feature, weight, steps`` of the logistic regression (no intercept)."""
    return fit_logistic_model(spark, data_dir).weight_table(spark)


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, target, prediction`` for every test example."""
    model = fit_logistic_model(spark, data_dir)
    test = _split_examples(spark, data_dir).where(~F.col("is_train"))
    return test.select(KEY, "target",
                       classify.positive_probability(model.margin()).alias("prediction"))


# ---------------------------------------------------------------- trees

def _tree_inputs(spark: SparkSession, data_dir: str, seed: int = SEED):
    """Mixed examples split for the tree; codes from the dictionary of all connections."""
    encoded, sizes = _encoded(spark, data_dir,
                              _examples(spark, data_dir, (*EXAMPLE_COLUMNS, *CATEGORICAL_FEATURES)))
    coded = [f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in MIXED_FEATURES]
    ex = encoded.select(KEY, binary_target(LABEL).alias("target"), *coded)
    split = materialize(hash_split(ex, KEY, seed=seed).drop("u"))
    arity = {f"{c}_code": sizes[c] + 1 for c in CATEGORICAL_FEATURES}
    return split, coded, arity


def fit_tree(spark: SparkSession, data_dir: str):
    split, coded, arity = _tree_inputs(spark, data_dir)
    model = classify.fit_decision_tree(split.where(F.col("is_train")), coded, categorical=arity)
    return model, split, coded, arity


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, target, prediction`` of the depth-4 Gini tree for every test example."""
    model, split, coded, arity = fit_tree(spark, data_dir)
    test = split.where(~F.col("is_train"))
    return classify.tree_predictions(model, test, coded, categorical=arity).select(
        KEY, "target", "prediction")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree, one row per node (see :func:`classify.tree_structure`)."""
    model, split, _, _ = fit_tree(spark, data_dir)
    nodes = classify.tree_structure(spark, model, MIXED_FEATURES)
    split.unpersist()
    return nodes


def random_forest_predictions(spark: SparkSession, data_dir: str,
                              forest_seed: int | None = None) -> DataFrame:
    """``conn_id, target, prediction``: majority vote of three bagged trees."""
    split = materialize(_split_examples(spark, data_dir))
    model = classify.fit_random_forest(split.where(F.col("is_train")), NUMERIC_FEATURES,
                                       seed=forest_seed)
    test = split.where(~F.col("is_train"))
    return classify.forest_vote(model, test, NUMERIC_FEATURES).select(KEY, "target", "prediction")


# ---------------------------------------------------------------- all classifiers

@dataclass
class ReportTimings:
    fit_seconds: dict
    score_seconds: float


MODEL_COLUMNS = (("decision_tree", "p_tree"), ("random_forest", "p_forest"),
                 ("logistic_regression", "p_logistic"), ("linear_svm", "p_svm"),
                 ("linear_svm_standardized", "p_svm_z"))


def score_all_models(spark: SparkSession, data_dir: str, seed: int = SEED,
                     forest_seed: int | None = None):
    """Fit the five classifiers on one shared split and score its test rows with all of them.

    One stored table carries every example with its split flag, raw and coded
    features; standardized ones are a projection over it.  Each model is fitted
    once on its training rows; one projection then adds every model's prediction
    (``p_tree``, ``p_forest``, ``p_logistic``, ``p_svm``, ``p_svm_z``) to the
    test rows, so scoring is a single pass.  Returns the scored test rows and
    the fitting seconds per model.
    """
    dictionary = _dictionary(spark, data_dir)
    sizes = arities(dictionary)
    examples = _examples(spark, data_dir, (*EXAMPLE_COLUMNS, *CATEGORICAL_FEATURES))
    encoded = encode(examples, dictionary, CATEGORICAL_FEATURES, sizes)
    moments = fit_moments(_numeric(spark, data_dir))
    coded = [f"{c}_code" if c in CATEGORICAL_FEATURES else c for c in MIXED_FEATURES]
    z = z_names(len(NUMERIC_FEATURES))
    ex = encoded.select(
        KEY, binary_target(LABEL).alias("target"), *NUMERIC_FEATURES,
        *[f"{c}_code" for c in CATEGORICAL_FEATURES])
    split = store(hash_split(ex, KEY, seed=seed).drop("u"), "examples")
    data = split.select("*", *standardized_columns(moments))
    train = data.where(F.col("is_train"))
    arity = {f"{c}_code": sizes[c] + 1 for c in CATEGORICAL_FEATURES}

    fit_seconds = {}

    def timed(name, fn):
        start = time.perf_counter()
        out = fn()
        fit_seconds[name] = time.perf_counter() - start
        return out

    tree = timed("decision_tree", lambda: classify.fit_decision_tree(
        train, coded, categorical=arity))
    forest = timed("random_forest", lambda: classify.fit_random_forest(
        train, NUMERIC_FEATURES, seed=forest_seed))
    logistic = timed("logistic_regression", lambda: classify.fit_logistic(
        train, NUMERIC_FEATURES))
    svm = timed("linear_svm", lambda: classify.fit_linear_svm(
        train, NUMERIC_FEATURES))
    svm_z = timed("linear_svm_standardized", lambda: classify.fit_linear_svm(
        train, z))

    test = data.where(~F.col("is_train"))
    scored = classify.tree_predictions(tree, test, coded, out="p_tree", categorical=arity)
    scored = classify.forest_vote(forest, scored, NUMERIC_FEATURES, out="p_forest")
    scored = scored.select(
        KEY, "target", "p_tree", "p_forest",
        classify.positive_probability(logistic.margin()).alias("p_logistic"),
        classify.positive_margin(svm.margin()).alias("p_svm"),
        classify.positive_margin(svm_z.margin()).alias("p_svm_z"))
    return scored, fit_seconds


def classifier_report(spark: SparkSession, data_dir: str, seed: int = SEED,
                      forest_seed: int | None = None) -> tuple[DataFrame, ReportTimings]:
    """Holdout accuracy of all five classifiers on one shared split, with timings."""
    scored, fit_seconds = score_all_models(spark, data_dir, seed, forest_seed)
    start = time.perf_counter()
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), *[
        F.count_if(F.col("target") == F.col(p)).alias(name) for name, p in MODEL_COLUMNS]).first()
    score_seconds = time.perf_counter() - start
    n_test = int(counts["n_test"])
    rows = [(name, n_test, int(counts[name]),
             (100.0 * counts[name] / n_test) if n_test else None) for name, _ in MODEL_COLUMNS]
    report = spark.createDataFrame(
        rows, "model string, n_test bigint, n_correct bigint, accuracy_pct double")
    return report, ReportTimings(fit_seconds, score_seconds)


def classifier_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, target, prediction, n``: test rows per model and (truth, prediction) pair.

    The counts behind precision and recall of each class, next to accuracy.
    """
    scored, _ = score_all_models(spark, data_dir)
    per_model = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(p).alias("prediction"))
        for name, p in MODEL_COLUMNS])).alias("m")
    pairs = scored.select("target", per_model).select("m.model", "target", "m.prediction")
    return pairs.groupBy("model", "target", "prediction").agg(F.count(F.lit(1)).alias("n"))


def classifier_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, n_test, n_correct, accuracy_pct`` for the five classifiers."""
    return classifier_report(spark, data_dir)[0]


# ---------------------------------------------------------------- clustering

def fit_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = SEED):
    """k-means on the standardized rows from hash-ordered starting rows.

    Returns the model and the standardized rows.
    """
    z, _ = standardized(spark, data_dir)
    features = z_names(len(NUMERIC_FEATURES))
    return cluster.fit_kmeans(z, KEY, features, k, seed=seed), z


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, center`` of k-means with k = 10."""
    model, _ = fit_kmeans(spark, data_dir, k)
    return model.centre_table(spark)


def assign_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``conn_id, cluster``: nearest centre of each standardized row."""
    model, z = fit_kmeans(spark, data_dir, k)
    return cluster.assign_clusters(z, KEY, model)


def centroid_distance(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``conn_id, cluster, distance`` to the row's own centre."""
    model, z = fit_kmeans(spark, data_dir, k)
    return cluster.centroid_distance(z, KEY, model)


def clustering_score(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``k, score, n``: mean unsquared distance of rows to their nearest centre."""
    model, z = fit_kmeans(spark, data_dir, k)
    score, n = cluster.clustering_score(z, model)
    return spark.createDataFrame([(k, score, n)], "k int, score double, n bigint")


def sweep(spark: SparkSession, data_dir: str, max_k: int = DEFAULT_K, seed: int = SEED):
    z, _ = standardized(spark, data_dir)
    features = z_names(len(NUMERIC_FEATURES))
    results = cluster.k_sweep(z, KEY, features, list(range(10, max_k + 1, 10)), seed=seed)
    return results, z


def k_sweep(spark: SparkSession, data_dir: str, max_k: int = 30) -> DataFrame:
    """``k, score`` for k = 10, 20, ... up to ``max_k``."""
    results, _ = sweep(spark, data_dir, max_k)
    return spark.createDataFrame([(r.k, r.score) for r in results], "k int, score double")


def select_clusters(spark: SparkSession, data_dir: str, max_k: int = 30) -> cluster.SweepResult:
    """The best fit of the sweep; its model is stored as ``record_clusters``."""
    z, moments = standardized(spark, data_dir)
    best = cluster.best_of(cluster.k_sweep(z, KEY, z_names(len(NUMERIC_FEATURES)), list(range(10, max_k + 1, 10)),
                                           seed=SEED))
    StoredClusters(moments, best.model).save(spark, output_path(spark, "record_clusters", data_dir))
    return best


def best_k(spark: SparkSession, data_dir: str, max_k: int = 30) -> DataFrame:
    """``k, score`` of the sweep's lowest score, the smallest k on ties; the model is stored."""
    best = select_clusters(spark, data_dir, max_k)
    return spark.createDataFrame([(best.k, best.score)], "k int, score double")


def format_assignments(spark: SparkSession, data_dir: str, max_k: int = 30,
                       out: str | None = None) -> DataFrame:
    """``conn_id, cluster, line``: 'cluster,z0,...,z37' for the 5% sample, best model.

    The lines are written as a folder of text files at ``out``.  The model is the one
    that :func:`best_k` stored; without one it is selected first.
    """
    stored = output_path(spark, "record_clusters", data_dir)
    if (clusters := load_clusters(spark, stored)) is None:
        select_clusters(spark, data_dir, max_k)
        clusters = load_clusters(spark, stored)
    sample = clusters.standardized(hash_sample(_numeric(spark, data_dir), KEY, fraction=0.05, seed=SEED), KEY)
    lines = cluster.assignment_lines(sample, KEY, clusters.model, out="line")
    out = out or output_path(spark, "cluster_assignment_lines", data_dir)
    written = materialize(lines, keep_in_memory=False)
    written.select("line").write.mode("overwrite").text(out)
    return written


def kmeans_random_start(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, center, score``: k-means from k random rows, seed free."""
    z, _ = standardized(spark, data_dir)
    features = z_names(len(NUMERIC_FEATURES))
    model = cluster.fit_kmeans(z, KEY, features, k, salt=kmeans_salt(fresh_seed()))
    score, _ = cluster.clustering_score(z, model)
    return model.centre_table(spark).withColumn("score", F.lit(score).cast("double"))


def cluster_label_counts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, label, n``: connections per cluster of the k = 10 fit and exact class name.

    Reads the clusters against the analysts' labels (null included), which
    shows whether a cluster gathers one kind of traffic.
    """
    z, _ = standardized(spark, data_dir, keep_label=True)
    features = z_names(len(NUMERIC_FEATURES))
    model = cluster.fit_kmeans(z, KEY, features, k, seed=SEED)
    assigned = model.annotate(z, keep=[LABEL])
    return assigned.groupBy("cluster", LABEL).agg(F.count(F.lit(1)).alias("n"))


def kmeans_outliers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                    top: int = 100) -> DataFrame:
    """``conn_id, cluster, distance, rank``: the ``top`` connections farthest from their centre.

    A triage list under the k = 10 fit; ties in distance go to the smaller id.
    Spark keeps only the best ``top`` rows per task before merging them.
    """
    model, z = fit_kmeans(spark, data_dir, k)
    distances = cluster.centroid_distance(z, KEY, model)
    order = [F.col("distance").desc(), F.col(KEY).asc()]
    ranked = distances.orderBy(*order).limit(top).collect()
    rows = [(r[KEY], r["cluster"], r["distance"], i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, f"{KEY} bigint, cluster int, distance double, rank int")


def learn_usual_traffic(history: DataFrame, path: str, k: int = DEFAULT_K, share: float = 0.99) -> StoredClusters:
    """Clusters of past traffic with the distance that ``share`` of it keeps; stored at ``path``."""
    rows = store(history.select(KEY, *NUMERIC_FEATURES))
    moments = fit_moments(rows)
    z = rows.select(KEY, *standardized_columns(moments))
    model = cluster.fit_kmeans(z, KEY, z_names(len(NUMERIC_FEATURES)), k, seed=SEED)
    limit = exact_quantile(materialize(cluster.centroid_distance(z, KEY, model), keep_in_memory=False), "distance", share)
    clusters = StoredClusters(moments, model, limit)
    clusters.save(history.sparkSession, path)
    return clusters


def cluster_anomaly_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-07 00:00:00+00:00") -> DataFrame:
    """``conn_id, cluster, distance, is_unusual`` of connections from ``cutoff`` on.

    The clusters are learned from the connections before it and stored as ``usual_traffic``;
    the new ones are scored with the stored model.
    """
    rows = _conns(spark, data_dir, ["start_ts", *NUMERIC_FEATURES], all_present(NUMERIC_FEATURES))
    is_new = F.col("start_ts") >= F.lit(cutoff).cast("timestamp")
    path = output_path(spark, "usual_traffic", data_dir)
    learn_usual_traffic(rows.where(~is_new), path)
    return flag_unusual(rows.where(is_new), KEY, load_clusters(spark, path))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feature_a, feature_b, correlation`` of each pair of the 38 numeric features."""
    rows = materialize(_numeric(spark, data_dir).select(*NUMERIC_FEATURES))
    pairs = correlations(rows, NUMERIC_FEATURES)
    rows.unpersist()
    return pairs


def cluster_silhouette(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``silhouette`` of the k = 10 assignment, squared Euclidean distance."""
    model, z = fit_kmeans(spark, data_dir, k)
    assigned = store(model.annotate(z, with_features=True))
    value = cluster.silhouette(assigned, model.features, "cluster")
    return spark.createDataFrame([(value,)], "silhouette double")

