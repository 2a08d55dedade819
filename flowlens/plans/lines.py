"""Jobs over raw capture lines (``conn_lines``): ingest, quality, whole experiments.

The whole-experiment jobs start from the text of each line exactly as the
capture exported it: they validate and type the lines (malformed lines are
left out), keep repeated lines, split them by ``u(line_id, 'split:42:')`` and
fit on the training lines only.  Each reports ``n_train, n_test, n_correct,
accuracy_pct`` and times fitting and scoring separately.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import kmeans_salt
from flowlens.operators import cluster
from flowlens.operators.cluster_store import StoredClusters, load_clusters
from flowlens.operators.examples import distinct_examples
from flowlens.operators.profiling import distance_by_position, ranking, value_counts
from flowlens.operators.sampling import fresh_seed, hash_sample
from flowlens.operators.scaling import fit_moments, standardized_columns, z_names
from flowlens.plans.holdout import (
    HoldoutResult, forest_holdout, logistic_holdout, svm_holdout, tree_holdout,
)
from flowlens.schema import (
    CATEGORICAL_FEATURES, LABEL, LINE_FIELDS, LINE_ID, MIXED_FEATURES, NUMERIC_FEATURES,
)
from flowlens.session import materialize, output_path
from flowlens.sources.lines import (
    line_quality, raw_labels, rejected_lines, staged_lines, typed_lines,
)
from flowlens.sources.sinks import write_table
from flowlens.sources.tables import read_lines
from flowlens.sources.text_files import read_series, read_text_lines

log = logging.getLogger(__name__)

KEY = LINE_ID
SEED = 42


@dataclass
class IngestOutput:
    """Locations of one ingest run: the typed table and the quarantine."""

    root: str

    def typed(self, spark: SparkSession, key: Sequence[str] = (KEY,)) -> DataFrame:
        return (spark.read.parquet(self.root).where(F.col("status") == F.lit("valid"))
                .select(*key, *LINE_FIELDS))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (spark.read.parquet(self.root).where(F.col("status") == F.lit("rejected"))
                .select(KEY, "file_name", "line_no", "line", "reason"))


def ingest_lines(lines: DataFrame, out: str) -> IngestOutput:
    """Validate and type ``lines``; write typed rows and the quarantine under ``out``.

    One pass over the input writes a Parquet dataset partitioned by
    ``status``: ``status=valid`` holds the typed table and ``status=rejected``
    the malformed lines with their reasons.  A rerun replaces ``out``.
    """
    write_table(staged_lines(lines), out, partition_by=["status"])
    return IngestOutput(out)


def ingest_conn_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed valid lines of ``conn_lines``, read back from the written table."""
    result = ingest_lines(read_lines(spark, data_dir), out or output_path(spark, "conn_lines_typed", data_dir))
    return result.typed(spark)


def load_capture_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed valid lines of the text files in ``folder``, by ``file_name`` and ``line_no``.

    They and the quarantine are written under ``out`` and replaced by a rerun (see
    :func:`ingest_lines`); the result reads the written table.
    """
    loaded = ingest_lines(read_text_lines(spark, folder), out or output_path(spark, "capture_files", folder))
    return loaded.typed(spark, ["file_name", "line_no"])


def stored_series_distance(spark: SparkSession, folder_a: str, folder_b: str) -> DataFrame:
    """``n, distance``: Euclidean distance of two series of numbers, aligned by position.

    Each folder holds a series as text (see :func:`read_series`).  Series of different
    lengths have no distance and raise an error.
    """
    return distance_by_position(read_series(spark, folder_a), read_series(spark, folder_b))


def reject_conn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, line, reason`` of every malformed line."""
    return rejected_lines(read_lines(spark, data_dir))


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines and rejects per reason for every export file."""
    return line_quality(read_lines(spark, data_dir))


def raw_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label``: last comma field of each stripped line."""
    return raw_labels(read_lines(spark, data_dir))


def raw_label_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, rank``: raw class names from most to least frequent."""
    return ranking(value_counts(raw_line_labels(spark, data_dir), LABEL), LABEL)


def valid_lines(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Typed valid lines of ``lines``, such as text files read as lines, or of ``conn_lines``."""
    return typed_lines(read_lines(spark, data_dir) if lines is None else lines)


def _report(name: str, result: HoldoutResult) -> HoldoutResult:
    log.info("%s: fit %.3f s, score %.3f s, accuracy %s%%", name, result.fit_seconds,
             result.score_seconds, result.accuracy_pct)
    return result


def decision_tree_run(spark: SparkSession, data_dir: str, seed: int = SEED,
                      lines: DataFrame | None = None) -> HoldoutResult:
    """Depth-4 Gini tree on the 41 mixed features; codes over all valid lines."""
    lines = valid_lines(spark, data_dir, lines)
    return _report("decision_tree_job", tree_holdout(
        lines, KEY, MIXED_FEATURES, CATEGORICAL_FEATURES, seed=seed))


def random_forest_run(spark: SparkSession, data_dir: str, seed: int = SEED,
                      lines: DataFrame | None = None) -> HoldoutResult:
    """Three bagged Gini trees on 38 numeric features, majority vote."""
    return _report("random_forest_job", forest_holdout(
        valid_lines(spark, data_dir, lines), KEY, NUMERIC_FEATURES, seed=seed))


def logistic_regression_run(spark: SparkSession, data_dir: str, seed: int = SEED,
                            lines: DataFrame | None = None) -> HoldoutResult:
    """Unregularized logistic regression without intercept on 38 numeric features."""
    return _report("logistic_regression_job", logistic_holdout(
        valid_lines(spark, data_dir, lines), KEY, NUMERIC_FEATURES, seed=seed))


def linear_svm_run(spark: SparkSession, data_dir: str, seed: int = SEED,
                   lines: DataFrame | None = None) -> HoldoutResult:
    """Linear SVM by ten subgradient steps on 38 unscaled features."""
    return _report("linear_svm_job", svm_holdout(
        valid_lines(spark, data_dir, lines), KEY, NUMERIC_FEATURES, seed=seed))


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_tree_run(spark, data_dir).metrics(spark)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_forest_run(spark, data_dir).metrics(spark)


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_regression_run(spark, data_dir).metrics(spark)


def linear_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_svm_run(spark, data_dir).metrics(spark)


# ---------------------------------------------------------------- clustering job

@dataclass
class SelectionResult:
    """Outcome of the clustering job: label profile, sweep, and the best model with its scaler."""

    label_ranking: DataFrame
    scores: DataFrame
    best: StoredClusters
    rows: DataFrame = field(repr=False)


def kmeans_selection(spark: SparkSession, data_dir: str, max_k: int = 10, seed: int | None = None) -> SelectionResult:
    """Profile labels, standardize valid lines, sweep k = 10, 20, ... <= max_k, store the best model.

    The counts of all labels are written as the table ``line_label_ranking``, the
    model as ``line_clusters``.  Every fit starts from k randomly chosen lines (a
    fresh random salt unless ``seed`` is given) and runs at most 10 iterations;
    the best k has the lowest mean distance, the smallest k on ties.
    """
    ks = list(range(10, max_k + 1, 10))
    if not ks:
        raise ValueError("max_k must be at least 10")
    ranking_path = output_path(spark, "line_label_ranking", data_dir)
    write_table(raw_label_ranking(spark, data_dir), ranking_path)
    labels = spark.read.parquet(ranking_path)
    log.info("counts of all %d labels: %s", labels.count(), ranking_path)
    rows = materialize(valid_lines(spark, data_dir).select(KEY, *NUMERIC_FEATURES))
    moments = fit_moments(rows)
    z = rows.select(KEY, *standardized_columns(moments))
    salt = kmeans_salt(seed if seed is not None else fresh_seed())
    results = cluster.k_sweep(z, KEY, z_names(len(NUMERIC_FEATURES)), ks, salt=salt)
    rows.unpersist()
    chosen = cluster.best_of(results)
    best = StoredClusters(moments, chosen.model)
    best.save(spark, output_path(spark, "line_clusters", data_dir))
    scores = spark.createDataFrame(
        [(r.k, r.score, r.k == chosen.k) for r in results], "k int, score double, is_best boolean")
    return SelectionResult(labels, scores, best, rows)


def kmeans_selection_job(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """``k, score, is_best`` of the clustering job."""
    return kmeans_selection(spark, data_dir, max_k).scores


def export_assignments(rows: DataFrame, clusters: StoredClusters, out: str, seed: int = SEED,
                       fraction: float = 0.05) -> DataFrame:
    """Write 'cluster,z0,...,z37' for a 5% sample of lines under a stored model.

    The sample is ``u(line_id, 'sample:<seed>:') < fraction``.  The lines go to
    ``out`` as a folder of text files, replaced on a rerun; the returned frame
    is ``line_id, cluster, assignment`` read from a checkpoint of what was written.
    """
    sample = clusters.standardized(hash_sample(rows, KEY, fraction=fraction, seed=seed), KEY)
    lines = materialize(cluster.assignment_lines(sample, KEY, clusters.model), keep_in_memory=False)
    lines.select("assignment").write.mode("overwrite").text(out)
    return lines


def export_cluster_assignments(spark: SparkSession, data_dir: str, max_k: int = 10,
                               out: str | None = None) -> DataFrame:
    """Assignments under the model that the clustering job stored; without one, the job runs first."""
    clusters = load_clusters(spark, output_path(spark, "line_clusters", data_dir))
    if clusters is None:
        clusters = kmeans_selection(spark, data_dir, max_k).best
    return export_assignments(valid_lines(spark, data_dir), clusters,
                              out or output_path(spark, "line_assignments", data_dir))


def distinct_line_examples(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Repeated valid lines as weighted examples, with the lines that carry another label.

    Written as a table at ``out``; the written table is returned.
    """
    out = out or output_path(spark, "distinct_examples", data_dir)
    write_table(distinct_examples(valid_lines(spark, data_dir)), out)
    return spark.read.parquet(out)
