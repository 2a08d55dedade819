"""Laws of the fitted jobs, which no SQL states exactly: checked against brute force,
round trips and counts."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans import embeddings, lines, records
from flowlens.schema import NUMERIC_FEATURES


@pytest.fixture(scope="module")
def z_rows(spark, small_dir):
    rows = records.standardize_features(spark, small_dir).collect()
    return {r["conn_id"]: np.asarray(r["z"]) for r in rows}


def test_kmeans_assignment_laws(spark, small_dir, z_rows):
    centres = records.kmeans_fit(spark, small_dir).orderBy("cluster").collect()
    assert [r["cluster"] for r in centres] == list(range(10))
    c = np.asarray([r["center"] for r in centres])
    assert np.isfinite(c).all()
    dist = {r["conn_id"]: (r["cluster"], r["distance"])
            for r in records.centroid_distance(spark, small_dir).collect()}
    assert set(dist) == set(z_rows)
    for key, z in z_rows.items():
        sq = ((c - z) ** 2).sum(axis=1)
        cluster, d = dist[key]
        assert sq[cluster] <= sq.min() + 1e-9
        assert d == pytest.approx(math.sqrt(sq[cluster]), abs=1e-9)
    score = records.clustering_score(spark, small_dir).first()
    assert score["n"] == len(z_rows)
    assert score["score"] == pytest.approx(np.mean([d for _, d in dist.values()]), rel=1e-9)
    per_label = records.cluster_label_counts(spark, small_dir)
    assert per_label.agg(F.sum("n")).first()[0] == len(z_rows)


def test_sweep_best_k_and_lines(spark, small_dir, z_rows):
    sweep = {r["k"]: r["score"] for r in records.k_sweep(spark, small_dir).collect()}
    assert sorted(sweep) == [10, 20, 30] and all(v >= 0 for v in sweep.values())
    best = records.best_k(spark, small_dir).first()
    assert best["score"] == min(sweep.values())
    assert best["k"] == min(k for k, v in sweep.items() if v == best["score"])
    sample = {r["conn_id"] for r in records.sample_assignments(spark, small_dir).collect()}
    got = records.format_assignments(spark, small_dir).collect()
    assert {r["conn_id"] for r in got} == sample
    for r in got:
        parts = r["line"].split(",")
        assert int(parts[0]) == r["cluster"] and len(parts) == 39
        assert np.array_equal(np.asarray([float(x) for x in parts[1:]]), z_rows[r["conn_id"]])


def test_random_start_and_silhouette(spark, small_dir):
    rows = records.kmeans_random_start(spark, small_dir).collect()
    assert len(rows) == 10 and rows[0]["score"] >= 0
    assert len({r["score"] for r in rows}) == 1
    s = records.cluster_silhouette(spark, small_dir).first()["silhouette"]
    assert -1.0 <= s <= 1.0


def test_classifier_predictions(spark, small_dir):
    split = records.train_test_split(spark, small_dir)
    examples = records.labeled_examples(spark, small_dir).select("conn_id", "target")
    test = examples.join(split.where(~F.col("is_train")), "conn_id").select("conn_id", "target")
    for job in (records.decision_tree_predictions, records.random_forest_predictions,
                records.logistic_regression_predictions):
        got = job(spark, small_dir)
        assert got.select("conn_id", "target").exceptAll(test).count() == 0
        assert test.exceptAll(got.select("conn_id", "target")).count() == 0
        assert {r[0] for r in got.select("prediction").distinct().collect()} <= {0.0, 1.0}
    report = {r["model"]: r for r in records.classifier_accuracy_report(spark, small_dir).collect()}
    assert len(report) == 5 and len({r["n_test"] for r in report.values()}) == 1
    svm = records.svm_accuracy(spark, small_dir).first()
    assert report["linear_svm"]["n_correct"] == svm["n_correct"]
    assert report["linear_svm"]["n_test"] == svm["n_test"] == test.count()
    weights = records.logistic_regression_weights(spark, small_dir).collect()
    assert [r["feature"] for r in sorted(weights, key=lambda r: r["position"])] == list(NUMERIC_FEATURES)


def test_tree_structure(spark, small_dir):
    nodes = {r["node_id"]: r for r in records.decision_tree_model(spark, small_dir).collect()}
    assert 0 in nodes
    for n in nodes.values():
        if n["is_leaf"]:
            assert n["feature"] is None and n["left_child"] is None
        else:
            assert n["left_child"] in nodes and n["right_child"] in nodes
            assert (n["threshold"] is None) != (n["left_categories"] is None)


def test_random_draws_within_bounds(spark, small_dir):
    n = records.labeled_examples(spark, small_dir).count()
    train = records.random_train_test_split(spark, small_dir).where("is_train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    m = records.numeric_features(spark, small_dir).count()
    kept = records.random_sample_assignments(spark, small_dir).count()
    assert abs(kept - 0.05 * m) <= 4 * math.sqrt(0.0475 * m) + 1


def test_line_jobs_count_every_valid_line(spark, small_dir):
    valid = lines.valid_lines(spark, small_dir).count()
    for job in (lines.decision_tree_job, lines.random_forest_job, lines.logistic_regression_job,
                lines.linear_svm_job):
        row = job(spark, small_dir).first()
        assert row["n_train"] + row["n_test"] == valid
        assert 0 <= row["n_correct"] <= row["n_test"]
    scores = lines.kmeans_selection_job(spark, small_dir).collect()
    assert len(scores) == 1 and scores[0]["is_best"]


def test_export_reads_back(spark, small_dir, tmp_path):
    selection = lines.kmeans_selection(spark, small_dir, max_k=20, seed=3)
    assert selection.scores.where("is_best").count() == 1
    out = str(tmp_path / "assignments")
    exported = lines.export_assignments(selection.rows, selection.best, out)
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    assert written == sorted(r["assignment"] for r in exported.collect())
    z = {r["line_id"]: r for r in selection.best.standardized(selection.rows, "line_id").collect()}
    for r in exported.collect():
        values = [float(x) for x in r["assignment"].split(",")[1:]]
        assert values == [z[r["line_id"]][f"z_{i}"] for i in range(38)]


def test_embedding_sweep(spark, data_root):
    rows = embeddings.embeddings_k_sweep(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sorted(r["k"] for r in rows) == [10, 20, 30]
    assert all(r["score"] >= 0 for r in rows)


def test_confusion_counts_add_up(spark, small_dir):
    counts = records.classifier_confusion_counts(spark, small_dir).collect()
    svm = records.svm_accuracy(spark, small_dir).first()
    per_model = {}
    for r in counts:
        per_model.setdefault(r["model"], []).append(r)
    assert len(per_model) == 5
    for rows in per_model.values():
        assert sum(r["n"] for r in rows) == svm["n_test"]
    svm_rows = per_model["linear_svm"]
    assert sum(r["n"] for r in svm_rows if r["target"] == r["prediction"]) == svm["n_correct"]


def test_outliers_are_the_farthest_rows(spark, small_dir):
    top = records.kmeans_outliers(spark, small_dir).orderBy("rank").collect()
    everyone = records.centroid_distance(spark, small_dir).collect()
    expect = sorted(everyone, key=lambda r: (-r["distance"], r["conn_id"]))[:100]
    assert [r["conn_id"] for r in top] == [r["conn_id"] for r in expect]
    assert [r["rank"] for r in top] == list(range(1, len(expect) + 1))
    assert all(a["distance"] >= b["distance"] for a, b in zip(top, top[1:]))


def test_standardizing_keeps_one_row_per_connection_once(spark, small_dir, tmp_path):
    known = spark.read.parquet(os.path.join(small_dir, "conn_records.parquet")).orderBy("conn_id").limit(40)
    known = known.dropDuplicates(["conn_id"]).withColumn("land", F.lit(0.0))
    incomplete = known.limit(1).withColumn("conn_id", F.lit(-1).cast("long")).withColumn("duration", F.lit(None).cast("double"))
    known.union(known).union(incomplete).write.parquet(str(tmp_path / "conn_records.parquet"))
    found = records.standardize_features(spark, str(tmp_path))
    # both the moments and the result read rows that were shuffled before
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    rows = known.dropna(subset=list(NUMERIC_FEATURES)).select("conn_id", *NUMERIC_FEATURES).collect()
    x = np.array([r[1:] for r in rows], float)
    deviation = x.std(axis=0, ddof=1)
    want = np.where(deviation > 0, (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)
    got = {r["conn_id"]: r["z"] for r in found.collect()}
    assert len(got) == found.count() == len(rows) > 30
    assert np.allclose([got[r["conn_id"]] for r in rows], want)
