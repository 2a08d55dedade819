"""Stored clusters and forests, the anomaly job, exact quantiles and categories."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions.hashing import unit_hash
from flowlens.operators.cluster import KMeansModel
from flowlens.operators.cluster_store import StoredClusters, flag_unusual, load_clusters
from flowlens.operators.quantile import exact_quantile
from flowlens.operators.scaling import Moments
from flowlens.plans import categories, lines, records, tuning
from flowlens.schema import NUMERIC_FEATURES
from flowlens.session import output_path
from flowlens.sources.tables import read_attack_classes


def test_clusters_survive_storage(spark, tmp_path):
    clusters = StoredClusters(Moments(("x", "y"), 3, (0.1, 2.0), (1.5, 0.0)),
                              KMeansModel(("z_0", "z_1"), ((0.0, 0.0), (1 / 3, 0.0)), 4), 0.25)
    path = str(tmp_path / "model")
    assert load_clusters(spark, path) is None
    clusters.save(spark, path)
    assert load_clusters(spark, path) == clusters


def lloyd_by_hand(points, k, iterations=10, tolerance=1e-4):
    """k-means in numpy from the first ``k`` points; nearest centre, lowest index on ties."""
    centres = points[:k].copy()
    for _ in range(iterations):
        near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([points[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
        shift = np.sqrt(((moved - centres) ** 2).sum(axis=1)).max()
        centres = moved
        if shift <= tolerance:
            break
    return centres, np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2)).min(axis=1).mean()


def test_centres_and_scores_from_the_prescribed_rows(spark, small_dir):
    rows = (records.standardize_features(spark, small_dir)
            .orderBy(unit_hash("conn_id", "kmeans:42:"), "conn_id").collect())
    points = np.array([r["z"] for r in rows])
    fitted = {r["cluster"]: r["center"] for r in records.kmeans_fit(spark, small_dir).collect()}
    assert np.allclose([fitted[i] for i in range(10)], lloyd_by_hand(points, 10)[0], atol=1e-6)
    for r in records.k_sweep(spark, small_dir, max_k=20).collect():
        assert r["score"] == pytest.approx(lloyd_by_hand(points, r["k"])[1], rel=1e-6)


def test_the_export_uses_the_selected_model(spark, small_dir, tmp_path):
    lines.kmeans_selection_job(spark, small_dir)
    stored = load_clusters(spark, output_path(spark, "line_clusters", small_dir))
    exported = lines.export_cluster_assignments(spark, small_dir, out=str(tmp_path / "out")).collect()
    centres = np.array(stored.model.centres)
    for r in exported:
        z = np.array([float(x) for x in r["assignment"].split(",")[1:]])
        assert r["cluster"] == ((z - centres) ** 2).sum(axis=1).argmin()
    assert exported


@pytest.mark.parametrize("values", [[3.0], [float(i % 7) for i in range(500)], [math.sin(i) for i in range(3001)], []])
@pytest.mark.parametrize("share", [0.5, 0.99, 1.0])
def test_quantiles_are_exact(spark, values, share):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    want = sorted(values)[math.ceil(round(share * len(values), 6)) - 1] if values else None
    assert exact_quantile(df, "v", share) == want


def test_new_traffic_is_scored_alike_in_one_run_or_two(spark, small_dir):
    scored = {r["conn_id"]: tuple(r) for r in records.cluster_anomaly_job(spark, small_dir).collect()}
    clusters = load_clusters(spark, output_path(spark, "usual_traffic", small_dir))
    rows = records._conns(spark, small_dir, ["start_ts", *NUMERIC_FEATURES]).dropna(subset=list(NUMERIC_FEATURES))
    new = F.col("start_ts") >= F.lit("2026-03-07 00:00:00+00:00").cast("timestamp")
    parts = [flag_unusual(rows.where(new & (F.col("conn_id") % 2 == i)), "conn_id", clusters).collect() for i in (0, 1)]
    assert {r["conn_id"]: tuple(r) for part in parts for r in part} == scored and scored
    history = flag_unusual(rows.where(~new), "conn_id", clusters).toPandas()
    usual = (history["distance"] <= clusters.limit).mean()
    assert usual >= 0.99 and (history["distance"] < clusters.limit).mean() < 0.99


def test_the_tuned_forest_is_stored(spark, small_dir, tmp_path):
    typed = lines.valid_lines(spark, small_dir)
    tuned = tuning.tune_forest(typed, str(tmp_path / "forest"), sizes=(3, 5), forest_seed=1)
    rows = tuned.scores.collect()
    train = typed.where(unit_hash("line_id", "split:42:") < 0.7).count()
    assert [r["n_scored"] for r in rows] == [train] * 2
    assert [r["is_best"] for r in rows].count(True) == 1
    best = next(r for r in rows if r["is_best"])
    assert best["n_correct"] == max(r["n_correct"] for r in rows)
    assert tuned.forest().getNumTrees == best["n_trees"] and tuned.accuracy_pct > 50


def test_categories_add_up(spark, small_dir):
    rows = categories.attack_category_job(spark, small_dir).collect()
    classes = {r["label"]: r["category"] for r in read_attack_classes(spark, small_dir).collect()}
    typed = lines.valid_lines(spark, small_dir).select("line_id", "label", unit_hash("line_id", "split:42:").alias("u")).collect()
    assert {r["category"] for r in rows} == set(classes.values())
    for r in rows:
        own = [x["u"] < 0.7 for x in typed if classes.get(x["label"]) == r["category"]]
        assert (r["n_train"], r["n_test"]) == (sum(own), len(own) - sum(own))
        assert r["n_correct"] <= min(r["n_test"], r["n_predicted"])
    assert sum(r["n_predicted"] for r in rows) == sum(r["n_test"] for r in rows)
    assert sum(r["n_correct"] for r in rows) > 0.8 * sum(r["n_test"] for r in rows)
