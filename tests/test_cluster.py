"""k-means, assignment, scores, selection and silhouette."""

import numpy as np
import pytest

from flowlens.operators.cluster import (
    KMeansModel, SweepResult, assign_clusters, best_of, centroid_distance, clustering_score,
    fit_kmeans, lloyd, nearest_centres, silhouette,
)


def points(spark, coords):
    rows = [(i, *map(float, c)) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "id long, x double, y double")


def test_lloyd_from_given_rows(spark):
    df = points(spark, [(0, 0), (0, 2), (10, 0), (10, 6)])
    model = lloyd(df, ["x", "y"], [(0.0, 2.0), (10.0, 6.0)])
    assert model.centres == ((0.0, 1.0), (10.0, 3.0))
    dist = {r["id"]: (r["cluster"], r["distance"]) for r in centroid_distance(df, "id", model).collect()}
    assert dist == {0: (0, 1.0), 1: (0, 1.0), 2: (1, 3.0), 3: (1, 3.0)}
    score, n = clustering_score(df, model)
    assert score == pytest.approx(2.0) and n == 4


def test_ties_go_to_the_lowest_index(spark):
    df = points(spark, [(1, 0)])
    model = KMeansModel(("x", "y"), ((0.0, 0.0), (2.0, 0.0)))
    assert assign_clusters(df, "id", model).first()["cluster"] == 0
    same = KMeansModel(("x", "y"), ((5.0, 5.0), (5.0, 5.0), (1.0, 0.0)))
    assert assign_clusters(df, "id", same).first()["cluster"] == 2


def test_empty_cluster_keeps_its_centre(spark):
    df = points(spark, [(0, 0), (0, 1)])
    model = lloyd(df, ["x", "y"], [(0.0, 0.0), (0.0, 0.0), (50.0, 50.0)])
    # Step 1: both rows join centre 0 (the tie goes to the lower index), which
    # moves to (0, 0.5); step 2: (0, 0) is nearer the unmoved centre 1.
    assert model.centres == ((0.0, 1.0), (0.0, 0.0), (50.0, 50.0))


def test_hash_started_fit_is_reproducible(spark):
    rng = np.random.default_rng(5)
    coords = np.vstack([rng.normal(c, 0.3, size=(40, 2)) for c in ((0, 0), (5, 5), (0, 6))])
    df = points(spark, coords)
    a = fit_kmeans(df, "id", ["x", "y"], 3, seed=42)
    b = fit_kmeans(df.repartition(5), "id", ["x", "y"], 3, seed=42)
    assert np.allclose(a.centres, b.centres)
    assigned = np.array([r["cluster"] for r in assign_clusters(df, "id", a).orderBy("id").collect()])
    best, _ = nearest_centres(coords, np.asarray(a.centres))
    assert (assigned == best).all()
    dist = ((coords[:, None, :] - np.asarray(a.centres)[None]) ** 2).sum(axis=2)
    assert (dist[np.arange(len(coords)), assigned] <= dist.min(axis=1) + 1e-12).all()


def test_best_k_prefers_the_smaller_k_on_ties():
    results = [SweepResult(10, 2.0, 1, None), SweepResult(20, 1.5, 1, None), SweepResult(30, 1.5, 1, None)]
    assert best_of(results).k == 20


def brute_silhouette(coords, labels):
    n = len(coords)
    d = ((coords[:, None, :] - coords[None]) ** 2).sum(axis=2)
    out = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(9)
    coords = np.vstack([rng.normal(c, 0.5, size=(15, 2)) for c in ((0, 0), (3, 3), (0, 4))])
    coords = np.vstack([coords, [[9.0, 9.0]]])
    labels = np.array([0] * 15 + [1] * 15 + [2] * 15 + [3])
    rows = [(int(l), float(x), float(y)) for l, (x, y) in zip(labels, coords)]
    df = spark.createDataFrame(rows, "cluster int, x double, y double")
    assert silhouette(df, ["x", "y"]) == pytest.approx(brute_silhouette(coords, labels), rel=1e-9)
    one = df.where("cluster = 0")
    assert silhouette(one, ["x", "y"]) is None
