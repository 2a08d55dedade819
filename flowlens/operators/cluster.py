"""k-means clustering, assignment, scoring, model selection and silhouette.

Lloyd's algorithm runs as Spark jobs.  Each iteration is one pass over the
rows, which are packed once for all iterations: every Arrow batch finds each row's nearest centre with numpy
and emits one partial row per cluster (count and coordinate sums), and Spark
adds the partials per cluster, so only k x d numbers come back to the driver.
Starting centres are the rows with the smallest salted hash of their key,
which makes a fit reproducible on any cluster; a fresh random salt gives the
random-start variant.  ``pyspark.ml.clustering.KMeans`` cannot start from
given centres, hence the explicit iteration.

The nearest-centre kernel accumulates squared coordinate differences in
feature order and keeps the lowest centre index on ties.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.hashing import kmeans_salt, unit_hash
from flowlens.functions.vectors import exact_double_text
from flowlens.operators.points import pack_points, unpack_points

# The per-batch kernels below run in Python workers.  Pickling this module's
# functions by value lets executors run them without an installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest on ties) and the squared distance to it."""
    n, d = points.shape
    best = np.zeros(n, dtype=np.int32)
    best_sq = np.full(n, np.inf)
    for i in range(centres.shape[0]):
        acc = np.zeros(n)
        for j in range(d):
            diff = points[:, j] - centres[i, j]
            acc += diff * diff
        closer = acc < best_sq
        best[closer] = i
        best_sq[closer] = acc[closer]
    return best, best_sq


def _points(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=np.float64, na_value=np.nan)


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres (cluster i is ``centres[i]``) over named coordinates."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    iterations: int = 0

    @property
    def k(self) -> int:
        return len(self.centres)

    def annotate(self, df: DataFrame, keep: Sequence[str] = (), with_features: bool = False,
                 distance: bool = False) -> DataFrame:
        """``keep`` columns plus ``cluster`` (nearest centre, lowest index on ties).

        With ``distance``, also the unsquared Euclidean distance to that centre;
        with ``with_features``, the coordinates too.
        """
        features = list(self.features)
        carried = list(dict.fromkeys([*keep, *(features if with_features else [])]))
        source = df.select(*dict.fromkeys([*carried, *features]))
        fields = [source.schema[c] for c in carried] + [T.StructField("cluster", T.IntegerType())]
        if distance:
            fields.append(T.StructField("distance", T.DoubleType()))
        centres = np.asarray(self.centres, dtype=np.float64)

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                cluster, sq = nearest_centres(_points(pdf, features), centres)
                out = pdf[carried].copy()
                out["cluster"] = cluster
                if distance:
                    out["distance"] = np.sqrt(sq)
                yield out

        return source.mapInPandas(assign, T.StructType(fields))

    def centre_table(self, spark) -> DataFrame:
        rows = [(i, [float(x) for x in c]) for i, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, "cluster int, center array<double>")


def start_centres(df: DataFrame, key: str, features: Sequence[str], k: int,
                  salt: str) -> list[tuple[float, ...]]:
    """Coordinates of the ``k`` rows with the smallest ``u(key, salt)``, in that order."""
    rows = (df.select(key, *features).withColumn("_u", unit_hash(key, salt))
            .orderBy("_u", key).limit(k).collect())
    return [tuple(float(r[c]) for c in features) for r in rows]


def _partial_sums(packed: DataFrame, d: int, centres: dict[int, np.ndarray]) -> list:
    """Per model and cluster: row count and coordinate sums of the rows nearest to it.

    ``centres`` maps a model id to its k x d centres; all models are served by
    the same pass over the ``packed`` points of ``d`` coordinates.  Each task adds up its own rows and emits one
    partial row per model and cluster; Spark adds the partials.
    """
    schema = T.StructType(
        [T.StructField("model", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
         T.StructField("n", T.LongType())]
        + [T.StructField(f"s{j}", T.DoubleType()) for j in range(d)])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {m: np.zeros(c.shape[0], dtype=np.int64) for m, c in centres.items()}
        sums = {m: np.zeros(c.shape) for m, c in centres.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            points = unpack_points(pdf, d)
            for model, c in centres.items():
                k = c.shape[0]
                cluster, _ = nearest_centres(points, c)
                counts[model] += np.bincount(cluster, minlength=k)
                for j in range(d):
                    sums[model][:, j] += np.bincount(cluster, weights=points[:, j], minlength=k)
        for model, c in centres.items():
            k = c.shape[0]
            out = {"model": np.full(k, model, dtype=np.int32),
                   "cluster": np.arange(k, dtype=np.int32), "n": counts[model]}
            for j in range(d):
                out[f"s{j}"] = sums[model][:, j]
            frame = pd.DataFrame(out)
            yield frame[frame["n"] > 0]

    totals = [F.sum("n").alias("n")] + [F.sum(f"s{j}").alias(f"s{j}") for j in range(d)]
    return (packed.mapInPandas(partials, schema)
            .groupBy("model", "cluster").agg(*totals).collect())


def lloyd_many(data: DataFrame, features: Sequence[str],
               starts: dict[int, Sequence[Sequence[float]]], max_iter: int = 10,
               tolerance: float = 1e-4) -> dict[int, KMeansModel]:
    """Lloyd iterations for several models at once, one pass per iteration.

    Each iteration assigns rows to the nearest centre and moves every centre
    to the mean of its rows; a centre without rows stays.  A model stops after
    an iteration in which none of its centres moved more than ``tolerance``;
    the others go on.
    """
    features = tuple(features)
    current = {m: [tuple(float(x) for x in c) for c in cs] for m, cs in starts.items()}
    done = {m: 0 for m in starts}
    running = set(starts)
    packed = pack_points(data, features)
    for _ in range(max_iter):
        if not running:
            break
        sums = _partial_sums(packed, len(features), {m: np.asarray(current[m], dtype=np.float64)
                                                      for m in sorted(running)})
        moved = {m: list(current[m]) for m in running}
        for r in sums:
            n = r["n"]
            moved[r["model"]][r["cluster"]] = tuple(r[f"s{j}"] / n for j in range(len(features)))
        for m in list(running):
            done[m] += 1
            shift = max(math.sqrt(sum((a - b) ** 2 for a, b in zip(new, old)))
                        for new, old in zip(moved[m], current[m]))
            current[m] = moved[m]
            if shift <= tolerance:
                running.discard(m)
    return {m: KMeansModel(features, tuple(current[m]), done[m]) for m in starts}


def lloyd(data: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
          max_iter: int = 10, tolerance: float = 1e-4) -> KMeansModel:
    """Lloyd iterations from the given centres (see :func:`lloyd_many`)."""
    return lloyd_many(data, features, {0: centres}, max_iter, tolerance)[0]


def fit_kmeans(data: DataFrame, key: str, features: Sequence[str], k: int, seed: int = 42,
               salt: str | None = None, max_iter: int = 10,
               tolerance: float = 1e-4) -> KMeansModel:
    """k-means from the k rows with the smallest salted hash of ``key``."""
    starts = start_centres(data, key, features, k, salt if salt is not None else kmeans_salt(seed))
    if not starts:
        raise ValueError("k-means needs at least one row")
    return lloyd(data, features, starts, max_iter=max_iter, tolerance=tolerance)


def assign_clusters(data: DataFrame, key: str, model: KMeansModel) -> DataFrame:
    """``key, cluster``."""
    return model.annotate(data, keep=[key])


def centroid_distance(data: DataFrame, key: str, model: KMeansModel) -> DataFrame:
    """``key, cluster, distance`` to the row's own (nearest) centre."""
    return model.annotate(data, keep=[key], distance=True)


def assignment_lines(data: DataFrame, key: str, model: KMeansModel,
                     out: str = "assignment") -> DataFrame:
    """``key, cluster, out``: text 'cluster,x0,...,x(d-1)' of each row, no label.

    Every coordinate is written so that it reads back to the same double.
    """
    assigned = model.annotate(data, keep=[key], with_features=True)
    parts = [F.col("cluster").cast("string")] + [exact_double_text(F.col(c)) for c in model.features]
    return assigned.select(key, "cluster", F.concat_ws(",", *parts).alias(out))


def clustering_score(data: DataFrame, model: KMeansModel) -> tuple[float | None, int]:
    """Mean unsquared distance of rows to their nearest centre, and the row count."""
    return clustering_scores(data, {0: model})[0]


def clustering_scores(data: DataFrame, models: dict[int, KMeansModel]) -> dict:
    """``clustering_score`` of several models over the same rows in one pass."""
    features = list(next(iter(models.values())).features)
    centres = {m: np.asarray(model.centres, dtype=np.float64) for m, model in models.items()}

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            points = _points(pdf, features)
            rows = []
            for m, c in centres.items():
                _, sq = nearest_centres(points, c)
                rows.append((m, float(np.sqrt(sq).sum()), len(pdf)))
            yield pd.DataFrame(rows, columns=["model", "total", "n"])

    got = (data.select(*features).mapInPandas(totals, "model int, total double, n long")
           .groupBy("model").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    out = {m: (None, 0) for m in models}
    for r in got:
        out[r["model"]] = (r["total"] / r["n"] if r["n"] else None, int(r["n"]))
    return out


@dataclass(frozen=True)
class SweepResult:
    k: int
    score: float
    n: int
    model: KMeansModel


def k_sweep(data: DataFrame, key: str, features: Sequence[str], ks: Sequence[int],
            seed: int = 42, salt: str | None = None, max_iter: int = 10,
            tolerance: float = 1e-4) -> list[SweepResult]:
    """Fit and score k-means once for each k in ``ks`` on the same rows.

    Every k starts from the first k rows of one salted-hash order.  All fits
    share their passes over the data: each Lloyd iteration is one pass for
    every k still moving, and one more pass scores them all.
    """
    if not ks:
        raise ValueError("the k sweep is empty")
    order = start_centres(data, key, features, max(ks), salt if salt is not None else kmeans_salt(seed))
    if not order:
        raise ValueError("k-means needs at least one row")
    models = lloyd_many(data, features, {k: order[:k] for k in ks}, max_iter, tolerance)
    scores = clustering_scores(data, models)
    return [SweepResult(k, scores[k][0], scores[k][1], models[k]) for k in ks]


def best_of(results: Sequence[SweepResult]) -> SweepResult:
    """The result with the lowest score; the smallest k wins ties."""
    return min(results, key=lambda r: (r.score, r.k))


def silhouette(data: DataFrame, features: Sequence[str], cluster: str = "cluster") -> float | None:
    """Mean silhouette with squared Euclidean distance.

    For a row x in cluster A: ``a`` = mean squared distance to the other rows of
    A, ``b`` = the smallest mean squared distance to the rows of another
    non-empty cluster, ``s = (b - a) / max(a, b)`` (0 for a single-row cluster
    or a = b = 0).  The mean squared distance from x to the rows of C equals
    ``|x - mean_C|^2 + V_C`` with ``V_C`` the mean squared distance of C's rows
    to their own mean, so two small aggregate passes give per-cluster means
    and ``V_C`` and a third scores every row in O(k d): no pairs of rows.
    Returns None when fewer than two clusters are non-empty.
    """
    features = list(features)
    d = len(features)
    totals = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{j}") for j, c in enumerate(features)]
    first = data.groupBy(F.col(cluster).alias("c")).agg(*totals).collect()
    if len(first) < 2:
        return None
    ids = sorted(r["c"] for r in first)
    index = {c: i for i, c in enumerate(ids)}
    id_array = np.asarray(ids)
    sizes = np.zeros(len(ids))
    means = np.zeros((len(ids), d))
    for r in first:
        sizes[index[r["c"]]] = r["n"]
        means[index[r["c"]]] = [r[f"s{j}"] / r["n"] for j in range(d)]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            own = np.searchsorted(id_array, pdf[cluster].to_numpy())
            diff = _points(pdf, features) - means[own]
            sq = (diff * diff).sum(axis=1)
            yield pd.DataFrame({"c": own, "sq": sq}).groupby("c", as_index=False)["sq"].sum()

    spreads = (data.select(cluster, *features)
               .mapInPandas(spread, "c int, sq double")
               .groupBy("c").agg(F.sum("sq").alias("sq")).collect())
    within = np.zeros(len(ids))
    for r in spreads:
        within[r["c"]] = r["sq"] / sizes[r["c"]]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            points = _points(pdf, features)
            own = np.searchsorted(id_array, pdf[cluster].to_numpy())
            mean_sq = np.empty((len(pdf), len(ids)))
            for i in range(len(ids)):
                diff = points - means[i]
                mean_sq[:, i] = (diff * diff).sum(axis=1) + within[i]
            rows = np.arange(len(pdf))
            n_own = sizes[own]
            a = mean_sq[rows, own] * np.where(n_own > 1, n_own / np.maximum(n_own - 1, 1), 0.0)
            others = mean_sq.copy()
            others[rows, own] = np.inf
            b = others.min(axis=1)
            with np.errstate(invalid="ignore", divide="ignore"):
                s = (b - a) / np.maximum(a, b)
            s = np.where((n_own <= 1) | ((a == 0) & (b == 0)), 0.0, s)
            yield pd.DataFrame({"s": [float(s.sum())], "n": [len(pdf)]})

    row = (data.select(cluster, *features).mapInPandas(score, "s double, n long")
           .agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first())
    return row["s"] / row["n"] if row["n"] else None
