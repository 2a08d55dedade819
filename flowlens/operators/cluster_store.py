"""Fitted clusters as stored tables: scaler, centres and the limit of usual distances.

A stored model assigns new rows without another look at the rows that it was fitted on, so
scoring them in one run or in many gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.cluster import KMeansModel
from flowlens.operators.scaling import Moments, standardized_columns


@dataclass(frozen=True)
class StoredClusters:
    """k-means centres over standardized features, with the scaler and an optional limit."""

    moments: Moments
    model: KMeansModel
    limit: float | None = None

    def standardized(self, rows: DataFrame, *keep: str) -> DataFrame:
        """``keep`` and the standardized features of ``rows``."""
        return rows.select(*keep, *standardized_columns(self.moments))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model at ``path``; an earlier one is replaced."""
        m = self.moments
        spark.createDataFrame(
            [(list(m.features), m.n, list(m.means), list(m.stddevs), self.limit, self.model.iterations,
              list(self.model.features), [list(c) for c in self.model.centres])],
            "features array<string>, n bigint, means array<double>, stddevs array<double>, limit double,"
            " iterations int, coordinates array<string>, centres array<array<double>>",
        ).coalesce(1).write.mode("overwrite").parquet(path)


def load_clusters(spark: SparkSession, path: str) -> StoredClusters | None:
    """The model stored at ``path``; None if there is none."""
    try:
        row = spark.read.parquet(path).first()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    moments = Moments(tuple(row["features"]), row["n"], tuple(row["means"]), tuple(row["stddevs"]))
    model = KMeansModel(tuple(row["coordinates"]), tuple(map(tuple, row["centres"])), row["iterations"])
    return StoredClusters(moments, model, row["limit"])


def flag_unusual(rows: DataFrame, key: str, clusters: StoredClusters) -> DataFrame:
    """``key, cluster, distance, is_unusual``: rows farther from their centre than the limit."""
    near = clusters.model.annotate(clusters.standardized(rows, key), keep=[key], distance=True)
    return near.withColumn("is_unusual", F.col("distance") > F.lit(clusters.limit))


__all__ = ["StoredClusters", "load_clusters", "flag_unusual"]
