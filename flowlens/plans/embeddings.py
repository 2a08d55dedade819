"""The k sweep on a wide input: clustering embedding vectors.

The same standardize-then-sweep job as for connection records, on a table of
fixed-length float vectors.  Rows must have a non-null vector of the most
common length with no null element; each dimension becomes a double column,
standardized by its mean and sample deviation over the kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import cluster
from flowlens.operators.records import connections
from flowlens.operators.scaling import fit_moments, standardized_columns, z_names
from flowlens.session import materialize
from flowlens.sources.tables import read_embeddings

KEY = "vec_id"


def usable_vectors(df: DataFrame, column: str = "embedding", key: str = KEY):
    """Rows with a complete vector of the most common length, once per key.

    Returns the rows with the vector spread over ``x_0 .. x_(d-1)`` (doubles) and d.
    """
    complete = df.where(F.col(column).isNotNull()
                        & ~F.exists(F.col(column), lambda x: x.isNull()))
    lengths = (complete.groupBy(F.size(column).alias("d")).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.desc("d")).limit(1).collect())
    if not lengths:
        return None, 0
    d = int(lengths[0]["d"])
    rows = connections(complete.where(F.size(column) == d).select(key, column), key)
    spread = rows.select(key, *[F.col(column)[i].cast("double").alias(f"x_{i}") for i in range(d)])
    return spread, d


def embedding_sweep(spark: SparkSession, data_dir: str, ks=(10, 20, 30), seed: int = 42):
    """Fit and score k-means for each k (k <= rows) on standardized vectors."""
    rows, d = usable_vectors(read_embeddings(spark, data_dir))
    if rows is None:
        return []
    rows = materialize(rows)
    moments = fit_moments(rows, [f"x_{i}" for i in range(d)])
    z = rows.select(KEY, *standardized_columns(moments))
    usable = [k for k in ks if k <= moments.n]
    results = cluster.k_sweep(z, KEY, z_names(d), usable, seed=seed) if usable else []
    rows.unpersist()
    return results


def embeddings_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, score`` for k = 10, 20, 30 on the embedding vectors."""
    results = embedding_sweep(spark, data_dir)
    return spark.createDataFrame([(r.k, r.score) for r in results], "k int, score double")
