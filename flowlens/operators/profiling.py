"""Profiles of the record tables: class counts, rankings, lookups, unknown values.

Every profile aggregates before it joins: the reference tables (class taxonomy,
service catalog) meet only the small aggregated result, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows
from flowlens.schema import LABEL


def value_counts(df: DataFrame, column: str = LABEL) -> DataFrame:
    """``column, n``: rows per exact value, null as its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def ranking(counts: DataFrame, column: str = LABEL) -> DataFrame:
    """``column, n, rank``: largest n first, ties by value in code-point order."""
    ranked = dense_rank_rows(counts.where(F.col(column).isNotNull()),
                             [F.col("n").desc(), F.col(column).asc()], name="rank")
    return ranked.select(column, "n", "rank")


def category_counts(label_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """``category, n``: connections per attack category of the taxonomy.

    A class name that is absent from the taxonomy (variants, null) counts
    under a null category.
    """
    lookup = classes.select(F.col("label").alias("_label"), "category")
    joined = label_counts.join(lookup, F.col(LABEL) == F.col("_label"), "left")
    return joined.groupBy("category").agg(F.sum("n").cast("bigint").alias("n"))


def unknown_values(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """``column, n``: non-null values absent from ``known``, with their row counts."""
    counts = value_counts(df.where(F.col(column).isNotNull()), column)
    lookup = known.select(F.col(known_column).alias("_known"))
    return counts.join(lookup, F.col(column) == F.col("_known"), "left_anti")


def series_distance(df: DataFrame, a: str, b: str) -> DataFrame:
    """``n_pairs, distance``: Euclidean distance of two series aligned by row.

    Rows where either value is null are left out; 0.0 when no pair is left.
    """
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    diff = F.col(a) - F.col(b)
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.coalesce(F.sqrt(F.sum(diff * diff)), F.lit(0.0)).alias("distance"))


def distance_by_position(a: DataFrame, b: DataFrame) -> DataFrame:
    """``n, distance`` of two tables ``position, value``; both must have the same positions.

    0.0 for empty series.  Raises ``ValueError`` if the series differ in length.
    """
    pairs = a.withColumnRenamed("value", "a").join(b.withColumnRenamed("value", "b"), "position", "full")
    gap = F.col("a") - F.col("b")
    both = F.count("a") == F.count("b")
    row = pairs.agg(F.count("*").alias("n"), F.sqrt(F.coalesce(F.sum(gap * gap), F.lit(0.0))).alias("distance"),
                    (both & (F.count("a") == F.count("*"))).alias("aligned"),
                    F.count("a").alias("n_a"), F.count("b").alias("n_b")).first()
    if not row["aligned"]:
        raise ValueError(f"series of {row['n_a']} and {row['n_b']} numbers have no distance")
    return a.sparkSession.createDataFrame([(row["n"], row["distance"])], "n bigint, distance double")
