"""Category dictionaries and their codes.

The dictionary of a categorical column lists its distinct non-null values,
compared exactly, with code = 0-based position in ascending code-point order
(Spark compares strings by UTF-8 bytes, which is code-point order).  Encoding
replaces a value by its code; a null or unseen value gets the dictionary size,
the extra category a tree reserves for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows
from flowlens.schema import CATEGORICAL_FEATURES
from flowlens.session import scratch_path


def category_values(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct ``column, value`` pairs of the categorical columns, nulls left out."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column", "p.value")
            .where(F.col("value").isNotNull()).distinct())


def category_dictionary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """``column, value, code`` for each distinct non-null value of each column.

    The dictionary is written as a table and read back, so that Spark knows its
    size and chooses how to join it.
    """
    ranked = dense_rank_rows(category_values(df, columns), [F.col("value")], name="code",
                             partition_by=["column"])
    path = scratch_path(df.sparkSession, "dictionary")
    ranked.select("column", "value", (F.col("code") - 1).cast("int").alias("code")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def category_arity(dictionary: DataFrame,
                   columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """``column, n_values``: dictionary size per column (0 for a column with no values)."""
    spark = dictionary.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    counts = dictionary.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n_values"))
    return (names.join(counts, "column", "left")
            .select("column", F.coalesce("n_values", F.lit(0)).cast("int").alias("n_values"),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


def arities(dictionary: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, int]:
    """Dictionary size per column, collected (one small row per column)."""
    got = {r["column"]: r["n_values"] for r in category_arity(dictionary, columns).collect()}
    return {c: int(got.get(c, 0)) for c in columns}


def encode_categories(df: DataFrame, dictionary: DataFrame,
                      columns: Sequence[str] = CATEGORICAL_FEATURES,
                      sizes: dict[str, int] | None = None) -> DataFrame:
    """Add ``<column>_code`` for each categorical column.

    The code of the exact value, or the column's dictionary size when the value
    is null or absent from the dictionary.
    """
    sizes = sizes if sizes is not None else arities(dictionary, columns)
    out = df
    for c in columns:
        codes = dictionary.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"_{c}_code"))
        out = (out.join(codes, F.col(c) == F.col(f"_{c}_value"), "left")
               .withColumn(f"{c}_code",
                           F.coalesce(F.col(f"_{c}_code"), F.lit(sizes[c])).cast("int"))
               .drop(f"_{c}_value", f"_{c}_code"))
    return out
