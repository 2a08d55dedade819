"""Packed points, and fits over wide rows that keep nothing in memory."""

import numpy as np
from pyspark.sql import functions as F

from flowlens.operators.points import pack_points, unpack_points
from flowlens.plans import records
from flowlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def capture(spark, folder):
    """A made-up record table of 60 connections, each delivered twice; every seventh is unlabelled."""
    i = F.col("conn_id")
    columns = [((i * (j + 3)) % (j + 5)).cast("double").alias(c) for j, c in enumerate(NUMERIC_FEATURES)]
    label = F.when(i % 7 == 0, None).when(i % 2 == 0, "normal.").otherwise("smurf.").alias("label")
    rows = spark.range(60).withColumnRenamed("id", "conn_id").select(
        "conn_id", *[F.lit("a").alias(c) for c in CATEGORICAL_FEATURES], *columns, label)
    rows.union(rows).write.parquet(f"{folder}/conn_records.parquet")
    return str(folder)


def cached(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())


def test_packed_points_read_back(spark):
    df = spark.createDataFrame([(1.5, 2), (None, -3)], "a double, b int").coalesce(1)
    assert np.array_equal(unpack_points(pack_points(df, ["a", "b"]).toPandas(), 2), [[1.5, 2], [np.nan, -3]],
                          equal_nan=True)


def test_classifiers_leave_no_rows_in_memory(spark, tmp_path):
    folder, before = capture(spark, tmp_path), cached(spark)
    counts = records.classifier_confusion_counts(spark, folder).groupBy("model").agg(F.sum("n").alias("n")).collect()
    assert len(counts) == 5 and len({r["n"] for r in counts}) == 1
    assert cached(spark) <= before


def test_clusters_leave_no_rows_in_memory(spark, tmp_path):
    folder, before = capture(spark, tmp_path), cached(spark)
    assert records.assign_clusters(spark, folder).count() == 60
    assert cached(spark) <= before
