"""Hash splits and samples, and the distributed ranking."""

import random


from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows
from flowlens.operators.sampling import hash_sample, hash_split, random_sample, random_split


def test_known_draws(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "row_id long")
    got = [round(r["u"], 6) for r in hash_split(df, "row_id").orderBy("row_id").collect()]
    assert got == [0.848846, 0.863565, 0.035242]


def test_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "conn_id")
    a = {r["conn_id"]: r["is_train"] for r in hash_split(df, "conn_id").collect()}
    b = {r["conn_id"]: r["is_train"] for r in hash_split(df.repartition(7), "conn_id").collect()}
    assert a == b and len(a) == 5000
    share = sum(a.values()) / len(a)
    assert 0.67 < share < 0.73


def test_samples_are_independent_of_the_split(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "conn_id")
    sample = hash_sample(df, "conn_id")
    n = sample.count()
    assert 850 < n < 1150
    both = hash_split(sample, "conn_id").where("is_train").count()
    assert 0.64 < both / n < 0.76
    assert random_sample(df, "conn_id").count() != 0
    assert random_split(df, "conn_id").where("is_train").count() > 12000


def test_rank_matches_a_window(spark):
    rng = random.Random(4)
    rows = [(f"k{rng.randrange(50)}", rng.randrange(10), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, n int, id int").repartition(6)
    order = [F.col("n").desc(), F.col("id").asc()]
    ours = {r["id"]: r["rank"] for r in dense_rank_rows(df, order, partition_by=["g"]).collect()}
    window = Window.partitionBy("g").orderBy(*order)
    expect = {r["id"]: r["rk"] for r in df.withColumn("rk", F.row_number().over(window)).collect()}
    assert ours == expect
    flat = {r["id"]: r["rank"] for r in dense_rank_rows(df, order).collect()}
    assert sorted(flat.values()) == list(range(1, 3001))
    by_order = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert [flat[r[2]] for r in by_order] == list(range(1, 3001))


def test_numbering_all_rows_shuffles_them_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were many
    try:
        ranked = dense_rank_rows(spark.range(100), [F.col("id").desc()])
        # the sort is behind a checkpoint; joining the sizes of its partitions moves no rows
        assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
        assert {r["id"]: r["rank"] for r in ranked.collect()} == {i: 100 - i for i in range(100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
