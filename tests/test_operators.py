"""Hand-checked cases of the encoding, scaling, profiling and evaluation operators."""

import math

import pytest
from pyspark.sql import functions as F

from flowlens.operators.encoding import arities, category_dictionary, encode_categories
from flowlens.operators.evaluate import accuracy, correct_predictions
from flowlens.operators.profiling import category_counts, ranking, series_distance, unknown_values, value_counts
from flowlens.operators.records import connections
from flowlens.operators.scaling import feature_moments, fit_moments, standardized_columns


def test_dictionary_codes_and_unseen_value(spark):
    fit = spark.createDataFrame([("udp",), ("tcp",), ("icmp",), ("tcp",)], "protocol_type string")
    dictionary = category_dictionary(fit, ["protocol_type"])
    codes = {r["value"]: r["code"] for r in dictionary.collect()}
    assert codes == {"icmp": 0, "tcp": 1, "udp": 2}
    rows = spark.createDataFrame([(1, "tcp"), (2, "gre"), (3, None)], "id int, protocol_type string")
    out = encode_categories(rows, dictionary, ["protocol_type"])
    got = {r["id"]: r["protocol_type_code"] for r in out.collect()}
    assert got == {1: 1, 2: 3, 3: 3}


def test_dictionary_is_exact_and_dense(spark):
    values = ["b", "B", "a ", "a", "\u00e9", "z", None, "a", "\U0001F600", "\uFF5E"]
    df = spark.createDataFrame([(v, v) for v in values], "service string, flag string")
    dictionary = category_dictionary(df, ["service", "flag"])
    for col in ("service", "flag"):
        rows = sorted((r["code"], r["value"]) for r in dictionary.where(F.col("column") == col).collect())
        assert [c for c, _ in rows] == list(range(len(rows)))
        assert [v for _, v in rows] == sorted({v for v in values if v is not None},
                                              key=lambda s: s.encode("utf-8"))
    assert arities(dictionary, ["service", "flag", "protocol_type"]) == {
        "service": 8, "flag": 8, "protocol_type": 0}


def test_moments_and_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = fit_moments(df, ["a", "b"])
    assert m.means == (2.0, 5.0) and m.stddevs == (1.0, 0.0)
    z = df.select(*standardized_columns(m)).orderBy("z_0").collect()
    assert [tuple(r) for r in z] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    table = {r["feature"]: r for r in feature_moments(df, ["a", "b"]).collect()}
    assert table["a"]["n"] == 3 and table["b"]["stddev"] == 0.0 and table["a"]["position"] == 0


def test_single_row_has_null_deviation(spark):
    df = spark.createDataFrame([(4.0,)], "a double")
    m = fit_moments(df, ["a"])
    assert m.stddevs == (None,)
    assert df.select(*standardized_columns(m)).first()[0] == 0.0


def test_counts_and_ranking(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "label string")
    counts = value_counts(df, "label")
    assert {r["label"]: r["n"] for r in counts.collect()} == {"a": 1, "b": 1, "c": 2, None: 1}
    ranked = [(r["label"], r["n"], r["rank"]) for r in ranking(counts).orderBy("rank").collect()]
    assert ranked == [("c", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_category_lookup_after_counting(spark):
    counts = spark.createDataFrame([("normal.", 5), ("Normal.", 1), ("smurf.", 3), (None, 2)],
                                   "label string, n long")
    classes = spark.createDataFrame([("normal.", "normal", 0), ("smurf.", "dos", 3)],
                                    "label string, category string, severity int")
    got = {r["category"]: r["n"] for r in category_counts(counts, classes).collect()}
    assert got == {"normal": 5, "dos": 3, None: 3}


def test_unknown_values_are_exact(spark):
    df = spark.createDataFrame([("http",), ("HTTP",), ("http ",), (None,), ("ftp",), ("HTTP",)],
                               "service string")
    known = spark.createDataFrame([("http",), ("ftp",)], "service string")
    got = {r["service"]: r["n"] for r in unknown_values(df, "service", known, "service").collect()}
    assert got == {"HTTP": 2, "http ": 1}


def test_series_distance(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 6.0), (3.0, 3.0), (None, 1.0)], "a double, b double")
    row = series_distance(df, "a", "b").first()
    assert row["n_pairs"] == 3 and row["distance"] == pytest.approx(5.0)
    empty = series_distance(df.where("a > 100"), "a", "b").first()
    assert empty["n_pairs"] == 0 and empty["distance"] == 0.0


def test_accuracy_and_correct_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)],
                               "target double, prediction double")
    assert correct_predictions(df).count() == 3
    row = accuracy(df).first()
    assert (row["n_test"], row["n_correct"], row["accuracy_pct"]) == (4, 3, 75.0)
    empty = accuracy(df.where("target > 5")).first()
    assert empty["n_test"] == 0 and empty["accuracy_pct"] is None


def test_copies_count_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "a"), (3, "a"), (3, "a")]
    df = spark.createDataFrame(rows, "conn_id long, label string").repartition(3)
    once = connections(df)
    assert once.count() == 3
    assert {r["label"]: r["n"] for r in value_counts(once.select("label")).collect()} == {"a": 2, "b": 1}
    assert math.isclose(once.agg(F.sum("conn_id")).first()[0], 6)


def test_wide_copies_become_one_row_with_its_nulls(spark):
    names = [f"n{j}" for j in range(10)]
    rows = [(1, None, *[None if j == 3 else float(j) for j in range(10)]), (2, "x", *map(float, range(10)))]
    df = spark.createDataFrame(rows * 3, "id long, word string, " + ", ".join(f"{n} double" for n in names))
    for columns in (["word", *names], names):
        once = connections(df, "id", columns)
        assert once.columns == ["id", *columns]
        assert sorted(map(tuple, once.collect())) == sorted(map(tuple, df.select("id", *columns).distinct().collect()))
        # one array of numbers is carried, not a pair of buffers per column
        assert "first(" not in once._jdf.queryExecution().optimizedPlan().toString()
