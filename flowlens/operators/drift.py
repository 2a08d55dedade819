"""How far the values of two tables lie apart, field by field.

Both tables are first reduced to counts of distinct values, so repeated values cost nothing
in the shuffle.  The running shares of a numeric field would need all its values in order in
one task; they are sorted over all tasks instead, and each task starts from the totals of
those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import materialize


def _values(rows: DataFrame, fields: Sequence[str], old: int, new: int) -> DataFrame:
    """``position, number, text`` of every non-null value, and what it adds to each side's count."""
    def entry(i: int, name: str) -> Column:
        is_text = isinstance(rows.schema[name].dataType, T.StringType)
        number = F.lit(None) if is_text else F.col(name)
        text = F.col(name) if is_text else F.lit(None)
        return F.struct(F.lit(i).alias("position"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    values = rows.select(F.explode(F.array(*[entry(i, f) for i, f in enumerate(fields)])).alias("v"))
    return values.select("v.*", F.lit(old).alias("old"), F.lit(new).alias("new")).where("number is not null or text is not null")


def field_drift(old: DataFrame, new: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``position, field, n_old, n_new, distance, n_unseen`` for each of ``fields``.

    ``distance`` is, for numbers, the largest difference between the shares of values up to
    any number and, for texts, half the summed differences between the shares of each value;
    null if a side has no values.  ``n_unseen`` counts new values that no old one equals.
    Numbers compare by value, texts exactly; both tables must agree in the fields' types.
    """
    same = ["position", "number", "text"]
    counts = _values(old, fields, 1, 0).union(_values(new, fields, 0, 1)).groupBy(*same).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    pinned = materialize(counts.repartitionByRange(*same).withColumn("part", F.spark_partition_id()), keep_in_memory=False)
    # a row for each task and field: the totals of the tasks before it, and of all
    earlier = Window.partitionBy("position").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("position")
    pieces = pinned.groupBy("part", "position").agg(F.sum("old").alias("o"), F.sum("new").alias("n")).select(
        "part", "position", F.coalesce(F.sum("o").over(earlier), F.lit(0)).alias("old_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("new_before"),
        F.sum("o").over(every).alias("n_old"), F.sum("n").over(every).alias("n_new"))
    upto = Window.partitionBy("part", "position").orderBy("number").rangeBetween(Window.unboundedPreceding, 0)

    def apart(a: Column, b: Column) -> Column:
        return F.abs(F.try_divide(a, F.col("n_old")) - F.try_divide(b, F.col("n_new")))

    steps = pinned.withColumns({"old_upto": F.sum("old").over(upto), "new_upto": F.sum("new").over(upto)}).join(
        pieces, ["part", "position"])
    found = steps.groupBy("position").agg(
        F.first("n_old").alias("n_old"), F.first("n_new").alias("n_new"),
        F.max(F.when(F.col("number").isNotNull(), apart(F.col("old_before") + F.col("old_upto"),
                                                        F.col("new_before") + F.col("new_upto")))).alias("of_numbers"),
        (F.sum(F.when(F.col("text").isNotNull(), apart(F.col("old"), F.col("new")))) / 2).alias("of_texts"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("n_unseen"))
    names = old.sparkSession.createDataFrame(list(enumerate(fields)), "position int, field string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return names.join(found, "position", "left").select(
        "position", "field", count("n_old"), count("n_new"), F.coalesce("of_numbers", "of_texts").alias("distance"),
        count("n_unseen"))
