"""Misspelt class names and the classes that they mean."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import strip_white_space
from flowlens.schema import LABEL


def meaning(label: Column | str) -> Column:
    """What names of the same class have in common: no outer space, no final dot, small letters."""
    bare = F.regexp_replace(strip_white_space(label), r"\.\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def repair_labels(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with ``label_before`` and, as ``label``, the class of ``classes`` that it means.

    The label is null if the name means no class.  Of several classes the one that is named
    exactly wins, else the first in code-point order.
    """
    spellings = classes.where(F.col(LABEL).isNotNull()).groupBy(meaning(LABEL).alias("_meaning")).agg(
        F.sort_array(F.collect_set(LABEL)).alias("_labels"))
    exact = F.array_contains("_labels", F.col("label_before"))
    return (rows.withColumnRenamed(LABEL, "label_before").withColumn("_meaning", meaning("label_before"))
            .join(spellings, "_meaning", "left")
            .withColumn(LABEL, F.when(exact, F.col("label_before")).otherwise(F.get("_labels", F.lit(0))))
            .drop("_meaning", "_labels"))
