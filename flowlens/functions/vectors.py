"""Linear algebra over named double columns.

Hot loops (gradient steps, Lloyd iterations, scoring) work on one column per
coordinate with model parameters as literals, so every expression stays inside
whole-stage code generation: no arrays, UDFs or higher-order functions.  The
expressions are written as SQL text and parsed once by Spark, which keeps
plan construction cheap even for k centres x d coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A double literal in SQL text that parses back to exactly ``value``."""
    value = float(value)
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(value):
        return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(value).upper()
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def dot_sql(columns: Sequence[str], weights: Sequence[float]) -> str:
    """SQL for the sum of column * weight, added left to right."""
    terms = [f"{sql_name(c)} * {sql_double(w)}" for c, w in zip(columns, weights, strict=True)]
    return "(" + " + ".join(terms) + ")"


def squared_distance_sql(columns: Sequence[str], centre: Sequence[float]) -> str:
    """SQL for the squared Euclidean distance to ``centre``, added left to right."""
    terms = []
    for c, v in zip(columns, centre, strict=True):
        diff = f"({sql_name(c)} - {sql_double(v)})"
        terms.append(f"{diff} * {diff}")
    return "(" + " + ".join(terms) + ")"


def nearest_index_sql(distances: Sequence[str]) -> str:
    """SQL for the 0-based index of the smallest distance; lowest index on ties.

    ``distances`` should be column references (or other cheap expressions):
    each is named once in an array and once in ``least``.
    """
    if len(distances) == 1:
        return "0"
    listed = ", ".join(distances)
    return f"CAST(array_position(array({listed}), least({listed})) - 1 AS INT)"


def dot(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Sum of column * weight, added left to right."""
    return F.expr(dot_sql(columns, weights))


def exact_double_text(value: Column) -> Column:
    """Decimal text of a double that reads back to the same double."""
    return value.cast("string")
