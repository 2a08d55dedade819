"""Row sets every connection operator starts from.

Records arrive with at-least-once delivery, so a connection can appear more
than once, always as an exact copy.  ``connections`` keeps one row per id
with the columns a job needs, always as a hash aggregate with a map-side
partial step: a connection repeated a huge number of times collapses inside
each input task before the shuffle, and the scan reads only those columns.

When every carried column has a fixed width (numbers, flags, times) the
aggregate groups by the id alone and keeps ``first()`` of each column.
``first()`` over a string would force a sort-based aggregate, so with
strings it groups by all carried columns instead (a DISTINCT), which is the
same because copies are identical.

Many numbers travel as one array, which needs half the aggregation memory of
``first()`` per column and far less generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.schema import LABEL, NUMERIC_FEATURES, RECORD_ID


# Column types an aggregation buffer holds in place (no sort-based fallback).
FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)
# From so many double columns on, they are packed.
WIDE = 8


def connections(records: DataFrame, key: str = RECORD_ID,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per connection id with ``key`` and ``columns`` (default: all columns).

    Relies on copies being identical in every column, so a distinct row is a
    distinct connection.
    """
    cols = list(records.columns) if columns is None else [key, *[c for c in columns if c != key]]
    chosen = records.select(*cols)
    numbers = [c for c in cols if c != key and isinstance(chosen.schema[c].dataType, T.DoubleType)]
    if len(numbers) >= WIDE:
        packed = chosen.select(*[c for c in cols if c not in numbers], F.array(*numbers).alias("_numbers")).distinct()
        return packed.select(*[F.get("_numbers", F.lit(numbers.index(c))).alias(c) if c in numbers else c
                               for c in cols])
    if all(isinstance(chosen.schema[c].dataType, FIXED_WIDTH) for c in cols):
        return chosen.dropDuplicates([key])
    return chosen.distinct()


def all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def numeric_rows(df: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Rows whose numeric features are all present."""
    return df.where(all_present(features))


def example_rows(df: DataFrame, features=NUMERIC_FEATURES, label: str = LABEL) -> DataFrame:
    """Labelled rows whose numeric features are all present: supervised examples."""
    return df.where(all_present([label, *features]))
