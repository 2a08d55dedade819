"""Validation and typing of raw capture lines.

A line is valid when it splits on commas into exactly 42 fields and the 38
numeric fields (positions 0 and 4-40) are plain decimal numbers.  Text fields
are kept exactly as written.  Every invalid line gets one reason, checked in
this order: ``blank`` (empty or white space only), ``field_count`` (not 42
fields), ``bad_number`` (a numeric field that is not a decimal number).

All of it is one narrow projection over the line table: no shuffle, and each
line is judged on its own, so the result does not depend on order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import last_field, strip_white_space
from flowlens.functions.validation import DECIMAL_PATTERN, is_blank
from flowlens.schema import CATEGORICAL_FEATURES, LABEL, LINE_FIELDS, NUMERIC_POSITIONS

FIELDS = "_fields"
REASON = "reason"
REASONS: tuple[str, ...] = ("blank", "field_count", "bad_number")


def _field(i: int) -> Column:
    return F.get(F.col(FIELDS), i)


def _line_pattern() -> str:
    """One regular expression for a whole valid line.

    Numeric positions must hold a decimal number, the other fields any text
    without a comma.  Fields cannot contain commas, so matching is linear in
    the length of the line.
    """
    number = DECIMAL_PATTERN.strip("^$")
    fields = [number if i in NUMERIC_POSITIONS else "[^,]*" for i in range(len(LINE_FIELDS))]
    return "^" + ",".join(fields) + "$"


LINE_PATTERN = _line_pattern()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the split fields and ``reason`` (null for a valid line).

    A line with exactly 41 commas and a non-matching numeric field is a
    ``bad_number``; the comma count decides ``field_count`` without splitting.
    """
    line = F.col("line")
    commas = F.length(line) - F.length(F.translate(line, ",", ""))
    reason = (
        F.when(is_blank(line), F.lit("blank"))
        .when(commas != F.lit(len(LINE_FIELDS) - 1), F.lit("field_count"))
        .when(~F.coalesce(line.rlike(LINE_PATTERN), F.lit(False)), F.lit("bad_number"))
    )
    return lines.withColumn(REASON, reason).withColumn(FIELDS, F.split(line, ",", -1))


def typed_columns() -> list[Column]:
    """The 42 named and typed fields of a classified line."""
    out = []
    for i, name in enumerate(LINE_FIELDS):
        raw = _field(i)
        if name in CATEGORICAL_FEATURES or name == LABEL:
            out.append(raw.alias(name))
        else:
            out.append(raw.try_cast("double").alias(name))
    return out


def typed_lines(lines: DataFrame) -> DataFrame:
    """One row per valid line: ``line_id`` and the 42 fields, typed by name."""
    classified = classify_lines(lines)
    return classified.where(F.col(REASON).isNull()).select(F.col("line_id"), *typed_columns())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per invalid line with its id, location, text and reason."""
    classified = classify_lines(lines)
    return classified.where(F.col(REASON).isNotNull()).select(
        "line_id", "file_name", "line_no", "line", REASON)


def line_quality(lines: DataFrame) -> DataFrame:
    """Per export file: all lines, valid lines and rejects for each reason."""
    classified = classify_lines(lines)
    reason = F.col(REASON)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_valid"),
        *[F.count_if(reason == F.lit(r)).alias(f"n_{r}") for r in REASONS],
    )


def raw_labels(lines: DataFrame) -> DataFrame:
    """Class name of every line as a quick profile reads it.

    The line is stripped of edge white space and the text after its last comma
    is taken, whether or not the line is otherwise valid; a blank line gives ''.
    """
    return lines.select("line_id", last_field(strip_white_space(F.col("line"))).alias(LABEL))


def staged_lines(lines: DataFrame) -> DataFrame:
    """Valid and rejected lines in one frame, told apart by ``status``.

    All rows carry their id and place; valid ones the typed fields, rejected
    ones the raw text and reason.  Writing this frame partitioned by ``status`` stores the typed
    table and the quarantine in a single pass over the input.
    """
    classified = classify_lines(lines)
    valid = F.col(REASON).isNull()
    typed = classified.select("*", *typed_columns())
    cols = [F.col("line_id")] + [F.when(valid, F.col(name)).alias(name) for name in LINE_FIELDS]
    cols += [
        F.col("file_name"),
        F.col("line_no"),
        F.when(~valid, F.col("line")).alias("line"),
        F.col(REASON),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    ]
    return typed.select(*cols)
