"""Predicates that decide whether a raw field or line is well formed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import WHITE_SPACE_CLASS

# A decimal number: optional sign, digits with an optional fraction, optional exponent.  Nothing empty, no spaces, no hex, ASCII digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_decimal(field: Column) -> Column:
    """True when the field is a plain decimal number (see ``DECIMAL_PATTERN``)."""
    return F.coalesce(field.rlike(DECIMAL_PATTERN), F.lit(False))


def is_blank(line: Column) -> Column:
    """True when the line is empty or only white space."""
    return F.coalesce(line.rlike(f"^{WHITE_SPACE_CLASS}*$"), F.lit(False))
