"""Column expressions shared by the operators: hashing, text, vectors, validation."""

from flowlens.functions.hashing import unit_hash
from flowlens.functions.text import binary_target, strip_white_space, last_field
from flowlens.functions.vectors import (
    dot, dot_sql, squared_distance_sql, nearest_index_sql, exact_double_text, sql_double,
    sql_name,
)
from flowlens.functions.validation import is_decimal, is_blank

__all__ = [
    "unit_hash", "binary_target", "strip_white_space", "last_field", "dot", "dot_sql",
    "squared_distance_sql", "nearest_index_sql", "exact_double_text", "sql_double",
    "sql_name", "is_decimal", "is_blank",
]
