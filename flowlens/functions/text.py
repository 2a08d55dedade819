"""Text expressions for class names and raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import NORMAL_LABEL

# Characters removed at the edges of a raw line before its class name is read:
# the Unicode white space that Python's str.strip() removes (tab, line feed,
# vertical tab, form feed, carriage return, the file/group/record/unit
# separators 0x1C-0x1F, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space).  The zero-width
# space U+200B is not white space and stays.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def binary_target(label: Column | str, positive: str = NORMAL_LABEL) -> Column:
    """1.0 when the class name equals ``positive`` exactly, else 0.0.

    No trimming or case folding: ``'Normal.'`` and ``'normal. '`` give 0.0.
    A null class name gives null.
    """
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        col == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(
        col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def last_field(text: Column | str, sep: str = ",") -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    col = F.col(text) if isinstance(text, str) else text
    return F.substring_index(col, sep, -1)
