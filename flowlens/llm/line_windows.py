"""Remove passages that repeat: overlapping windows of consecutive lines.

Every run of ``window`` consecutive lines is hashed.  A window that occurs more than
once anywhere keeps its first occurrence (smallest document id, then position); the
lines under every later occurrence go, overlapping occurrences merged.  A removed line
always has an equal line earlier that stays, so no content is lost.

Only hashes are shuffled to find repeats; texts move once, to meet the positions that
they lose.  A window that half of all documents share is counted before it is shuffled
and joined back with a join that splits hot keys.

Defined cases: null text stays null; texts of fewer than ``window`` lines and windows
of blank lines only are left alone; rows repeated whole (same id and text) count as one
document and all keep the same text; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize

#: Stands for the hash of an empty or white-space-only line.
BLANK = 0


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), 0)


def _windows(lines: Column, window: int) -> Column:
    """Per window start: two hashes of its lines, or null if all of them are blank."""
    def of(hashes: Column) -> Column:
        def one(i: Column) -> Column:
            members = [F.get(hashes, i + k) for k in range(window)]
            return F.when(F.greatest(*[m != BLANK for m in members]),
                          F.struct(F.xxhash64(*members).alias("h1"), F.hash(*members).alias("h2")))

        return F.transform(F.sequence(F.lit(0), F.size(hashes) - window), one)

    line_hash = lambda line: F.when(F.trim(line) == "", BLANK).otherwise(F.xxhash64(line))
    return F.when(F.size(lines) >= window, _with(F.transform(lines, line_hash), of))


def _kept(lines: Column, starts: Column, window: int) -> Column:
    """The lines between the windows that begin at the sorted ``starts``."""
    def of(lines: Column) -> Column:
        def gap_after(start: Column, i: Column) -> Column:
            following = F.coalesce(F.get(starts, i + 1), F.size(lines))
            return F.slice(lines, start + window + 1, F.greatest(F.lit(0), following - start - window))

        return F.concat(F.slice(lines, F.lit(1), F.get(starts, F.lit(0))),
                        F.flatten(F.transform(starts, gap_after)))

    return _with(lines, of)


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 3) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``.

    Adds ``n_lines`` (lines before) and ``n_removed``; columns of these names are replaced.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    occurrences = materialize(
        docs.select(F.col(id_col).alias("id"), row_key.alias("row"),
                    F.posexplode(_windows(lines, window)).alias("start", "w"))
        .where("w is not null").select("id", "row", "start", "w.h1", "w.h2"),
        keep_in_memory=False)
    place = F.struct("id", "row", "start")
    repeated = (occurrences.groupBy("h1", "h2")
                .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").drop("last"))
    cut = (occurrences.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
           .groupBy(F.col("id").alias("_id"), F.col("row").alias("_row"))
           .agg(F.sort_array(F.collect_set("start")).alias("_starts")))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    own = "_"  # begins the names of columns that are only used here
    while any(c.startswith(own) for c in columns):
        own += "_"
    cut = cut.toDF(f"{own}id", f"{own}row", f"{own}starts")
    starts, left = F.col(f"{own}starts"), F.col(f"{own}left")
    joined = docs.select(*columns, row_key.alias(f"{own}key")).join(
        cut, F.col(id_col).eqNullSafe(F.col(f"{own}id")) & (F.col(f"{own}key") == F.col(f"{own}row")), "left")
    kept = joined.withColumn(f"{own}left", F.when(starts.isNotNull(), _kept(lines, starts, window)))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    text = F.when(left.isNotNull(), F.array_join(left, "\n")).otherwise(F.col(text_col))
    return kept.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in columns],
        F.when(F.col(text_col).isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(left.isNull(), 0).otherwise(n_lines - F.size(left)).cast("long").alias("n_removed"))
