"""Writers for job outputs.  A rerun replaces an output rather than appending."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from ``column`` as a folder of text files."""
    df.select(column).write.mode("overwrite").text(path)
