"""Lines of text files with their exact positions, read in splits.

Spark cuts large files into blocks and doesn't say where in its file a line stands.  Each line
is stored once with its block and a number that grows by one from line to line; counting the
lines of all earlier blocks then gives its position.  A file of any size is read by many tasks,
and only one row a block is counted up.

A line ends at a line feed, a carriage return or the two together, which don't belong to it.
Other white space and blank lines stay as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import scratch_path


def _folder_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as Spark spells the paths of the files in it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).getPath().toString()


def _positioned(spark: SparkSession, folder: str, restart_at: Sequence[str], position: str) -> DataFrame:
    """``file_name, line`` and the 1-based ``position`` of each line, counted anew for each ``restart_at``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = len(_folder_uri(spark, folder).rstrip("/")) + 2
    read = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substr(path, F.lit(start)).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    # stored, as another read could cut the files elsewhere
    stored = scratch_path(spark, "text-lines")
    read.write.parquet(stored)
    lines = spark.read.parquet(stored)
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = (Window.partitionBy(*restart_at).orderBy("file_name", "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                            .alias("offset"))
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("at") + F.col("offset")).alias(position), "line")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text files in ``folder`` and below as a table ``line_id, file_name, line_no, line``.

    ``file_name`` is the path within the folder, ``line_no`` counts from 1 in each file, and
    ``line_id`` is a 64-bit hash of both.  Nothing is skipped: blank and malformed lines reach
    validation as written.
    """
    lines = _positioned(spark, folder, ["file_name"], "line_no")
    return lines.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """``position, value`` of a series stored as one number a line, in files that sort in its order.

    A line that is no number fails where its value is read.
    """
    return _positioned(spark, folder, [], "position").select("position", F.col("line").cast("double").alias("value"))
