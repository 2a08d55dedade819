"""Structured Streaming jobs over arriving records and capture lines.

Each job reads Parquet files as they land in a folder, keeps its progress and
state in a checkpoint folder, and writes with exactly-once effect:

* append outputs use the file sink, whose commit log makes a restarted query
  neither lose nor repeat rows;
* running totals are recomputed in complete mode and each micro-batch
  overwrites the result table, which is idempotent when a batch is replayed.

Redelivered connections are dropped with streaming deduplication on the
connection id.  Without ``retention`` the state keeps every id ever seen, so a
copy that arrives days later is still dropped; it is kept on disk by the
RocksDB state store.  With ``retention`` the state is bounded by a watermark on
``ingest_ts``; copies that arrive later than that are no longer recognised.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.classify import LinearModel, positive_margin
from flowlens.operators.records import numeric_rows
from flowlens.schema import LABEL, LINE_FIELDS, LINE_ID, LINE_TABLE_SCHEMA, RECORD_ID
from flowlens.session import ROCKSDB_STATE
from flowlens.sources.lines import staged_lines


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with a declared schema."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def once_per_connection(stream: DataFrame, retention: str | None = None,
                        key: str = RECORD_ID) -> DataFrame:
    """Drop redelivered copies: the first arrival of each connection id passes."""
    if retention:
        return stream.withWatermark("ingest_ts", retention).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])


@dataclass
class StreamOutput:
    """A running or finished streaming job and where it writes."""

    query: StreamingQuery
    table: str
    checkpoint: str

    def finish(self) -> "StreamOutput":
        self.query.awaitTermination()
        return self


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def dedup_records(stream: DataFrame, table: str, checkpoint: str,
                  retention: str | None = None, available_now: bool = False) -> StreamOutput:
    """Append the first arrival of every connection to the Parquet table ``table``."""
    writer = (once_per_connection(stream, retention).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return StreamOutput(_trigger(writer, available_now).start(table), table, checkpoint)


def _overwrite_each_batch(table: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return write


def running_counts(stream: DataFrame, keys: Sequence, table: str, checkpoint: str,
                   retention: str | None = None, available_now: bool = False) -> StreamOutput:
    """Connections per ``keys``, each counted once, rewritten to ``table`` every batch."""
    counts = (once_per_connection(stream, retention).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(table)))
    return StreamOutput(_trigger(writer, available_now).start(), table, checkpoint)


def label_counts(stream: DataFrame, table: str, checkpoint: str, retention: str | None = None,
                 available_now: bool = False) -> StreamOutput:
    """Running ``label, n``: connections per exact class name (null included)."""
    return running_counts(stream, [F.col(LABEL)], table, checkpoint, retention, available_now)


def hour_start(ts) -> F.Column:
    """Start of the UTC hour containing ``ts``."""
    return F.window(ts, "1 hour").getField("start")


def hourly_label_counts(stream: DataFrame, table: str, checkpoint: str,
                        retention: str | None = None,
                        available_now: bool = False) -> StreamOutput:
    """Running ``window_start, label, n`` per hour of start time.

    The result is kept in complete mode, so a record that arrives days late
    still counts in its own hour.
    """
    keys = [hour_start(F.col("start_ts")).alias("window_start"), F.col(LABEL)]
    return running_counts(stream, keys, table, checkpoint, retention, available_now)


def score_connections(stream: DataFrame, model: LinearModel, table: str, checkpoint: str,
                      retention: str | None = None,
                      available_now: bool = False) -> StreamOutput:
    """Append ``conn_id, margin, prediction`` once per connection with all features."""
    rows = once_per_connection(numeric_rows(stream, model.features), retention)
    margin = model.margin()
    scored = rows.select(RECORD_ID, margin.alias("margin"),
                         positive_margin(margin).alias("prediction"))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return StreamOutput(_trigger(writer, available_now).start(table), table, checkpoint)


def ingest_lines(stream: DataFrame, table: str, checkpoint: str,
                 available_now: bool = False) -> StreamOutput:
    """Validate and type arriving capture lines into one table partitioned by status.

    ``status=valid`` rows hold the typed fields, ``status=rejected`` rows the
    raw line and its reason.  Read it with :func:`typed_from` and
    :func:`quarantine_from`, which go through the sink's commit log.
    """
    writer = (staged_lines(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("status").option("checkpointLocation", checkpoint))
    return StreamOutput(_trigger(writer, available_now).start(table), table, checkpoint)


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, LINE_TABLE_SCHEMA, file_glob, max_files_per_trigger)


def typed_from(spark: SparkSession, table: str) -> DataFrame:
    """Typed valid lines written by :func:`ingest_lines` (or the batch ingest)."""
    return (spark.read.parquet(table).where(F.col("status") == F.lit("valid"))
            .select(LINE_ID, *LINE_FIELDS))


def quarantine_from(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines written by :func:`ingest_lines` (or the batch ingest)."""
    return (spark.read.parquet(table).where(F.col("status") == F.lit("rejected"))
            .select(LINE_ID, "file_name", "line_no", "line", "reason"))


def checkpoint_paths(root: str) -> tuple[str, str]:
    """Table and checkpoint locations under one job folder."""
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
