"""Streaming jobs run over a data folder until every file there is processed.

Each function starts the job with an ``availableNow`` trigger, which takes
all files present at the start in one or more micro-batches and then stops;
it returns the job's output table.  Running a job again with the same
``job_dir`` picks up only files that arrived since; without one, it starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans.records import fit_svm
from flowlens.schema import LINE_TABLE_SCHEMA
from flowlens.session import scratch_path
from flowlens.sources.tables import read_records, table_path
from flowlens.streaming import jobs


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                  max_files_per_trigger: int | None = None):
    """Stream of a table's files: its folder, or the single file of that name."""
    path = table_path(data_dir, name)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return jobs.file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return jobs.file_stream(spark, data_dir, schema, file_glob=os.path.basename(path),
                            max_files_per_trigger=max_files_per_trigger)


def _records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    schema = read_records(spark, data_dir).schema
    return _table_stream(spark, data_dir, "conn_records", schema, max_files_per_trigger)


def _locations(spark: SparkSession, name: str, job_dir: str | None) -> tuple[str, str]:
    return jobs.checkpoint_paths(job_dir or scratch_path(spark, name))


def stream_dedup_records(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Records with each connection once, as appended by the streaming dedup job."""
    table, checkpoint = _locations(spark, "stream-dedup", job_dir)
    jobs.dedup_records(_records(spark, data_dir, max_files_per_trigger), table, checkpoint, available_now=True).finish()
    return spark.read.parquet(table)


def stream_label_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``label, n`` kept up to date by the streaming count job."""
    table, checkpoint = _locations(spark, "stream-label-counts", job_dir)
    jobs.label_counts(_records(spark, data_dir, max_files_per_trigger), table, checkpoint, available_now=True).finish()
    return spark.read.parquet(table)


def stream_hourly_label_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """``window_start, label, n`` kept up to date by the streaming hourly job."""
    table, checkpoint = _locations(spark, "stream-hourly", job_dir)
    jobs.hourly_label_counts(_records(spark, data_dir, max_files_per_trigger), table, checkpoint,
                             available_now=True).finish()
    return spark.read.parquet(table)


def stream_score_connections(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """``conn_id, margin, prediction`` appended by the streaming scorer."""
    model = fit_svm(spark, data_dir)
    table, checkpoint = _locations(spark, "stream-scores", job_dir)
    jobs.score_connections(_records(spark, data_dir, max_files_per_trigger), model, table, checkpoint,
                           available_now=True).finish()
    return spark.read.parquet(table)


def stream_ingest_conn_lines(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed valid lines written by the streaming ingest job."""
    table, checkpoint = _locations(spark, "stream-ingest", job_dir)
    stream = _table_stream(spark, data_dir, "conn_lines", LINE_TABLE_SCHEMA, max_files_per_trigger)
    jobs.ingest_lines(stream, table, checkpoint, available_now=True).finish()
    return jobs.typed_from(spark, table)
