"""Streaming jobs: micro-batches, late copies, stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlens.operators.classify import LinearModel
from flowlens.plans.lines import ingest_lines
from flowlens.schema import NUMERIC_FEATURES
from flowlens.sources.tables import read_lines, read_records
from flowlens.streaming import jobs


def stage_batches(source: str, folder: str, name: str, parts: int) -> list[str]:
    """Cut one Parquet table into ``parts`` files in row order (arrival order)."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def arrive(paths, folder):
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


def test_dedup_and_counts_survive_a_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="flowlens-stream-")
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = stage_batches(os.path.join(small_dir, "conn_records.parquet"), staging, "records", 6)
    schema = read_records(spark, small_dir).schema
    out = {n: jobs.checkpoint_paths(os.path.join(work, n)) for n in ("dedup", "labels", "hourly", "scores")}
    model = LinearModel(NUMERIC_FEATURES, tuple(0.001 * (i - 19) for i in range(38)))

    def run():
        stream = jobs.file_stream(spark, inbox, schema, max_files_per_trigger=1)
        jobs.dedup_records(stream, *out["dedup"], available_now=True).finish()
        jobs.label_counts(stream, *out["labels"], available_now=True).finish()
        jobs.hourly_label_counts(stream, *out["hourly"], available_now=True).finish()
        jobs.score_connections(stream, model, *out["scores"], available_now=True).finish()

    arrive(files[:2], inbox)
    run()
    arrive(files[2:], inbox)
    run()
    run()

    batch = read_records(spark, small_dir).dropDuplicates(["conn_id"])
    dedup = spark.read.parquet(out["dedup"][0])
    assert dedup.count() == batch.count() == dedup.select("conn_id").distinct().count()
    assert dedup.exceptAll(batch).count() == 0

    labels = {r["label"]: r["n"] for r in spark.read.parquet(out["labels"][0]).collect()}
    expect = {r["label"]: r["count"] for r in batch.groupBy("label").count().collect()}
    assert labels == expect

    hourly = spark.read.parquet(out["hourly"][0])
    assert hourly.agg(F.sum("n")).first()[0] == batch.count()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("start_ts") / 3600) * 3600)
    expect_hourly = batch.groupBy(hour.alias("window_start"), "label").count()
    assert hourly.select("window_start", "label", "n").exceptAll(expect_hourly).count() == 0

    scores = spark.read.parquet(out["scores"][0])
    numeric = batch.dropna(subset=list(NUMERIC_FEATURES))
    assert scores.count() == numeric.count() == scores.select("conn_id").distinct().count()


def test_stream_ingest_matches_batch_ingest(spark, small_dir):
    work = tempfile.mkdtemp(prefix="flowlens-ingest-")
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = stage_batches(os.path.join(small_dir, "conn_lines.parquet"), staging, "lines", 5)
    table, checkpoint = jobs.checkpoint_paths(os.path.join(work, "stream"))
    arrive(files[:3], inbox)
    jobs.ingest_lines(jobs.line_stream(spark, inbox, max_files_per_trigger=2), table, checkpoint,
                      available_now=True).finish()
    arrive(files[3:], inbox)
    jobs.ingest_lines(jobs.line_stream(spark, inbox), table, checkpoint, available_now=True).finish()

    batch = ingest_lines(read_lines(spark, small_dir), os.path.join(work, "batch"))
    typed, quarantine = jobs.typed_from(spark, table), jobs.quarantine_from(spark, table)
    assert typed.count() + quarantine.count() == read_lines(spark, small_dir).count()
    assert typed.exceptAll(batch.typed(spark)).count() == 0
    assert batch.typed(spark).exceptAll(typed).count() == 0
    assert quarantine.exceptAll(batch.quarantine(spark)).count() == 0


def test_dedup_with_bounded_state(spark, small_dir):
    work = tempfile.mkdtemp(prefix="flowlens-retention-")
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = stage_batches(os.path.join(small_dir, "conn_records.parquet"), staging, "records", 4)
    schema = read_records(spark, small_dir).schema
    table, checkpoint = jobs.checkpoint_paths(os.path.join(work, "dedup"))
    for part in (files[:2], files[2:]):
        arrive(part, inbox)
        stream = jobs.file_stream(spark, inbox, schema, max_files_per_trigger=1)
        jobs.dedup_records(stream, table, checkpoint, retention="30 days",
                           available_now=True).finish()
    batch = read_records(spark, small_dir).dropDuplicates(["conn_id"])
    got = spark.read.parquet(table)
    assert got.count() == batch.count() == got.select("conn_id").distinct().count()
    assert got.exceptAll(batch).count() == 0


def test_a_table_folder_behind_a_uri_is_read_whole_and_once(spark, small_dir, tmp_path):
    from flowlens.plans import records, streams
    from flowlens.sources.tables import read_records, table_path

    read_records(spark, small_dir).repartition(5).write.parquet(table_path(str(tmp_path / "data"), "conn_records"))
    uri = (tmp_path / "data").as_uri()
    expected = {tuple(r) for r in records.label_counts(spark, uri).collect()}
    for _ in range(2):  # the second run finds no new files and changes nothing
        found = streams.stream_label_counts(spark, uri, job_dir=str(tmp_path / "job"), max_files_per_trigger=2)
        assert {tuple(r) for r in found.collect()} == expected
