"""Session helpers: the shared work folder and lineage cuts.

Iterative fits and multi-pass reports read the same derived data many times.
They cut its lineage with a reliable checkpoint in the folder the cluster names
in ``spark.checkpoint.dir``, so a lost executor costs a re-read of checkpoint
files rather than a recomputation of the whole upstream plan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Keeps the state of streams on disk, so it can outgrow an executor's memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: The setting that names the folder for job outputs.
OUTPUT_DIR = "spark.flowlens.output.dir"
#: Spark's setting to remove the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "flowlens") -> SparkSession:
    """A session with the settings these jobs assume: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local session may do without: it
    gets a fresh temporary folder, which other machines could not see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None and not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="flowlens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location for an intermediate table of one run."""
    return os.path.join(shared_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def output_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the job ``name`` over ``data_dir`` leaves its output; a rerun replaces it.

    The folder is set by ``spark.flowlens.output.dir``; without it, outputs go to the
    folder that ``spark.checkpoint.dir`` names, which stays the same from session to
    session, or else beside the session's own checkpoints.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    folder = spark.conf.get(OUTPUT_DIR, None) or os.path.join(shared, "outputs")
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return os.path.join(folder, f"{name}-{source}")


def materialize(df: DataFrame, keep_in_memory: bool = True) -> DataFrame:
    """Checkpoint ``df`` reliably and, optionally, keep the result cached.

    The checkpoint pins the rows (and any nondeterministic choices upstream) and
    cuts the lineage; the cache on top serves repeated passes of an iterative
    fit.  Lost cache blocks are rebuilt from the checkpoint files.

    Nothing reads the shuffle files behind a checkpoint again, so they go at once.
    They would else pile up on disk until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # a frame follows the setting as it was when the frame was made
        pinned = df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    if keep_in_memory:
        pinned = pinned.persist(StorageLevel.MEMORY_AND_DISK)
    return pinned


def store(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return that table.

    For wide rows that many passes read: each pass scans only its own columns, and the
    rows take no executor memory between passes, however many there are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
