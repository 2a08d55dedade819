"""Jobs for the analysts behind the models: incidents, repaired labels and alarm thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import binary_target
from flowlens.operators.alarms import alarm_tradeoff
from flowlens.operators.incidents import GAP, attack_incidents
from flowlens.operators.labels import repair_labels
from flowlens.operators.records import connections
from flowlens.plans.records import fit_standardized_svm
from flowlens.schema import LABEL, RECORD_ID
from flowlens.session import materialize, output_path
from flowlens.sources.sinks import write_table
from flowlens.sources.tables import read_attack_classes, read_records


def attack_incidents_job(spark: SparkSession, data_dir: str, gap: int = GAP) -> DataFrame:
    """Bursts of the same attack on the same host, with its category and severity."""
    attacks = read_attack_classes(spark, data_dir).where("category != 'normal'").select(LABEL, "category", "severity")
    records = read_records(spark, data_dir).join(attacks, LABEL, "left_semi")
    incidents = attack_incidents(connections(records, columns=["dst_addr", "src_addr", LABEL, "start_ts"]), gap)
    return incidents.join(attacks, LABEL).select("dst_addr", LABEL, "first_start", "last_start", "category", "severity",
                                                 "n_connections", "n_sources")


def repair_labels_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``conn_id, label_before, label, target`` of each connection whose label means a known class.

    They are written under ``out`` as ``repaired``; connections with other labels are set
    aside as ``unknown``, with ``conn_id`` and ``label``.  A rerun replaces both.
    """
    out = out or output_path(spark, "repaired_labels", data_dir)
    labelled = connections(read_records(spark, data_dir).where(F.col(LABEL).isNotNull()), columns=[LABEL])
    rows = materialize(repair_labels(labelled, read_attack_classes(spark, data_dir)), keep_in_memory=False)
    known = F.col(LABEL).isNotNull()
    write_table(rows.where(~known).select(RECORD_ID, F.col("label_before").alias(LABEL)), f"{out}/unknown")
    write_table(rows.where(known).select(RECORD_ID, "label_before", LABEL, binary_target(LABEL).alias("target")),
                f"{out}/repaired")
    return spark.read.parquet(f"{out}/repaired")


def alarm_tradeoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of attacks that the standardized SVM catches at each rate of false alarms."""
    model, split = fit_standardized_svm(spark, data_dir)
    scored = materialize(split.where(~F.col("is_train")).select("target", model.margin().alias("margin")))
    report = alarm_tradeoff(scored)
    scored.unpersist()
    return report
