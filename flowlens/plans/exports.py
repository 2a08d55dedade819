"""Jobs for traffic that arrives after the models were fitted: scoring, drift and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import binary_target
from flowlens.operators.coded_tree import fit_coded_tree, load_coded_tree
from flowlens.operators.drift import field_drift
from flowlens.operators.records import all_present, connections
from flowlens.plans.lines import ingest_lines, valid_lines
from flowlens.schema import LABEL, LINE_ID, MIXED_FEATURES, NUMERIC_FEATURES
from flowlens.session import materialize, output_path
from flowlens.sources.sinks import write_table
from flowlens.sources.tables import read_lines, read_records

DAY = 86_400_000_000


def _tree_examples(spark: SparkSession, data_dir: str, *times: str) -> DataFrame:
    """Each labelled connection with all numeric features once: ``target``, the 41 features, ``times``."""
    records = read_records(spark, data_dir).where(all_present([LABEL, *NUMERIC_FEATURES]))
    return connections(records, columns=[LABEL, *MIXED_FEATURES, *times]).select(
        binary_target(LABEL).alias("target"), *MIXED_FEATURES, *times)


def fit_export_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the tree on all labelled connections and store it with its category codes at ``path``."""
    examples = materialize(_tree_examples(spark, data_dir))
    fit_coded_tree(examples).save(path)
    examples.unpersist()


def classify_export(lines: DataFrame, model_path: str, out: str) -> DataFrame:
    """``line_id, has_unseen, prediction`` of each valid line under the stored model.

    Typed lines and the quarantine of malformed ones go to ``out`` + ``_lines``, predictions
    to ``out``; a rerun replaces both.  The labels of the lines are not read, and the model
    stays as it is, so an export may be classified in parts.
    """
    spark = lines.sparkSession
    typed = ingest_lines(lines, f"{out}_lines").typed(spark)
    write_table(load_coded_tree(spark, model_path).classify(typed, [LINE_ID]), out)
    return spark.read.parquet(out)


def classify_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn normal traffic and attacks from ``conn_records``, then classify ``conn_lines``."""
    model = output_path(spark, "export_model", data_dir)
    fit_export_model(spark, data_dir, model)
    return classify_export(read_lines(spark, data_dir), model, output_path(spark, "export_predictions", data_dir))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each of the 41 fields of ``conn_lines`` lies from ``conn_records`` (see :func:`field_drift`)."""
    known = connections(read_records(spark, data_dir), columns=MIXED_FEATURES)
    return field_drift(known, valid_lines(spark, data_dir), MIXED_FEATURES)


def daily_backtest(examples: DataFrame) -> DataFrame:
    """``day, n_train, n_test, n_unseen, n_correct, accuracy_pct`` for each UTC day with examples.

    Each day is predicted by a tree whose codes and splits come only from examples that had
    started and arrived (``ingest_ts``) before it.  Days without such examples have no
    accuracy, and all their categories are unseen.  One tree is fitted a day, one after
    another.
    """
    spark = examples.sparkSession
    day = lambda c: F.floor(F.unix_micros(c) / DAY).cast("int")
    data = materialize(examples.select("target", *MIXED_FEATURES, day("start_ts").alias("day"),
                                       day(F.greatest("start_ts", "ingest_ts")).alias("ready")))
    rows = []
    for own, n_test in sorted(tuple(r) for r in data.groupBy("day").agg(F.count("*")).collect()):
        known = data.where(F.col("ready") < own)
        n_train, n_unseen, n_correct = known.count(), n_test, None
        if n_train:
            scored = fit_coded_tree(known).classify(data.where(F.col("day") == own), ["target"])
            n_unseen, n_correct = scored.agg(F.count_if("has_unseen"), F.count_if(F.col("target") == F.col("prediction"))).first()
        rows.append((own, n_train, n_test, n_unseen, n_correct, 100.0 * n_correct / n_test if n_train else None))
    data.unpersist()
    report = spark.createDataFrame(rows, "day int, n_train bigint, n_test bigint, n_unseen bigint, n_correct bigint,"
                                         " accuracy_pct double")
    return report.withColumn("day", F.date_from_unix_date("day"))


def daily_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tree would have told attacks on each day of ``conn_records``."""
    return daily_backtest(_tree_examples(spark, data_dir, "start_ts", "ingest_ts"))
