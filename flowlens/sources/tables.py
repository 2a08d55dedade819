"""Readers for the tables a capture pipeline produces.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Readers return lazy DataFrames, so later projections and filters reach the scan
(column pruning and pushed filters).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.schema import LINE_TABLE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed connection records (``conn_records``), copies included."""
    return read_table(spark, data_dir, "conn_records")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw capture lines (``conn_lines``) read with their declared schema."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(data_dir, "conn_lines"))


def read_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_catalog")


def read_attack_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_classes")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")
