"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("conn_records", "conn_lines", "service_catalog", "attack_classes", "events",
          "embeddings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    return value


def normalized(rows, places: int = 6) -> list:
    out = [tuple(norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def mismatch(spark_df, con, sql: str, places: int = 6) -> str | None:
    """None when the results agree, else a short description of the difference."""
    a = normalized(spark_rows(spark_df), places)
    b = normalized(duck_rows(con, sql), places)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    cols_a = len(spark_df.columns)
    cols_b = len(con.execute(sql).description)
    if cols_a != cols_b:
        return f"column count {cols_a} != {cols_b}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. {str(bad[0])[:400]}"
    return None
