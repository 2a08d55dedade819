"""Exact top-k inner-product search: tiled matrix products with a tree merge.

Query vectors are cut into blocks and all vectors into shards, both of bounded size.
Each (block, shard) tile is one matrix product, from which only ``k`` candidates per
query leave; per-query lists then merge in a tree of fan-in 16.  No side is broadcast,
so neither the query set nor the table has to fit anywhere whole.

Defined cases: vectors that are null, empty or hold null or non-finite components take
no part; vectors of different lengths are not compared; where an id repeats, its
smallest vector counts; ties go to the smaller id; a query never finds itself; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
#: Queries multiplied at once inside a tile: 256 x 8192 scores of 8 bytes are 16 MB.
STEP_ROWS = 256
FAN_IN = 16


def usable(vector: Column) -> Column:
    """Whether every component is there and finite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def quantized(vector: Column, scale: int = 256) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point where that is exact."""
    largest = float(np.abs(queries).max()) * float(np.abs(shard).max()) * shard.shape[1]
    if largest < 2.0 ** 53:
        return (queries.astype(np.float64) @ shard.T.astype(np.float64)).astype(np.int64)
    return queries @ shard.T


def tile_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vector id, score) of each query's ``k`` best in one shard."""
    order = np.argsort(ids, kind="stable")
    ids, shard = ids[order], shard[order]
    for at in range(0, len(queries), STEP_ROWS):
        own = query_ids[at:at + STEP_ROWS]
        scores = _products(queries[at:at + STEP_ROWS], shard)
        other = ids[None, :] != own[:, None]
        n = min(k + 1, scores.shape[1])  # one more, as the query itself may be among them
        floor = np.partition(scores, -n, axis=1)[:, -n]
        rows, cols = np.nonzero((scores >= floor[:, None]) & other)
        found = scores[rows, cols]
        best = np.lexsort((cols, -found, rows))
        rows, cols, found = rows[best], cols[best], found[best]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = rank < k
        yield own[rows[top]], ids[cols[top]], found[top]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best other vectors.

    The score is the inner product of components turned into ``floor(scale * x)``.
    """
    rows = materialize(
        vectors.where(usable(F.col(vector_col)))
        .select(F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("v"),
                F.coalesce(is_query, F.lit(False)).alias("q"))
        .where("id is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")),
        keep_in_memory=False)
    n, n_queries = rows.agg(F.count("*"), F.count_if("q")).first()
    shards = max(1, math.ceil(n / SHARD_ROWS))
    blocks = max(1, math.ceil(n_queries / BLOCK_ROWS))
    tile = ["dim", "shard", "block"]

    candidates = rows.select(
        "id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("q").select(
        F.col("id").alias("query_id"), F.col("v").alias("query"), F.size("v").alias("dim"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(left) and len(right):
            parts = [pd.DataFrame({"query_id": q, "shard": left["shard"].iloc[0], "id": i, "score": s})
                     for q, i, s in tile_top(right["query_id"].to_numpy(), np.stack(right["query"]),
                                             left["id"].to_numpy(), np.stack(left["v"]), k)]
        return pd.concat(parts) if parts else pd.DataFrame(
            {c: np.empty(0, np.int64) for c in ("query_id", "shard", "id", "score")})

    found = candidates.groupBy(*tile).cogroup(queries.groupBy(*tile)).applyInPandas(
        search, "query_id long, shard long, id long, score long")
    best = lambda lists: F.slice(F.sort_array(lists), 1, k)
    merged = found.groupBy("query_id", F.expr(f"shard div {FAN_IN}").alias("part")).agg(
        best(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id"))).alias("top"))
    parts = math.ceil(shards / FAN_IN)
    while parts > 1:
        merged = merged.groupBy("query_id", F.expr(f"part div {FAN_IN}").alias("part")).agg(
            best(F.flatten(F.collect_list("top"))).alias("top"))
        parts = math.ceil(parts / FAN_IN)
    return merged.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"),
        (-F.col("hit.loss")).alias("score"))
