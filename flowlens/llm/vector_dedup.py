"""Near-duplicate vectors through a flat neighbour graph built shard by shard.

Centres fitted on a bounded sample cut the vectors into overlapping shards: each vector
joins the shards of its nearest centres.  A shard of more than ``BLOCK_ROWS`` vectors is
cut into blocks, and every pair of its blocks is one tile, so a task holds two blocks at
most, however many vectors crowd around a centre.  Every tile gives its vectors a short
list of neighbours, pruned so that no neighbour stands for another; lists of one vector
from all its tiles are united.  Then each vector is searched for along these lists, from
the tile's medoid and from its own neighbours, and as long as vectors in range turn up
the search widens around them.  All cosines that decide a link are exact, in doubles.

A sample of vectors, large enough to hold many that have links, is compared with all others
by brute force.  Where links are too scarce for that, made-up neighbours show how many
pairs meet in a shard.  If either share is too small, the work is repeated with more overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.top_k import usable
from flowlens.session import materialize

BLOCK_ROWS = 1000
MAX_CENTRES = 1024
#: Vectors that centres are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Vectors with links that recall is measured on, vectors that are searched for them at
#: most, and the least share of links to be found.
AUDIT_LINKED = 100
AUDIT_ROWS = 20_000
LEAST_RECALL = 0.97
DEGREE = 24
POOL = 48
BEAM = 16


def fit_centres(sample: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Unit centres of a spherical k-means."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:k]].copy()
    for _ in range(steps):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def pruned_lists(vectors: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> np.ndarray:
    """(vector, neighbour) indices of a flat graph; -1 fills up short lists.

    One half is chosen from the nearest vectors and one from random ones, which keeps far
    parts of the graph together.  Each time the nearest candidate is taken, candidates
    that lie nearer to it than to the vector itself, by ``slack``, are dropped.
    """
    n = len(vectors)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -2)
    pool = min(POOL, n - 1)
    nearest = np.argpartition(-similarity, pool - 1, axis=1)[:, :pool]
    strangers = np.random.default_rng(n).integers(0, n, (n, pool))
    lists = []
    for candidates in (nearest, strangers):
        near = np.take_along_axis(similarity, candidates, axis=1)
        for _ in range(degree // 2):
            best = near.argmax(axis=1)
            chosen = candidates[np.arange(n), best]
            lists.append(np.where(near[np.arange(n), best] > -2, chosen, -1))
            # squared distances of unit vectors are 2 - 2 x similarity
            between = similarity[chosen[:, None], candidates]
            near = np.where(slack ** 2 * (1 - between) <= 1 - near, -2.0, near)
            near[np.arange(n), best] = -2
            near[candidates == chosen[:, None]] = -2
    return np.stack(lists, axis=1)


def greedy_search(vectors: np.ndarray, lists: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Indices and similarities of the ``beam`` best vectors met on the way to each vector.

    All searches take their steps together: each looks at the neighbours of the best
    vector that it hasn't looked at yet, and ends when there is none in its beam.
    """
    n = len(vectors)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    found = np.concatenate([np.full((n, 1), medoid), lists], axis=1)
    seen = np.zeros(found.shape, bool)
    active = np.arange(n)
    best = np.full((n, beam), -1)
    score = np.full((n, beam), -2.0)
    done = np.ones((n, beam), bool)
    while len(active):
        near = np.einsum("nkd,nd->nk", vectors[found], vectors[active])
        near[(found < 0) | (found == active[:, None])] = -2
        ids = np.concatenate([best[active], found], axis=1)
        near = np.concatenate([score[active], near], axis=1)
        looked = np.concatenate([done[active], seen], axis=1)
        order = np.lexsort((~looked, ids), axis=1)  # of equal ids the one that was looked at stays
        ids, near, looked = (np.take_along_axis(x, order, axis=1) for x in (ids, near, looked))
        near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -2
        top = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near, looked = (np.take_along_axis(x, top, axis=1) for x in (ids, near, looked))
        looked |= near <= -2
        following = looked.argmin(axis=1)
        more = ~looked[np.arange(len(active)), following]
        chosen = ids[np.arange(len(active)), following]
        looked[np.arange(len(active)), following] = True
        best[active], score[active], done[active] = ids, near, looked
        active, found = active[more], lists[chosen[more]]
        seen = np.zeros(found.shape, bool)
    return best, score


def in_range(vectors: np.ndarray, lists: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """(i, js): the other vectors found within the cosine ``least`` of each vector that has any."""
    best, score = greedy_search(vectors, lists)
    beside = np.zeros((len(vectors),) * 2, bool)  # in either one's list
    row, at = np.nonzero(lists >= 0)
    beside[row, lists[row, at]] = beside[lists[row, at], row] = True
    for i in np.flatnonzero(score.max(axis=1) >= least):
        hit = np.zeros(len(vectors), bool)
        new = best[i][score[i] >= least]
        met = hit.copy()
        met[i] = met[new] = True
        while len(new):
            hit[new] = True
            around = np.flatnonzero(beside[new].any(axis=0) & ~met)
            met[around] = True
            new = around[vectors[around] @ vectors[i] >= least]
        yield i, np.flatnonzero(hit)


def _tiles(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``tile, node, v, copies, cells, own, low, high``: the members of each pair of blocks."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                near = np.stack(rows["v"]) @ shared.value.T
                rows["cells"] = list(np.argsort(-near, axis=1, kind="stable")[:, :overlap])
                yield rows

    placed = materialize(vectors.mapInPandas(each, "node long, v array<double>, copies long, cells array<long>")
                         .withColumn("cell", F.explode("cells")), keep_in_memory=False)
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (placed.join(F.broadcast(blocks), "cell").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "node", "v", "copies", "cells", "own"))


def _link_tiles(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """``node, root, links, pairs`` of each tile.

    ``root`` is the smallest node that any links in the tile reach; ``links`` counts those
    that no other tile counts, and ``pairs`` does so with copies taken as one.
    """
    tile = ["cell", "low", "high"]
    members = materialize(_tiles(vectors, centres, overlap), keep_in_memory=False)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        if len(nodes) < 2:
            return pd.DataFrame({"node": nodes, "near": [[] for _ in nodes]})
        lists = pruned_lists(np.stack(rows["v"]))
        return pd.DataFrame({"node": nodes, "near": [nodes[x[x >= 0]] for x in lists]})

    lists = (members.groupBy(*tile).applyInPandas(build, "node long, near array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        nodes, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
        cell, low, high = (int(rows[c].iloc[0]) for c in tile)
        vectors, cells = np.stack(rows["v"]), np.stack(rows["cells"])
        local = [np.searchsorted(nodes, x[np.isin(x, nodes)]) for x in rows["near"]]
        lists = np.full((len(nodes), max(1, *map(len, local))), -1)
        for i, x in enumerate(local):
            lists[i, :len(x)] = x
        links, pairs, root = *np.zeros((2, len(nodes)), np.int64), np.arange(len(nodes))
        for i, hits in in_range(vectors, lists, least) if len(nodes) > 1 else ():
            both = (cells[hits][:, :, None] == cells[i][None, None, :]).any(axis=2)
            first = np.where(both, cells[hits], np.iinfo(np.int64).max).min(axis=1) == cell
            here = (np.minimum(own[hits], own[i]) == low) & (np.maximum(own[hits], own[i]) == high)
            links[i], pairs[i] = copies[hits[first & here]].sum(), (first & here).sum()
            joined = np.zeros(len(nodes), bool)
            joined[root[hits]] = joined[root[i]] = True
            root[joined[root]] = joined.argmax()
        return pd.DataFrame({"node": nodes, "root": nodes[root], "links": links, "pairs": pairs})

    return (members.join(lists, "node").groupBy(*tile)
            .applyInPandas(search, "node long, root long, links long, pairs long"))


def meeting_share(sample: np.ndarray, centres: np.ndarray, overlap: int, least: float) -> float:
    """The share of unit vectors that have a shard in common with a made-up neighbour.

    The neighbour is just at the cosine ``least``, in the direction of another vector.
    """
    other = np.roll(sample, 1, axis=0)
    aside = other - (other * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    own, near = (np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :overlap]
                 for x in (sample, least * sample + math.sqrt(1 - least ** 2) * aside))
    return float((own[:, :, None] == near[:, None, :]).any(axis=(1, 2)).mean())


def _recall(vectors: DataFrame, found: DataFrame, n: int, centres: np.ndarray, overlap: int, least: float) -> float:
    """The share of linked pairs found, by brute force on a sample of vectors against all.

    It is the share of all pairs or the mean share of a vector, whichever is lower, so large
    groups don't hide the losses of small ones.
    """
    linked = found.where("pairs > 0").count()
    rows = min(AUDIT_ROWS, 2 * AUDIT_LINKED * n // max(linked, 1) + 1)
    part = 2 ** 32 * min(1.0, rows / n)
    chosen = vectors.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(2 ** 32)) < part)
    sample = chosen.select("node", "v").join(found, "node").toPandas()
    if not len(sample):
        return 0.0
    own = np.stack(sample["v"])
    shared = vectors.sparkSession.sparkContext.broadcast((own, sample["node"].to_numpy()))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, nodes = shared.value
        total = np.zeros(len(nodes), np.int64)
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at:at + 500]
                near = np.stack(part["v"]) @ own.T >= least
                total += (near & (part["node"].to_numpy()[:, None] != nodes)).sum(axis=0)
        yield pd.DataFrame({"node": nodes[total > 0], "there": total[total > 0]})

    true = (vectors.mapInPandas(count, "node long, there long").groupBy("node")
            .agg(F.sum("there").alias("there")).toPandas().merge(sample, on="node"))
    met = np.minimum(true["pairs"], true["there"])
    share = float(min(met.sum() / true["there"].sum(), (met / true["there"]).mean())) if len(true) else 1.0
    if len(true) >= AUDIT_LINKED or len(sample) == n:
        return share
    return min(share, meeting_share(own, centres, overlap, least))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding", overlap: int = 2) -> DataFrame:
    """``id_col, n_links, component_id, kept, recall`` of every id.

    ``n_links`` counts the other vectors at a cosine of ``least`` or more; ``component_id``
    is the smallest id that links reach, and the vector of that id is ``kept``.  ``recall``
    is the measured share of links found, the same in all rows; where links are scarce, it is
    no more than the share of made-up neighbours at ``least`` that would have been compared.

    Defined cases: vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; vectors of different lengths are not compared; equal vectors are
    linked without being searched for; where an id repeats, its smallest vector counts;
    rows without an id are left out; other columns are ignored.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = (vectors.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.when(usable(F.col(vector_col)), v).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v"))
            .select("id", F.when(norm > 0, F.transform("v", lambda x: x / norm)).alias("v")))
    rows = materialize(rows, keep_in_memory=False)
    distinct = materialize(rows.where("v is not null").groupBy("v")
                           .agg(F.min("id").alias("node"), F.count("*").alias("copies")), keep_in_memory=False)
    links, edges, recalls = [], [], []
    for (dim,) in distinct.select(F.size("v")).distinct().collect():
        same = distinct.where(F.size("v") == dim).select("node", "v", "copies")
        n = same.count()
        part = 2 ** 32 * min(1.0, SAMPLE_ROWS / n)
        sample = np.stack(same.where(F.pmod(F.xxhash64("node"), F.lit(2 ** 32)) <= part).limit(2 * SAMPLE_ROWS)
                          .select("v").toPandas()["v"])
        while True:
            centres = fit_centres(sample, min(MAX_CENTRES, math.ceil(n * overlap / BLOCK_ROWS), len(sample)))
            found = materialize(_link_tiles(same, centres, overlap, least), keep_in_memory=False)
            counted = found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("pairs").alias("pairs"))
            recall = _recall(same, counted, n, centres, overlap, least)
            if recall >= LEAST_RECALL or overlap >= len(centres):
                break
            overlap *= 2
        links.append(counted.select("node", "links"))
        edges.append(found.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")))
        recalls.append(recall)
    if not links:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"), F.lit(1.0).alias("recall"))
    for more_links, more_edges in zip(links[1:], edges[1:]):
        links[0], edges[0] = links[0].union(more_links), edges[0].union(more_edges)
    classes = (distinct.join(links[0], "node", "left").join(connected_components(edges[0]), "node", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    out = rows.join(classes, "v", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"),
                      F.lit(min(recalls)).alias("recall"))
