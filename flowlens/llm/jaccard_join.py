"""Near-duplicate texts: an exact Jaccard join on word shingles by partitioned signatures.

A document is the set of its distinct shingles of ``size`` words.  Two sets of at most
``r`` elements with similarity of at least 75 % differ in at most ``k = 2 r / 7`` elements.

- In small sets every shingle is a partition of its own, and each two or three of the first
  ones, by hash, are a signature.  Similar sets have so much in common that they share one,
  which is exact, while a phrase that many short texts have is none.
- The sizes of larger sets fall into bands, and each band hashes its shingles into more
  partitions than ``k`` differences can touch, so similar sets share a whole partition; its
  hash is a signature.  A set signs for its own band and the next, where its larger partners
  are.  There are ``k + 1`` partitions, or fewer where differences, which fall at random, leave at least ``UNTOUCHED`` of them alone on average; empty partitions don't sign.
  Medium sets use two independent partitionings.  The chance to miss a pair that is just
  at the threshold is below one in a million.

Signatures are shuffled packed in binary blocks, equal sets only once per task.  They start
with their band, and each block has a range of them, so those of a set are in few blocks
however many there are.  The sets
that share a signature are first compared with one of them, the hub: that which shares most
signatures with others, as the original of many edited copies does.  Groups that this
leaves in several components are then compared in full, in tiles.  All pairs are sifted by parity sketches, whose
distance never exceeds the true one, and those that pass are verified on whole texts.
Nothing is capped, and no group is loaded whole by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.text import (SPACED, Words, distinct_per_text, mixed, shingles_of, text_chunks,
                               words_of)
from flowlens.session import materialize

#: Bands of sets up to this size take subsets of single shingles.
SINGLE = 64
#: Sets up to this size sign with three shingles at a time, larger ones with two.
THREES = 24
UNTOUCHED = 18
#: Packed signatures that a task gathers before it sends them on.
FLUSH_SIGNATURES = 3_000_000
#: Signatures that one bucket should hold on average.
BUCKET_SIGNATURES = 1_500_000
#: Members of a group that are compared with one hub in one task, or in one tile.
TILE = 512
#: Pairs of 16 bytes that a task gathers before it sends them on.
FLUSH_PAIRS = 1_000_000
#: Node ids of 8 bytes that may be broadcast: 16 MB; beyond that Spark shuffles them.
BROADCAST_NODES = 2_000_000
#: Rounds of comparing groups with a hub, each with another one, before they are
#: compared in full.
HUB_ROUNDS = 1
NODE_SCHEMA = "id {}, n_shingles long, node long"


def band_of(n: np.ndarray) -> np.ndarray:
    """The band of a set size; the sizes of a band differ by a third at most."""
    return np.ceil(np.log(np.maximum(n, 1)) / math.log(4 / 3) - 1e-9).astype(np.int64)


def band_plan(band: int) -> list[int]:
    """Partitions of each partitioning of a band; none for small sets."""
    largest = int((4 / 3) ** band + 1e-6)
    if largest <= SINGLE:
        return []
    k = 2 * largest // 7
    n = next((n for n in range(k // 4, k + 1) if n * math.exp(-k / n) >= UNTOUCHED), k + 1)
    return [n] if n <= k else [n, n]


def shingle_sets(chunk, size: int) -> Words:
    return distinct_per_text(shingles_of(words_of(chunk, SPACED), size))


def set_ids(sets: Words) -> np.ndarray:
    """One 64-bit number per set, the same for equal sets; 0 for the empty set."""
    total = np.append(np.uint64(0), np.cumsum(mixed(sets.hash ^ np.uint64(0x5DEECE66D))))
    ids = mixed((total[sets.first[1:]] - total[sets.first[:-1]]) + sets.per_text.astype(np.uint64))
    return np.where(sets.per_text > 0, ids, np.uint64(0)).view(np.int64)


def subset_sizes(size: int) -> set[int]:
    """How many shingles at a time a small set signs with; it also signs as its larger partners do."""
    return {min(size, 3)} if 4 * size <= 3 * THREES else {2} if size > THREES else {2, 3}


def subset_signatures(sets: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(signatures, indexes of their sets) of the small sets.

    Sets of ``n`` shingles and their partners have at least ``t = 0.75 n`` in common.  At most
    ``n - t`` of a set are missing in the partner, so among its first ``n - t + m`` by hash
    there are ``m`` that both have, and both have them among these.
    """
    n = sets.per_text
    found, owners = [], []
    for size in np.unique(n[(n > 0) & (band_of(n) <= band_of(SINGLE) - 1)]).tolist():
        own = np.flatnonzero(n == size)
        common = -(-3 * size // 4)
        for taken in subset_sizes(size):
            first = size - common + taken
            chosen = np.array(list(combinations(range(first), taken)))
            hashes = sets.hash[sets.first[own][:, None] + np.arange(first)]
            value = np.full((len(own), len(chosen)), taken, np.uint64)
            for part in chosen.T:
                value = mixed(value + hashes[:, part])
            found.append(value.ravel() >> np.uint64(8))
            owners.append(np.repeat(own, len(chosen)))
    return found, owners


def signatures(sets: Words) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of its set) of all sets.  The first byte is the band, 0 for small sets."""
    n = sets.per_text
    found, owners = subset_signatures(sets)
    bands = band_of(n)
    for ahead in (0, 1):
        for band in np.unique(bands[n > 0]) + ahead:
            own = np.flatnonzero((bands + ahead == band) & (n > 0))
            rows = np.repeat(np.arange(len(own)), n[own])
            at = np.arange(len(rows)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
            hashes = sets.hash[np.repeat(sets.first[own], n[own]) + at]
            for round_, parts in enumerate(band_plan(int(band))):
                salt = np.uint64(int(band) * 4 + round_ + 1)
                spread = mixed(hashes ^ salt)
                cell = ((spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                cell += rows * parts
                value = mixed(spread)
                # sums of 32-bit halves stay exact in the doubles that bincount adds up
                low = np.bincount(cell, value & np.uint64(0xFFFFFFFF), len(own) * parts)
                high = np.bincount(cell, value >> np.uint64(32), len(own) * parts)
                filled = np.flatnonzero(low + high)
                sums = (low[filled].astype(np.uint64) + (high[filled].astype(np.uint64) << np.uint64(32)))
                value = mixed(sums * np.uint64(2 * parts + 1) + (filled % parts).astype(np.uint64) * salt)
                found.append((value >> np.uint64(8)) | np.uint64(int(band) << 56))
                owners.append(own[filled // parts])
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def signatures_upto(sets: dict[int, int]) -> np.ndarray:
    """The expected share of signatures whose band is below 0, 1, 2, ..., from the sets in each band."""
    expected = np.zeros(257)
    for band, n in sets.items():
        size = int((4 / 3) ** band + 1e-6)
        if not band_plan(band):
            expected[1] += n * sum(math.comb(size // 4 + taken, taken) for taken in subset_sizes(size))
        for signed in (band, band + 1):
            expected[signed + 1] += n * sum(band_plan(signed))
    return np.cumsum(expected) / max(expected.sum(), 1)


def buckets_of(found: np.ndarray, upto: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each signature: ranges that hold about equally many."""
    place = np.interp(found >> np.uint64(40), np.arange(len(upto)) * 65536.0, upto)
    return np.minimum((place * buckets).astype(np.int64), buckets - 1)


def _with_nodes(docs: DataFrame, size: int, id_type: str) -> DataFrame:
    """``id, n_shingles, node`` of each row; rows with equal sets have the same node."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sets = shingle_sets(chunk, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.start, chunk.stop - chunk.start),
                     pa.array(sets.per_text.astype(np.int64)), pa.array(set_ids(sets))],
                    ["id", "n_shingles", "node"])

    return docs.mapInArrow(each, NODE_SCHEMA.format(id_type))


def _packed_signatures(docs: DataFrame, size: int, buckets: int, upto: np.ndarray) -> DataFrame:
    """Signatures cut into ``buckets``; each row holds those that one task found for one, set by set."""
    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        found, owners, nodes = [], [], []
        for sigs, own, chunk_nodes in parts:
            found.append(sigs)
            owners.append(own + sum(map(len, nodes)))
            nodes.append(chunk_nodes)
        found, owners, nodes = map(np.concatenate, (found, owners, nodes))
        bucket = buckets_of(found, upto, buckets)
        order = np.lexsort((owners, bucket))
        found, owners = found[order], owners[order]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(ends)):
            own = slice(ends[b], ends[b + 1])
            sigs = found[own] & np.uint64(0xFFFFFFFFFF)
            members, count = np.unique(owners[own], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int64()), pa.array([(sigs & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()]),
                 pa.array([(sigs >> np.uint64(32)).astype(np.uint8).tobytes()]),
                 pa.array([count.astype(np.uint32).tobytes()]), pa.array([nodes[members].tobytes()])],
                ["bucket", "low", "high", "count", "nodes"])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, held, sets_held = set(), [], 0, 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                sets = shingle_sets(chunk, size)
                nodes = set_ids(sets)
                new = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        new[i] = True
                sigs, own = signatures(sets)
                keep = new[own]
                parts.append((sigs[keep], own[keep], nodes))
                held += int(keep.sum())
                sets_held += len(nodes)
                if held > FLUSH_SIGNATURES or sets_held > 60_000:
                    yield from flush(parts)
                    parts, held, sets_held = [], 0, 0
        if held:
            yield from flush(parts)

    return docs.select("text").mapInArrow(
        each, "bucket long, low binary, high binary, count binary, nodes binary")


def _shared(packed: DataFrame) -> DataFrame:
    """``grp, node``: sets that share a signature; groups of the same sets only once a bucket."""
    def each(rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        sigs = join("low", np.uint32).astype(np.uint64) | (join("high", np.uint8).astype(np.uint64) << np.uint64(32))
        nodes = np.repeat(join("nodes", np.int64), join("count", np.uint32))
        order = np.argsort(sigs, kind="stable")
        sigs, nodes = sigs[order], nodes[order]
        same = np.zeros(len(sigs) + 1, bool)
        same[1:-1] = sigs[1:] == sigs[:-1]
        grouped = same[1:] | same[:-1]
        sigs, nodes = sigs[grouped], nodes[grouped]
        order = np.lexsort((nodes, sigs))
        sigs, nodes = sigs[order], nodes[order]
        new = np.ones(len(sigs), bool)
        new[1:] = (sigs[1:] != sigs[:-1]) | (nodes[1:] != nodes[:-1])
        sigs, nodes = sigs[new], nodes[new]
        starts = np.flatnonzero(np.append(True, sigs[1:] != sigs[:-1])) if len(sigs) else np.empty(0, np.int64)
        count = np.diff(np.append(starts, len(sigs)))
        if not len(starts):
            return pd.DataFrame({"grp": np.empty(0, np.int64), "node": np.empty(0, np.int64)})
        name = mixed(np.add.reduceat(mixed(nodes.view(np.uint64)), starts) + count.astype(np.uint64))
        _, first = np.unique(name, return_index=True)
        chosen = np.zeros(len(starts), bool)
        chosen[first] = True
        keep = np.repeat(chosen & (count > 1), count)
        return pd.DataFrame({"grp": np.repeat(name, count)[keep].view(np.int64), "node": nodes[keep]})

    return packed.groupBy("bucket").applyInPandas(each, "grp long, node long").distinct()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets without repeats reach the similarity, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _few(nodes: DataFrame) -> DataFrame:
    """A hint to broadcast ids that were counted and found small."""
    return F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes


def _texts_of(nodes: DataFrame, docs: DataFrame, known: DataFrame) -> DataFrame:
    """``node, text`` of one document for each node."""
    chosen = known.join(_few(nodes), "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    chosen = materialize(chosen, keep_in_memory=False)
    return docs.select("row", "text").join(_few(chosen), "row")


def _verified(pairs: DataFrame, docs: DataFrame, known: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``hub, node`` pairs whose whole texts are similar enough, as ``src, dst``."""
    pairs = pairs.withColumn("cell", F.pmod(F.xxhash64("node"), F.lit(64)))
    roles = pairs.select(F.col("node"), "hub", "cell", F.lit(1).alias("role")).union(
        pairs.select(F.col("hub").alias("node"), "hub", "cell", F.lit(0)).distinct())
    roles = materialize(roles, keep_in_memory=False)
    texts = _texts_of(roles.select("node").distinct(), docs, known)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.empty(0, np.uint64)
        for batch in batches:
            hubs, nodes, is_member = (batch.column(i).to_numpy() for i in range(3))
            for chunk in text_chunks(batch.column(3)):
                sets = shingle_sets(chunk, size)
                src, dst = [], []
                for i in range(chunk.stop - chunk.start):
                    at = chunk.start + i
                    elements = sets.hash[sets.first[i]:sets.first[i + 1]]
                    if not is_member[at]:
                        hub, own = hubs[at], elements.copy()
                    elif hub == hubs[at] and similar(own, elements, percent):
                        src.append(nodes[at])
                        dst.append(hub)
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                                 ["src", "dst"])

    return (roles.join(texts, "node").select("hub", "node", "role", "text", "cell")
            .repartition("hub", "cell").sortWithinPartitions("hub", "cell", "role")
            .mapInArrow(each, "src long, dst long"))


def parity_sketch(elements: np.ndarray) -> bytes:
    """Per hash value whether it occurs an odd number of times, in four times as many bits
    as there are elements, or more.  Each element in which two sets differ flips one bit."""
    bits = max(64, 1 << (4 * len(elements) - 1).bit_length())
    return np.packbits(np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2 == 1,
                       bitorder="little").tobytes()


def folded(sketch: bytes, n_bytes: int) -> np.ndarray:
    """The same sketch in fewer bits."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, n_bytes), axis=0)


def may_be_similar(apart: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` can be similar if ``apart`` elements differ at least."""
    return (((100 + percent) * apart <= (100 - percent) * (a + b))
            & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)))


def close_pairs(labels: np.ndarray, sizes: np.ndarray, sketches: list[bytes],
                percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(i, js): sets of different labels that the sketches can't tell to be too far apart.

    One of two different labels isn't the most frequent, so only the others' sets are
    compared with all.
    """
    n_bytes = min(map(len, sketches))
    bits = np.stack([folded(x, n_bytes) for x in sketches]).view(np.uint64)
    names, number = np.unique(labels, return_inverse=True)
    for i in np.flatnonzero(number != np.bincount(number).argmax()):
        apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = may_be_similar(apart, sizes, sizes[i], percent)
        yield i, np.flatnonzero(near & (labels != labels[i]))


def _sketched(texts: DataFrame, size: int) -> DataFrame:
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sets = shingle_sets(chunk, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.start, chunk.stop - chunk.start),
                     pa.array(sets.per_text.astype(np.int64)),
                     pa.array([parity_sketch(sets.hash[a:b]) for a, b in zip(sets.first, sets.first[1:])],
                              pa.binary())], ["node", "n", "sketch"])

    return texts.select("node", "text").mapInArrow(each, "node long, n long, sketch binary")


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Sorted rows again, cut only where ``cell`` changes."""
    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        cells = rows["cell"].to_numpy()
        cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if cut:
            yield rows.iloc[:cut]
        rest = rows.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def _labelled(shared: DataFrame, components: DataFrame | None) -> DataFrame:
    """``grp, node, label``: the component that each member of a group is in so far."""
    if components is None:
        return shared.withColumn("label", F.col("node"))
    return (shared.join(components, "node", "left")
            .select("grp", "node", F.coalesce("component", "node").alias("label")))


def _hub_pairs(members: DataFrame, sketches: DataFrame, round_: int, percent: int) -> DataFrame:
    """``hub, node``: each member and its group's hub, if labels differ and sketches are close."""
    order = F.struct(-F.col("groups"), F.xxhash64("node", F.lit(round_)))
    central = members.groupBy("node").agg(F.count("*").alias("groups"))
    hubs = (members.join(central, "node").groupBy("grp").agg(F.min(F.struct(order.alias("at"), F.col("node").alias("hub"),
                                                      F.col("label").alias("hub_label"))).alias("h"))
            .select("grp", "h.hub", "h.hub_label"))
    pairs = members.join(hubs, "grp").where("label != hub_label").select("hub", "node").distinct()
    own = sketches.select("node", "n", "sketch")
    hub = sketches.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("sketch").alias("hub_sketch"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("sketch").to_pylist(), batch.column("hub_sketch").to_pylist()
            apart = np.empty(len(a), np.int64)
            for i, (x, y) in enumerate(zip(a, b)):
                n = min(len(x), len(y))
                apart[i] = np.bitwise_count(folded(x, n) ^ folded(y, n)).sum()
            near = may_be_similar(apart, batch.column("n").to_numpy(), batch.column("hub_n").to_numpy(), percent)
            yield batch.select(["hub", "node"]).filter(pa.array(near))

    return pairs.join(own, "node").join(hub, "hub").mapInArrow(each, "hub long, node long")


def _different(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The different pairs among arrays of them."""
    hubs, nodes = map(np.concatenate, zip(*pairs))
    order = np.lexsort((nodes, hubs))
    hubs, nodes = hubs[order], nodes[order]
    new = np.append(True, (hubs[1:] != hubs[:-1]) | (nodes[1:] != nodes[:-1]))
    return pa.RecordBatch.from_arrays([pa.array(hubs[new]), pa.array(nodes[new])], ["hub", "node"])


def _tile_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``hub, node``: all members of a group whose labels differ and whose sketches are close.

    Members of the group's most frequent label needn't meet each other.  All members are dealt
    out in blocks, and only those of other labels visit every block, some of them in each tile.
    """
    labels = members.groupBy("grp", "label").agg(F.count("*").alias("n"))
    split = (labels.groupBy("grp").agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("main"),
                                       F.count("*").alias("labels"))
             .where("labels > 1")
             .select("grp", F.col("main.label").alias("main"), F.ceil(F.col("all") / TILE).cast("int").alias("blocks"),
                     F.ceil((F.col("all") - F.col("main.n")) / TILE).cast("int").alias("turns")))
    block, turn = F.pmod(F.hash("node"), F.col("blocks")), F.pmod(F.hash("node", F.lit(1)), F.col("turns"))
    at_home = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: F.struct(block.alias("block"), t.alias("turn")))
    visits = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), turn.alias("turn")))
    places = F.when(F.col("label") == F.col("main"), at_home).otherwise(F.array_union(at_home, visits))
    tiles = (members.join(split, "grp").withColumn("at", F.explode(places))
             .select("node", "label", F.xxhash64("grp", "at.block", "at.turn").alias("cell")))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cells, nodes, labels, sizes, sketches = (rows[c].to_numpy() for c in ("cell", "node", "label", "n", "sketch"))
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            pairs, held = [], 0
            for a, b in zip(starts, np.append(starts[1:], len(cells))):
                for i, js in close_pairs(labels[a:b], sizes[a:b], list(sketches[a:b]), percent):
                    found = nodes[a + js]
                    pairs.append((np.minimum(found, nodes[a + i]), np.maximum(found, nodes[a + i])))
                    held += len(js)
                if held > FLUSH_PAIRS:
                    yield _different(pairs)
                    pairs, held = [], 0
            if held:
                yield _different(pairs)

    return (tiles.join(sketches, "node").select("cell", "node", "label", "n", "sketch")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(each, "hub long, node long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """``id_col, n_shingles, component_id`` of every row of ``docs``.

    Words are parted by ASCII white space, with A-Z in lower case.  Rows link when
    ``100 * common >= percent * all`` of their distinct shingles; ``component_id`` is the
    smallest id that a row reaches by links, its own included.

    Defined cases: texts without words, or null, have no shingles and link with nothing;
    texts of fewer than ``size`` words are one shingle; rows with equal sets are linked
    whatever their ids; null ids take the smallest id that they reach; extra columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("row"))
    rows = materialize(_with_nodes(docs.select(F.struct("id", "row").alias("id"), "text"), size,
                                   f"struct<id: {id_type}, row: bigint>")
                       .select("id.id", "id.row", "n_shingles", "node"), keep_in_memory=False)
    known = rows.where("n_shingles > 0").select("row", "node")
    bands = (rows.where("n_shingles > 0").groupBy(F.ceil(F.log(4 / 3, "n_shingles") - 1e-9).alias("band"))
             .agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).collect())
    buckets = 1 + int(sum(b["shingles"] for b in bands) * 0.7) // BUCKET_SIGNATURES
    upto = signatures_upto({b["band"]: b["sets"] for b in bands})
    shared = materialize(_shared(_packed_signatures(docs, size, buckets, upto)), keep_in_memory=False)
    sketches = materialize(_sketched(_texts_of(shared.select("node").distinct(), docs, known), size),
                           keep_in_memory=False)

    links = components = None
    for round_ in range(HUB_ROUNDS + 1):
        members = _labelled(shared, components)
        pairs = (_hub_pairs(members, sketches, round_, percent) if round_ < HUB_ROUNDS
                 else _tile_pairs(members, sketches, percent))
        found = materialize(_verified(materialize(pairs, keep_in_memory=False), docs, known, size, percent),
                            keep_in_memory=False)
        links = found if links is None else links.union(found)
        components = connected_components(links)

    labelled = materialize(
        rows.join(components, "node", "left")
        .select("id", "row", "n_shingles", F.coalesce("component", "node").alias("component")),
        keep_in_memory=False)
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    linked = labelled.where("n_shingles > 0").join(smallest, "component")
    return linked.select(F.col("id").alias(id_col), "n_shingles", "component_id").union(
        labelled.where("n_shingles = 0").select("id", "n_shingles", "id"))
