"""Fingerprint a dataset as a tree of hashes, and check delivered rows against its root.

Each row is a leaf: the SHA-256 of its fields.  Leaves are ordered by id within their
group, and every ``arity`` consecutive nodes become the SHA-256 of their digests, up to one
node a group; the groups' nodes then form a tree of their own up to the root.  A row with
its path, the digests beside its branch, proves by itself that it belongs to the dataset.

Aligned blocks of leaves keep each level of the tree as one string of digests.  Fixed-width
substrings of it give the parents, and those beside a node its part of the path.  The
blocks' own nodes are cut into blocks again until one is left, so no task holds more than a
block, however large a group is.  All of it is Spark SQL; texts are read once and never
shuffled.

Defined cases: a null field differs from an empty one; a null id comes first, a null group
too; repeated rows are leaves of their own; the last node of a level may stand alone, and is
hashed alone; an empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.ranking import dense_rank_rows
from flowlens.session import materialize

#: Characters of a digest.
WIDTH = 64
#: Levels of the tree that a block of leaves covers.
BLOCK_LEVELS = 8


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), 0)


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of the digests on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside.left, beside.right)), ""), 256)


def _parents(level: Column, arity: int) -> Column:
    """The level above: every ``arity`` digests, the last time maybe fewer, become one."""
    run = WIDTH * arity
    return _with(level, lambda digests: F.array_join(F.transform(
        F.sequence(F.lit(0), F.ceil(F.length(digests) / run).cast("int") - 1),
        lambda i: F.sha2(F.substr(digests, i * run + 1, F.lit(run)), 256)), "").cast("binary"))


def _beside(level: Column, at: Column, arity: int) -> Column:
    """The digests left and right of node ``at`` among those hashed together with it."""
    before = (at % arity).cast("int")
    return F.struct(
        F.substr(level, (at - before) * WIDTH + 1, before * WIDTH).cast("string").alias("left"),
        F.substr(level, (at + 1) * WIDTH + 1, (arity - 1 - before) * WIDTH).cast("string").alias("right"))


def _blocks(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """``group, block, size, top, members``: each block's nodes with their paths inside it.

    ``nodes`` has ``group, at, size, node, member``: a node's place in its group, the number
    of the group's nodes, its digest, and what to carry along.
    """
    steps = F.array(*[F.lit(i) for i in range(levels)])
    spans = F.array(*[F.lit(arity ** i) for i in range(levels)])
    blocks = nodes.groupBy("group", F.expr(f"at div {arity ** levels}").alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "node", "member"))).alias("nodes"))
    # a group with few nodes has fewer levels; its last block has as many as the others
    needed = F.slice(steps, F.lit(1), F.size(F.filter(spans, lambda span: F.col("size") > span)))
    first = F.array_join(F.col("nodes.node"), "").cast("binary")
    strings = F.aggregate(needed, F.array(first), lambda done, _: F.concat(
        done, F.array(_parents(F.element_at(done, -1), arity))))

    def placed(strings: Column) -> Column:
        path = lambda at: F.transform(needed, lambda step: _beside(
            F.get(strings, step), F.floor(at / F.get(spans, step)).cast("int"), arity))
        members = F.transform("nodes", lambda row, at: F.struct(row["at"].alias("at"), row["node"].alias("node"),
                                                                row["member"].alias("member"), path(at).alias("path")))
        return F.struct(F.element_at(strings, -1).cast("string").alias("top"), members.alias("members"))

    return blocks.select("group", "block", "size", _with(strings, placed).alias("b")).select(
        "group", "block", "size", "b.top", "b.members")


def _tree(nodes: DataFrame, most: int, arity: int, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """The one node left of each group (``group, node``), and the blocks of each round."""
    width, rounds = arity ** levels, []
    while True:
        blocks = _blocks(nodes, arity, levels)
        rounds.append(blocks)
        nodes = materialize(blocks.select(
            "group", F.col("block").alias("at"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            F.col("top").alias("node"), F.lit(None).cast("int").alias("member")), keep_in_memory=False)
        if most <= width:
            return nodes.select("group", "node"), rounds
        most = -(-most // width)


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``group, node, member, path, subroot, root`` of the lowest nodes.

    ``above`` has ``group, subroot, root, path``, the path from a group's node to the root.
    """
    upper = above.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        joined = blocks.join(upper.withColumnsRenamed({"at": "block", "path": "rest"}), ["group", "block"])
        rows = joined.select("group", "subroot", "root", "rest", F.explode("members").alias("m"))
        upper = rows.select("group", "m.at", "m.node", "m.member", F.concat("m.path", "rest").alias("path"),
                            "subroot", "root")
    return upper


def build_manifest(docs: DataFrame, fields: Sequence[Column], id_col: str = "doc_id", group_col: str = "lang",
                   keep: Sequence[Column] = (), arity: int = 2, levels: int = BLOCK_LEVELS) -> DataFrame:
    """A row for each of ``docs``: its id, ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``subroot`` is the node of the row's group.  ``path`` has the digests to put ``left`` and
    ``right`` of the node at each step up to the root (see :func:`folded`).  Groups are ordered
    by the bytes of their text.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = materialize(docs.select(
        group.alias("group"), F.struct(F.col(id_col).alias("id"), *keep).alias("member"),
        row_digest(fields).alias("node")), keep_in_memory=False)
    place = lambda rows, order, by: dense_rank_rows(
        rows, order, "_place", by, "long", "size").withColumn("at", F.col("_place") - 1).drop("_place")
    numbered = place(leaves, [F.col("member.id"), F.col("node")], ["group"])
    most = numbered.agg(F.max("size")).first()[0] or 0
    tops, rounds = _tree(numbered, most, arity, levels)
    groups = place(tops.select(F.lit("").alias("all"), F.col("group").alias("member"), "node"), ["member"], ["all"])
    groups = groups.withColumnRenamed("all", "group")
    root, upper = _tree(groups, tops.count(), arity, levels)
    above = _paths(upper, root.select("group", F.col("node").alias("subroot"), F.col("node").alias("root"),
                                      F.array().cast("array<struct<left:string,right:string>>").alias("path")))
    above = above.select(F.col("member").alias("group"), F.col("node").alias("subroot"), "root", "path")
    return _paths(rounds, above).select(
        F.col("member.id").alias(id_col), "member.*", F.col("node").alias("leaf"), "subroot", "root", "path").drop("id")


def verify_delivery(docs: DataFrame, stored: Sequence[str], delivered: Sequence[str], id_col: str = "doc_id",
                    group_col: str = "lang") -> DataFrame:
    """Whether each row, as ``delivered``, belongs to the dataset of the ``stored`` fields.

    Returns the id, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (the digest of the
    row's path) of the stored row, the ``folded_root`` that the delivered one leads to, and
    ``verified``, whether it is the root.
    """
    changed = ~F.struct(*stored).eqNullSafe(F.struct(*[F.col(d).alias(s) for s, d in zip(stored, delivered)]))
    leaf = F.when(changed, row_digest([F.col(c) for c in delivered]))
    manifest = build_manifest(docs, [F.col(c) for c in stored], id_col, group_col, [leaf.alias("_delivered")])
    checked = manifest.withColumn("folded_root", folded(F.coalesce("_delivered", "leaf"), F.col("path")))
    return checked.select(id_col, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
