"""Manifests against trees that are built level by level from lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flowlens.llm.merkle import build_manifest, folded, verify_delivery

FIELDS = ["doc_id", "text", "lang"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)))


def tree(nodes, arity):
    """The root of ``nodes`` and, for each, the digests beside its branch."""
    beside, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    beside[member] += "".join(nodes[j] for j in run if j != i)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def expected(rows, arity):
    groups = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r) for r in groups[g]], arity) for g in order]
    root, above = tree([t[0] for t in trees], arity)
    return {row["doc_id"]: (leaf(row), subroot, root, sha(own + rest))
            for group, (subroot, paths), rest in zip(order, trees, above) for row, own in zip(groups[group], paths)}


def documents(spark, n):
    langs = ["en", "en", "en", None, "é", "z", "", "de"]
    rows = [(i * 3 - 20, None if i % 11 == 3 else "" if i % 11 == 4 else f"text {i} é", langs[i % 7 if i % 5 else 0], "kept", i)
            for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node string, size long").repartition(3)


@pytest.mark.parametrize("n, arity, levels", [(150, 2, 8), (150, 2, 2), (90, 3, 1), (1, 2, 8), (17, 4, 2)])
def test_manifest_matches_trees_of_lists(spark, n, arity, levels):
    docs = documents(spark, n)
    manifest = build_manifest(docs, [F.col(f) for f in FIELDS], keep=[F.col("node"), F.col("size")], arity=arity, levels=levels)
    beside = F.array_join(F.transform("path", lambda p: F.concat(p.left, p.right)), "")
    got = {r[0]: tuple(r)[1:] for r in manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256)).collect()}
    assert got == expected([r.asDict() for r in docs.collect()], arity)
    assert manifest.where((folded(F.col("leaf"), F.col("path")) != F.col("root")) | (F.col("node") != "kept")).count() == 0


def test_changed_rows_are_found(spark):
    docs = documents(spark, 60).withColumn("delivered", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!")))
                                           .otherwise(F.col("text")))
    checked = verify_delivery(docs, FIELDS, ["doc_id", "delivered", "lang"])
    changed = {r[0] for r in docs.where("not text <=> delivered").select("doc_id").collect()}
    assert {r["doc_id"] for r in checked.collect() if not r["verified"]} == changed and changed


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, 9)
    twice = verify_delivery(docs.union(docs).withColumn("doc_id", F.nullif("doc_id", F.lit(-20))), FIELDS, FIELDS).collect()
    assert len(twice) == 18 and all(r["verified"] for r in twice)
    assert verify_delivery(docs.limit(0), FIELDS, FIELDS).count() == 0
