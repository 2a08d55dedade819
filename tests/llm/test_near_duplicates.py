import random
from itertools import combinations

import numpy as np
from llm.samples import ODD_TEXTS, near_copies, table

from flowlens.llm.components import connected_components
from flowlens.llm.jaccard_join import near_duplicates
from flowlens.llm.top_k import top_k
from flowlens.llm.vector_dedup import LEAST_RECALL, fit_centres, meeting_share, near_duplicate_vectors


def _components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 259)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    expected = _components({i for link in links for i in link}, links)
    assert found == {i: c for i, c in expected.items() if i != 5}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_jaccard_join_finds_exactly_the_similar_texts(spark):
    texts = near_copies() + ODD_TEXTS + ["one", "ONE  one One"]
    sets = {}
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    rows = near_duplicates(table(spark, texts)).collect()
    assert len(links) > 100
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_jaccard_join_of_repeated_rows_and_null_ids(spark):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, "a b c"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found if r.n_shingles) == [(1, 4)] * 4
    assert [(r.doc_id, r.component_id) for r in found if not r.n_shingles] == [(None, None)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_jaccard_join_of_many_short_texts_in_one_task(spark):
    n = 35_000
    words = "concat_ws(' ', transform(sequence(1, 8), x -> concat('w', x, '_', id % {0})), if(id < {0}, null, 'end'))"
    docs = spark.range(2 * n, numPartitions=1).selectExpr("id AS doc_id", words.format(n) + " AS text")
    found = near_duplicates(docs)
    assert found.where(f"component_id = doc_id % {n}").count() == 2 * n


def _vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [b + rng.normal(size=16) * 0.12 for b in base[:15] for _ in range(6)] + list(base) + [base[0]] * 3
    vectors = [[float(np.float32(x)) for x in v] for v in rows]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = [(i, v, i) for i, v in enumerate(vectors + odd)]
    return vectors, spark.createDataFrame(table + [table[1]], "vec_id long, embedding array<float>, links long")


def test_vector_links_match_brute_force(spark):
    vectors, rows = _vectors(spark)
    n = len(vectors)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a, b in combinations(range(n), 2) if near[a, b]] + [(n + 6, n + 7)]
    counts = np.bincount(np.array(links).ravel(), minlength=n + 8)
    expected = _components(range(n + 8), links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(rows).collect()}
    assert found == {i: (counts[i], expected[i], expected[i] == i) for i in range(n + 8)}


def test_vectors_linked_only_through_a_later_one_are_one_group(spark):
    apart = [[0.92 * (j == 0) + 0.39 * (j == i) for j in range(8)] for i in range(1, 7)]
    rows = [(i, v) for i, v in enumerate([*apart, [1.0] + [0.0] * 7])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (6 if i == 6 else 1, 0, i == 0) for i in range(7)}


def test_scarce_vector_links_are_not_lost_unnoticed(spark):
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(4000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = unit[20:40] - (unit[20:40] * unit[:20]).sum(axis=1, keepdims=True) * unit[:20]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [*unit, *(0.905 * unit[:20] + np.sqrt(1 - 0.905 ** 2) * aside)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table, overlap=1).where("not kept").collect()
    assert {r.vec_id: r.component_id for r in found} == {4000 + i: i for i in range(20)}


def test_made_up_neighbours_meet_less_often_with_little_overlap():
    sample = np.random.default_rng(4).normal(size=(3000, 32))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = fit_centres(sample, 200)
    shares = [meeting_share(sample, centres, overlap, 0.9) for overlap in (1, 4, 200)]
    assert shares[0] < LEAST_RECALL and shares[0] < shares[1] < shares[2] == 1


def test_top_k_matches_brute_force_with_ties_to_smaller_ids(spark):
    vectors, rows = _vectors(spark)
    whole = np.floor(np.array(vectors) * 256).astype(int)
    scores = whole @ whole.T
    found = {}
    for r in top_k(rows, rows["vec_id"] % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    n = len(vectors)
    for q in range(0, n, 10):
        best = sorted((i for i in range(n + 3) if i != q and i < n or i == n + 2 != q),
                      key=lambda i: (-(scores[q, i] if i < n else 0), i))[:5]
        assert [found[q][k + 1] for k in range(5)] == [(i, scores[q, i] if i < n else 0) for i in best]
    assert top_k(rows.limit(0), rows["vec_id"] == 0).count() == 0


def test_a_phrase_that_short_texts_share_makes_no_large_group():
    import pyarrow as pa

    from flowlens.llm.jaccard_join import shingle_sets, signatures
    from flowlens.llm.text import text_chunks

    rng = random.Random(8)
    texts = [" ".join(["one phrase of five words", *(str(rng.getrandbits(40)) for _ in range(rng.randint(3, 40)))])
             for _ in range(3000)]
    sets = shingle_sets(next(text_chunks(pa.array(texts))), 5)
    found, _ = signatures(sets)
    assert np.unique(found, return_counts=True)[1].max() == 1


def test_small_similar_sets_share_a_signature():

    from flowlens.llm.jaccard_join import signatures
    from flowlens.llm.text import Words

    rng = np.random.default_rng(3)
    pairs = []
    for _ in range(4000):
        size = int(rng.integers(1, 76))
        all_of_them = rng.integers(1, 1 << 62, size, np.uint64)
        # the elements that only one of the sets has: as many as the similarity allows
        alone = int(rng.integers(0, size // 4 + 1))
        split = int(rng.integers(0, alone + 1))
        pairs += [np.sort(all_of_them[split:]), np.sort(np.delete(all_of_them, np.arange(split, alone)))]
    sets = Words(np.concatenate(pairs), np.append(0, np.cumsum([len(p) for p in pairs])))
    found, owners = signatures(sets)
    own = {}
    for signature, owner in zip(found.tolist(), owners.tolist()):
        own.setdefault(owner, set()).add(signature)
    assert all(own[i] & own[i + 1] for i in range(0, len(pairs), 2))


def test_signatures_of_a_set_stay_in_few_buckets():
    from flowlens.llm.jaccard_join import band_of, buckets_of, signatures, signatures_upto
    from flowlens.llm.text import Words

    rng = np.random.default_rng(3)
    n = np.array([20, 50, 90, 90, 160, 160, 300, 300, 500, 900] * 20)
    first = np.append(0, np.cumsum(n))
    values = rng.integers(0, 1 << 63, first[-1], dtype=np.uint64)
    for a, b in zip(first, first[1:]):
        values[a:b].sort()
    found, owners = signatures(Words(values, first))
    upto = signatures_upto(dict(zip(*(x.tolist() for x in np.unique(band_of(n), return_counts=True)))))
    buckets = buckets_of(found, upto, 100)
    # sets only meet in their band, so a set needn't be known in every bucket
    assert len(np.unique(owners * 100 + buckets)) < 30 * len(n)
    assert np.bincount(buckets, minlength=100).max() < 1.5 * len(found) / 100
    assert len(signatures_upto({})) == len(upto)
