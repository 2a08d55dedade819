import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from llm.samples import ODD_TEXTS, table, words
from pyspark.sql import functions as F

from flowlens.llm import hashed_linear, maxent_lm
from flowlens.llm.arrays import summed_over_tasks
from flowlens.llm.language_id import fit_language_model, predict_language
from flowlens.llm.license_scan import scan_licenses
from flowlens.llm.license_texts import PHRASES, TEMPLATES
from flowlens.llm.maxent_lm import score_texts
from flowlens.llm.mixing import fit_rates, mix_to_targets, rate_after
from flowlens.llm.text import text_chunks
from flowlens.llm.weak_labels import classify_quality


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdeé", "bb": "cdefgß", "cc": "日本語文字"}
    rows = [(i, " ".join(words(rng, rng.randint(3, 60), letters[lang])), lang)
            for i, lang in enumerate(rng.choices(list(letters), k=600))]
    docs = spark.createDataFrame(rows + [(-1, "abc", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    found = predict_language(docs.where("doc_id % 2 = 1 and doc_id > 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = [r.lang_pred for r in predict_language(table(spark, ODD_TEXTS), model).orderBy("doc_id").collect()]
    assert [p == "und" for p in odd] == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    untaught = predict_language(docs, fit_language_model(docs.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_licence_phrases_and_notices(spark):
    notice = dict(TEMPLATES)["apache"]
    texts = ["MIT-License, mit license and the Apache\nLicense", "general public license " * 3, "mit the license",
             "x " + notice.replace("writing", "writing # //").replace("limitations", "limits") + " y",
             "so licensed under cc by-nc 4.0.", " ".join(notice.split()[:12]), *ODD_TEXTS]
    found = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(own))
                  if own[at:at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(sorted({x for _, x in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found[3].labels == "apache" and found[3].spans[0].coverage > 0.9 and found[3].spans[0].first == 1
    assert found[4].labels == "cc-by-nc" and found[5].spans == []


def test_language_model_scores(spark):
    rng = random.Random(4)
    follow = {w: rng.choices(words(rng, 40), k=3) for w in words(rng, 40)}
    follow |= {w: rng.choices(list(follow), k=2) for own in list(follow.values()) for w in own}

    def text(n):
        out = [rng.choice(list(follow))]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    texts = [text(rng.randint(1, 80)) for _ in range(400)] + ODD_TEXTS + ["never seen words"]
    docs = table(spark, texts).withColumn("train", F.col("doc_id") % 5 != 1)
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 1 for w in own)
    total = sum(counts.values())
    found = {r.doc_id: r for r in score_texts(docs, "train").collect()}
    base = model = 0
    for i, own in enumerate(tokens):
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.score < 0
        if i % 5 == 1 and i < 400:
            base, model = base + r.base_score, model + r.score
    assert model > base + 0.1 * abs(base)  # held-out texts: the context tells at least this much
    assert score_texts(docs.limit(0), "train").count() == 0


def test_language_model_learns_what_the_context_settles(spark):
    rng = random.Random(8)
    own = words(rng, 40)
    docs = table(spark, [" ".join(f"the {w}" for w in rng.choices(own, k=500)) for _ in range(200)])
    found = score_texts(docs.withColumn("train", F.lit(True)), "train").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert found > -math.log10(40) / 2 - 0.012  # only every other word is open


def test_language_model_is_fitted_in_few_tasks_on_few_tokens(spark, monkeypatch):
    own, tasks = words(random.Random(9), 30), []

    def summed(rows, of):
        tasks.append(rows.rdd.getNumPartitions())
        return summed_over_tasks(rows, of)

    monkeypatch.setattr(maxent_lm, "summed_over_tasks", summed)
    docs = table(spark, [" ".join(own[i % 7:]) for i in range(60)]).repartition(12)
    scores = score_texts(docs.withColumn("train", F.lit(True)), "train")
    assert len(tasks) > 2 and set(tasks[1:]) == {1}  # each task of a step returns all weights
    assert scores.count() == 60


def test_packed_contexts_are_those_of_the_texts(spark):
    rng = random.Random(10)
    own = words(rng, 12)
    docs = table(spark, [*(" ".join(rng.choices(own, k=rng.randrange(40))) for _ in range(50)), None])
    known = np.sort(maxent_lm.tokens_of(next(text_chunks(pa.array([" ".join(own)])))).hash)
    frequent = maxent_lm.FrequentWords(known, np.ones(len(known), np.int64), np.arange(len(known)), np.ones(16))
    packed = maxent_lm.pack_contexts(docs.select("text"), spark.sparkContext.broadcast(frequent), 1 << 14).collect()
    packed = pa.RecordBatch.from_pylist([{k: v if k == "n" else bytes(v) for k, v in row.asDict().items()} for row in packed])
    found, expected = Counter(), Counter()
    for buckets, classes, counts in maxent_lm._unpacked([packed], 1 << 14):
        for *key, n in zip(*buckets.tolist(), classes.tolist(), counts.tolist()):
            found[tuple(key)] += n
    for chunk in text_chunks(pa.array([row.text for row in docs.collect()])):
        tokens = maxent_lm.tokens_of(chunk)
        expected.update(zip(*maxent_lm.contexts(tokens, 1 << 14).tolist(), frequent.find(tokens.hash)[2].tolist()))
    assert found == expected


def _kinds(rng):
    """Made-up documents: plain, of symbols, or with insults."""
    rows = []
    for i in range(900):
        own, kind = words(rng, rng.randint(30, 120)), ["good", "good", "poor", "toxic"][i % 4]
        if kind == "poor":
            own = [w + "***" for w in own] if i % 8 < 4 else [own[0]] * 40 + own
        if kind == "toxic":
            own[5], own[20] = "idiot", rng.choice(["zzqa", "zzqb"])
        rows.append((i, " ".join(own), kind))
    return rows


def test_quality_of_unlabelled_texts(spark):
    rows = _kinds(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = classify_quality(docs, docs.where("doc_id < 400").selectExpr("text", "kind = 'toxic' toxic")).collect()
    assert sum(r.kept == (r.kind == "good") for r in found) >= 0.97 * len(found)
    odd = classify_quality(table(spark, ODD_TEXTS), docs.selectExpr("text", "true toxic").limit(0)).collect()
    assert len(odd) == len(ODD_TEXTS) and not any(r.kept for r in odd if not r.text)
    assert classify_quality(docs.limit(0), docs.selectExpr("text", "true toxic").limit(0)).count() == 0


def test_quality_is_learned_from_different_texts(spark, monkeypatch):
    seen = []
    fit_on = hashed_linear.fit_on
    monkeypatch.setattr(hashed_linear, "fit_on", lambda sample, *rest: (
        seen.extend(r.text for r in sample.select("text").collect()), fit_on(sample, *rest))[1])
    texts = [text for _, text, _ in _kinds(random.Random(7))]
    docs = table(spark, texts + [texts[0]] * 500 + [None, ""] * 200)
    classify_quality(docs, docs.selectExpr("text", "true toxic").limit(0)).count()
    assert sorted(seen) == sorted(set(texts))


def test_text_samples_are_bounded_by_different_texts(spark):
    docs = spark.range(20_000).selectExpr("if(id % 2 = 0, 'same', concat('text ', id)) AS text")
    found = [r.text for r in hashed_linear.sampled_texts(docs, "text", 1000).collect()]
    assert 850 < len(set(found)) == len(found) <= 1000


def test_rates_give_each_domain_its_share(spark):
    rows = _kinds(random.Random(6))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"good": 8, "poor": 1.5, "toxic": 0.5}
    mixed = mix_to_targets(docs.drop("domain"), docs.where("doc_id < 400").select("text", "domain"), targets).collect()
    weight = np.array([r.n_words * r.rate for r in mixed])
    share = weight @ np.array([r.membership for r in mixed]) / weight.sum()
    assert np.allclose(share, [0.8, 0.15, 0.05], atol=2e-3)
    assert all(0 <= r.rate <= 1 for r in mixed) and np.mean([r.rate for r in mixed if r.doc_id % 4 < 2]) > 0.97
    odd = mix_to_targets(table(spark, ODD_TEXTS), docs.select("text", "domain").limit(0), targets)
    assert odd.count() == len(ODD_TEXTS) and mix_to_targets(docs.limit(0).drop("domain"), docs, targets).count() == 0


def test_rates_match_a_fit_over_all_documents_at_once(spark):
    rng = np.random.default_rng(8)
    n_words, member = rng.integers(0, 400, 500), rng.dirichlet([0.4, 0.2, 0.1], 500)
    targets = np.array([0.3, 0.5, 0.2])
    rows = spark.createDataFrame([(i, int(n), m.tolist()) for i, (n, m) in enumerate(zip(n_words, member))],
                                 "doc_id long, n_words long, membership array<double>").repartition(7)
    steps = fit_rates(rows, targets)
    found = np.array([r.rate for r in rows.withColumn("rate", rate_after(steps, targets)).orderBy("doc_id").collect()])
    apart, rate = member - targets, np.ones(500)
    curvature = (apart.T * n_words) @ apart
    for _ in range(len(steps)):
        rate = np.clip(rate - apart @ np.linalg.pinv(curvature) @ (apart.T @ (n_words * rate)), 0, 1)
    assert np.allclose(found, rate, atol=1e-6)
    kept = n_words * found
    assert np.allclose(kept @ member / kept.sum(), targets, atol=2e-4)


def test_scarce_domains_are_aimed_at_with_what_there_is(spark):
    docs = spark.createDataFrame(_kinds(random.Random(9)), "doc_id long, text string, domain string")
    mixed = mix_to_targets(docs.drop("domain"), docs.select("text", "domain"), {"good": 1, "poor": 8, "toxic": 1}).collect()
    weight = np.array([r.n_words * r.rate for r in mixed])
    aimed = mixed[0].aimed_shares
    assert np.allclose(weight @ np.array([r.membership for r in mixed]) / weight.sum(), aimed, atol=2e-3)
    assert math.isclose(sum(aimed), 1) and aimed[0] < 0.12


def test_scores_are_finite_without_training_texts(spark):
    docs = table(spark, ["a few words", "", None]).withColumn("train", F.lit(False))
    for row in score_texts(docs, "train").collect():
        assert row.train_tokens == 0 and math.isfinite(row.base_score) and math.isfinite(row.score)
