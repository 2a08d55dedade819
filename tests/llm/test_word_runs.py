"""Runs of repeating words against a search of every period."""

import random
import re

import pytest
from llm.samples import ODD_TEXTS, near_copies, table

from flowlens.llm.word_runs import find_runs, run_digests


def every_run(words, shortest):
    """Start, length and smallest period of all runs, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repeating_texts(n=250):
    """Random words from small and large vocabularies, many of which repeat from some word on."""
    rng = random.Random(7)
    out = []
    for _ in range(n):
        kinds, size = rng.choice([1, 2, 3, 5, 40]), rng.choice([1, 5, 13, 30, 80, 200])
        words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
        if rng.random() < 0.6:
            first = rng.randrange(size)
            period = 1 + rng.randrange((size - first) // 2 + 1)
            words = [words[first + (i - first) % period] if i >= first else word for i, word in enumerate(words)]
        out.append(rng.choice([" ", "\n", "\t  "]).join(words * rng.choice([1, 1, 2])) + rng.choice(["", " ", "\n"]))
    return out


@pytest.mark.parametrize("shortest", [12, 2, 5])
def test_runs_match_a_search_of_every_period(spark, shortest):
    texts = [*ODD_TEXTS, *repeating_texts(), *near_copies(), "A a " * 20, "é日 🎉 " * 30 + "end"]
    rows = {r["doc_id"]: r for r in find_runs(table(spark, texts).coalesce(2), shortest=shortest).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = every_run(words, shortest)
        assert [tuple(r) for r in rows[i]["runs"]] == want, text
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["collapsed"] == (None if text is None else collapsed(words, want)), text


def test_very_long_repeating_and_random_texts(spark):
    rng = random.Random(1)
    texts = ["a b c " * 100_000, "".join(f"{rng.getrandbits(40)} " for _ in range(300_000)), "x" * 5_000_000]
    got = find_runs(table(spark, texts), keep_text=False).orderBy("doc_id").collect()
    assert [tuple(r) for r in got[0]["runs"]] == [(0, 300_000, 3)] and got[0]["collapsed"] == "a b c"
    assert got[1]["runs"] == [] and got[1]["collapsed"] == texts[1].strip()
    assert got[2]["n_words"] == 1 and got[2]["collapsed"] == texts[2]


def test_the_longest_run_and_clashing_columns(spark):
    docs = table(spark, ["a b " * 6 + "c " + "d " * 12, None, "one"]).withColumnRenamed("node", "runs")
    rows = run_digests(find_runs(docs)).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None) and rows[1]["collapsed_sha256"]
    assert find_runs(docs.limit(0)).count() == 0
