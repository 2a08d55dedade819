"""Text quality without hand-made labels: a model of noisy labellers and a linear scorer.

Each labeller marks texts by one sign of a fault.  Labellers of the same fault overlap, and
how often they agree tells how far each can be trusted: expectation-maximisation over the
counts of all patterns of marks estimates their accuracies and the chance of the fault for
every pattern.  These chances are the targets of a hashed linear classifier over words and marks,
which scores all texts, also those that no labeller marks.

Faults are ``junk`` (texts of symbols, capitals or repetition) and ``toxic`` (insults).
Terms of abuse are also learned, from documents that are known to be toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm import hashed_linear
from flowlens.llm.arrays import summed_over_tasks
from flowlens.llm.text import (ALPHANUMERIC, Chunk, Words, add_text_columns, distinct_per_text, sum_per_text,
                               text_chunks, words_of)

INSULTS = ["idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "pathetic", "worthless",
           "disgusting", "clown", "imbecile", "filthy", "retard", "bastard", "bitch", "asshole", "cunt", "slut",
           "whore", "shit", "fuck", "fucking", "vermin", "subhuman"]
JUNK = ["symbols", "capitals", "repeated_words", "repeated_lines"]
TOXIC = ["insult", "learned_term", "learned_terms"]
#: The least share at which a labeller marks a text as junk.
MARKED_FROM = {"symbols": 0.08, "capitals": 0.5, "repeated_words": 0.2, "repeated_lines": 0.4}
#: A learned term occurs in as many toxic documents at least, and seldom in others.
LEAST_DOCUMENTS = 5
LEAST_PRECISION = 0.97
#: The most texts without a fault that a labeller may mark.  Faults come in kinds that
#: seldom meet in one text, so agreement alone would take the rarer kinds for errors.
MOST_FALSE = 0.002
#: The most texts with a fault that a labeller may be thought to mark.
MOST_TRUE = 0.9
#: The largest chance of a fault in a text that no labeller marks.
MOST_UNMARKED = 0.02
_BITS = 20
_BUCKETS = 1 << _BITS


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int64)


def learned_terms(labelled: DataFrame, text_col: str, toxic_col: str) -> np.ndarray:
    """Per bucket of hashed words whether it tells toxic documents from others."""
    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals = {"toxic": np.zeros(_BUCKETS), "other": np.zeros(_BUCKETS), "documents": np.zeros(2)}
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for chunk in text_chunks(batch.column(0)):
                words = distinct_per_text(words_of(chunk, ALPHANUMERIC))
                own = toxic[chunk.start:chunk.stop]
                marked = np.repeat(own, words.per_text)
                totals["toxic"] += np.bincount(_bucket(words.hash[marked]), minlength=_BUCKETS)
                totals["other"] += np.bincount(_bucket(words.hash[~marked]), minlength=_BUCKETS)
                totals["documents"] += (own.sum(), (~own).sum())
        return totals

    totals = summed_over_tasks(labelled.where(F.col(toxic_col).isNotNull())
                               .select(text_col, F.col(toxic_col).cast("boolean")), count)
    if not totals:
        return np.zeros(_BUCKETS, bool)
    toxic, other = totals["toxic"], totals["other"]
    return (toxic >= LEAST_DOCUMENTS) & (toxic >= LEAST_PRECISION * (toxic + other))


def marks(chunk: Chunk, terms: np.ndarray) -> dict[str, np.ndarray]:
    """What each labeller says of each text."""
    looks = hashed_linear.shares(chunk)
    words = words_of(chunk, ALPHANUMERIC)
    count = lambda found: sum_per_text(found.astype(np.int64), words.first)
    learned = count(terms[_bucket(words.hash)])
    return {name: looks[name] >= MARKED_FROM[name] for name in JUNK} | {
        "insult": count(np.isin(words.hash, _insult_hashes())) > 0, "learned_term": learned > 0,
        "learned_terms": learned * 200 >= np.maximum(words.per_text, 400)}


def _insult_hashes() -> np.ndarray:
    return words_of(next(text_chunks(pa.array([" ".join(INSULTS)]))), ALPHANUMERIC).hash


def _patterns(found: dict[str, np.ndarray], names: list[str]) -> np.ndarray:
    return sum(found[name].astype(np.int64) << i for i, name in enumerate(names))


def fault_chances(counts: np.ndarray, n_labellers: int, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance of the fault for every pattern, and each labeller's rates of marking
    texts with and without it, by expectation-maximisation over pattern counts."""
    votes = (np.arange(len(counts))[:, None] >> np.arange(n_labellers)) & 1
    chance = np.where(votes.sum(axis=1) > 0, 0.9, 0.02)
    rates = np.empty((2, n_labellers))
    for _ in range(steps):
        weights = np.stack([counts * chance, counts * (1 - chance)])
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        rates = (weights @ votes + [[0.5], [0.01]]) / (weights.sum(axis=1, keepdims=True) + 1)
        rates = np.clip(rates, [[0.02], [1e-6]], [[MOST_TRUE], [MOST_FALSE]])
        log = votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T + np.log(share)
        chance = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        chance[0] = min(chance[0], MOST_UNMARKED)
    return chance, rates


def classify_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic",
                     keep_text: bool = True) -> DataFrame:
    """``docs`` with the chances ``junk`` and ``toxic``, ``quality`` (of neither) and ``kept``.

    ``labelled`` has texts and whether they are toxic; it may be empty.  Defined cases:
    null and empty texts have quality 0 and aren't kept; columns of the new names are
    replaced, others pass through.
    """
    spark = docs.sparkSession
    terms = spark.sparkContext.broadcast(learned_terms(labelled, text_col, toxic_col))

    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals = {"junk": np.zeros(1 << len(JUNK)), "toxic": np.zeros(1 << len(TOXIC))}
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found = marks(chunk, terms.value)
                totals["junk"] += np.bincount(_patterns(found, JUNK), minlength=1 << len(JUNK))
                totals["toxic"] += np.bincount(_patterns(found, TOXIC), minlength=1 << len(TOXIC))
        return totals

    totals = summed_over_tasks(docs.select(text_col), count)
    if not totals or not totals["junk"].sum():
        return docs.selectExpr(*(f"`{c}`" for c in docs.columns if keep_text or c != text_col),
                               "0D junk", "0D toxic", "0D quality", "false kept")
    junk, _ = fault_chances(totals["junk"], len(JUNK))
    toxic, _ = fault_chances(totals["toxic"], len(TOXIC))

    def label(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for chunk in text_chunks(texts):
            found = marks(chunk, terms.value)
            bad, abusive = junk[_patterns(found, JUNK)], toxic[_patterns(found, TOXIC)]
            yield chunk.start, chunk.stop, [pa.array(x) for x in (
                (1 - bad) * (1 - abusive), bad * (1 - abusive), abusive)]

    targets = {"p_good": "double", "p_junk": "double", "p_toxic": "double"}
    sample = add_text_columns(hashed_linear.sampled_texts(docs, text_col), text_col, targets, label)
    features = lambda chunk: hashed_linear.features(chunk, marks(chunk, terms.value))
    weights = spark.sparkContext.broadcast(hashed_linear.fit_on(sample, text_col, list(targets), features))

    def score(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for chunk in text_chunks(texts):
            found = features(chunk)
            chance = hashed_linear.class_chances(weights.value, found)
            filled = np.diff(chunk.bounds) > 0
            yield chunk.start, chunk.stop, [
                pa.array(chance[:, 1]), pa.array(chance[:, 2]), pa.array(chance[:, 0] * filled),
                pa.array((chance[:, 0] >= 0.5) & filled)]

    return add_text_columns(docs, text_col, {"junk": "double", "toxic": "double", "quality": "double",
                                             "kept": "boolean"}, score, keep_text)
