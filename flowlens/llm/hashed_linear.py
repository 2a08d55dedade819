"""A linear text classifier over hashed features, fitted on a bounded sample.

A text's features are which words it has, and how it looks: its shares of symbols, capital
letters, repeated words and repeated lines, in steps.  Each is one of ``2 ** BITS``
buckets; words of a text count once.  Softmax weights are fitted by gradient steps with
shrinkage, which leaves only telling words a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import (ALPHANUMERIC, SPACED, Chunk, Words, distinct_per_text, mixed, sum_per_text,
                               text_chunks, words_of)

BITS = 18
#: The most labelled rows that a fit gathers.
SAMPLE_ROWS = 12_000
STEPS = 80
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def shares(chunk: Chunk) -> dict[str, np.ndarray]:
    """How each text looks, as numbers from 0 to 1."""
    def count(kind: np.ndarray) -> np.ndarray:
        return sum_per_text(kind[chunk.data].astype(np.int64), chunk.bounds)

    def repeated(parts: Words) -> np.ndarray:
        same = np.append(False, parts.hash[1:] == parts.hash[:-1]) if len(parts.hash) else np.empty(0, bool)
        same[parts.first[:-1][parts.per_text > 0]] = False
        return sum_per_text(same.astype(np.int64), parts.first) / np.maximum(parts.per_text, 1)

    lines = np.ones(256, bool)
    lines[10] = False
    by_line = words_of(chunk, lines)
    return {
        "symbols": count(_SYMBOL) / np.maximum(count(SPACED), 1),
        "capitals": count(_CAPITAL) / np.maximum(count(_LETTER), 1),
        "repeated_words": repeated(words_of(chunk, SPACED)),
        "repeated_lines": 1 - distinct_per_text(by_line).per_text / np.maximum(by_line.per_text, 1),
    }


def features(chunk: Chunk, signs: dict[str, np.ndarray] | None = None) -> Words:
    """Distinct feature buckets of each text; ``signs`` are true or false of each, too."""
    words = distinct_per_text(words_of(chunk, ALPHANUMERIC))
    steps = [np.minimum(np.sqrt(v) * 10, 9) for v in shares(chunk).values()] + list((signs or {}).values())
    looks = mixed(np.stack([v.astype(np.uint64) + np.uint64(16 * (i + 1)) for i, v in enumerate(steps)], axis=1))
    n, more = words.per_text, looks.shape[1]
    out = np.empty(len(words.hash) + looks.size, np.uint64)
    first = words.first + np.arange(len(n) + 1) * more
    out[np.arange(len(words.hash)) + np.repeat(np.arange(len(n)) * more, n)] = words.hash
    out[first[1:, None] - more + np.arange(more)] = looks
    return Words((out >> np.uint64(64 - BITS)).astype(np.int64), first)


def class_chances(weights: np.ndarray, found: Words) -> np.ndarray:
    """(text, class): the softmax of the summed weights of each text's features."""
    total = np.stack([sum_per_text(w[found.hash], found.first) + w[-1] for w in weights], axis=1)
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def fit(found: Words, targets: np.ndarray, steps: int = STEPS, shrink: float = 2e-5) -> np.ndarray:
    """(class, bucket and a constant) weights for rows of class probabilities ``targets``."""
    n, classes = targets.shape
    used, index = np.unique(found.hash, return_inverse=True)
    compact = Words(index, found.first)
    row = np.repeat(np.arange(n), found.per_text)
    weights = np.zeros((classes, len(used) + 1))
    power = np.full_like(weights, 1e-8)
    for _ in range(steps):
        error = (class_chances(weights, compact) - targets) / n
        for k in range(classes):
            slope = np.append(np.bincount(index, error[row, k], len(used)), error[:, k].sum())
            power[k] += slope ** 2
            rate = 0.3 / np.sqrt(power[k])
            moved = weights[k] - rate * slope
            weights[k] = np.sign(moved) * np.maximum(np.abs(moved) - rate * shrink, 0)
            weights[k, -1] = moved[-1]
    out = np.zeros((classes, (1 << BITS) + 1))
    out[:, used], out[:, -1] = weights[:, :-1], weights[:, -1]
    return out


def sampled(rows: DataFrame, key: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of ``key``; all, if there are no more."""
    return rows.where(_chosen(key, rows.count(), limit)).limit(limit)


def sampled_texts(rows: DataFrame, text_col: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``limit`` different texts that aren't null or empty, however often each occurs.

    Repeats are dropped after the choice, so only chosen texts are shuffled.
    """
    texts = rows.select(text_col).where(F.length(text_col) > 0)
    n = texts.agg(F.approx_count_distinct(F.xxhash64(text_col), 0.01)).first()[0]
    return texts.where(_chosen(text_col, n, limit)).distinct().limit(limit)


def _chosen(key: str, n: int, limit: int) -> Column:
    """Whether the hash of ``key`` is among a share that leaves about ``limit`` of ``n`` keys."""
    part = 2 ** 32 * min(1.0, 0.95 * limit / max(n, 1))
    return F.pmod(F.xxhash64(key, F.lit(7)), F.lit(2 ** 32)) < (part if part < 0.95 * 2 ** 32 else 2 ** 32)


def with_texts(labels: DataFrame, docs: DataFrame, key: str, text_col: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """A bounded sample of ``labels`` with their texts; only the sampled keys are broadcast."""
    return docs.select(key, text_col).join(F.broadcast(sampled(labels, key, limit)), key)


def fit_on(sample: DataFrame, text_col: str, target_cols: list[str],
           features_of: Callable[[Chunk], Words] = features) -> np.ndarray:
    """Weights for classes whose probabilities ``target_cols`` hold.

    The feature buckets of all rows of ``sample`` reach the driver, so it has to be bounded.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found = features_of(chunk)
                own = batch.slice(chunk.start, chunk.stop - chunk.start)
                data = [found.hash[a:b].astype(np.int32).tobytes() for a, b in zip(found.first, found.first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), *own.columns[1:]],
                                                 ["found", *target_cols])

    rows = (sample.select(text_col, *(F.col(c).cast("double") for c in target_cols))
            .mapInArrow(each, ", ".join(["found binary", *(f"{c} double" for c in target_cols)])).toArrow())
    found = [np.frombuffer(x, np.int32) for x in rows.column("found").to_pylist()]
    if not found:
        return np.zeros((len(target_cols), (1 << BITS) + 1))
    first = np.append(0, np.cumsum([len(x) for x in found]))
    return fit(Words(np.concatenate(found).astype(np.int64), first),
               np.stack([rows.column(c).to_numpy() for c in target_cols], axis=1))
