"""A hashed maximum-entropy language model with class-factored words.

The chance of a word is that of its class after the words before it, times its own within
the class.  Classes are cut from the frequent words, equal in tokens, and all rarer words
are the last class.  Three hashed features of the context (the previous word, the previous
two, and the one before the previous) weigh the classes in a softmax.  Its weights are
fitted by steps over all training texts until the texts hardly get likelier, and there are
more of them the more tokens there are to learn from.  Texts are read once for that: steps
read their contexts and classes, packed and counted.

Word counts cover every training text and are as large as its vocabulary.  The counts of
at most ``HEAD_WORDS`` frequent words are broadcast; occurrences of all others are packed
by hash and meet their counts in a shuffle, so no task or driver holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import summed_over_tasks
from flowlens.llm.text import SPACED, Words, mixed, sum_per_text, text_chunks, words_of
from flowlens.session import materialize

HEAD_WORDS = 200_000
CLASSES = 16
#: Fewest and most bits of a context bucket, and the tokens of a bucket in between, also in bits.
LEAST_BITS, MOST_BITS, BUCKET_BITS = 14, 18, 11
#: The fit ends with a step that adds less than this to a token's log-likelihood.
LEAST_GAIN = 0.002
#: Inverse variance of the weights' Gaussian prior, which keeps rare contexts near no effect.
PRIOR = 10.0
#: Features of a context.
FEATURES = 3
#: Tokens for each context bucket that a task of the fit reads at least, as it returns an array of all buckets.
TASK_TOKENS = 128
#: Tokens whose contexts are packed together, and contexts that are weighed at once.
PACKED_TOKENS, WEIGHED = 500_000, 1 << 18
#: Contexts whose class weights stay in a processor's cache.
CACHED = 1 << 13
#: Rare-word occurrences that one bucket should hold on average.
BUCKET_WORDS = 8_000_000
END = np.uint64(0xE0D0E0D0E0D0E0D1)
_FACTORS = mixed(np.arange(21, 25, dtype=np.uint64)) | np.uint64(1)


@dataclass
class FrequentWords:
    """Sorted hashes of frequent words with their counts and classes, and class totals."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    #: Smoothed token total of each class; the last is that of all other words.
    totals: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is frequent, its count and its class."""
        if not len(self.words):
            return np.zeros(len(tokens), bool), np.zeros(len(tokens)), np.full(len(tokens), CLASSES - 1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return known, np.where(known, self.counts[at], 0), np.where(known, self.classes[at], CLASSES - 1)


def tokens_of(chunk) -> Words:
    """The words of each text, then one end."""
    words = words_of(chunk, SPACED)
    n = words.per_text
    out = np.full(len(words.hash) + len(n), END)
    out[np.arange(len(words.hash)) + np.repeat(np.arange(len(n)), n)] = words.hash
    return Words(out, words.first + np.arange(len(n) + 1))


def contexts(tokens: Words, size: int) -> np.ndarray:
    """(feature, token) buckets, out of ``size``, of what stands before each token; a text starts after two ends."""
    before = np.append(END, tokens.hash[:-1])
    earlier = np.append(END, before[:-1])
    starts = tokens.first[:-1]
    before[starts] = earlier[starts] = END
    second = starts + 1
    earlier[second[second < tokens.first[1:]]] = END
    mix = np.stack([before * _FACTORS[0], before * _FACTORS[1] ^ earlier * _FACTORS[2], earlier * _FACTORS[3]])
    return (mixed(mix) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def class_sums(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """(token, class) sums of the weights of each context; the last row of weights is constant."""
    total = weights[found[0]]
    for feature in found[1:]:
        total += weights[feature]
    total += weights[-1]
    return total


def class_chances(weights: np.ndarray, found: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For some contexts after the other: their place, (context, class) sums, chances and the logarithm of what these were divided by."""
    for start in range(0, found.shape[1], CACHED):
        own = slice(start, min(start + CACHED, found.shape[1]))
        sums = class_sums(weights, found[:, own])
        highest = sums
        while highest.shape[1] > 1:  # much faster than max() along such short rows
            highest = np.maximum(highest[:, ::2], highest[:, 1::2])
        chances = np.exp(sums - highest)
        total = chances @ np.ones(CLASSES, chances.dtype)
        chances /= total[:, None]
        yield own, sums, chances, np.log(total) + highest[:, 0]


def class_logs(weights: np.ndarray, found: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each token's own class."""
    logs = np.empty(len(classes))
    for own, sums, _, log_total in class_chances(weights, found):
        logs[own] = sums[np.arange(len(sums)), classes[own]] - log_total
    return logs


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.empty(0, np.int64)
    return words[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _bucket_slices(words: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Bucket numbers and places of sorted hashes."""
    edges = (np.arange(1, buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)
    ends = np.concatenate([[0], np.searchsorted(words, edges), [len(words)]])
    for b in np.flatnonzero(np.diff(ends)):
        yield int(b), slice(ends[b], ends[b + 1])


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, words, counts, n_words, n_tokens``: one packed row of word counts a bucket."""
    schema = "bucket int, words binary, counts binary"

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            words, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
            for b, own in _bucket_slices(words, buckets):
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([words[own].tobytes()]),
                                                  pa.array([counts[own].tobytes()])], ["bucket", "words", "counts"])

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                held.append(np.unique(tokens_of(chunk).hash, return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held[:] = [_summed(*(np.concatenate(x) for x in zip(*held)))]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield from send()
                        held, size = [], 0
        if held:
            yield from send()

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(np.frombuffer(b"".join(rows["words"]), np.uint64),
                                np.frombuffer(b"".join(rows["counts"]), np.int64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "words": [words.tobytes()],
                             "counts": [counts.tobytes()], "n_words": len(words), "n_tokens": int(counts.sum())})

    return texts.mapInArrow(each, schema).groupBy("bucket").applyInPandas(
        add, f"{schema}, n_words long, n_tokens long")


def frequent_words(counted: DataFrame, n_words: int, n_tokens: int) -> FrequentWords:
    """All words down to the count at which no more than ``HEAD_WORDS`` are left."""
    def sizes(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total += np.bincount(np.log2(np.frombuffer(counts, np.int64)).astype(int), minlength=64)
        return {"words": total}

    by_size = summed_over_tasks(counted.select("counts"), sizes).get("words", np.zeros(64))
    at_least = by_size[::-1].cumsum()[::-1]
    least = 1 << int(np.argmax(at_least <= HEAD_WORDS))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(*(batch.column(i).to_pylist() for i in range(2))):
                words, counts = np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([words[counts >= least].tobytes()]),
                                                  pa.array([counts[counts >= least].tobytes()])], ["words", "counts"])

    rows = counted.select("words", "counts").mapInArrow(pick, "words binary, counts binary").collect()
    words = np.frombuffer(b"".join(r["words"] for r in rows), np.uint64)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)
    order = np.lexsort((words, -counts))
    mass = np.cumsum(counts[order])
    classes = np.empty(len(words), np.int64)
    classes[order] = (mass - counts[order]) * (CLASSES - 1) // max(int(counts.sum()), 1)
    totals = np.bincount(classes, counts + 0.5, CLASSES).astype(np.float64)  # integers if there are no words
    totals[-1] = n_tokens - counts.sum() + 0.5 * (n_words - len(words) + 1)
    order = np.argsort(words)
    return FrequentWords(words[order], counts[order], classes[order], totals)


def _compressed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well if the values are sorted or small."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _decompressed(data: pa.Buffer, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_contexts(texts: DataFrame, frequent, size: int) -> DataFrame:
    """``n, contexts, counts``: the ``n`` different contexts with the class that follows, sorted, and how often they occur.

    A context is the numbers of its buckets, out of ``size``.  Each row packs about ``PACKED_TOKENS`` tokens.
    """
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([len(values)]), pa.array([_compressed(values)]),
                                           pa.array([_compressed(counts.astype(np.int32))])], ["n", "contexts", "counts"])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                tokens = tokens_of(chunk)
                value = np.zeros(len(tokens.hash), np.int64)
                for feature in contexts(tokens, size):
                    value = value * size + feature
                held.append(value * CLASSES + frequent.value.find(tokens.hash)[2])
                if sum(map(len, held)) > PACKED_TOKENS:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    return texts.mapInArrow(each, "n long, contexts binary, counts binary")


def _unpacked(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(feature, context) buckets, the class that follows and the count of packed contexts, some at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            n = batch.column(0)[row].as_py()
            values, counts = (_decompressed(batch.column(i)[row].as_buffer(), n, kind) for i, kind in ((1, np.int64), (2, np.int32)))
            for start in range(0, len(values), WEIGHED):
                value = values[start:start + WEIGHED]
                context = value // CLASSES
                found = [context // size ** k & size - 1 for k in reversed(range(FEATURES))]
                yield np.stack(found), value & CLASSES - 1, counts[start:start + WEIGHED]


def fit_class_weights(texts: DataFrame, frequent, n_tokens: int) -> np.ndarray:
    """(context bucket, class) weights and a constant row, fitted to all ``texts``.

    Steps are scaled by the curvature and keep their momentum until it leads downhill; one
    that lowers the likelihood is halved.  Each is one pass over the packed contexts, and they
    end once a step gains less than ``LEAST_GAIN`` a token.
    """
    context = texts.sparkSession.sparkContext
    size = 1 << min(max(n_tokens.bit_length() - BUCKET_BITS, LEAST_BITS), MOST_BITS)
    constant = np.log(frequent.value.totals / frequent.value.totals.sum() + 1e-9)
    weights, step, kept = np.zeros((size, CLASSES)), np.zeros((size, CLASSES)), 0
    observed, best = None, -np.inf
    packed = materialize(pack_contexts(texts, frequent, size), keep_in_memory=False).coalesce(
        max(1, n_tokens // (TASK_TOKENS * size)))
    while n_tokens:
        current = context.broadcast(np.vstack([weights, constant]).astype(np.float32))
        first = observed is None

        def expect(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
            expected, log_total = np.zeros((CLASSES, size)), 0.0
            seen = np.zeros(CLASSES * size) if first else None
            for found, classes, counts in _unpacked(batches, size):
                chances = np.empty((CLASSES, len(counts)))
                for own, _, part, logs in class_chances(current.value, found):
                    chances[:, own] = part.T * counts[own]
                    log_total += float(logs.astype(np.float64) @ counts[own])
                for feature in found:
                    for k in range(CLASSES):
                        expected[k] += np.bincount(feature, chances[k], size)
                    if first:
                        seen += np.bincount(classes * size + feature, counts, CLASSES * size)
            sums = {"expected": expected.ravel(), "log_total": np.array([log_total])}
            return sums | {"observed": seen} if first else sums

        sums = summed_over_tasks(packed, expect)
        current.unpersist()
        if first:
            observed = sums["observed"].reshape(CLASSES, size).T
            chance = np.exp(constant)
            scale = FEATURES * observed.sum(axis=1, keepdims=True) * chance * (1 - chance) + PRIOR
        likelihood = (weights * observed).sum() - sums["log_total"][0] - PRIOR / 2 * (weights ** 2).sum()
        if likelihood < best:  # too far
            step, kept = step / 2, 0
            weights = weights - step
            continue
        if likelihood - best < LEAST_GAIN * n_tokens:
            break
        best = likelihood
        slope = observed - sums["expected"].reshape(CLASSES, size).T - PRIOR * weights
        if (step * slope).sum() < 0:
            kept = 0
        step = kept / (kept + 3) * step + slope / scale
        weights, kept = weights + step, kept + 1
    return np.vstack([weights, constant]).astype(np.float32)


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities of all texts, learned from those where the column ``training`` is true.

    Tokens are the words of a text, parted by ASCII white space and with A-Z in lower case,
    and one end.  Returns ``id_col, training, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and ``score`` (the
    model), both as sums of decimal logarithms.

    Defined cases: null and empty texts are one end; without training texts no token is
    known; rows are scored each by itself, also if they repeat; extra columns are ignored.
    """
    context, id_type = docs.sparkSession.sparkContext, docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    texts = docs.where("training").select("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 12 + size // (6 * BUCKET_WORDS)
    counted = materialize(count_words(texts, buckets), keep_in_memory=False)
    n_words, n_tokens = counted.agg(F.coalesce(F.sum("n_words"), F.lit(0)),
                                    F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    frequent = context.broadcast(frequent_words(counted, n_words, n_tokens))
    weights = context.broadcast(fit_class_weights(texts, frequent, n_tokens))

    columns = ["row", "id", "training", "n_tokens", "n_known", "logs", "class_logs", "bucket", "words", "rows"]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row, rare, rows = TaskContext.get().partitionId() << 40, [], []

        def send() -> Iterator[pa.RecordBatch]:
            words, own = np.concatenate(rare), np.concatenate(rows)
            order = np.argsort(words)
            words, own = words[order], own[order]
            for b, part in _bucket_slices(words, buckets):
                values = {"bucket": pa.array([b], pa.int32()), "words": pa.array([words[part].tobytes()]),
                          "rows": pa.array([own[part].tobytes()])}
                yield pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(1, f.type)) for f in schema], schema=schema)

        for batch in batches:
            schema = pa.schema([("row", pa.int64()), ("id", batch.column(1).type), ("training", pa.bool_()),
                                ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()),
                                ("class_logs", pa.float64()), ("bucket", pa.int32()), ("words", pa.binary()),
                                ("rows", pa.binary())])
            for chunk in text_chunks(batch.column(0)):
                tokens = tokens_of(chunk)
                known, counts, classes = frequent.value.find(tokens.hash)
                n = chunk.stop - chunk.start
                logs = np.where(known, np.log10(counts + 0.5), 0.0)
                chances = class_logs(weights.value, contexts(tokens, len(weights.value) - 1), classes)
                within = chances / np.log(10) - np.log10(frequent.value.totals)[classes]
                number = next_row + np.arange(n)
                next_row += n
                rare.append(tokens.hash[~known])
                rows.append(np.repeat(number, tokens.per_text)[~known])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), batch.column(1).slice(chunk.start, n), batch.column(2).slice(chunk.start, n),
                     pa.array(tokens.per_text.astype(np.int64)),
                     pa.array(sum_per_text(known.astype(np.int64), tokens.first)),
                     pa.array(sum_per_text(logs, tokens.first)),
                     pa.array(sum_per_text(within, tokens.first)),
                     *(pa.nulls(n, schema.field(c).type) for c in columns[7:])], schema=schema)
                if sum(map(len, rare)) > 4_000_000:
                    yield from send()
                    rare, rows = [], []
        if rare:
            yield from send()

    scored = materialize(docs.mapInArrow(
        each, f"row long, id {id_type}, training boolean, n_tokens long, n_known long, logs double, "
              "class_logs double, bucket int, words binary, rows binary"), keep_in_memory=False)

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        counted, met = group[group["rows"].isna()], group[group["rows"].notna()]
        words = np.frombuffer(b"".join(met["words"]), np.uint64)
        rows = np.frombuffer(b"".join(met["rows"]), np.int64)
        counts = np.zeros(len(words), np.int64)
        if len(counted) and len(words):
            known, number = (np.frombuffer(counted[c].iloc[0], t) for c, t in (("words", np.uint64), ("counts", np.int64)))
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            counts = np.where(known[at] == words, number[at], 0)
        rows, index = np.unique(rows, return_inverse=True)
        return pd.DataFrame({"row": rows, "more_known": np.bincount(index, counts > 0, len(rows)).astype(np.int64),
                             "more_logs": np.bincount(index, np.log10(counts + 0.5), len(rows))})

    rare = (scored.where("bucket is not null").select("bucket", "words", "rows", F.lit(None).cast("binary").alias("counts"))
            .union(counted.select("bucket", "words", F.lit(None).cast("binary"), "counts"))
            .groupBy("bucket").applyInPandas(look_up, "row long, more_known long, more_logs double")
            .groupBy("row").agg(F.sum("more_known").alias("more_known"), F.sum("more_logs").alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    total = float(np.log10(n_tokens + 0.5 * (n_words + 1)))
    return (scored.where("bucket is null").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "training", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * total).alias("base_score"), (logs + F.col("class_logs")).alias("score")))
