"""Language identification: multinomial naive Bayes over hashed character n-grams.

All labelled texts are counted, one array of n-gram counts a language and task.  The
log-probability matrix (languages by ``2 ** BITS`` buckets) is small and fixed in size;
it is broadcast, and texts are scored in numpy batches by gathering from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import summed_over_tasks
from flowlens.llm.text import CHUNK_BYTES, Chunk, Words, add_text_columns, mixed, sum_per_text, text_chunks

BITS = 16
LONGEST = 3
UNDETERMINED = "und"
#: An odd factor for each length; the top bits of a product are the bucket.
_SPREAD = mixed(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class LanguageModel:
    languages: list[str]
    #: (language, n-gram bucket)
    log_probability: np.ndarray
    log_prior: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower case of every letter by its code point; a space for all else."""
    letters = np.full(0x110000, 32, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            letters[code] = ord(lower) if len(lower) == 1 else code
    return letters


def ngram_parts(chunk: Chunk) -> Iterator[tuple[list[Words], np.ndarray]]:
    """The :func:`ngram_buckets` of the texts; a very long text gives them in several parts."""
    if chunk.stop - chunk.start > 1 or len(chunk.data) <= CHUNK_BYTES:
        yield ngram_buckets(chunk)
        return
    begins = (chunk.data & 0xC0) != 0x80
    begin = 0
    while begin < len(chunk.data):
        # a part ends before a character, and also sees those that its last n-grams reach
        near = np.flatnonzero(begins[begin + CHUNK_BYTES:begin + CHUNK_BYTES + 4 * LONGEST + 4]) + begin + CHUNK_BYTES
        end, seen = (near[0], near[LONGEST - 1]) if len(near) >= LONGEST else (len(chunk.data),) * 2
        part = Chunk(chunk.start, chunk.stop, chunk.data[begin:seen], np.array([0, seen - begin]))
        yield ngram_buckets(part, int(np.count_nonzero(begins[begin:end])))
        begin = end


def ngram_buckets(chunk: Chunk, starts: int | None = None) -> tuple[list[Words], np.ndarray]:
    """Hashed n-grams of each text, for every length up to ``LONGEST``, and its letter count.

    Whatever is no letter counts as a space; n-grams of spaces only are left out.  Of a
    single text, only what begins in its first ``starts`` characters may be asked for.
    """
    bounds = np.append(0, np.cumsum((chunk.data & 0xC0) != 0x80, dtype=np.int32))[chunk.bounds]
    text = chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le")
    codes = _letters()[np.frombuffer(text, np.uint32)]
    letter = np.append(0, np.cumsum(codes != 32, dtype=np.int32))
    out, grams = [], codes
    for n in range(1, LONGEST + 1):
        if n > len(codes):
            break
        if n > 1:
            grams = (grams[:-1] << np.uint64(21)) | codes[n - 1:]
        inside = letter[n:] > letter[:len(grams)]
        for back in range(1, n):  # those that reach into the next text
            ends = bounds[1:-1] - back
            inside[ends[(ends >= 0) & (ends < len(inside))]] = False
        inside[starts:] &= starts is None
        first = np.append(0, np.cumsum(inside, dtype=np.int32))[np.minimum(bounds, len(inside))]
        out.append(Words((grams[inside] * _SPREAD[n - 1] >> np.uint64(64 - BITS)).astype(np.int64), first))
    if starts is not None:
        bounds = np.minimum(bounds, starts)
    return out, letter[bounds[1:]] - letter[bounds[:-1]]


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts whose ``lang_col`` isn't null."""
    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, langs = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            for chunk in text_chunks(batch.column(0)):
                found = np.zeros((len(names), 1 << BITS))
                for grams in (grams for part, _ in ngram_parts(chunk) for grams in part):
                    own = np.repeat(langs[chunk.start:chunk.stop] << BITS, grams.per_text)
                    found += np.bincount(own + grams.hash, minlength=found.size).reshape(found.shape)
                texts = np.bincount(langs[chunk.start:chunk.stop], minlength=len(names))
                for name, row, n in zip(names, found, texts):
                    counts[name] = counts.get(name, 0) + np.append(row, n)
        return counts

    totals = summed_over_tasks(labelled.where(F.col(lang_col).isNotNull())
                               .select(text_col, F.col(lang_col).cast("string")), count)
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.zeros(0))
    table = np.stack([totals[name] for name in languages])
    smoothed = table[:, :-1] + 0.5
    return LanguageModel(languages,
                         np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
                         np.log(table[:, -1] / table[:, -1].sum()))


def _likelihoods(model: LanguageModel, found: list[Words]) -> np.ndarray:
    """(text, language): the log-probability of the n-grams."""
    return np.stack([sum(sum_per_text(own[grams.hash], grams.first) for grams in found)
                     for own in model.log_probability], axis=1)


def _posteriors(model: LanguageModel, total: np.ndarray) -> np.ndarray:
    """(text, language); every text's row sums to 1."""
    total = total + model.log_prior
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its posterior probability.

    Defined cases: texts that are null or have no letter are ``und`` with score 0, as are
    all texts if the model has seen no label; equal posteriors go to the first name in the
    alphabet; other columns pass through, but columns of the two new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for chunk in text_chunks(texts):
            letters, total = 0, 0.0
            for found, n in ngram_parts(chunk):
                letters = letters + n
                if model.languages and n.any():
                    total = total + _likelihoods(model, found)
            known = (letters > 0) & bool(model.languages)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if known.any():
                chance = _posteriors(model, total)
                best, score = np.where(known, chance.argmax(axis=1), best), np.where(known, chance.max(axis=1), 0)
            yield chunk.start, chunk.stop, [pa.array(names[best].tolist(), pa.string()), pa.array(score)]

    return add_text_columns(docs, text_col, {"lang_pred": "string", "score": "double"}, compute, keep_text)
