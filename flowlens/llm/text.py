"""Whole texts as numpy arrays: word positions and hashes without a Python step per word.

Spark hands texts over in Arrow batches.  ``text_chunks`` cuts a batch into pieces of a
few megabytes, so the arrays derived from a piece stay small however many rows a batch
has; only a single text longer than that makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Lower case for A-Z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that part words at white space: space, tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of ASCII letters, digits and any other script.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64th."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of a base, grown when a longer text arrives."""

    def __init__(self, base: int):
        self.base, self.values = base, _powers(base, CHUNK_BYTES + 1)

    def upto(self, n: int) -> np.ndarray:
        if n > CHUNK_BYTES:
            return _powers(self.base, n)
        return self.values[:n]


_UP, _DOWN = _PowerTable(_MULTIPLIER), _PowerTable(_INVERSE)


@dataclass
class Chunk:
    """Some texts of a batch: rows ``start`` to ``stop``, their bytes and row bounds."""

    start: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """All words of a chunk in order; text i has words ``first[i]`` to ``first[i + 1]``.

    Words found in a text also have the byte ``start`` in the chunk and their ``size`` in bytes.
    """

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray | None = None
    size: np.ndarray | None = None

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The UTF-8 bytes of a string column, null as empty, a few megabytes at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        own = bounds[start:stop + 1]
        yield Chunk(start, stop, data[own[0]:own[-1]], own - own[0])
        start = stop


def _word_parts(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of some megabytes that part between words; only a longer word makes a longer one."""
    start = 0
    while start < len(inside):
        stop, gap = start, -1
        while gap < 0 and stop < len(inside):
            before, stop = stop, stop + CHUNK_BYTES
            gaps = np.flatnonzero(~inside[before:stop])
            gap = before + int(gaps[-1]) if len(gaps) else -1
        end = len(inside) if stop >= len(inside) else gap + 1
        yield start, end
        start = end


def words_of(chunk: Chunk, letters: np.ndarray, lower: bool = True) -> Words:
    """Hashes of the maximal runs of ``letters`` in the texts, lower-cased unless told not to.

    A very long text is read in parts, so that what is held for each byte stays small.
    """
    inside = letters[LOWER][chunk.data] if lower else letters[chunk.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, chunk.bounds)
    hashes, sizes = np.empty(len(starts), np.uint64), np.empty(len(starts), np.int64)
    for begin, end in _word_parts(inside):
        a, b = np.searchsorted(starts, (begin, end))
        if a == b:
            continue
        part, own = chunk.data[begin:end], starts[a:b] - begin
        values = _BYTE_VALUE[LOWER[part] if lower else part]
        values *= inside[begin:end]
        values *= _UP.upto(len(values))
        hashes[a:b] = mixed(np.add.reduceat(values, own) * _DOWN.upto(len(part))[own])
        sizes[a:b] = np.add.reduceat(inside[begin:end], own, dtype=np.int64)
    return Words(hashes, first, starts, sizes)


def shingles_of(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of a text; a shorter text is one shingle."""
    n = words.per_text
    last = np.repeat(words.first[1:], n)
    at = np.arange(len(words.hash))
    length = np.minimum(last - at, size)
    whole = (length == size) | (at == np.repeat(words.first[:-1], n))
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words.hash, np.zeros(size, np.uint64))
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + np.where(length > k, padded[k:k + len(at)], np.uint64(0))
    out = mixed(out)[whole]
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    return Words(out, np.append(0, np.cumsum(counts)))


def distinct_per_text(values: Words) -> Words:
    """Each text's values sorted, without repeats."""
    hashes = values.hash.copy()
    for a, b in zip(values.first, values.first[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[values.first[:-1][values.per_text > 0]] = True
    return Words(hashes[new], np.append(0, np.cumsum(new))[values.first])


def sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds, which cover all of them; 0 for none."""
    out = np.zeros(len(first) - 1, values.dtype)
    filled = first[1:] > first[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled])
    return out


def add_text_columns(docs: DataFrame, text_col: str, results: dict[str, str],
                     compute: Callable[[pa.Array], Iterable[tuple[int, int, list[pa.Array]]]],
                     keep_text: bool = True, done: Callable[[], None] | None = None) -> DataFrame:
    """``docs`` with columns ``results`` (names and SQL types) computed from whole texts.

    ``compute`` gets the texts of a batch and gives, for consecutive ranges of its rows,
    the arrays of the new columns.  Columns of the same names are replaced.  ``done`` is
    called at the end of each task.
    """
    needed = [c for c in docs.columns if c not in results or c == text_col]
    kept = [c for c in needed if c not in results and (keep_text or c != text_col)]
    text_at, kept_at = needed.index(text_col), [needed.index(c) for c in kept]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, new in compute(batch.column(text_at)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept_at), *new], [*kept, *results])
        if done:
            done()

    columns = [docs[f"`{c}`"] for c in needed]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*columns).mapInArrow(each, ", ".join([*fields, *(f"{c} {k}" for c, k in results.items())]))
