"""Find stretches of words that repeat with a period, and collapse each to its first period.

Copy errors and broken templates leave texts that say the same words over and over.  A run is
a stretch of words with smallest period q, at least twice as long as q, that no neighbouring
word extends.

The words of a text are compressed first: adjacent symbols that occur more than once, the most
frequent before those they overlap, become one new symbol, again and again.  What is left is
joined in halves.  Every run lies across the middle of one of the symbols, so the runs across
each middle are looked for once, whatever the number of places where the symbol stands, and are
then moved to all of these places.  Pieces of a run that several symbols found are merged.

All texts of a few megabytes go through these steps together, as arrays.  Words are compared by
64-bit hashes, stretches by two 31-bit ones.

Defined cases: null texts have no words and stay null; white space between words collapses to
one space; letter case counts; other columns pass through, but columns of the new names are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import SPACED, Chunk, Words, add_text_columns, mixed, text_chunks, words_of

#: Rounds of compression; what is left after them is joined in halves.
MOST_ROUNDS = 48
#: Pairs of places compared at a time.
STEP = 1 << 19
#: Modulus and bases of the hashes that compare stretches of words.
PRIME, BASES = (1 << 31) - 1, (1_103_515_245, 16_807 ** 2 % ((1 << 31) - 1))


@dataclass
class Symbols:
    """Compressed stretches: ``rule`` has its middle at ``mid`` in ``start`` to ``stop``, once for each place."""

    rule: np.ndarray
    start: np.ndarray
    mid: np.ndarray
    stop: np.ndarray


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` on, ``count`` of them, and the index that each belongs to."""
    owner = np.repeat(np.arange(len(count)), count)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count), owner


def _replaced(pair: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Which adjacent pairs become symbols: repeated ones that no more frequent one overlaps."""
    at = np.arange(len(pair))
    new = np.append(True, pair[1:] != pair[:-1])
    odd = (at - np.maximum.accumulate(np.where(new, at, 0))) & 1  # a a a a has two pairs that don't overlap
    pick = (often > 1) & (odd == 0)
    rank = often * len(pair) + pair
    both, less = pick[1:] & pick[:-1], rank[:-1] < rank[1:]
    pick[:-1] &= ~(both & less)
    pick[1:] &= ~(both & ~less)
    return pick


def _compress(ids: np.ndarray, text: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """All places where pairs became symbols, and where the symbols that are left begin.

    ``ids`` are the words, different in different texts, and ``text`` the text of each.
    """
    symbol, start, stop = ids.astype(np.uint64), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    found, done, rules = [], [], len(ids)
    for _ in range(MOST_ROUNDS):
        if len(symbol) < 2:
            break
        _, pair, count = np.unique(symbol[:-1] << np.uint64(32) | symbol[1:], return_inverse=True, return_counts=True)
        often = count[pair]
        active = np.zeros(text[-1] + 1, bool)
        active[text[:-1][often > 1]] = True
        pick = np.flatnonzero(_replaced(pair, often))
        if not len(pick):
            break
        used, rule = np.unique(pair[pick], return_inverse=True)
        found.append((rule + rules, start[pick], start[pick + 1], stop[pick + 1]))
        symbol[pick], stop[pick] = (rule + rules).astype(np.uint64), stop[pick + 1]
        rules += len(used)
        keep = active[text]
        done.append(start[~keep])
        keep[pick + 1] = False
        symbol, start, stop, text = symbol[keep], start[keep], stop[keep], text[keep]
    left = np.sort(np.concatenate([*done, start]))
    return Symbols(*(np.concatenate(a) if found else np.empty(0, np.int64) for a in
                     (zip(*found) if found else [()] * 4))), left


def _halves(left: np.ndarray, first: np.ndarray, rules: int) -> Symbols:
    """The symbols left of each text, joined two by two until one is left."""
    begin = np.searchsorted(left, first)
    size = np.diff(begin)
    at, text = _spread(np.zeros(len(size), np.int64), size)
    ends = np.append(left, first[-1])
    found, width = [], 1
    while width < size.max(initial=0):
        mid = np.flatnonzero(at % (2 * width) == width)
        stop = np.minimum(mid + width, begin[1:][text[mid]])
        ended = stop == begin[1:][text[mid]]
        found.append((left[mid - width], left[mid], np.where(ended, first[1:][text[mid]], ends[stop])))
        width *= 2
    start, mid, stop = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
    return Symbols(rules + np.arange(len(mid)), start, mid, stop)


class _Compared:
    """How far the words from two places on, or before them, are equal."""

    def __init__(self, ids: np.ndarray):
        value = (mixed(ids.astype(np.uint64) + np.uint64(1)) % np.uint64(PRIME)).astype(np.int64)
        self.powers, self.sums = [], []
        for base in BASES:
            power = np.ones(1, np.int64)
            while len(power) <= len(ids):
                power = np.append(power, power * (int(power[-1]) * base % PRIME) % PRIME)
            self.powers.append(power[:len(ids) + 1])
            self.sums.append(np.append(0, np.cumsum(value * power[:len(ids)] % PRIME)) % PRIME)

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``a`` on equal those from the later ``b`` on."""
        same = np.ones(len(a), bool)
        for power, total in zip(self.powers, self.sums):
            same &= ((total[a + size] - total[a]) % PRIME * power[b - a] - (total[b + size] - total[b])) % PRIME == 0
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or right before them, up to ``limit``."""
        out = np.zeros(len(a), np.int64)
        step = 1 << max(int(limit.max(initial=1)), 1).bit_length()
        while step := step >> 1:
            i = np.flatnonzero(out + step <= limit)
            near = out[i] if forward else -out[i] - step
            out[i] += step * self._equal(a[i] + near, b[i] + near, step)
        return out


def _across(symbols: Symbols, ids: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, as index of the symbol, start, stop and period.

    In a run the words a period apart are equal many times in a row, so a few words right at
    the middle stand again a period further on, or a period before.
    """
    n, gram = len(ids), (-(-shortest // 2) + 1) // 2
    key = np.zeros(max(n - gram + 1, 0), np.uint64)
    for k in range(gram):
        key = mixed(key + ids[k:k + len(key)].astype(np.uint64) + np.uint64(1))
    whole = text[:len(key)] == text[gram - 1:]
    # unlike stretches of words all get keys of their own
    key[~whole] = np.flatnonzero(~whole)
    order = np.argsort(key, kind="stable")
    group = np.cumsum(np.append(False, key[order][1:] != key[order][:-1])) if len(order) else order
    rank, own = np.empty_like(order), np.empty_like(order)
    rank[order], own[order] = np.arange(len(order)), group
    again = (np.bincount(group)[own] > 1 if len(order) else np.zeros(0, bool)) & whole
    placed = group * (n + 1) + order
    compared, found = None, []
    for offset, later in ((-gram, True), (-1, True), (0, False), (1 - gram, False)):
        anchor = symbols.mid + offset
        fits = (anchor >= symbols.start) & (anchor + gram <= symbols.stop)
        chosen = np.flatnonzero(fits)
        chosen = chosen[again[anchor[chosen]]]
        at = anchor[chosen]
        if later:
            low = rank[at] + 1
            high = np.searchsorted(placed, own[at] * (n + 1) + symbols.stop[chosen] - gram, "right")
        else:
            low = np.searchsorted(placed, own[at] * (n + 1) + symbols.start[chosen], "left")
            high = rank[at]
        count = np.maximum(high - low, 0)
        total = np.cumsum(count)
        begin = 0
        while begin < len(count):
            end = max(int(np.searchsorted(total, (total[begin - 1] if begin else 0) + STEP, "right")), begin + 1)
            other, owner = _spread(low[begin:end], count[begin:end])
            owner = owner + begin
            begin = end
            if not len(other):
                continue
            compared = compared or _Compared(ids)
            node, period = chosen[owner], np.abs(order[other] - at[owner])
            start, mid, stop = symbols.start[node], symbols.mid[node], symbols.stop[node]
            here = mid if later else mid - period
            possible = (here >= start) & (here + period <= stop)
            node, period, start, stop, here = (x[possible] for x in (node, period, start, stop, here))
            before = compared.reach(here, here + period, here - start, False)
            after = compared.reach(here, here + period, stop - here - period, True)
            length = before + after + period
            run = length >= np.maximum(shortest, 2 * period)
            found.append([x[run] for x in (node, here - before, here - before + length, period)])
    if not found:
        return (np.empty(0, np.int64),) * 4
    node, start, stop, period = map(np.concatenate, zip(*found))
    return _smallest(node, start, stop, period)


def _smallest(*runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of runs that agree in all but their last value, the period, the one with the smallest."""
    order = np.lexsort(runs[::-1])
    runs = [x[order] for x in runs]
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in runs[:-1]], axis=0)
    return tuple(x[new] for x in runs)


def _merged(start: np.ndarray, stop: np.ndarray, period: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Whole runs from pieces: those of one period that share a period's length are one run."""
    order = np.lexsort((start, period))
    start, stop, period = start[order], stop[order], period[order]
    if not len(start):
        return start, stop, period
    # each period gets a stretch of numbers of its own, so that one pass merges all
    base = np.cumsum(np.append(0, period[1:] != period[:-1])) * (2 * n + 2)
    reach = np.maximum.accumulate(stop + base)
    new = np.append(True, start[1:] + base[1:] > reach[:-1] - period[1:])
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return _smallest(start[new], reach[last] - base[last], period[new])


def word_runs(words: Words, shortest: int) -> tuple[np.ndarray, ...]:
    """``start, stop, period`` of all runs in the words of a chunk, by start, then period."""
    n = len(words.hash)
    if n < shortest:
        return (np.empty(0, np.int64),) * 3
    text = np.repeat(np.arange(len(words.first) - 1), words.per_text)
    _, ids = np.unique(mixed(words.hash + mixed(text.astype(np.uint64) + np.uint64(1))), return_inverse=True)
    symbols, left = _compress(ids, text)
    rules, one = np.unique(symbols.rule, return_index=True)
    halves = _halves(left, words.first, 2 * n)
    once = Symbols(*(np.append(getattr(symbols, k)[one], getattr(halves, k)) for k in ("rule", "start", "mid", "stop")))
    node, start, stop, period = _across(once, ids, text, shortest)
    # move what was found in one place of a symbol to all of its places
    order = np.argsort(symbols.rule, kind="stable")
    rule, places = np.append(symbols.rule[order], halves.rule), np.append(symbols.start[order], halves.start)
    low, high = (np.searchsorted(rule, once.rule[node], side) for side in ("left", "right"))
    place, owner = _spread(low, high - low)
    moved = places[place] - once.start[node][owner]
    start, stop, period = _merged(start[owner] + moved, stop[owner] + moved, period[owner], n)
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _collapsed(chunk: Chunk, words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    text = np.repeat(np.arange(len(words.first) - 1), words.per_text)[kept]
    start, size = words.start[kept], words.size[kept]
    spaced = np.append(False, text[1:] == text[:-1])[:len(text)]
    mark = np.zeros(len(chunk.data) + 1, np.int8)
    mark[start] += 1
    mark[start + size] -= 1
    out = np.cumsum(mark[:-1], dtype=np.int8).view(bool)
    data = chunk.data.copy()
    data[start[spaced] - 1] = 32
    out[start[spaced] - 1] = True
    total = np.zeros(len(words.first), np.int64)
    np.cumsum(np.bincount(text, size + spaced, len(total) - 1).astype(np.int64), out=total[1:])
    return pa.Array.from_buffers(pa.large_string(), len(total) - 1, [None, pa.py_buffer(total), pa.py_buffer(data[out])])


RESULTS = {"n_words": "bigint", "runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}


def find_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12, keep_text: bool = True) -> DataFrame:
    """``docs`` with the ``runs`` of at least ``shortest`` words in each text.

    ``runs`` are sorted by start (numbers of words, from 0), then period.  ``collapsed`` is the
    text without the words that any run has after its first period; ``n_words`` counts all.
    """
    if shortest < 2:
        raise ValueError("a run has two words at least")

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for chunk in text_chunks(texts):
            words = words_of(chunk, SPACED, lower=False)
            start, stop, period = word_runs(words, shortest)
            mark = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(mark, start + period, 1)
            np.add.at(mark, stop, -1)
            text = np.searchsorted(words.first, start, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first[text]), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
            bounds = pa.array(np.searchsorted(start, words.first), pa.int32())
            collapsed = _collapsed(chunk, words, np.cumsum(mark[:-1]) == 0).cast(pa.string())
            null = texts.slice(chunk.start, chunk.stop - chunk.start).is_null()
            yield chunk.start, chunk.stop, [pa.array(words.per_text, pa.int64()), pa.ListArray.from_arrays(bounds, runs),
                                            pa.compute.if_else(null, pa.scalar(None, pa.string()), collapsed)]

    return add_text_columns(docs, text_col, RESULTS, compute, keep_text)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A row for each text of :func:`find_runs`: its longest run, and digests of all of its runs.

    ``runs_sha256`` is that of a line ``start,length,period`` for each run, ``collapsed_sha256``
    that of the collapsed text (null as empty).  Of runs of one length the first counts.
    """
    ranked = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period))
    longest = F.array_max(ranked)
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    line = lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","),
                              r.period.cast("string"), F.lit("\n"))
    digest: Column = F.sha2(F.array_join(F.transform("runs", line), ""), 256)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        digest.alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
