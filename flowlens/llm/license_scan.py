"""Find licence notices in texts with one suffix automaton of all known notices.

The automaton holds every run of words of every notice.  Reading a text through it gives
at each word the longest run that ends there and occurs in a notice, and where.  Long
runs chain into spans of a notice that edits, line breaks or comment marks have cut up.
Short phrases that name a licence are found by the same pass.

Only words and word pairs that occur in a notice are read through the automaton; numpy
finds them in whole batches, so ordinary text costs no Python step per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.license_texts import PHRASES, TEMPLATES
from flowlens.llm.text import ALPHANUMERIC, Words, add_text_columns, text_chunks, words_of

#: The shortest run of words that a span is built of.
LONG_MATCH = 5
#: The most words of the text that may lie between two runs of a span.
LARGEST_GAP = 12
#: The share of a notice that a span must cover to count.
LEAST_COVERAGE = 0.5

SPAN_TYPE = "array<struct<label: string, first: bigint, last: bigint, coverage: double>>"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                             ("coverage", pa.float64())]))


@dataclass
class State:
    """Runs of words that end at the same places; ``length`` is that of the longest."""

    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Where a run of the state ends, by notice.
    ends: dict[int, int] = field(default_factory=dict)
    #: Phrases that its runs end with: (number, length).
    phrases: list[tuple[int, int]] = field(default_factory=list)


class NoticeAutomaton:
    """The generalised suffix automaton of notices and phrases, over hashed words."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.labels = [label for label, _ in templates]
        self.phrase_labels = list(phrases.values())
        words = _words([*(text for _, text in templates), *phrases])
        notices = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        self.vocabulary = np.unique(words.hash)
        self.lengths = [len(n) for n in notices]
        self.pairs = np.zeros((len(self.vocabulary),) * 2, bool)
        self.states = [State()]
        coded = [np.searchsorted(self.vocabulary, n).tolist() for n in notices]
        for number, notice in enumerate(coded):
            last = 0
            for at, word in enumerate(notice):
                last = self._add(last, word)
                self.states[last].ends.setdefault(number, at)
            self.pairs[notice[:-1], notice[1:]] = True
        longest_first = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in longest_first:  # a run ends wherever a longer run that it ends does
            for number, at in self.states[s].ends.items():
                self.states[self.states[s].link].ends.setdefault(number, at)
        for number, phrase in enumerate(coded[len(templates):]):
            state = 0
            for word in phrase:
                state = self.states[state].next[word]
            self.states[state].phrases.append((number, len(phrase)))
        for s in reversed(longest_first):
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _add(self, last: int, word: int) -> int:
        """The state of the run at ``last`` with one more word, made if it is new."""
        states = self.states
        known = states[last].next.get(word)
        if known is not None:
            if states[known].length == states[last].length + 1:
                return known
            return self._split(last, word, known)
        states.append(State(states[last].length + 1))
        new = len(states) - 1
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            known = states[last].next[word]
            whole = states[known].length == states[last].length + 1
            states[new].link = known if whole else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the shorter runs of ``known``, which end at more places, from its longer ones."""
        states, old = self.states, self.states[known]
        states.append(State(states[last].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = part = len(states) - 1
        while last >= 0 and states[last].next.get(word) == known:
            states[last].next[word] = part
            last = states[last].link
        return part

    def read(self, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases (start, number) and longest runs (start, length, state) among some words."""
        phrases, runs = [], []
        state = length = 0
        for at, word in enumerate(words):
            before = state, length
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].next:
                state, length = self.states[state].next[word], length + 1
            if length <= before[1]:
                runs.append((at - before[1], before[1], before[0]))
            phrases += [(at + 1 - n, p) for p, n in self.states[state].phrases if n <= length]
        runs.append((len(words) - length, length, state))
        return phrases, [r for r in runs if r[1] >= LONG_MATCH]

    def spans(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Runs of a notice in its order and near each other, joined where they cover enough."""
        anchors = defaultdict(list)
        for start, length, state in runs:
            for number, end in self.states[state].ends.items():
                if number < len(self.labels):
                    anchors[number].append((start, end + 1 - length, length))
        found = []
        for number, own in anchors.items():
            chains: list[list[tuple[int, int, int]]] = []
            for start, at, length in own:
                if chains:
                    last_start, last_at, last_length = chains[-1][-1]
                    if at > last_at and start - last_start - last_length <= LARGEST_GAP:
                        chains[-1].append((start, at, length))
                        continue
                chains.append([(start, at, length)])
            for chain in chains:
                covered = {i for _, at, length in chain for i in range(at, at + length)}
                coverage = len(covered) / self.lengths[number]
                if coverage >= LEAST_COVERAGE:
                    found.append({"label": self.labels[number], "first": chain[0][0],
                                  "last": max(start + length for start, _, length in chain) - 1,
                                  "coverage": coverage})
        return sorted(found, key=lambda x: (x["first"], x["label"]))


def _words(texts: list[str]) -> Words:
    return words_of(next(text_chunks(pa.array(texts))), ALPHANUMERIC)


def _scan(automaton: NoticeAutomaton, words: Words) -> tuple[dict[int, list], dict[int, list]]:
    """Phrases and runs of each text that has any; positions count from the text's first word."""
    code = np.searchsorted(automaton.vocabulary, words.hash)
    code[code == len(automaton.vocabulary)] = 0
    known = automaton.vocabulary[code] == words.hash
    paired = known[:-1] & known[1:]
    at = np.flatnonzero(paired)
    paired[at] = automaton.pairs[code[at], code[at + 1]]
    inner = words.first[1:-1]
    paired[inner[(inner > 0) & (inner < len(code))] - 1] = False
    edges = np.diff(np.concatenate([[0], paired.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    texts = np.searchsorted(words.first, starts, "right") - 1
    phrases, runs = defaultdict(list), defaultdict(list)
    for text, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
        named, longest = automaton.read(code[start:end + 1].tolist())
        shift = start - int(words.first[text])
        if named:
            phrases[text] += [(at + shift, number) for at, number in named]
        if longest:
            runs[text] += [(at + shift, length, state) for at, length, state in longest]
    return phrases, runs


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None, text_col: str = "text",
                  keep_text: bool = True) -> DataFrame:
    """``docs`` with the licence phrases and notices of each whole text.

    Words are runs of ASCII letters, digits and all other scripts' characters, with A-Z in
    lower case, counted from 0.  New columns: ``n_words``; ``n_base``, the places of
    ``phrases``, with the smallest and largest start in ``first_word`` and ``last_word``;
    ``base_labels`` of the phrases and ``labels`` of phrases and notices, comma-joined;
    ``score``, the share of words inside any of them; and ``spans`` of the notices.

    Defined cases: null counts as empty; without a phrase, the starts are null and the
    labels empty; columns of the new names are replaced, others pass through.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(
        NoticeAutomaton(TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases))

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        notices = automaton.value
        lengths = notices.lengths[len(notices.labels):]
        for chunk in text_chunks(texts):
            words = words_of(chunk, ALPHANUMERIC)
            phrases, runs = _scan(notices, words)
            rows = []
            for text, n_words in enumerate(words.per_text.tolist()):
                named, spans = phrases.get(text, []), notices.spans(runs.get(text, []))
                base = {notices.phrase_labels[number] for _, number in named}
                inside = {i for at, number in named for i in range(at, at + lengths[number])}
                inside.update(i for span in spans for i in range(span["first"], span["last"] + 1))
                rows.append((n_words, len(named), min(named)[0] if named else None,
                             max(named)[0] if named else None, ",".join(sorted(base)),
                             ",".join(sorted(base | {span["label"] for span in spans})),
                             len(inside) / max(n_words, 1), spans))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _SPANS]
            yield chunk.start, chunk.stop, [pa.array(v, t) for v, t in zip(zip(*rows), types)]

    return add_text_columns(docs, text_col, {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double", "spans": SPAN_TYPE}, compute, keep_text)
