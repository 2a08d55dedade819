"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has one token that its encoding ends with.  A token may
follow another exactly if encoding the bytes of both gives the two back, so the last
token of a prefix is found from those of shorter prefixes, without merging the whole
string.  Text can then grow at its end or change in the middle, and only prefixes near
the change are looked at again (``PrefixTokens``).

Texts are cut by a split pattern first, and each piece is encoded by itself.  Words
repeat and begin alike, so a task remembers the short pieces that it has met and the last
tokens of their prefixes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowlens.llm.text import add_text_columns

#: The split pattern that goes with the 50k byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Entries of each memory of a task, some 150 bytes each; a full one starts anew.
REMEMBERED = 250_000
#: Characters of the longest pieces that are remembered.
SHORT_PIECE = 32
#: Texts handled at a time.
STEP_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens by their bytes, and which of them may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state):
        self.ranks, self.pattern = state
        self._prepare()

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(self.pattern).findall
        self.longest = max(map(len, self.ranks))
        # the ends of all tokens, with the token's id or -1: looking backwards from a
        # byte, no token can reach further than the first string that isn't here
        self.ends = dict.fromkeys((t[i:] for t in self.ranks for i in range(1, len(t))), -1) | self.ranks
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, int] = {}
        self.pieces = _Pieces(self)

    def merged(self, data: bytes) -> list[int]:
        """Ids of a short byte string by merging its pairs, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks) * 2) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranked)), key=ranked.__getitem__)
            if ranked[at] >= len(self.ranks) * 2:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``before, token`` is how the bytes of both are encoded; before -1, of one."""
        known = self.neighbours.get((before, token))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            pair = [token] if before < 0 else [before, token]
            known = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
            self.neighbours[before, token] = known
        return known

    def last_token(self, prefix: bytes) -> int:
        """The last token of a short byte string, -1 if it is empty.

        Exactly one token fits, mostly the longest, so only the prefixes before tried tokens
        are looked at.  Words that begin alike share what is remembered of their prefixes.
        """
        ends, tried, size = self.ends.get, [], len(prefix)
        for start in range(size - 1, -1, -1):
            token = ends(prefix[start:])
            if token is None:
                break
            if token >= 0:
                tried.append(start)
                tried.append(token)
        last = -1
        while tried:
            last, shorter = tried.pop(), prefix[:tried.pop()]
            before = self.prefixes.get(shorter)
            if before is None:
                before = self.last_token(shorter)
            fits = self.neighbours.get((before, last))
            if fits or fits is None and self.may_follow(before, last):
                break
        if len(self.prefixes) >= REMEMBERED:
            self.prefixes.clear()
        self.prefixes[prefix] = last
        return last

    def short(self, data: bytes) -> list[int]:
        """The tokens of a short byte string, from the last one of each prefix."""
        out = []
        while data:
            last = self.prefixes.get(data)
            out.append(self.last_token(data) if last is None else last)
            data = data[:-len(self.tokens[out[-1]])]
        return out[::-1]

    def forget(self) -> None:
        """Empty the memories, which a worker would else keep for its next tasks."""
        self.neighbours.clear()
        self.prefixes.clear()
        self.pieces.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class _Pieces(dict):
    """Encoded pieces by their text, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        if len(piece) > SHORT_PIECE:
            return _packed(PrefixTokens(self.vocabulary, data).tokens())
        whole = self.vocabulary.ranks.get(data)
        out = _packed([whole] if whole is not None else self.vocabulary.short(data))
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = out
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PrefixTokens:
    """The last token of every prefix of a byte string, kept while the string changes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Find the last tokens of the prefixes up to ``stop`` bytes; each has exactly one."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ends, known = vocabulary.ends.get, vocabulary.neighbours.get
        for end in range(len(last), stop + 1):
            for start in range(end - 1, -1, -1):
                token = ends(data[start:end])
                if token is None:
                    raise ValueError(f"no token ends at byte {end}")
                if token >= 0:
                    fits = known((last[start], token))
                    if fits is None:
                        fits = vocabulary.may_follow(last[start], token)
                    if fits:
                        last.append(token)
                        break

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of bytes ``start`` to ``stop``.

        Prefixes before the change stay.  After it, once as many prefixes in a row as the
        longest token has bytes end as they did before, so do all the others.
        """
        old, tail = self.last[stop:], self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(data)
        self.data += tail
        same = 0
        for at in range(1, len(old)):
            self._extend(len(self.last))
            same = same + 1 if self.last[-1] == old[at] else 0
            if same == self.vocabulary.longest:
                self.last += old[at + 1:]
                break

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, or of all."""
        end, out = len(self.data) if end is None else end, []
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def _each_text(docs: DataFrame, vocabulary: Vocabulary, text_col: str, results: dict[str, str],
               of: Callable[[Vocabulary, str], tuple], keep_text: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    types = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for start in range(0, len(texts), STEP_ROWS):
            part = texts.slice(start, STEP_ROWS).to_pylist()
            found = zip(*(of(shared.value, text or "") for text in part))
            yield start, start + len(part), [pa.array(v, types[k]) for v, k in zip(found, results.values())]

    return add_text_columns(docs, text_col, results, compute, keep_text, done=lambda: shared.value.forget())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    Defined cases: null and empty texts have no tokens; special tokens in a text are plain
    text; other columns pass through, but columns of the two new names are replaced.
    """
    def of(words: Vocabulary, text: str) -> tuple:
        ids = words.encode(text)
        return len(ids) // 4, ids

    return _each_text(docs, vocabulary, text_col, {"n_tokens": "bigint", "token_ids": "binary"}, of, keep_text)


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of each text's ids and of their decoded bytes.

    Null, empty and special texts are treated as by ``encode_texts``.
    """
    def of(words: Vocabulary, text: str) -> tuple:
        ids = words.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(words.decode(ids)).hexdigest()

    digests = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return _each_text(docs, vocabulary, text_col, digests, of, keep_text)
