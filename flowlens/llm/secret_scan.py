"""Find passwords, keys and tokens in texts, source code and configuration files.

A text is read as assignments: a name, an operator and a value made of literals and of names
assigned before.  So a literal is followed to where it ends up: in ``k = "x7Gq21Zp"`` and later
``db_password = k`` the literal of the first line is the secret.  What the last name says
(``password`` but not ``password_length``) and how random the literal looks make its score.
Secrets with a form of their own are found by it wherever they stand, with or without a name.

Defined cases: null and empty texts hold no secrets; positions are code points, the end
exclusive; spans of one kind never overlap, and literals inside a span of the fixed forms
aren't reported again; other columns pass through, but a column ``secrets`` is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import add_text_columns

#: Secrets known by their form: pattern, the group that holds the secret, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+"), 0, 24),
}
#: Kinds of spans in the order in which equal starts are listed.
KINDS = [*FORMS, "literal", "constant"]

#: How strongly a word, or two words in a row, of a name say that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "api key": 1.0, "access key": 1.0, "private key": 1.0, "secret key": 1.0,
    "signing key": 1.0, "encryption key": 1.0, "bearer": 0.9, "pass": 0.8, "auth": 0.7, "authorization": 0.7,
}
#: Last words of names whose value only tells something about a secret.
ABOUT = {"count", "length", "size", "limit", "name", "field", "type", "url", "uri", "path", "file", "expiry", "expires", "ttl"}
#: Least score of a literal that no fixed form covers.
LEAST_SCORE = 0.5
#: Parts of a value, at most: what is put together from more literals or names is a text, not a key.
MOST_PARTS = 16
#: Texts handled at a time.
STEP_ROWS = 256

_TARGET = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'`\]]*+[ \t]*+(?::=|=>|=(?![=~])|:(?!//|:))[ \t]*+""", re.ASCII)
_TERM = re.compile(r'''
    [rbuf]{0,2}+(?: "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `((?:[^`\\\n]|\\.)*+)` )   # a quoted literal
    | \$?\{?([A-Za-z_][\w.]*+)\}?(?![^\s,;)\]}+=:])                                                # a name
    | ([^\s"'`,;(){}\[\]<>\#=:]++={0,2}+)                                                         # a bare literal
''', re.ASCII | re.VERBOSE)
_JOIN = re.compile(r"[ \t]*+\+[ \t]*+")
_AGAIN = re.compile(r"[ \t]*+=(?!=)[ \t]*+")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.ASCII)

#: A literal: its start and end, and whether it came through another name.
Literal = tuple[int, int, bool]


def name_score(name: str) -> float:
    """How strongly a name says that its value is secret, from 0 to 1."""
    words = [word.lower() for word in _WORDS.findall(name)]
    if not words or words[-1] in ABOUT:
        return 0.0
    return max(SENSITIVE.get(word, 0.0) for word in [*words, *map(" ".join, zip(words, words[1:]))])


def literal_score(literal: str) -> float:
    """How much a literal looks drawn at random rather than written as words, from 0 to 1."""
    if len(literal) < 6 or " " in literal:
        return 0.0
    kinds = sum(any(map(test, literal)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return min(1.0, len(set(literal)) / 8) * (1.0 if kinds > 1 and any(map(str.isdigit, literal)) else 0.4)


def _value(text: str, at: int, known: dict[str, list[Literal]]) -> list[Literal]:
    """The literals that the expression from ``at`` on is made of."""
    parts: list[Literal] = []
    for _ in range(MOST_PARTS):
        if not (term := _TERM.match(text, at)):
            return parts
        group, at = term.lastindex, term.end()
        if group == 4:
            # of "name: type = value" and "a = b = value" the last part counts
            if again := _AGAIN.match(text, at):
                parts, at = [], again.end()
                continue
            parts += [(start, end, True) for start, end, _ in known.get(term[4], ())]
            if term[4] not in known and term[0] == term[4]:
                parts.append((*term.span(4), False))
        else:
            parts.append((*term.span(group), False))
        if not (join := _JOIN.match(text, at)):
            return parts if len(parts) <= MOST_PARTS else []
        at = join.end()
    return []


def assigned_secrets(text: str) -> Iterator[tuple[str, int, int, str, float]]:
    """Literals that reach a sensitive name: kind, start, end, name and score."""
    known: dict[str, list[Literal]] = {}
    for target in _TARGET.finditer(text):
        parts = _value(text, target.end(), known)
        known[target[1]] = parts
        weight = name_score(target[1]) if parts else 0.0
        if weight:
            score = weight * literal_score("".join(text[start:end] for start, end, _ in parts))
            if score >= LEAST_SCORE:
                yield from (("constant" if through else "literal", start, end, target[1], score)
                            for start, end, through in parts)


def secrets_in(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """All secrets of a text by start, then kind: kind, start, end, name and score."""
    assigns = "=" in text or ":" in text
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind != "assign" or assigns:
            found += [(kind, *m.span(), m[1] if group else None, 1.0)
                      for m in pattern.finditer(text) if len(m[group]) >= least]
    if assigns:
        covered, reach = [], 0
        for start, end in sorted(f[1:3] for f in found):
            reach = max(reach, end)
            covered.append((start, reach))
        added = {}
        for secret in assigned_secrets(text):
            added.setdefault(secret[1:3], secret)
        at, end = 0, 0
        for secret in sorted(added.values(), key=lambda s: s[1]):
            while at < len(covered) and covered[at][0] <= secret[1]:
                end = covered[at][1]
                at += 1
            if secret[2] > end:
                found.append(secret)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SECRET = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])


def scan_secrets(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end, name and score of each secret in the text."""
    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for start in range(0, len(texts), STEP_ROWS):
            part = texts.slice(start, STEP_ROWS).to_pylist()
            found = [[dict(zip(SECRET.names, secret)) for secret in secrets_in(text or "")] for text in part]
            yield start, start + len(part), [pa.array(found, pa.list_(SECRET))]

    kind = "array<struct<kind:string,start:bigint,end:bigint,name:string,score:double>>"
    return add_text_columns(docs, text_col, {"secrets": kind}, compute, keep_text)


def secret_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the fixed forms in each text of :func:`scan_secrets`, and all spans as text.

    ``spans`` joins ``kind:start:end`` of all secrets by commas; ``base_sha256`` is the digest
    of those of the fixed forms, and ``score`` the highest score.
    """
    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def among(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    forms = among(*FORMS)
    counts = [F.size(among(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select(id_col, *counts, F.sha2(joined(forms), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
                        F.coalesce(F.array_max("secrets.score"), F.lit(0.0)).alias("score"))
