"""Mix documents so that the tokens of each domain take a wanted share.

Documents belong to domains softly: a classifier fitted on labelled documents gives each
one a probability for every domain.  Each document then gets a rate from 0 to 1, the part
of its tokens to keep, such that the expected tokens of the domains have the target
shares and rates stay as near to 1 as they can, in squared distance weighted by tokens.

The rates are fitted by projected gradient.  With totals that miss their targets by a vector
``g``, weighted by the inverse of how much each direction can move, a step takes
``(membership - target) . g`` off each rate and puts it back onto [0, 1].  All rates start at
1, so the list of steps tells the rate of any document.  Only that list and the summed
differences pass between the driver and the tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm import hashed_linear
from flowlens.llm.text import SPACED, add_text_columns, text_chunks, words_of
from flowlens.session import materialize

log = logging.getLogger(__name__)

#: The most gradient steps; each is a pass over word counts and memberships.
STEPS = 60
#: The largest difference left between a domain's share and its target.
CLOSE = 1e-4


def domain_memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], domain_col: str = "domain",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``membership``, an array of probabilities by domain.

    ``labelled`` is a bounded sample of texts and their domains.  Null and empty texts have
    no words and the membership of a text without features.
    """
    targets = {f"in_{i}": (F.col(domain_col) == name).cast("double") for i, name in enumerate(domains)}
    weights = docs.sparkSession.sparkContext.broadcast(
        hashed_linear.fit_on(labelled.where(F.col(domain_col).isin(domains)).select(text_col, *(
            v.alias(k) for k, v in targets.items())), text_col, list(targets)))

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for chunk in text_chunks(texts):
            chance = hashed_linear.class_chances(weights.value, hashed_linear.features(chunk))
            yield chunk.start, chunk.stop, [pa.array(words_of(chunk, SPACED).per_text.astype(np.int64)),
                                            pa.array(list(chance), pa.list_(pa.float64()))]

    return add_text_columns(docs, text_col, {"n_words": "bigint", "membership": "array<double>"}, compute,
                            keep_text=False)


def rate_after(steps: list[np.ndarray], targets: np.ndarray) -> Column:
    """The rate of a document with ``membership`` after ``steps`` from 1, each projected onto [0, 1]."""
    apart = [F.get("membership", i) - float(t) for i, t in enumerate(targets)]
    taken = F.array(*[sum(a * float(g) for a, g in zip(apart, step)) for step in steps]).cast("array<double>")
    return F.aggregate(taken, F.lit(1.0), lambda rate, move: F.least(F.greatest(rate - move, F.lit(0.0)), F.lit(1.0)))


def fit_rates(rows: DataFrame, targets: np.ndarray) -> list[np.ndarray]:
    """Steps after which the kept ``n_words`` have the target shares by ``membership``.

    Least squares of the differences in every direction, weighted by the inverse of their
    curvature over all documents.  No step can then overshoot, whatever rates are at a bound.
    The fit ends when all shares are close to their targets, or after ``STEPS`` steps.
    """
    k = range(len(targets))
    apart = [F.get("membership", i) - float(t) for i, t in enumerate(targets)]
    sums = rows.agg(*[F.coalesce(F.sum(F.col("n_words") * apart[i] * apart[j]), F.lit(0.0)) for i in k for j in k]).first()
    weights = np.linalg.pinv(np.array(sums).reshape(len(targets), -1), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    while len(steps) < STEPS:
        kept = rows.select(*[a.alias(f"apart_{i}") for i, a in enumerate(apart)],
                           (F.col("n_words") * rate_after(steps, targets)).alias("kept"))
        *missed, total = kept.agg(*[F.sum(F.col("kept") * F.col(f"apart_{i}")) for i in k], F.sum("kept")).first()
        if not total or max(map(abs, missed)) <= CLOSE * total:
            break
        steps.append(weights @ np.array(missed))
    else:
        log.warning("after %d steps the shares still miss their targets by up to %.2g", STEPS, max(map(abs, missed)) / total)
    return steps


def reachable_shares(rows: DataFrame, shares: np.ndarray) -> np.ndarray:
    """``shares``, less for domains that are too scarce beside the most wanted one.

    Without this, that one's documents would be dropped to make up for what is missing.
    """
    there = np.array(rows.agg(*(F.coalesce(F.sum(F.col("n_words") * F.get("membership", i)), F.lit(0.0))
                                for i in range(len(shares)))).first(), float)
    most = int(shares.argmax())
    if there[most] > 0:
        shares = np.minimum(shares / shares[most], there / there[most])
    return shares / shares.sum()


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], domain_col: str = "domain",
                   text_col: str = "text") -> DataFrame:
    """``docs`` without texts, with ``n_words``, ``membership``, ``rate`` and ``aimed_shares``.

    ``targets`` has the wanted share of each domain; shares are scaled to sum to 1.  A
    domain that is too scarce for its share is kept whole, as is the most wanted one;
    ``aimed_shares``, the same on every row, has the shares that are left to reach.
    Defined cases: without labelled rows all domains are equally likely, and rates come as
    near to the targets as that allows; an empty table stays empty; columns of the new
    names are replaced, others pass through.
    """
    shares = np.array(list(targets.values()), float)
    shares /= shares.sum()
    rows = materialize(domain_memberships(docs, labelled, list(targets), domain_col, text_col), keep_in_memory=False)
    shares = reachable_shares(rows, shares)
    return rows.withColumns({"rate": rate_after(fit_rates(rows, shares), shares),
                             "aimed_shares": F.array(*[F.lit(float(s)) for s in shares])})


def drawn(key: Column, rate: Column) -> Column:
    """Whether a document is kept at its rate; the same for the same key on every run."""
    return F.pmod(F.xxhash64(key, F.lit(11)), F.lit(2 ** 32)) / 2.0 ** 32 < rate
