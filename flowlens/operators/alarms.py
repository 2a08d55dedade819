"""How many attacks a score catches at each tolerated rate of false alarms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.quantile import BAND
from flowlens.operators.ranking import dense_rank_rows

PERMILLES = (1, 5, 10, 50, 100)


def alarm_tradeoff(scored: DataFrame, permilles: Sequence[int] = PERMILLES) -> DataFrame:
    """``permille, threshold, n_false, n_caught, n_normal, n_attack, caught_pct``.

    ``scored`` has a ``margin`` and the ``target``, 1.0 for normal rows, and is read several
    times.  All rows up to the threshold raise an alarm; it is the largest margin at which at
    most ``permille`` of 1000 normal rows do, null if there is none.

    The first normal row too many bounds each threshold.  Only the normal rows with the
    smallest margins are sorted to find it, over all tasks.
    """
    normal = F.col("target") == 1.0
    n_normal, n_attack = scored.agg(F.count_if(normal), F.count_if(~normal)).first()
    place = {p: p * n_normal // 1000 + 1 for p in permilles}
    bounds = {}
    if n_normal:
        margins = scored.where(normal).select("margin")
        share = min(max(place.values()) / n_normal + BAND, 1.0)
        top = margins.agg(F.percentile_approx("margin", share, round(10 / BAND))).first()[0]
        ranked = dense_rank_rows(margins.where(F.col("margin") <= top), [F.col("margin")], "place", kind="long")
        bounds = {r["place"]: r["margin"] for r in ranked.where(F.col("place").isin(list(place.values()))).collect()}
    found = []
    for p in permilles:
        bound = bounds.get(place[p])
        alarm = F.lit(True) if bound is None else F.col("margin") < F.lit(bound)
        found += [F.max(F.when(alarm, F.col("margin"))), F.count_if(alarm & normal), F.count_if(alarm & ~normal)]
    counts = scored.agg(*[c.alias(f"c{i}") for i, c in enumerate(found)]).first()
    rows = [(p, *counts[3 * i:3 * i + 3], n_normal, n_attack, 100.0 * counts[3 * i + 2] / n_attack if n_attack else None)
            for i, p in enumerate(permilles)]
    return scored.sparkSession.createDataFrame(
        rows, "permille int, threshold double, n_false bigint, n_caught bigint, n_normal bigint, n_attack bigint,"
              " caught_pct double")
