"""Scoring, drift and backtests of traffic that arrives after the fit."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.drift import field_drift
from flowlens.plans import exports
from flowlens.schema import CATEGORICAL_FEATURES, MIXED_FEATURES
from flowlens.sources.tables import read_lines


def drift_by_hand(old, new):
    old, new = [v for v in old if v is not None], [v for v in new if v is not None]
    unseen = sum(v not in old for v in new)
    if not old or not new:
        return len(old), len(new), None, unseen
    values = set(old) | set(new)
    if isinstance(old[0], str):
        distance = sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
    else:
        distance = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in values)
    return len(old), len(new), pytest.approx(distance), unseen


def test_drift_matches_a_look_at_each_value(spark):
    rng = random.Random(3)
    draw = lambda n, shift: [(rng.choice([None, 0.0, -0.0, rng.gauss(shift, 2)]), float(rng.randrange(5 + shift)),
                              rng.choice(["tcp", "TCP", "udp", None, *["icmp"] * shift]), None) for _ in range(n)]
    old, new = draw(400, 0), draw(250, 2)
    schema = "a double, b double, c string, d double"
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    got = {r["field"]: tuple(r)[2:] for r in field_drift(*frames, ["a", "b", "c", "d"]).collect()}
    assert got == {name: drift_by_hand([r[i] for r in old], [r[i] for r in new]) for i, name in enumerate("abcd")}
    swapped = {r["field"]: r["distance"] for r in field_drift(*frames[::-1], ["a", "b", "c", "d"]).collect()}
    assert swapped == {k: v[2] if v[2] is None else pytest.approx(v[2]) for k, v in got.items()}
    empty = field_drift(frames[0].limit(0), frames[1], ["a", "c"]).collect()
    assert [(r["n_old"], r["distance"], r["n_unseen"] == r["n_new"]) for r in empty] == [(0, None, True)] * 2


def test_an_export_is_classified_alike_in_parts(spark, small_dir, tmp_path):
    model = str(tmp_path / "model")
    exports.fit_export_model(spark, small_dir, model)
    lines = read_lines(spark, small_dir)
    whole = sorted(exports.classify_export(lines, model, str(tmp_path / "whole")).collect())
    parts = [exports.classify_export(lines.where(F.col("line_id") % 2 == i), model, str(tmp_path / f"part{i}")).collect()
             for i in (0, 1)]
    assert sorted(parts[0] + parts[1]) == whole
    typed = exports.valid_lines(spark, small_dir).collect()
    known = [{r[0] for r in exports._tree_examples(spark, small_dir).select(c).distinct().collect() if r[0] is not None}
             for c in CATEGORICAL_FEATURES]
    unseen = {r["line_id"]: any(r[c] not in k for c, k in zip(CATEGORICAL_FEATURES, known)) for r in typed}
    assert {r["line_id"]: r["has_unseen"] for r in whole} == unseen
    right = {r["line_id"]: float(r["label"] == "normal.") for r in typed}
    assert sum(r["prediction"] == right[r["line_id"]] for r in whole) > 0.9 * len(whole)


def test_a_day_is_predicted_from_what_had_arrived(spark, small_dir):
    day, late = dt.datetime(2026, 3, 2), dt.timedelta(days=5)
    rows = exports._tree_examples(spark, small_dir).limit(1).collect()[0]
    features = {c: rows[c] for c in MIXED_FEATURES}
    made_up = []
    for i in range(12):
        start = day + dt.timedelta(hours=6 * i)
        # every fourth connection arrives days late; the last day brings a service of its own
        arrived = start + (late if i % 4 == 3 else dt.timedelta(0))
        made_up.append({**features, "service": "new" if i >= 8 else "http", "target": float(i % 2),
                        "src_bytes": 100.0 * (i % 2), "start_ts": start, "ingest_ts": arrived})
    schema = "target double, start_ts timestamp, ingest_ts timestamp, " + ", ".join(
        f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in MIXED_FEATURES)
    examples = spark.createDataFrame(made_up, schema)
    report = [tuple(r) for r in exports.daily_backtest(examples).orderBy("day").collect()]
    assert report == [(dt.date(2026, 3, 2), 0, 4, 4, None, None), (dt.date(2026, 3, 3), 3, 4, 0, 4, 100.0),
                      (dt.date(2026, 3, 4), 6, 4, 4, 4, 100.0)]
    assert exports.daily_backtest(examples.limit(0)).count() == 0
