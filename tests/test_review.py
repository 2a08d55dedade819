"""Incidents, repaired labels and alarm thresholds against plain Python over small made-up rows."""

import datetime as dt
import random

import pytest

from flowlens.operators.alarms import alarm_tradeoff
from flowlens.operators.incidents import attack_incidents
from flowlens.operators.labels import repair_labels
from flowlens.plans import review

START = dt.datetime(2026, 3, 2, 23, 0)


def incidents_by_hand(rows, gap):
    out = []
    for host, label in sorted({(r[0], r[2]) for r in rows}):
        burst = []
        for r in [*sorted((r for r in rows if (r[0], r[2]) == (host, label)), key=lambda r: r[3]), None]:
            if burst and (r is None or r[3] - burst[-1][3] > gap):
                out.append((host, label, burst[0][3], burst[-1][3], len(burst), len({b[1] for b in burst})))
                burst = []
            burst.append(r)
    return out


def test_incidents_match_a_walk_over_the_connections(spark):
    rng = random.Random(2)
    # multiples of five minutes, so that pauses of exactly the gap occur, some a microsecond longer
    rows = [(rng.choice("aaab"), rng.choice("xyz"), rng.choice(["smurf.", "neptune."]),
             START + dt.timedelta(minutes=5 * rng.randrange(300), microseconds=rng.choice([0, 0, 1]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "dst_addr string, src_addr string, label string, start_ts timestamp")
    found = [tuple(r) for r in attack_incidents(df).collect()]
    assert sorted(found) == incidents_by_hand(rows, dt.timedelta(minutes=10))
    assert attack_incidents(df.limit(0)).count() == 0


def test_labels_are_repaired(spark):
    classes = spark.createDataFrame([("normal.",), ("smurf.",), ("Smurf",), ("ipsweep.",)], "label string")
    means = {"normal.": "normal.", " NORMAL ": "normal.", "smurf.": "smurf.", "Smurf": "Smurf", "SMURF": "Smurf",
             "ipsweep..": None, "ip sweep.": None, "": None, ".": None, "İpsweep.": None}
    rows = spark.createDataFrame(list(enumerate(means)), "conn_id long, label string")
    repaired = repair_labels(rows, classes)
    assert {r["label_before"]: r["label"] for r in repaired.collect()} == means
    again = repair_labels(repaired.where("label is not null").drop("label_before"), classes)
    assert again.where("label_before != label").count() == 0


def test_every_labelled_connection_is_repaired_or_set_aside(spark, small_dir, tmp_path):
    repaired = review.repair_labels_job(spark, small_dir, str(tmp_path)).select("conn_id")
    unknown = spark.read.parquet(str(tmp_path / "unknown")).select("conn_id")
    labelled = spark.read.parquet(f"{small_dir}/conn_records.parquet").where("label is not null").select("conn_id").distinct()
    assert sorted(repaired.union(unknown).collect()) == sorted(labelled.collect())


@pytest.mark.parametrize("shares", [(0.5, 0.5), (1, 0), (0, 1), (0, 0)])
def test_alarm_thresholds_match_a_look_at_each_margin(spark, shares):
    rng = random.Random(5)
    rows = [(rng.randrange(300) / 7, t) for t, s in zip((1.0, 0.0), shares) for _ in range(int(1500 * s))]
    scored = spark.createDataFrame(rows, "margin double, target double")
    n_normal = sum(t for _, t in rows)
    for r in alarm_tradeoff(scored).collect():
        fits = [m for m in {m for m, _ in rows} if 1000 * sum(t for x, t in rows if x <= m) <= r["permille"] * n_normal]
        threshold = max(fits, default=None)
        alarms = [t for m, t in rows if threshold is not None and m <= threshold]
        assert (r["threshold"], r["n_false"], r["n_caught"]) == (threshold, sum(alarms), alarms.count(0.0))
        assert r["n_attack"] == len(rows) - n_normal and (r["caught_pct"] is None) == (r["n_attack"] == 0)


def test_the_report_counts_each_test_example_once(spark, small_dir):
    rows = review.alarm_tradeoff_report(spark, small_dir).orderBy("permille").collect()
    assert [r["permille"] for r in rows] == [1, 5, 10, 50, 100]
    caught = [r["n_caught"] for r in rows]
    assert caught == sorted(caught) and caught[-1] > 0
