"""Traffic features against a look at all earlier connections of each one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators import traffic


def by_hand(rows):
    rows = sorted(rows, key=lambda r: (r[4], r[0]))
    out = {}
    for i, (key, host, service, _, at) in enumerate(rows):
        near = [r for r in rows if dt.timedelta(0) <= at - r[4] <= dt.timedelta(seconds=2)]
        same_host, same_service = [r for r in near if r[1] == host], [r for r in near if r[2] == service]
        last = [r for r in rows[:i + 1] if r[1] == host][-100:]

        def share(part, test):
            return sum(map(test, part)) / len(part)

        unanswered, refused = (lambda r: r[3] in ("S0", "S1", "S2", "S3")), (lambda r: r[3] == "REJ")
        own = lambda r: r[2] == service
        out[key] = (len(same_host), len(same_service), share(same_host, unanswered), share(same_service, unanswered),
                    share(same_host, refused), share(same_service, refused), share(same_host, own),
                    share(same_service, lambda r: r[1] != host), len(last), sum(map(own, last)), share(last, own),
                    share(last, unanswered), share(last, refused))
    return out


@pytest.mark.parametrize("stretches", [None, (2_000_001, 100)])
def test_features_match_a_look_at_all_rows(spark, monkeypatch, stretches):
    if stretches:
        monkeypatch.setattr(traffic, "STRETCH_TIME", stretches[0])
        monkeypatch.setattr(traffic, "STRETCH_CONNECTIONS", stretches[1])
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 2)
    # one host has most connections, several at the same moment or exactly two seconds apart
    rows = [(i, rng.choice(["a"] * 6 + ["b", "c"]), rng.choice(["http", "dns", None]), rng.choice(["SF", "S0", "S3", "REJ"]),
             start + dt.timedelta(seconds=rng.randrange(120) / 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "conn_id long, dst_addr string, service string, flag string, start_ts timestamp")
    got = {r[0]: tuple(r)[1:] for r in traffic.traffic_features(df).collect()}
    want = by_hand(rows)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_busy_host_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("busy").alias("host"), F.col("id").alias("at"))
    counted = traffic.trailing_counts(rows, "host", "at", 99, 500, {"n": ([], F.lit(True))})
    tasks = counted.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 15_000
    assert counted.where(F.col("n") != F.least(F.col("at") + 1, F.lit(100))).count() == 0


def test_rows_without_a_host_service_flag_or_time(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(1, None, "http", "S0", start), (2, None, None, None, start), (3, "a", "http", "REJ", None),
            (4, "a", "http", "SF", start), (5, "a", None, "REJ", start + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "conn_id long, dst_addr string, service string, flag string, start_ts timestamp")
    got = {r["conn_id"]: (r["count"], r["srv_count"], r["dst_host_count"], r["dst_host_rerror_rate"])
           for r in traffic.traffic_features(df).collect()}
    # those without a host count as one host, and a connection without a time is left out
    assert got == {1: (2, 2, 1, 0), 2: (2, 1, 2, 0), 4: (1, 2, 1, 0), 5: (2, 2, 2, 0.5)}
