"""Reference SQL (DuckDB) that states exactly what the record jobs return.

Each constant is a complete query over views named after the tables
(``conn_records``, ``service_catalog``, ``attack_classes``).  Tests run them in
DuckDB and compare with the Spark jobs of :mod:`flowlens.plans.records`.  The
linear SVM is written out step by step, one aggregate per step.
"""

from __future__ import annotations

from flowlens.schema import CATEGORICAL_FEATURES, MIXED_FEATURES, NUMERIC_FEATURES


def q(name: str) -> str:
    return '"' + name + '"'


def unit_hash(key: str, salt: str) -> str:
    """u(key, salt) in DuckDB."""
    return (f"CAST('0x' || substr(md5('{salt}' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
            " / CAST(4294967296 AS DOUBLE)")


FEATURES_PRESENT = " AND ".join(f"{q(c)} IS NOT NULL" for c in NUMERIC_FEATURES)
FEATURE_LIST = "[" + ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in NUMERIC_FEATURES) + "]"
TARGET = "CASE WHEN label = 'normal.' THEN 1.0 ELSE 0.0 END"

# One row per connection id: copies are exact, so DISTINCT keeps one of each.
CONNS = "conns AS (SELECT DISTINCT * FROM conn_records)"
NUMERIC_ROWS = f"num AS (SELECT * FROM conns WHERE {FEATURES_PRESENT})"
EXAMPLES = f"ex AS (SELECT * FROM conns WHERE label IS NOT NULL AND {FEATURES_PRESENT})"

DEDUP_CONN_RECORDS = (
    "SELECT * REPLACE (timezone('UTC', start_ts) AS start_ts, timezone('UTC', ingest_ts) AS ingest_ts)"
    " FROM (SELECT DISTINCT * FROM conn_records)")

LABEL_COUNTS = f"WITH {CONNS} SELECT label, count(*) AS n FROM conns GROUP BY label"

LABEL_RANKING = f"""
WITH {CONNS},
c AS (SELECT label, count(*) AS n FROM conns WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) AS INTEGER) AS rank FROM c
"""

LABEL_CATEGORY_COUNTS = f"""
WITH {CONNS}
SELECT a.category, count(*) AS n
FROM conns c LEFT JOIN attack_classes a ON c.label = a.label
GROUP BY a.category
"""

UNKNOWN_SERVICES = f"""
WITH {CONNS}
SELECT service, count(*) AS n FROM conns
WHERE service IS NOT NULL AND service NOT IN (SELECT service FROM service_catalog)
GROUP BY service
"""

SERIES_DISTANCE = f"""
WITH {CONNS}
SELECT count(*) AS n_pairs,
       coalesce(sqrt(sum((src_bytes - dst_bytes) * (src_bytes - dst_bytes))), 0.0) AS distance
FROM conns WHERE src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
"""

TRAIN_TEST_SPLIT = f"""
SELECT conn_id, u, u < 0.7 AS is_train
FROM (SELECT conn_id, {unit_hash('conn_id', 'split:42:')} AS u
      FROM (SELECT DISTINCT conn_id FROM conn_records))
"""

SPLIT_LABEL_COUNTS = f"""
WITH {CONNS}, {EXAMPLES}
SELECT {unit_hash('conn_id', 'split:42:')} < 0.7 AS is_train, {TARGET} AS target, count(*) AS n
FROM ex GROUP BY 1, 2
"""

SAMPLE_ASSIGNMENTS = f"""
WITH {CONNS}, {NUMERIC_ROWS}
SELECT conn_id, v FROM (SELECT conn_id, {unit_hash('conn_id', 'sample:42:')} AS v FROM num)
WHERE v < 0.05
"""

BINARY_LABEL = f"WITH {CONNS} SELECT conn_id, {TARGET} AS target FROM conns WHERE label IS NOT NULL"

NUMERIC_FEATURES_SQL = f"WITH {CONNS}, {NUMERIC_ROWS} SELECT conn_id, {FEATURE_LIST} AS features FROM num"

NAMED_VECTORS = f"WITH {CONNS}, {NUMERIC_ROWS} SELECT conn_id, label, {FEATURE_LIST} AS features FROM num"

LABELED_EXAMPLES = (f"WITH {CONNS}, {EXAMPLES} "
                    f"SELECT conn_id, {TARGET} AS target, {FEATURE_LIST} AS features FROM ex")

_DICTIONARY = "dict AS (SELECT {col_name} AS \"column\", value, CAST(row_number() OVER (PARTITION BY {col_name} ORDER BY value) - 1 AS INTEGER) AS code FROM ({values}))".format(
    col_name='"column"',
    values=" UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS \"column\", {q(c)} AS value FROM conns WHERE {q(c)} IS NOT NULL"
        for c in CATEGORICAL_FEATURES))

CATEGORY_DICTIONARY = f"WITH {CONNS}, {_DICTIONARY} SELECT \"column\", value, code FROM dict"

_ARITY = ("arity AS (SELECT n.\"column\", CAST(coalesce(d.n, 0) AS INTEGER) AS n_values FROM ("
          + " UNION ALL ".join(f"SELECT '{c}' AS \"column\"" for c in CATEGORICAL_FEATURES)
          + ") n LEFT JOIN (SELECT \"column\", count(*) AS n FROM dict GROUP BY 1) d"
            " ON n.\"column\" = d.\"column\")")

CATEGORY_ARITY = f"WITH {CONNS}, {_DICTIONARY}, {_ARITY} SELECT \"column\", n_values FROM arity"


def _coded(source: str) -> str:
    joins = []
    cols = []
    for i, c in enumerate(CATEGORICAL_FEATURES):
        joins.append(f"LEFT JOIN dict d{i} ON d{i}.\"column\" = '{c}' AND d{i}.value = s.{q(c)}")
        cols.append(f"coalesce(d{i}.code, (SELECT n_values FROM arity WHERE \"column\" = '{c}'))"
                    f" AS {q(c + '_code')}")
    return f"SELECT s.*, {', '.join(cols)} FROM {source} s {' '.join(joins)}"


ENCODE_CATEGORIES = f"""
WITH {CONNS}, {_DICTIONARY}, {_ARITY}, coded AS ({_coded('conns')})
SELECT conn_id, protocol_type_code AS protocol_code, service_code, flag_code FROM coded
"""

_MIXED_LIST = "[" + ", ".join(
    f"CAST({q(c + '_code') if c in CATEGORICAL_FEATURES else q(c)} AS DOUBLE)"
    for c in MIXED_FEATURES) + "]"

MIXED_EXAMPLES = f"""
WITH {CONNS}, {_DICTIONARY}, {_ARITY}, {EXAMPLES}, coded AS ({_coded('ex')})
SELECT conn_id, {TARGET} AS target, {_MIXED_LIST} AS features FROM coded
"""

_MOMENTS = "mom AS (SELECT count(*) AS n, " + ", ".join(
    f"avg({q(c)}) AS m{i}, stddev_samp({q(c)}) AS s{i}" for i, c in enumerate(NUMERIC_FEATURES)
) + " FROM num)"

FEATURE_MOMENTS = f"WITH {CONNS}, {NUMERIC_ROWS}, {_MOMENTS} " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS feature, n, m{i} AS mean, s{i} AS stddev FROM mom"
    for i, c in enumerate(NUMERIC_FEATURES))


def _z(i: int, c: str) -> str:
    return (f"CASE WHEN mom.s{i} IS NULL OR mom.s{i} = 0 THEN 0.0 "
            f"ELSE (CAST(t.{q(c)} AS DOUBLE) - mom.m{i}) / mom.s{i} END")


STANDARDIZE_FEATURES = (
    f"WITH {CONNS}, {NUMERIC_ROWS}, {_MOMENTS} SELECT t.conn_id, ["
    + ", ".join(_z(i, c) for i, c in enumerate(NUMERIC_FEATURES))
    + "] AS z FROM num t, mom")

HOURLY_LABEL_COUNTS = f"""
WITH {CONNS}
SELECT make_timestamp(CAST(floor(epoch_us(start_ts) / 3600000000) AS BIGINT) * 3600000000)
         AS window_start, label, count(*) AS n
FROM conns GROUP BY 1, 2
"""


def svm_steps(train: str, xs: list[str], iterations: int = 10, reg: float = 0.01,
              tolerance: float = 0.001) -> str:
    """CTEs ``w0 .. w<iterations>`` of the subgradient SVM over ``train(s, x...)``.

    Each ``w<t>`` holds the weights ``w_0 ..`` after step t, the step count and
    whether the fit has stopped.
    """
    d = len(xs)
    parts = ["w0 AS (SELECT " + ", ".join(f"CAST(0.0 AS DOUBLE) AS w_{j}" for j in range(d))
             + ", 0 AS steps, false AS done)"]
    for t in range(1, iterations + 1):
        prev = f"w{t - 1}"
        margin = " + ".join(f"{x} * p.w_{j}" for j, x in enumerate(xs))
        grads = ", ".join(
            f"sum(CASE WHEN s * ({margin}) < 1 THEN -s * {x} ELSE 0.0 END) AS g_{j}"
            for j, x in enumerate(xs))
        parts.append(f"g{t} AS (SELECT count(*) AS n, {grads} FROM {train}, {prev} p)")
        cand = ", ".join(
            f"p.w_{j} * (1.0 - {reg} / sqrt({t})) - (g.g_{j} / g.n) / sqrt({t}) AS c_{j}"
            for j in range(d))
        parts.append(f"c{t} AS (SELECT {cand} FROM g{t} g, {prev} p)")
        diff = " + ".join(f"(c.c_{j} - p.w_{j}) * (c.c_{j} - p.w_{j})" for j in range(d))
        norm = " + ".join(f"c.c_{j} * c.c_{j}" for j in range(d))
        stop = (f"({t} >= 2 AND sqrt({diff}) < {tolerance} * greatest(sqrt({norm}), 1.0))"
                if t >= 2 else "false")
        keep = ", ".join(f"CASE WHEN p.done THEN p.w_{j} ELSE c.c_{j} END AS w_{j}" for j in range(d))
        parts.append(
            f"w{t} AS (SELECT {keep}, CASE WHEN p.done THEN p.steps ELSE {t} END AS steps, "
            f"p.done OR {stop} AS done FROM c{t} c, {prev} p)")
    return ",\n".join(parts)


_SPLIT_EXAMPLES = (f"split AS (SELECT *, {TARGET} AS target, "
                   f"{unit_hash('conn_id', 'split:42:')} < 0.7 AS is_train FROM ex)")
_RAW_TRAIN = ("train AS (SELECT 2.0 * target - 1.0 AS s, "
              + ", ".join(f"CAST({q(c)} AS DOUBLE) AS x{j}" for j, c in enumerate(NUMERIC_FEATURES))
              + " FROM split WHERE is_train)")
_XS = [f"x{j}" for j in range(len(NUMERIC_FEATURES))]
_FINAL = "w10"


def _weights_table(final: str) -> str:
    return " UNION ALL ".join(
        f"SELECT CAST({j} AS INTEGER) AS position, '{c}' AS feature, w_{j} AS weight, "
        f"CAST(steps AS INTEGER) AS steps FROM {final}"
        for j, c in enumerate(NUMERIC_FEATURES))


def _margin(final_alias: str, cols: list[str]) -> str:
    return " + ".join(f"{c} * {final_alias}.w_{j}" for j, c in enumerate(cols))


_SVM = f"{CONNS}, {EXAMPLES}, {_SPLIT_EXAMPLES}, {_RAW_TRAIN}, {svm_steps('train', _XS)}"

LINEAR_SVM_WEIGHTS = f"WITH {_SVM} {_weights_table(_FINAL)}"

_RAW_MARGIN = _margin("w", [f"CAST(t.{q(c)} AS DOUBLE)" for c in NUMERIC_FEATURES])

LINEAR_SVM_PREDICTIONS = f"""
WITH {_SVM}
SELECT conn_id, target, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT t.conn_id, t.target, {_RAW_MARGIN} AS margin FROM split t, {_FINAL} w WHERE NOT t.is_train)
"""

SVM_CORRECT_PREDICTIONS = (f"SELECT conn_id, target, prediction FROM ({LINEAR_SVM_PREDICTIONS})"
                           " WHERE prediction = target")

SVM_ACCURACY = f"""
WITH {_SVM},
scored AS (SELECT t.is_train, t.target,
                  CASE WHEN {_RAW_MARGIN} > 0 THEN 1.0 ELSE 0.0 END AS prediction
           FROM split t, {_FINAL} w)
SELECT count(*) FILTER (WHERE is_train) AS n_train,
       count(*) FILTER (WHERE NOT is_train) AS n_test,
       count(*) FILTER (WHERE NOT is_train AND prediction = target) AS n_correct,
       100.0 * count(*) FILTER (WHERE NOT is_train AND prediction = target)
         / nullif(count(*) FILTER (WHERE NOT is_train), 0) AS accuracy_pct
FROM scored
"""

SCORE_UNLABELLED_CONNECTIONS = f"""
WITH {_SVM}, {NUMERIC_ROWS}
SELECT conn_id, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT t.conn_id, {_RAW_MARGIN} AS margin FROM num t, {_FINAL} w WHERE t.label IS NULL)
"""

STREAM_SCORE_CONNECTIONS = f"""
WITH {_SVM}, {NUMERIC_ROWS}
SELECT conn_id, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT t.conn_id, {_RAW_MARGIN} AS margin FROM num t, {_FINAL} w)
"""

_Z_TRAIN = ("train AS (SELECT 2.0 * t.target - 1.0 AS s, "
            + ", ".join(f"{_z(i, c)} AS x{i}" for i, c in enumerate(NUMERIC_FEATURES))
            + " FROM split t, mom WHERE t.is_train)")

STANDARDIZED_SVM_WEIGHTS = (
    f"WITH {CONNS}, {NUMERIC_ROWS}, {_MOMENTS}, {EXAMPLES}, {_SPLIT_EXAMPLES}, {_Z_TRAIN}, "
    f"{svm_steps('train', _XS)} {_weights_table(_FINAL)}")

ATTACK_INCIDENTS = f"""
WITH {CONNS},
attacks AS (SELECT t.*, a.category, a.severity,
                   lag(start_ts) OVER (PARTITION BY dst_addr, t.label ORDER BY start_ts, conn_id) AS previous
            FROM conns t JOIN attack_classes a ON t.label = a.label WHERE a.category <> 'normal'),
numbered AS (SELECT *, count(*) FILTER (WHERE previous IS NULL OR start_ts - previous > INTERVAL 10 MINUTE)
                         OVER (PARTITION BY dst_addr, label ORDER BY start_ts, conn_id) AS incident
             FROM attacks)
SELECT dst_addr, label, min(start_ts) AS first_start, max(start_ts) AS last_start, any_value(category) AS category,
       any_value(severity) AS severity, count(*) AS n_connections, count(DISTINCT src_addr) AS n_sources
FROM numbered GROUP BY dst_addr, label, incident
"""
