"""Validation, typing and raw labels of capture lines."""

from pyspark.sql import functions as F

from flowlens.schema import LINE_TABLE_SCHEMA
from flowlens.sources.lines import line_quality, raw_labels, rejected_lines, typed_lines

# Invented records in the capture layout; their targets are 1, 0 and 0.
NORMAL = ("2,tcp,http,SF,200,4000,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,6,6,0,0,0,0,1,0,0,12,12,1,0,"
          "0.08,0,0,0,0,0,normal.")
SMURF = ("0,icmp,ecr_i,SF,1000,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,500,500,0,0,0,0,1,0,0,250,250,1,0,"
         "1,0,0,0,0,0,smurf.")
NEPTUNE = ("0,tcp,private,S0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,120,8,1,1,0,0,0.07,0.06,0,250,8,"
           "0.03,0.06,0,0,1,1,0,0,neptune.")


def _fields(line):
    return line.split(",")


def _with_field(line, i, value):
    f = _fields(line)
    f[i] = value
    return ",".join(f)


CASES = [
    (NORMAL, None),
    (SMURF, None),
    (NEPTUNE, None),
    (NORMAL.replace("normal.", "Normal."), None),
    (NORMAL + " ", None),
    (NORMAL + "\t", None),
    (NORMAL + "\r", None),
    (_with_field(NORMAL, 1, '"tcp"'), None),
    (_with_field(NORMAL, 2, "http\u200b"), None),
    (_with_field(NORMAL, 4, "200.0"), None),
    (_with_field(NORMAL, 4, "-2e3"), None),
    (_with_field(NORMAL, 4, ""), "bad_number"),
    (_with_field(NORMAL, 4, ".5"), "bad_number"),
    (_with_field(NORMAL, 4, "5."), "bad_number"),
    (_with_field(NORMAL, 4, "abc"), "bad_number"),
    (_with_field(NORMAL, 4, "0x1f"), "bad_number"),
    (_with_field(NORMAL, 4, "n/a"), "bad_number"),
    (_with_field(NORMAL, 4, "-"), "bad_number"),
    (_with_field(NORMAL, 4, " 200"), "bad_number"),
    (NORMAL.rsplit(",", 1)[0], "field_count"),
    (NORMAL + ",extra", "field_count"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t \r", "blank"),
    ("duration,protocol_type,service", "field_count"),
]


def _lines(spark, texts):
    rows = [(i, f"capture/f{i % 2}.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)


def test_reasons_and_partition(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    rejected = {r["line_id"]: r["reason"] for r in rejected_lines(lines).collect()}
    typed = {r["line_id"] for r in typed_lines(lines).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert rejected.get(i) == reason, (i, CASES[i])
        assert (i in typed) == (reason is None)
    assert typed.isdisjoint(rejected) and typed | set(rejected) == set(range(len(CASES)))


def test_typed_values_keep_text(spark):
    lines = _lines(spark, [NORMAL + "\t", _with_field(NORMAL, 1, '"tcp"'),
                           _with_field(NORMAL, 2, "http\u200b"), _with_field(NORMAL, 4, "200.0")])
    rows = {r["line_id"]: r for r in typed_lines(lines).collect()}
    assert rows[0]["label"] == "normal.\t"
    assert rows[0]["duration"] == 2.0 and rows[0]["dst_host_srv_rerror_rate"] == 0.0
    assert rows[0]["dst_host_same_src_port_rate"] == 0.08
    assert rows[1]["protocol_type"] == '"tcp"'
    assert rows[2]["service"] == "http\u200b"
    assert rows[3]["src_bytes"] == 200.0


def test_quality_counts_add_up(spark):
    lines = _lines(spark, [c[0] for c in CASES] * 2)
    report = line_quality(lines).collect()
    assert sum(r["n_lines"] for r in report) == 2 * len(CASES)
    for r in report:
        assert r["n_valid"] + r["n_blank"] + r["n_field_count"] + r["n_bad_number"] == r["n_lines"]


def test_raw_labels_strip_edge_white_space(spark):
    texts = [NORMAL + " ", " " + NORMAL + "\t\r", "", "  ", "no comma here ",
             NORMAL + "\xa0", NORMAL + "\u200b", NORMAL.replace("normal.", "nor mal.")]
    got = [r["label"] for r in raw_labels(_lines(spark, texts)).orderBy("line_id").collect()]
    assert got == ["normal.", "normal.", "", "", "no comma here", "normal.", "normal.\u200b",
                   "nor mal."]


def test_fields_are_all_named(spark):
    df = typed_lines(_lines(spark, [NORMAL]))
    assert len(df.columns) == 43 and df.columns[0] == "line_id"
    assert df.where(F.col("label") == "normal.").count() == 1
