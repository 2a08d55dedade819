"""Positions of lines in text files that are read in splits."""

import math
import random

import pytest

from flowlens.plans import lines as jobs
from flowlens.sources.tables import read_lines
from flowlens.sources.text_files import read_series, read_text_lines


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    yield lambda size: (spark.conf.set("spark.sql.files.maxPartitionBytes", str(size)),
                        spark.conf.set("spark.sql.files.openCostInBytes", "1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
    spark.conf.set("spark.sql.files.openCostInBytes", old[1])


@pytest.mark.parametrize("size", [7, 64, 1 << 20])
def test_files_cut_into_splits_keep_exact_line_numbers(spark, tmp_path, small_splits, size):
    rng = random.Random(size)
    files, expected = {"a.csv": "", "2026-03-02/s1 x+y%20.csv": "", "2026-03-02/é.csv": "no end", "empty.csv": ""}, set()
    for name in list(files)[:2]:
        for _ in range(60):
            files[name] += "".join(rng.choices("ab,é \t", k=rng.randint(0, 12))) + rng.choice(["\n", "\r\n", "\r"])
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        expected |= {(name, i + 1, line) for i, line in enumerate(lines if lines[-1] else lines[:-1])}
    small_splits(size)
    rows = read_text_lines(spark, str(tmp_path)).collect()
    assert {(r["file_name"], r["line_no"], r["line"]) for r in rows} == expected
    assert len(rows) == len(expected) == len({r["line_id"] for r in rows})


def test_loading_files_gives_the_same_lines_as_the_table(spark, small_dir, tmp_path, small_splits):
    table = {}
    for r in read_lines(spark, small_dir).collect():
        table.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in table.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for _, line in sorted(rows)).encode())
    small_splits(5000)
    out = str(tmp_path / "out")
    for _ in range(2):  # the second run replaces what the first wrote
        loaded = jobs.load_capture_files(spark, str(tmp_path / "in"), out).collect()
        refused = jobs.IngestOutput(out).quarantine(spark).collect()
        assert len(loaded) == jobs.valid_lines(spark, small_dir).count()
        assert len(loaded) + len(refused) == sum(map(len, table.values()))
        assert {r["reason"] for r in refused} <= {"blank", "field_count", "bad_number"}
    text = jobs.decision_tree_run(spark, small_dir, lines=read_text_lines(spark, str(tmp_path / "in")))
    assert text.n_train + text.n_test == len(loaded)


def series(folder, values, cut):
    folder.mkdir()
    for i in range(0, len(values), cut):
        (folder / f"part-{i:06d}").write_text("".join(f"{v!r}\n" for v in values[i:i + cut]))
    return str(folder)


def test_series_are_aligned_by_position(spark, tmp_path, small_splits):
    rng = random.Random(2)
    a, b = ([rng.uniform(-5, 5) for _ in range(700)] for _ in range(2))
    small_splits(300)
    first, second = series(tmp_path / "a", a, 90), series(tmp_path / "b", b, 333)
    assert [r["value"] for r in read_series(spark, first).orderBy("position").collect()] == a
    for pair in ((first, second), (second, first)):
        row = jobs.stored_series_distance(spark, *pair).first()
        assert row["n"] == 700 and row["distance"] == pytest.approx(math.dist(a, b))
    with pytest.raises(ValueError):
        jobs.stored_series_distance(spark, first, series(tmp_path / "c", b[:-1], 50))
