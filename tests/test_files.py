"""Text-folder scans and compaction on made-up folders."""

from __future__ import annotations

import os

import pytest

from trellis.plans.files import compact_files, text_scan
from trellis.plans.clustering import cluster_text_files
from trellis.plans.datasets import regress_text_files
from trellis.sinks.compaction import compact_text
from trellis.sources.text_files import numbered_lines


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_scan_keeps_lines_and_paths(spark, scratch):
    # Made-up files for the test.
    src = os.path.join(scratch, "src")
    _write(src, "points/a/part-0.txt", "1 2\n\n3 4\r\n 5 6 \n")
    _write(src, "keel/x.dat", "@relation x\n1, 2\n")
    rows = sorted((r["path"], r["value"]) for r in text_scan(spark, src).collect())
    assert rows == [("keel/x.dat", "1, 2"), ("keel/x.dat", "@relation x"),
                    ("points/a/part-0.txt", ""), ("points/a/part-0.txt", " 5 6 "),
                    ("points/a/part-0.txt", "1 2"), ("points/a/part-0.txt", "3 4")]


def test_scan_returns_paths_exactly(spark, scratch):
    # Made-up names for the test.
    src = os.path.join(scratch, "my data+%41", "in")
    names = ["a b/x.txt", "a+b/50%.txt", "%20/é ü.txt", "in/in/y.txt"]
    for name in names:
        _write(src, name, "1\n")
    assert sorted(r["path"] for r in text_scan(spark, src).collect()) == sorted(names)
    assert sorted(r["path"] for r in text_scan(spark, f"file:{src}/").collect()) == sorted(names)


@pytest.mark.parametrize("n", [1, 3])
def test_compaction_writes_n_files_and_keeps_lines(spark, scratch, n):
    # Made-up files for the test.
    src = os.path.join(scratch, "src")
    for i in range(5):
        _write(src, f"s/part-{i}.txt", "".join(f"{i} {j}\n" for j in range(4)) + "tail\r\n")
    before = {f: open(os.path.join(src, "s", f), "rb").read() for f in os.listdir(os.path.join(src, "s"))}
    dst = os.path.join(scratch, "dst")
    lines = sorted(r["value"] for r in compact_files(spark, src, dst, n).collect())
    expected = sorted([f"{i} {j}" for i in range(5) for j in range(4)] + ["tail\r"] * 5)
    assert lines == expected
    files = [f for f in os.listdir(dst) if not f.startswith((".", "_"))]
    assert len(files) == n and not os.path.exists(os.path.join(dst, "_SUCCESS"))
    after = {f: open(os.path.join(src, "s", f), "rb").read() for f in os.listdir(os.path.join(src, "s"))}
    assert before == after


def test_compaction_refuses_destination_inside_source(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(src, "a.txt", "x\n")
    with pytest.raises(ValueError):
        compact_text(spark, src, os.path.join(src, "inner"), 1)
    with pytest.raises(ValueError):
        compact_text(spark, src, src + "/", 1)


def test_lines_are_numbered_across_blocks(spark, scratch):
    # Made-up files, one of them read in many blocks.
    src = os.path.join(scratch, "src")
    _write(src, "b.txt", "".join(f"line {i}\n" for i in range(1, 2001)))
    _write(src, "a/x.txt", "line 1\r\nline 2")
    _write(src, "a/empty.txt", "")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        for n in names:
            spark.conf.set(n, "1000")
        rows = sorted(tuple(r) for r in numbered_lines(spark, src).collect())
    finally:
        for n, value in zip(names, before):
            spark.conf.set(n, value)
    assert rows == [(i, path, no, f"line {no}") for i, (path, no) in enumerate(
        [("a/x.txt", 1), ("a/x.txt", 2), *(("b.txt", no) for no in range(1, 2001))])]


def test_numbered_lines_stay_in_the_partitions_they_were_read_in(spark, scratch):
    # Made-up files for the test.
    src = os.path.join(scratch, "src")
    for i in range(3):
        _write(src, f"{i}.txt", "line\n" * 1000)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "1000")
        lines = numbered_lines(spark, src).persist()
        assert lines.count() == 3000
        assert lines.rdd.getNumPartitions() == spark.read.text(src).rdd.getNumPartitions()
        lines.unpersist()
    finally:
        spark.conf.set(threshold, before)


def test_cluster_text_files(spark, scratch):
    # Made-up points: two far groups in one set, a single point in the other.
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _write(src, "a/1.txt", "0 0\n0 1\nnot a point\n")
    _write(src, "a/2.txt", "9 9\r\n9 8\n")
    _write(src, "b/1.txt", "5\n")
    got = {(r["path"], r["point_set"], *r["features"], *r["center"]) for r in cluster_text_files(spark, src, out, k=2).collect()}
    rows = {r["line_id"]: r for r in spark.read.parquet(f"{out}/assignments").collect()}
    assert got == {(r["path"], r["point_set"], *r["features"], *r["center"]) for r in rows.values()}
    assert {i: (r["point_set"], r["center"]) for i, r in rows.items()} == {
        0: ("a", [0.0, 0.5]), 1: ("a", [0.0, 0.5]), 3: ("a", [9.0, 8.5]), 4: ("a", [9.0, 8.5]), 5: ("b", [5.0])}
    bad = spark.read.parquet(f"{out}/malformed").collect()
    assert [(r["path"], r["line_no"], r["value"]) for r in bad] == [("a/1.txt", 3, "not a point")]
    costs = {r["point_set"]: r["cost"] for r in spark.read.parquet(f"{out}/centers").collect()}
    assert costs == {"a": pytest.approx(1.0), "b": 0.0}


def test_regress_text_files(spark, scratch):
    # Made-up dataset files: y = x / 2 after normalising, and one without attributes.
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    head = "@relation r\n@attribute x real [0, 100]\n@attribute y real [0, 200]\n@inputs x\n@outputs y\n@data\n"
    _write(src, "ok.dat", head + "".join(f"{i}, {i}\n" for i in range(100)) + "1, two\n")
    _write(src, "bad.dat", "@relation r\n@data\n1, 2\n")
    scored = regress_text_files(spark, src, out).collect()
    rows = spark.read.parquet(f"{out}/predictions").collect()
    assert len(scored) == 100 and {r["features"][0] for r in scored} == {i / 100 for i in range(100)}
    assert sorted(r["prediction"] for r in scored if r["split"] == "test") == sorted(r["prediction"] for r in rows)
    assert all(r["prediction"] is None for r in scored if r["split"] == "train")
    files = {r["path"]: r for r in spark.read.parquet(f"{out}/files").collect()}
    assert files["ok.dat"]["ok"] and not files["bad.dat"]["ok"] and files["bad.dat"]["problem"]
    assert files["ok.dat"]["n_test"] == len(rows) > 0
    assert files["ok.dat"]["n_train"] + len(rows) == 100
    assert all(r["path"] == "ok.dat" and abs(r["label"] - (r["line_no"] - 7) / 200) < 1e-9 for r in rows)
    assert files["ok.dat"]["rmse"] == pytest.approx((sum(r["difference"] ** 2 for r in rows) / len(rows)) ** 0.5)
    assert ("ok.dat", "1, two") in {(r["path"], r["value"]) for r in spark.read.parquet(f"{out}/malformed").collect()}
