"""Jobs that run again, odd line ends, and tables stored as folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trellis.operators import linear
from trellis.plans import loans, streams
from trellis.sinks.compaction import compact_text
from trellis.sources import keel
from trellis.sources.points import classify_points
from trellis.streaming import posts, trending
from trellis.streaming.runner import StreamPaths

# Line ends made up for the test, and whether a point line may have them.
ENDS = {"": True, "\r": True, "\r\r": False, "\u0085": False, " ": False}


def test_odd_line_ends_never_abort(spark):
    rows = [(i, "s", "points/s/a.txt", i, f"1 2{end}") for i, end in enumerate(ENDS)]
    lines = spark.createDataFrame(rows, "line_id long, point_set string, path string, line_no int, value string")
    got = {r["line_id"]: r["valid"] for r in classify_points(lines).collect()}
    assert [got[i] for i in range(len(ENDS))] == list(ENDS.values())
    data = spark.createDataFrame([(i, f"3, 4{end}") for i, end in enumerate(ENDS)], "i int, value string")
    vals = data.orderBy("i").select(keel.parse_data_fields(F.col("value"))).collect()
    assert [r[0] for r in vals] == [[3.0, 4.0], None, None, None, None]


def test_compaction_writes_exactly_n_files(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.range(4).select(F.col("id").cast("string")).repartition(4).write.text(src)
    compact_text(spark, src, os.path.join(scratch, "dst"), 4)
    assert sum(f.endswith(".txt") for f in os.listdir(os.path.join(scratch, "dst"))) == 4


def test_loan_job_replaces_its_output(spark, small_dir, scratch):
    first = loans.loan_job(spark, small_dir, scratch).count()
    assert loans.loan_job(spark, small_dir, scratch).count() == first
    assert spark.read.text(os.path.join(scratch, "merged")).count() == first


def test_trending_replay_never_repeats_windows(spark, small_dir, scratch):
    statuses = spark.read.parquet(os.path.join(small_dir, "statuses.parquet"))
    cut = statuses.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    source = os.path.join(scratch, "source")
    paths = StreamPaths(source=source, output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "cp"))
    parts = [statuses.where(F.unix_micros("received_at") <= cut), statuses.where(F.unix_micros("received_at") > cut)]
    seen = statuses.limit(0)
    for part in (*parts, None):
        if part is not None:
            part.repartition(3).write.mode("append").parquet(source)
            seen = seen.union(part)
        got = trending.replay(spark, paths, None, trending.top_report())
        assert got.groupBy("window_start", "rank").count().where("count > 1").count() == 0
    whole = streams.trending.replay(spark, streams.status_paths(spark, small_dir, "whole"), None, trending.top_report())
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_dedup_in_the_repeated_autumn_hour(spark, scratch):
    # Made-up posts: 05:30 and 06:30 UTC are both 01:30 in New York on that day.
    rows = [(1, 1793511000), (1, 1793511060), (2, 1793514600)]
    source = os.path.join(scratch, "source")
    (spark.createDataFrame(rows, "post_id long, s long")
     .select("post_id", F.lit(7).cast("long").alias("user_id"), F.timestamp_seconds("s").alias("created_at"),
             F.timestamp_seconds("s").alias("received_at"), F.lit("en").alias("lang"), F.lit("x").alias("text"))
     .write.parquet(source))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = posts.status_dedup(spark, StreamPaths(source, os.path.join(scratch, "out"), os.path.join(scratch, "cp")))
        assert sorted(map(tuple, got.select("post_id", F.unix_seconds("received_at")).collect())) == [rows[0], rows[2]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_diverging_weights_fail_or_are_reported(spark):
    # Features far above 1 make the steps grow without end.
    rows = spark.createDataFrame([("a", [1e6], 1.0), ("a", [2e6], 2.0)], "path string, features array<double>, label double")
    assert "diverged" in linear.fit_groups(rows, "path", tolerate=True).first()["problem"]
    with pytest.raises(Exception, match="non-finite"):
        linear.fit_groups(rows, "path").collect()
