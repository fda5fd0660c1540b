"""Streaming jobs replayed over the tables equal their batch definitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trellis.plans import hashtags, posts, streams
from trellis.sources.statuses import SchemaMismatch, check_status_files
from trellis.streaming import messages as M, posts as P, trending
from trellis.streaming.runner import StreamPaths, run_until_done


@pytest.mark.parametrize("name,sql", [
    ("post_stream", posts.POST_STREAM_SQL),
    ("status_dedup", posts.STATUS_DEDUP_SQL),
    ("preview_job", posts.PREVIEW_JOB_SQL),
    ("trending_job", posts.TRENDING_JOB_SQL),
])
def test_replay_matches_reference_sql(spark, sql_dir, scratch, name, sql):
    df = getattr(streams, name)(spark, sql_dir, work_dir=scratch)
    assert_same_rows(df, sql, sql_dir) > 0


def test_trending_sink_matches_batch(spark, mid_dir, scratch):
    streamed = streams.trending_sink(spark, mid_dir, work_dir=scratch)
    assert streamed.groupBy("window_start").count().where("count > 1").count() == 0
    batch = hashtags.trending_windows(spark, mid_dir)
    tops = (batch.groupBy("window_start")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "tag", "n"))).alias("l"),
                 F.first("total_tags").alias("total_tags"))
            .select("window_start", "total_tags",
                    F.transform("l", lambda r: F.struct(r["tag"].alias("tag"), r["n"].alias("n"))).alias("top_tags")))
    a = {r["window_start"]: (r["total_tags"], [tuple(t) for t in r["top_tags"]]) for r in streamed.collect()}
    b = {r["window_start"]: (r["total_tags"], [tuple(t) for t in r["top_tags"]]) for r in tops.collect()}
    assert a == b


def test_restart_resumes_without_repeating(spark, small_dir, scratch):
    # First run consumes the available input; a second run over the same
    # checkpoint has nothing new and writes no further batches.
    paths = streams.status_paths(spark, small_dir, "unused", scratch)
    first = trending.replay(spark, paths, None, trending.top_report())
    n_first = first.count()
    # Windows still open are part of the result, but not yet of the output.
    n_closed = trending.read_batches(spark, paths.output).count()
    q = trending.start_trending(spark, paths, None, trending.top_report(), available_now=True)
    q.awaitTermination()
    assert all(p["numInputRows"] == 0 for p in q.recentProgress)
    assert trending.read_batches(spark, paths.output).count() == n_closed
    assert trending.replay(spark, paths, None, trending.top_report()).count() == n_first


def test_jobs_accept_any_streaming_dataframe(spark, small_dir, scratch):
    table = os.path.join(small_dir, "statuses.parquet")
    statuses = spark.read.parquet(table)
    folder = os.path.join(scratch, "statuses")
    # Three files, written in the order of arrival and read one at a time.
    cuts = statuses.select(F.percentile_approx(F.unix_micros("received_at"), [0.33, 0.67])).first()[0]
    part = sum((F.unix_micros("received_at") > cut).cast("int") for cut in cuts)
    for i in range(3):
        statuses.where(part == i).coalesce(1).write.mode("append").parquet(folder)
    stream = (spark.readStream.schema(statuses.schema).option("maxFilesPerTrigger", 1).parquet(folder)
              .withColumn("partition", F.lit(0)))
    got = {}
    for name, start in (("raw", P.start_post_stream), ("dedup", P.start_status_dedup)):
        paths = StreamPaths(source=stream, output=os.path.join(scratch, name),
                            checkpoint=os.path.join(scratch, f"{name}-cp"))
        run_until_done(start(spark, paths, available_now=True))
        got[name] = (P.read_table_output(spark, paths.output) if name == "raw" else P.deliveries_so_far(spark, paths))
    assert got["raw"].exceptAll(statuses).count() == 0 and got["raw"].count() == statuses.count()
    assert got["dedup"].count() == statuses.select("post_id").distinct().count()
    with pytest.raises(SchemaMismatch):
        P.start_post_stream(spark, StreamPaths(stream.drop("text"), folder, folder))


def test_schema_is_declared_and_checked(spark, scratch):
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "x")], "post_id string, text string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        check_status_files(spark, bad)


def test_post_stream_and_dedup_resume_after_new_input(spark, small_dir, scratch):
    statuses = spark.read.parquet(os.path.join(small_dir, "statuses.parquet"))
    cut = statuses.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    early = statuses.where(F.unix_micros("received_at") <= cut)
    late = statuses.where(F.unix_micros("received_at") > cut)
    source = os.path.join(scratch, "source")
    early.coalesce(1).write.mode("append").parquet(source)
    raw = StreamPaths(source=source, output=os.path.join(scratch, "raw"),
                      checkpoint=os.path.join(scratch, "raw-cp"), file_glob="*.parquet")
    dedup = StreamPaths(source=source, output=os.path.join(scratch, "dedup"),
                        checkpoint=os.path.join(scratch, "dedup-cp"), file_glob="*.parquet")
    run_until_done(P.start_post_stream(spark, raw, available_now=True))
    run_until_done(P.start_status_dedup(spark, dedup, available_now=True))
    assert P.read_table_output(spark, raw.output).count() == early.count()
    late.coalesce(1).write.mode("append").parquet(source)
    run_until_done(P.start_post_stream(spark, raw, available_now=True))
    run_until_done(P.start_status_dedup(spark, dedup, available_now=True))
    got = P.read_table_output(spark, raw.output)
    assert got.count() == statuses.count()
    assert got.exceptAll(statuses).count() == 0 and statuses.exceptAll(got).count() == 0
    firsts = P.deliveries_so_far(spark, dedup)
    assert firsts.count() == statuses.select("post_id").distinct().count()
    assert firsts.groupBy("post_id").count().where("count > 1").count() == 0


def test_windows_emitted_once_complete_and_late_posts_dropped(spark, scratch):
    # Made-up posts for the test: (file, second after 2024-01-01 00:00 UTC, text).
    posts = [(0, 0, "#a #b #a"), (0, 1, "#A #b, mid#x #"), (0, 2, "#b  #c"), (0, 9, "#a\n#z"),
             (0, 10, "#a"), (1, 60, "no tags"), (2, 120, "#flush"), (3, 3, "#late1")]
    source = os.path.join(scratch, "source")
    for f in range(4):
        rows = [(i, 1, s, t) for i, (ff, s, t) in enumerate(posts) if ff == f]
        df = spark.createDataFrame(rows, "post_id long, user_id long, s long, text string").select(
            "post_id", "user_id",
            F.timestamp_seconds(F.lit(1704067200) + F.col("s")).alias("created_at"),
            F.timestamp_seconds(F.lit(1704067200) + F.col("s")).alias("received_at"),
            F.lit("en").alias("lang"), "text")
        df.coalesce(1).write.mode("append").parquet(source)
    paths = StreamPaths(source=source, output=os.path.join(scratch, "out"),
                        checkpoint=os.path.join(scratch, "cp"), file_glob="*.parquet",
                        max_files_per_trigger=1)
    run_until_done(trending.start_trending(spark, paths, None, trending.array_report(),
                                           delay="0 seconds", available_now=True))
    got = {int(r["window_start"].timestamp()) - 1704067200: (r["total_tags"], [tuple(t) for t in r["top_tags"]])
           for r in trending.read_batches(spark, paths.output).collect()}
    first = [("#a", 2), ("#", 1), ("#A", 1), ("#b", 1), ("#b,", 1)]
    middle = [("#a", 2), ("#b", 2), ("#", 1), ("#A", 1), ("#b,", 1), ("#c", 1)]
    assert got[-8] == (5, first)
    assert got[-6] == got[-4] == got[-2] == (6, middle)
    assert got[0] == (7, [("#a", 2), ("#b", 2), ("#", 1), ("#A", 1), ("#a\n#z", 1), ("#b,", 1), ("#c", 1)])
    assert got[2] == (4, [("#a", 1), ("#a\n#z", 1), ("#b", 1), ("#c", 1)])
    assert got[4] == got[6] == got[8] == (2, [("#a", 1), ("#a\n#z", 1)])
    assert got[10] == (1, [("#a", 1)])
    assert set(got) == {-8, -6, -4, -2, 0, 2, 4, 6, 8, 10}
    assert trending.read_batches(spark, paths.output).count() == len(got)


def test_earlier_copy_in_a_later_batch_wins(spark, scratch):
    # Made-up posts for the test: (file, post, second of arrival, text).
    posts = [(0, 1, 100, "second copy"), (0, 2, 50, "only copy"), (1, 1, 40, "first copy"), (1, 3, 130, None),
             (2, 1, 160, "third copy"), (3, 4, 9000, "much later"), (4, 5, 20_000, "last")]
    source = os.path.join(scratch, "source")
    paths = StreamPaths(source=source, output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "cp"),
                        file_glob="*.parquet", max_files_per_trigger=1)
    for f in range(5):
        rows = [(i, i, s, None, t) for ff, i, s, t in posts if ff == f]
        df = spark.createDataFrame(rows, "post_id long, user_id long, s long, lang string, text string").select(
            "post_id", "user_id", F.lit(None).cast("timestamp").alias("created_at"),
            F.timestamp_seconds("s").alias("received_at"), "lang", "text")
        df.coalesce(1).write.mode("append").parquet(source)
        if f in (1, 4):
            # The second run resumes from the first one's state.
            run_until_done(P.start_status_dedup(spark, paths, available_now=True))
    written = {r["post_id"]: r["text"] for r in P.read_table_output(spark, paths.output).collect()}
    assert written == {1: "first copy", 2: "only copy", 3: None, 4: "much later"}
    everything = [(r["post_id"], r["text"]) for r in P.deliveries_so_far(spark, paths).collect()]
    assert sorted(everything) == sorted([*written.items(), (5, "last")])


def test_trending_from_messages_resumes_and_sets_bad_ones_aside(spark, small_dir, scratch):
    statuses = spark.read.parquet(os.path.join(small_dir, "statuses.parquet"))
    cut = statuses.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    value = F.to_json(F.struct("*"), options)
    # Made up for the test: what a queue may hold besides posts.
    bad = ["", "{", "[1]", '"text"', '{"post_id": "x", "user_id": 1, "received_at": "2026-03-01T00:00:00Z"}',
           '{"user_id": 1, "received_at": "2026-03-01T00:00:00Z", "text": "#no_id"}',
           '{"post_id": 1, "user_id": 1, "received_at": "yesterday", "text": "#no_time"}']
    queue = os.path.join(scratch, "queue")
    work = os.path.join(scratch, "work")
    early = F.unix_micros("received_at") <= cut
    closed = []
    for part in (early, ~early):
        statuses.where(part).select(value.cast("binary").alias("value")).coalesce(1).write.mode("append").parquet(queue)
        spark.createDataFrame([(b.encode(),) for b in bad], "value binary").coalesce(1).write.mode("append").parquet(queue)
        messages = spark.readStream.schema("value binary").option("pathGlobFilter", "*.parquet").parquet(queue)
        got = M.replay(spark, messages, work)
        closed.append(trending.read_batches(spark, f"{work}/windows").select("window_start", "rank"))
    assert closed[1].count() == closed[1].distinct().count() > 0
    want = hashtags.trending_windows(spark, small_dir)
    assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).count() == 0
    aside = spark.read.parquet(f"{work}/unreadable")
    assert sorted(r["message"] for r in aside.collect()) == sorted(bad * 2)
    assert aside.where("problem is null").count() == 0
