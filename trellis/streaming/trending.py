"""Trending hashtags on a live post stream.

Hashtag occurrences are counted per sliding window (10 s wide, sliding
every 2 s) and tag in Spark's state store. The count runs in append mode
under a watermark, so a window is handed to the sink exactly once, whole,
when the watermark passes its end; its state is then dropped. Each
micro-batch therefore holds complete windows only, and ranking them is an
ordinary batch job inside ``foreachBatch``. Writes are keyed by batch id, so
a retried batch replaces its own output instead of adding to it.

A finite replay leaves the last windows open (no later post advances the
watermark past them). :func:`open_windows` reads those counts from the
checkpoint's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trellis.functions.text import hashtag_tokens
from trellis.operators import hashtags as H
from trellis.operators.keywords import keyword_filter
from trellis.streaming.runner import StreamPaths, read_batches, run_until_done, status_stream, with_trigger

# Arrival time is nearly ordered; one batch interval of slack.
ARRIVAL_DELAY = "2 seconds"
# Posting time runs late by minutes; later posts are dropped.
EVENT_DELAY = "5 minutes"

Report = Callable[[DataFrame], DataFrame]


def windowed_tag_counts(posts: DataFrame, time_col: str, delay: str,
                        size_seconds: int = H.WINDOW_SECONDS,
                        slide_seconds: int = H.SLIDE_SECONDS) -> DataFrame:
    """Streaming counts per (window, tag) under a watermark on ``time_col``.

    The watermark is declared before the explode, so posts without tags
    still move it forward."""
    marked = posts.where(F.col(time_col).isNotNull()).withWatermark(time_col, delay)
    tags = marked.select(time_col, F.explode(hashtag_tokens(F.col("text"))).alias("tag"))
    return (tags.groupBy(F.window(time_col, f"{size_seconds} seconds", f"{slide_seconds} seconds"),
                         "tag").count())


def _flat(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "tag",
                         F.col("count").alias("n"))


def top_report(k: int = H.TOP_K) -> Report:
    """Ranked rows: window_start, window_end, rank, tag, n, total_tags."""
    return lambda counts: H.top_k_with_totals(counts, k)


def array_report(k: int = H.TOP_K) -> Report:
    """One row per window: window_start, window_end, total_tags, top_tags."""
    return lambda counts: H.top_k_arrays(counts, k)


def start_trending(spark: SparkSession, paths: StreamPaths, phrases: list[str] | None,
                   report: Report, time_col: str = "received_at", delay: str = ARRIVAL_DELAY,
                   available_now: bool = False) -> StreamingQuery:
    """Start the trending query.

    ``phrases`` are the tracked phrases (None keeps every post). Each
    micro-batch's completed windows go through ``report`` and are written
    to ``<output>/batch_id=<id>``."""
    stream = status_stream(spark, paths)
    if phrases is not None:
        stream = keyword_filter(stream, phrases)
    counts = windowed_tag_counts(stream, time_col, delay)

    def emit(batch: DataFrame, batch_id: int) -> None:
        # The report reads the emitted counts twice (ranks and totals);
        # persisting them keeps the micro-batch's state-store work to one run.
        counts = _flat(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            report(counts).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
        finally:
            counts.unpersist()

    writer = (counts.writeStream.outputMode("append").foreachBatch(emit)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, available_now).start()


def open_windows(spark: SparkSession, paths: StreamPaths, report: Report) -> DataFrame:
    """The report on the windows still open in the checkpoint's state.

    The stream writes these windows itself once later posts close them, so
    they are only read here and never stored."""
    state = spark.read.format("statestore").load(paths.checkpoint)
    return report(state.select(F.col("key.window.start").alias("window_start"),
                               F.col("key.window.end").alias("window_end"),
                               F.col("key.tag").alias("tag"),
                               F.col("value.count").alias("n")))


def replay(spark: SparkSession, paths: StreamPaths, phrases: list[str] | None, report: Report,
           time_col: str = "received_at", delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Run the trending query over everything new in the source. Returns all
    closed windows of this and earlier runs, and those still open."""
    run_until_done(start_trending(spark, paths, phrases, report, time_col, delay, available_now=True))
    return read_batches(spark, paths.output).unionByName(open_windows(spark, paths, report))
