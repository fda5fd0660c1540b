"""Trending hashtags on a stream of JSON messages.

Two streaming queries read the messages. One counts the hashtags of all posts, and
the other writes what is no post to a quarantine table. Each has its own
checkpoint, so either can stop and resume without losing or repeating anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trellis.sources.messages import posts_of, read_messages, unreadable
from trellis.streaming import trending
from trellis.streaming.runner import StreamPaths, run_until_done, with_trigger


def trending_paths(messages: DataFrame, work_dir: str, value: str = "value") -> StreamPaths:
    """Where the trending query of a message stream reads and writes."""
    return StreamPaths(source=posts_of(read_messages(messages, value)), output=f"{work_dir}/windows",
                       checkpoint=f"{work_dir}/checkpoints/trending")


def start_quarantine(messages: DataFrame, work_dir: str, value: str = "value",
                     available_now: bool = False) -> StreamingQuery:
    """Write the messages that can't be read as a post to ``<work_dir>/unreadable``, with the
    reason."""
    writer = (unreadable(read_messages(messages, value)).writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/unreadable")
              .option("checkpointLocation", f"{work_dir}/checkpoints/quarantine"))
    return with_trigger(writer, available_now).start()


def start_trending(spark: SparkSession, messages: DataFrame, work_dir: str, phrases: list[str] | None = None,
                   value: str = "value") -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries on a live message stream; windows go to ``<work_dir>/windows``,
    each once, when it is complete."""
    return (trending.start_trending(spark, trending_paths(messages, work_dir, value), phrases, trending.top_report()),
            start_quarantine(messages, work_dir, value))


def replay(spark: SparkSession, messages: DataFrame, work_dir: str, phrases: list[str] | None = None,
           value: str = "value") -> DataFrame:
    """Run both queries over all messages that are new. Returns every window
    so far, those still open included."""
    run_until_done(start_quarantine(messages, work_dir, value, available_now=True))
    return trending.replay(spark, trending_paths(messages, work_dir, value), phrases, trending.top_report())
