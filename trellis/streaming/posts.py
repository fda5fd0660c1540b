"""The raw post stream and redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trellis.sources.tables import STATUSES
from trellis.streaming.runner import StreamPaths, run_until_done, status_stream, with_trigger

# Copies of a post come within this time of each other.
DEDUP_HORIZON = "10 minutes"


def start_post_stream(spark: SparkSession, paths: StreamPaths,
                      available_now: bool = False) -> StreamingQuery:
    """Deliver every status row unchanged into a Parquet table.

    The file sink records committed files in its own log, so output from a
    batch that failed half-way is never read and a restarted query neither
    loses nor repeats rows."""
    stream = status_stream(spark, paths)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, available_now).start()


def first_deliveries(stream: DataFrame, horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Drop redelivered posts, keeping the earliest-received copy of each post_id.

    Copies that arrive within ``horizon`` of each other form one session of their post, and
    a session is emitted once, when the arrival-time watermark has passed its end. So the earliest copy wins
    even if it comes in a later micro-batch, and the state holds the posts of about
    two horizons. Of copies received at the same time, one is kept whole."""
    others = [c for c in STATUSES.names if c != "received_at"]
    sessions = (stream.withWatermark("received_at", horizon)
                .groupBy("post_id", F.session_window("received_at", horizon))
                .agg(F.min(F.struct("received_at", *others)).alias("first")))
    return sessions.select(*(F.col(f"first.{c}").alias(c) for c in STATUSES.names))


def start_status_dedup(spark: SparkSession, paths: StreamPaths, horizon: str = DEDUP_HORIZON,
                       available_now: bool = False) -> StreamingQuery:
    stream = status_stream(spark, paths)
    writer = (first_deliveries(stream, horizon).writeStream.format("parquet")
              .outputMode("append").option("path", paths.output)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, available_now).start()


def read_table_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(STATUSES).parquet(output)


def deliveries_so_far(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The posts that the dedup stream has written, and those whose session is still
    open in its state. The stream writes these itself once later posts close them."""
    state = spark.read.format("statestore").load(paths.checkpoint)
    waiting = state.select(*(F.col(f"value.min.{c}").alias(c) for c in STATUSES.names))
    return read_table_output(spark, paths.output).unionByName(waiting)


def post_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Replay the source through the post stream and return the table."""
    run_until_done(start_post_stream(spark, paths, available_now=True))
    return read_table_output(spark, paths.output)


def status_dedup(spark: SparkSession, paths: StreamPaths,
                 horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Replay the source through redelivery removal and return the table."""
    run_until_done(start_status_dedup(spark, paths, horizon, available_now=True))
    return deliveries_so_far(spark, paths)
