"""Arrival statistics of a post stream: batch volumes, per-batch previews and
posting-to-arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.functions.timebuckets import bucket_start

BATCH_SECONDS = 2
PREVIEW_ROWS = 10
QUANTILES = (0.5, 0.9, 0.99)
# Rank accuracy of the quantile summaries: rank error at most n / ACCURACY.
ACCURACY = 10_000


def batch_volumes(posts: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Rows and distinct posts per arrival batch [s, s + batch) of
    received_at: batch_start, n_rows, n_posts."""
    return (posts.groupBy(bucket_start(F.col("received_at"), batch_seconds).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("post_id").alias("n_posts")))


def batch_preview(posts: DataFrame, n: int = PREVIEW_ROWS,
                  batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """The first ``n`` rows of each arrival batch ordered by received_at then
    post_id (then text, nulls first, should two different rows tie):
    batch_start, position, post_id, text.

    The position filter becomes a window group limit, so each task keeps at
    most n rows per batch before the shuffle, however bursty a batch is."""
    w = Window.partitionBy("batch_start").orderBy("received_at", "post_id", "text")
    return (posts.select(bucket_start(F.col("received_at"), batch_seconds).alias("batch_start"),
                         "received_at", "post_id", "text")
            .withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select("batch_start", "position", "post_id", "text"))


def first_rows(posts: DataFrame, n: int = PREVIEW_ROWS,
               batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Rows among the first ``n`` of their arrival batch, with the columns
    needed to rank them again: received_at, post_id, text. Ranking the union
    of such candidate sets gives the same first n as ranking all rows."""
    w = Window.partitionBy("batch_start").orderBy("received_at", "post_id", "text")
    return (posts.select(bucket_start(F.col("received_at"), batch_seconds).alias("batch_start"),
                         "received_at", "post_id", "text")
            .withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") <= n)
            .select("received_at", "post_id", "text"))


def arrival_lag_quantiles(posts: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per epoch-aligned hour of created_at: hour_start, n_rows, p50, p90,
    p99 of the delay received_at - created_at in seconds.

    Quantiles come from mergeable summaries (rank error at most
    n_rows / accuracy), combined map-side like any other aggregate."""
    micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    lags = posts.where(F.col("created_at").isNotNull()).select(
        bucket_start(F.col("created_at"), 3600).alias("hour_start"),
        (micros.cast("double") / F.lit(1e6)).alias("lag"))
    q = F.percentile_approx("lag", list(QUANTILES), accuracy)
    return (lags.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("hour_start", "n_rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
