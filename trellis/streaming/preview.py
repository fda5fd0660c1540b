"""Previews of the post stream: the first rows of each 2-second batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trellis.operators.arrivals import PREVIEW_ROWS, batch_preview, first_rows
from trellis.operators.keywords import keyword_filter
from trellis.streaming.runner import StreamPaths, read_batches, run_until_done, status_stream, with_trigger


def start_preview(spark: SparkSession, paths: StreamPaths, phrases: list[str] | None,
                  n: int = PREVIEW_ROWS, available_now: bool = False) -> StreamingQuery:
    """Keep posts matching the tracked phrases and write, per micro-batch,
    the first ``n`` rows of every arrival batch it touches.

    An arrival batch split across two micro-batches gets up to n candidates
    from each; :func:`read_preview` re-ranks them, which yields exactly the
    first n of the batch. Each micro-batch writes at most n rows per arrival
    batch, keyed by its batch id."""
    stream = status_stream(spark, paths)
    if phrases is not None:
        stream = keyword_filter(stream, phrases)

    def emit(batch: DataFrame, batch_id: int) -> None:
        first_rows(batch, n).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(emit)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, available_now).start()


def read_preview(spark: SparkSession, output: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The preview table: batch_start, position, post_id, text."""
    return batch_preview(read_batches(spark, output), n)


def replay(spark: SparkSession, paths: StreamPaths, phrases: list[str] | None,
           n: int = PREVIEW_ROWS) -> DataFrame:
    run_until_done(start_preview(spark, paths, phrases, n, available_now=True))
    return read_preview(spark, paths.output, n)
