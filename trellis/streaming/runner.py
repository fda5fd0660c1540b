"""Starting, triggering and finishing streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trellis.sources.statuses import check_status_schema, read_status_stream
from trellis.sources.tables import STATUSES

BATCH_INTERVAL = "2 seconds"


@dataclass
class StreamPaths:
    """Where a streaming job reads and writes.

    ``source``: folder of status Parquet files (new files are new input), or a
    streaming DataFrame of any source with the columns of a status;
    ``output``: the job's result table; ``checkpoint``: offsets, commits and
    state. All should live on storage every executor can reach.
    """
    source: str | DataFrame
    output: str
    checkpoint: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None


def status_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The job's input. A streaming DataFrame is used as it is, without its other columns."""
    if isinstance(paths.source, DataFrame):
        check_status_schema(paths.source.schema)
        return paths.source.select(STATUSES.names)
    return read_status_stream(spark, paths.source, paths.file_glob, paths.max_files_per_trigger)


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = BATCH_INTERVAL) -> DataStreamWriter:
    """Every ``interval`` (a live stream) or until the input available at
    start is consumed (a replay or catch-up run)."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``available_now`` query finishes; re-raise its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def read_batches(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """The union of all batches written under ``<output>/batch_id=<id>``, without the
    batch_id column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(output)
    return df.drop("batch_id") if "batch_id" in df.columns else df
