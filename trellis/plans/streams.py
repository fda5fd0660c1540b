"""Streaming jobs replayed over the ``statuses`` table of a tables folder.

Each report starts the job with the folder as its file source (only the
statuses file is read), runs it until the available input is consumed, and
returns the job's output table. Output and checkpoint go to a new folder
below the session's checkpoint root; pass ``work_dir`` to choose another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.plans.posts import tracked_phrases
from trellis.session import fresh_scratch
from trellis.sources.tables import table_path
from trellis.streaming import posts, preview, trending
from trellis.streaming.runner import StreamPaths


def status_paths(spark: SparkSession, tables_dir: str, name: str,
                 work_dir: str | None = None) -> StreamPaths:
    work = work_dir or fresh_scratch(spark, name)
    # As a pattern, the path may be that of a folder or of a single file.
    table = table_path(tables_dir, "statuses")
    return StreamPaths(source=f"{table[:-1]}[{table[-1]}]", output=f"{work}/output",
                       checkpoint=f"{work}/checkpoint")


def post_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return posts.post_stream(spark, status_paths(spark, tables_dir, "post-stream", work_dir))


def status_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return posts.status_dedup(spark, status_paths(spark, tables_dir, "status-dedup", work_dir))


def trending_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    phrases = [p for _, p in tracked_phrases(spark, tables_dir)]
    return trending.replay(spark, status_paths(spark, tables_dir, "trending", work_dir),
                           phrases, trending.top_report())


def trending_sink(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return trending.replay(spark, status_paths(spark, tables_dir, "trending-sink", work_dir),
                           None, trending.array_report())


def preview_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    phrases = [p for _, p in tracked_phrases(spark, tables_dir)]
    return preview.replay(spark, status_paths(spark, tables_dir, "preview", work_dir), phrases)


# -- reference SQL (DuckDB, over a `statuses` view) --------------------------------

TRENDING_SINK_SQL = """
WITH tags AS (
  SELECT received_at, tag
  FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM statuses WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#')),
panes AS (SELECT epoch_us(received_at) - epoch_us(received_at) % 2000000 AS pane, tag FROM tags),
counts AS (
  SELECT make_timestamp(pane - 2000000 * r.i) AS window_start,
         make_timestamp(pane - 2000000 * r.i + 10000000) AS window_end, tag, count(*) AS n
  FROM panes CROSS JOIN range(5) AS r(i) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank,
         count(*) OVER (PARTITION BY window_start) AS total_tags
  FROM counts)
SELECT window_start, window_end, any_value(total_tags) AS total_tags,
       list({'tag': tag, 'n': n} ORDER BY rank) AS top_tags
FROM ranked WHERE rank <= 10 GROUP BY window_start, window_end"""
