"""Status reports: projections, keyword matching and arrival statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.operators import accounts, arrivals, keywords, kmeans
from trellis.session import fresh_scratch
from trellis.sources.tables import read_table


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statuses")


def tracked_phrases(spark: SparkSession, tables_dir: str) -> list[tuple[int, str | None]]:
    """The tracked-phrase table as (phrase_id, phrase) arguments."""
    return keywords.phrases_from_table(read_table(spark, tables_dir, "track_phrases"))


def post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statuses(spark, tables_dir).select("post_id", "text")


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    phrases = [p for _, p in tracked_phrases(spark, tables_dir)]
    return keywords.keyword_filter(_statuses(spark, tables_dir), phrases)


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.match_counts(_statuses(spark, tables_dir), tracked_phrases(spark, tables_dir))


def phrase_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags that most posts matching each tracked phrase carry."""
    return keywords.phrase_hashtags(_statuses(spark, tables_dir), tracked_phrases(spark, tables_dir), k)


def batch_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.batch_volumes(_statuses(spark, tables_dir))


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.batch_preview(_statuses(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.arrival_lag_quantiles(_statuses(spark, tables_dir))


def account_segments(spark: SparkSession, tables_dir: str, k: int = 5, max_iterations: int = kmeans.MAX_ITERATIONS,
                     out_dir: str | None = None) -> DataFrame:
    """Every user with the segment of alike accounts it belongs to. Automated accounts and heavy
    taggers stand apart. ``out_dir`` also holds the tables ``centers`` and ``summary``
    (``n_centers`` and ``cost``)."""
    out_dir = out_dir or fresh_scratch(spark, "account-segments")
    found = accounts.segment(accounts.scaled_habits(accounts.posting_habits(_statuses(spark, tables_dir))),
                             k, max_iterations)
    found.centers.write.parquet(f"{out_dir}/centers")
    (spark.createDataFrame([(found.n_centers, found.cost)], "n_centers int, cost double").coalesce(1)
     .write.parquet(f"{out_dir}/summary"))
    found.users.write.parquet(f"{out_dir}/users")
    return spark.read.parquet(f"{out_dir}/users")


# -- reference SQL (DuckDB, over `statuses` and `track_phrases` views) ------------

_STATUS_COLUMNS = """post_id, user_id, make_timestamp(epoch_us(created_at)) AS created_at,
       make_timestamp(epoch_us(received_at)) AS received_at, lang, text"""

_WORDS_SQL = r"""
phrases AS (
  SELECT phrase_id, phrase,
         list_distinct(list_transform(regexp_extract_all(phrase, '[\p{L}\p{Nd}_]+'), lambda w: lower(w))) AS w
  FROM track_phrases),
worded AS (
  SELECT *, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda w: lower(w)) AS tw
  FROM statuses),
matched AS (
  SELECT * FROM worded
  WHERE text IS NOT NULL
    AND EXISTS (SELECT 1 FROM phrases p WHERE len(p.w) > 0 AND list_has_all(worded.tw, p.w)))"""

POST_TEXT_SQL = "SELECT post_id, text FROM statuses"

KEYWORD_FILTER_SQL = "WITH" + _WORDS_SQL + f"""
SELECT {_STATUS_COLUMNS} FROM matched"""

KEYWORD_MATCH_COUNTS_SQL = "WITH" + _WORDS_SQL + """
SELECT p.phrase_id, p.phrase, count(s.post_id) AS n_rows, count(DISTINCT s.post_id) AS n_posts
FROM phrases p LEFT JOIN worded s
  ON len(p.w) > 0 AND s.text IS NOT NULL AND list_has_all(s.tw, p.w)
GROUP BY ALL"""

PHRASE_HASHTAGS_SQL = "WITH" + _WORDS_SQL + """,
tagged AS (
  SELECT p.phrase_id, s.post_id, unnest(string_split(s.text, ' ')) AS tag
  FROM phrases p JOIN worded s ON len(p.w) > 0 AND s.text IS NOT NULL AND list_has_all(s.tw, p.w)),
counts AS (
  SELECT phrase_id, tag, count(DISTINCT post_id) AS n_posts
  FROM tagged WHERE starts_with(tag, '#') GROUP BY ALL)
SELECT phrase_id, CAST(row_number() OVER (PARTITION BY phrase_id ORDER BY n_posts DESC, tag) AS INTEGER) AS rank,
       tag, n_posts
FROM counts QUALIFY rank <= 10"""

BATCH_VOLUMES_SQL = """
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 2000000) AS batch_start,
       count(*) AS n_rows, count(DISTINCT post_id) AS n_posts
FROM statuses GROUP BY 1"""

_PREVIEW_SQL = """
SELECT batch_start, position, post_id, text FROM (
  SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 2000000) AS batch_start,
         CAST(row_number() OVER (PARTITION BY epoch_us(received_at) - epoch_us(received_at) % 2000000
                                 ORDER BY received_at, post_id, text NULLS FIRST) AS INTEGER) AS position,
         post_id, text
  FROM {source}) WHERE position <= 10"""

STREAM_PREVIEW_SQL = _PREVIEW_SQL.format(source="statuses")

PREVIEW_JOB_SQL = "WITH" + _WORDS_SQL + _PREVIEW_SQL.format(source="matched")

POST_STREAM_SQL = f"SELECT {_STATUS_COLUMNS} FROM statuses"

STATUS_DEDUP_SQL = f"""
SELECT {_STATUS_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, user_id, created_at NULLS FIRST,
                               lang NULLS FIRST, text NULLS FIRST) AS k FROM statuses)
WHERE k = 1"""

TRENDING_JOB_SQL = "WITH" + _WORDS_SQL + """,
tags AS (
  SELECT received_at, tag
  FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM matched)
  WHERE starts_with(tag, '#')),
panes AS (SELECT epoch_us(received_at) - epoch_us(received_at) % 2000000 AS pane, tag FROM tags),
counts AS (
  SELECT make_timestamp(pane - 2000000 * r.i) AS window_start,
         make_timestamp(pane - 2000000 * r.i + 10000000) AS window_end, tag, count(*) AS n
  FROM panes CROSS JOIN range(5) AS r(i) GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_start) AS total_tags
  FROM counts)
SELECT window_start, window_end, rank, tag, n, total_tags FROM ranked WHERE rank <= 10"""


# The features of account_segments; its clusters depend on the fit.
ACCOUNT_FEATURES_SQL = """
WITH rows AS (
  SELECT *, list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> '') AS tokens,
         epoch_us(created_at) // 3600000000 % 24 AS hour FROM statuses),
habits AS (
  SELECT user_id, count(DISTINCT post_id) AS posts,
         coalesce(sum(len(list_filter(tokens, lambda t: starts_with(t, '#')))) / nullif(sum(len(tokens)), 0), 0) AS tags,
         count(DISTINCT text) / count(DISTINCT post_id) AS variety, count(DISTINCT hour) AS hours
  FROM rows GROUP BY user_id),
largest AS (SELECT max(posts) AS posts, max(tags) AS tags, max(variety) AS variety, max(hours) AS hours FROM habits)
SELECT user_id, [h.posts / m.posts, coalesce(h.tags / nullif(m.tags, 0), 0), coalesce(h.variety / nullif(m.variety, 0), 0),
                 coalesce(h.hours / nullif(m.hours, 0), 0)] AS features
FROM habits h CROSS JOIN largest m"""
