"""Hashtag reports over ``statuses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import hashtags as H
from trellis.session import stored
from trellis.sources.tables import read_table


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statuses")


def _arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tags = H.extract_hashtags(_statuses(spark, tables_dir), ["received_at"])
    return H.window_counts(tags, "received_at")


def hashtag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.extract_hashtags(_statuses(spark, tables_dir))


def hashtag_total_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.total_counts(_statuses(spark, tables_dir))


def hashtag_counts_casefold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.casefold_counts(_statuses(spark, tables_dir))


def hashtag_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hourly_counts(_statuses(spark, tables_dir))


def hashtag_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _arrival_counts(spark, tables_dir)


def hashtag_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.window_totals(_arrival_counts(spark, tables_dir))


def hashtag_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rank_tags(_arrival_counts(spark, tables_dir)).select("window_start", "tag", "n", "rank")


def hashtag_top_k(spark: SparkSession, tables_dir: str, k: int = H.TOP_K) -> DataFrame:
    return H.top_k(_arrival_counts(spark, tables_dir), k).select(
        "window_start", "window_end", "rank", "tag", "n")


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that posts use together, grouped into topics, with each tag's closest companion."""
    return H.topics(_statuses(spark, tables_dir))


def hashtag_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.heavy_hitters(_statuses(spark, tables_dir))


def hashtag_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.distinct_users(_statuses(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.cooccurrence(_statuses(spark, tables_dir))


def trending_backfill(spark: SparkSession, tables_dir: str, k: int = H.TOP_K) -> DataFrame:
    """Top tags of every sliding window recomputed on posting time, late
    posts included: window_start, window_end, rank, tag, n, total_tags."""
    posts = _statuses(spark, tables_dir).where(F.col("created_at").isNotNull())
    counts = H.window_counts(H.extract_hashtags(posts, ["created_at"]), "created_at")
    return H.top_k_with_totals(stored(counts, "window-counts"), k)


def trending_windows(spark: SparkSession, tables_dir: str, k: int = H.TOP_K) -> DataFrame:
    """Top tags of every sliding window on arrival time with window totals,
    computed in batch over the whole table."""
    return H.top_k_with_totals(stored(_arrival_counts(spark, tables_dir), "window-counts"), k)


def hashtag_burst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows in which a tag's count jumps to four times its recent average."""
    return H.burst_windows(_statuses(spark, tables_dir))


def trend_durations(spark: SparkSession, tables_dir: str, k: int = H.TOP_K) -> DataFrame:
    """How long each tag trended: its unbroken stays in the top ten of the windows."""
    return H.trend_stays(_arrival_counts(spark, tables_dir), k)


# -- reference SQL (DuckDB, over a `statuses` view) ------------------------------
# Each constant states the expected result of the report of the same name.

_TAGS_SQL = """
tags AS (
  SELECT post_id, user_id, received_at, created_at, tag
  FROM (SELECT post_id, user_id, received_at, created_at,
               unnest(string_split(text, ' ')) AS tag
        FROM statuses WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#'))"""

_WINDOW_COUNTS_SQL = _TAGS_SQL + """,
panes AS (
  SELECT epoch_us(received_at) - epoch_us(received_at) % 2000000 AS pane, tag FROM tags),
counts AS (
  SELECT make_timestamp(pane - 2000000 * r.i) AS window_start,
         make_timestamp(pane - 2000000 * r.i + 10000000) AS window_end, tag, count(*) AS n
  FROM panes CROSS JOIN range(5) AS r(i) GROUP BY ALL)"""

HASHTAG_OCCURRENCES_SQL = "WITH" + _TAGS_SQL + """
SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at, tag FROM tags"""

HASHTAG_TOTALS_SQL = "WITH" + _TAGS_SQL + """
SELECT tag, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM tags GROUP BY tag"""

# DuckDB's lower() uses simple case mappings; the default (full) mapping also
# lower-cases U+0130 (capital I with dot above) to 'i' followed by U+0307.
HASHTAG_CASEFOLD_SQL = "WITH" + _TAGS_SQL + """
SELECT lower(replace(nfc_normalize(tag), chr(304), 'i' || chr(775))) AS tag_key,
       count(*) AS n, count(DISTINCT tag) AS n_variants
FROM tags GROUP BY 1"""

HASHTAG_HOURLY_SQL = "WITH" + _TAGS_SQL + """
SELECT make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 3600000000) AS hour_start,
       tag, count(*) AS n
FROM tags WHERE created_at IS NOT NULL GROUP BY ALL"""

HASHTAG_WINDOW_COUNTS_SQL = "WITH" + _WINDOW_COUNTS_SQL + """
SELECT window_start, window_end, tag, n FROM counts"""

HASHTAG_WINDOW_TOTALS_SQL = "WITH" + _WINDOW_COUNTS_SQL + """
SELECT window_start, window_end, count(*) AS total_tags FROM counts GROUP BY ALL"""

HASHTAG_RANK_SQL = "WITH" + _WINDOW_COUNTS_SQL + """
SELECT window_start, tag, n,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM counts"""

HASHTAG_TOP_K_SQL = "WITH" + _WINDOW_COUNTS_SQL + """
SELECT window_start, window_end, rank, tag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10"""

HASHTAG_DISTINCT_USERS_SQL = "WITH" + _TAGS_SQL + """
SELECT tag, count(DISTINCT user_id) AS users_est FROM tags GROUP BY tag"""

HASHTAG_PAIRS_SQL = "WITH" + _TAGS_SQL + """,
sets AS (SELECT DISTINCT post_id, tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM sets a JOIN sets b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY ALL"""

TRENDING_BACKFILL_SQL = "WITH" + _TAGS_SQL + """,
panes AS (
  SELECT epoch_us(created_at) - epoch_us(created_at) % 2000000 AS pane, tag
  FROM tags WHERE created_at IS NOT NULL),
counts AS (
  SELECT make_timestamp(pane - 2000000 * r.i) AS window_start,
         make_timestamp(pane - 2000000 * r.i + 10000000) AS window_end, tag, count(*) AS n
  FROM panes CROSS JOIN range(5) AS r(i) GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_start) AS total_tags
  FROM counts)
SELECT window_start, window_end, rank, tag, n, total_tags FROM ranked WHERE rank <= 10"""

TRENDING_WINDOWS_SQL = "WITH" + _WINDOW_COUNTS_SQL + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_start) AS total_tags
  FROM counts)
SELECT window_start, window_end, rank, tag, n, total_tags FROM ranked WHERE rank <= 10"""


HASHTAG_BURSTS_SQL = """
WITH tags AS (
  SELECT received_at, tag
  FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM statuses WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#')),
counts AS (
  SELECT epoch_us(received_at) // 2000000 * 2 - 2 * r.i AS s, tag, count(*) AS n
  FROM tags CROSS JOIN range(5) AS r(i) GROUP BY ALL),
averages AS (
  SELECT a.s, a.tag, a.n, coalesce(sum(b.n), 0) / 20.0 AS trailing_avg
  FROM counts a LEFT JOIN counts b ON a.tag = b.tag AND b.s BETWEEN a.s - 40 AND a.s - 2
  WHERE a.n >= 5 GROUP BY ALL)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end, tag, n,
       CAST(trailing_avg AS DOUBLE) AS trailing_avg
FROM averages
WHERE n >= 4 * trailing_avg AND s >= (SELECT min(epoch_us(received_at)) // 2000000 * 2 - 8 + 40 FROM statuses)"""

TREND_STAYS_SQL = "WITH" + _WINDOW_COUNTS_SQL + """,
top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank
    FROM counts) WHERE rank <= 10),
runs AS (
  SELECT *, epoch(window_start) // 2 - row_number() OVER (PARTITION BY tag ORDER BY window_start) AS run FROM top)
SELECT tag, min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS n_windows,
       min(rank) AS best_rank, max(n) AS peak_n
FROM runs GROUP BY tag, run"""


HASHTAG_TOPICS_SQL = """
WITH RECURSIVE tags AS (
  SELECT DISTINCT post_id, tag
  FROM (SELECT post_id, unnest(string_split(text, ' ')) AS tag FROM statuses WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#')),
sizes AS (SELECT tag, count(*) AS n_posts FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag, b.tag AS other, count(*) AS together FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag <> b.tag
  GROUP BY ALL),
strengths AS (
  SELECT p.tag, s.n_posts, p.other, together / (s.n_posts + o.n_posts - together) AS strength
  FROM pairs p JOIN sizes s ON s.tag = p.tag JOIN sizes o ON o.tag = p.other),
chosen AS (
  SELECT tag, n_posts, other AS companion, strength FROM (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY strength DESC, other) AS place FROM strengths)
  WHERE place = 1),
followed AS (
  SELECT tag, tag AS node FROM chosen
  UNION SELECT f.tag, c.companion FROM followed f JOIN chosen c ON c.tag = f.node),
mutual AS (SELECT a.tag AS node FROM chosen a JOIN chosen b ON a.companion = b.tag AND b.companion = a.tag),
ends AS (SELECT tag, min(node) AS last FROM followed JOIN mutual USING (node) GROUP BY tag),
topics AS (SELECT last, min(tag) AS topic, count(*) AS n_tags FROM ends GROUP BY last)
SELECT tag, n_posts, companion, strength, topic, n_tags FROM chosen JOIN ends USING (tag) JOIN topics USING (last)"""
