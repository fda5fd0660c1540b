"""Status projections, keyword matching and arrival statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from trellis.operators import keywords
from trellis.plans import posts

CASES = [
    ("post_text", posts.POST_TEXT_SQL),
    ("keyword_filter", posts.KEYWORD_FILTER_SQL),
    ("keyword_match_counts", posts.KEYWORD_MATCH_COUNTS_SQL),
    ("batch_volumes", posts.BATCH_VOLUMES_SQL),
    ("stream_preview", posts.STREAM_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(posts, name)(spark, sql_dir), sql, sql_dir) > 0


def test_keyword_laws(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame(
        [(1, "Buy GRÜNTAL now!"), (2, "rin and MOTIAR"), (3, None), (4, "#shutomoor,"),
         (5, "notitipo kitemshu"), (6, "notitipo only"), (7, "grüntalx")],
        "post_id long, text string")
    phrases = ["grüntal", "motiar rin", "", None, "#shutomoor", "notitipo-kitemshu", "grüntal"]
    kept = sorted(r["post_id"] for r in keywords.keyword_filter(df, phrases).collect())
    assert kept == [1, 2, 4, 5]
    counts = keywords.match_counts(df, list(enumerate(phrases))).orderBy("phrase_id").collect()
    assert [r["n_rows"] for r in counts] == [1, 1, 0, 0, 1, 1, 1]


def test_no_phrases_match_nothing(spark):
    df = spark.createDataFrame([(1, "anything")], "post_id long, text string")
    assert keywords.keyword_filter(df, ["", None]).count() == 0


def test_arrival_lag_quantiles_within_rank_error(spark, mid_dir):
    got = {r["hour_start"]: r for r in posts.arrival_lag_quantiles(spark, mid_dir).collect()}
    _, lags = duckdb_rows("""
        SELECT make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 3600000000) AS h,
               list((epoch_us(received_at) - epoch_us(created_at)) / 1e6 ORDER BY 1) AS lags
        FROM statuses WHERE created_at IS NOT NULL GROUP BY 1""", mid_dir)
    assert len(got) == len(lags)
    for h, xs in lags:
        xs = sorted(xs)
        row = got[h]
        n = len(xs)
        assert row["n_rows"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = xs[max(0, int(q * n - 0.01 * n) - 1)]
            hi = xs[min(n - 1, int(q * n + 0.01 * n))]
            assert lo - 0.01 * abs(lo) <= v <= hi + 0.01 * abs(hi)


def test_preview_positions_are_dense(spark, mid_dir):
    df = posts.stream_preview(spark, mid_dir)
    per = df.groupBy("batch_start").agg(F.max("position").alias("m"), F.count("*").alias("c"))
    assert per.where("m != c").count() == 0


def test_preview_ties_order_by_text_nulls_first(spark):
    from trellis.operators.arrivals import batch_preview
    # Made-up rows: two different rows share received_at and post_id.
    rows = [(1, 0, "b"), (1, 0, None), (2, 0, "a"), (0, 1, "z")]
    df = spark.createDataFrame(rows, "post_id long, s long, text string").select(
        "post_id", F.timestamp_seconds(F.lit(1704067200) + F.col("s")).alias("received_at"), "text")
    got = [(r["position"], r["post_id"], r["text"]) for r in batch_preview(df).orderBy("position").collect()]
    assert got == [(1, 1, None), (2, 1, "b"), (3, 2, "a"), (4, 0, "z")]
