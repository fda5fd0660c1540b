"""Hashtag reports against reference SQL, plus the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trellis.operators import hashtags as H
from trellis.plans import hashtags

CASES = [
    ("hashtag_extract", hashtags.HASHTAG_OCCURRENCES_SQL),
    ("hashtag_total_counts", hashtags.HASHTAG_TOTALS_SQL),
    ("hashtag_counts_casefold", hashtags.HASHTAG_CASEFOLD_SQL),
    ("hashtag_hourly_counts", hashtags.HASHTAG_HOURLY_SQL),
    ("hashtag_window_counts", hashtags.HASHTAG_WINDOW_COUNTS_SQL),
    ("hashtag_window_totals", hashtags.HASHTAG_WINDOW_TOTALS_SQL),
    ("hashtag_rank", hashtags.HASHTAG_RANK_SQL),
    ("hashtag_top_k", hashtags.HASHTAG_TOP_K_SQL),
    ("hashtag_cooccurrence", hashtags.HASHTAG_PAIRS_SQL),
    ("trending_backfill", hashtags.TRENDING_BACKFILL_SQL),
    ("trending_windows", hashtags.TRENDING_WINDOWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(hashtags, name)(spark, sql_dir), sql, sql_dir) > 0


def test_distinct_users_within_five_percent(spark, mid_dir):
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows(hashtags.HASHTAG_DISTINCT_USERS_SQL, mid_dir)
    truth = dict(exact)
    got = {r["tag"]: r["users_est"] for r in
           hashtags.hashtag_distinct_users_approx(spark, mid_dir).collect()}
    assert set(got) == set(truth)
    for tag, n in truth.items():
        assert abs(got[tag] - n) <= max(1, 0.05 * n), (tag, got[tag], n)


def test_heavy_hitters_bounds(spark, mid_dir):
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows(hashtags.HASHTAG_TOTALS_SQL, mid_dir)
    counts = {t: n for t, n, _ in exact}
    total = sum(counts.values())
    got = {r["tag"]: r["n_est"] for r in hashtags.hashtag_heavy_hitters(spark, mid_dir).collect()}
    for tag, n in counts.items():
        if n >= 0.005 * total:
            assert tag in got, tag
        if n < 0.004 * total:
            assert tag not in got, tag
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.001 * total


def _posts(spark, rows):
    # Made-up posts for the test; seconds from 2024-01-01 00:00:00 UTC.
    return spark.createDataFrame(
        [(i, 7, s, t) for i, (s, t) in enumerate(rows)],
        "post_id long, user_id long, s long, text string",
    ).select("post_id", "user_id", F.timestamp_seconds(F.lit(1704067200) + F.col("s")).alias("received_at"),
             F.timestamp_seconds(F.lit(1704067200) + F.col("s")).alias("created_at"), "text")


def test_tokenising_rules(spark):
    posts = _posts(spark, [(0, "#a #b #a"), (1, "#A #b, mid#x #"), (2, "#b  #c"), (9, "#a\n#z"),
                           (10, None), (11, "＃full #tab\tin")])
    tags = [r["tag"] for r in H.extract_hashtags(posts).orderBy("post_id").collect()]
    assert tags == ["#a", "#b", "#a", "#A", "#b,", "#", "#b", "#c", "#a\n#z", "#tab\tin"]


def test_window_counts_sum_to_five_per_occurrence(spark, mid_dir):
    counts = hashtags.hashtag_window_counts(spark, mid_dir)
    occurrences = hashtags.hashtag_extract(spark, mid_dir).count()
    assert counts.agg(F.sum("n")).first()[0] == 5 * occurrences


def test_small_windows(spark):
    posts = _posts(spark, [(0, "#a #b #a"), (1, "#A #b, mid#x #"), (2, "#b  #c"), (9, "#a\n#z"),
                           (10, "#a"), (60, "no tags")])
    tags = H.extract_hashtags(posts)
    rows = {(r["window_start"].timestamp() - 1704067200, r["rank"]): (r["tag"], r["n"], r["total_tags"])
            for r in H.top_k_with_totals(H.window_counts(tags)).collect()}
    assert rows[(-8, 1)] == ("#a", 2, 5)
    assert rows[(0, 1)] == ("#a", 2, 7)
    assert rows[(0, 2)] == ("#b", 2, 7)
    assert rows[(10, 1)] == ("#a", 1, 1)
    assert (2, 5) not in rows and (4, 1) in rows


def test_cooccurrence_ignores_redeliveries(spark):
    posts = _posts(spark, [(0, "#x #y #y"), (1, "#x #y")])
    posts = posts.withColumn("post_id", F.lit(5).cast("long"))
    rows = H.cooccurrence(posts).collect()
    assert [(r["tag_a"], r["tag_b"], r["n_posts"]) for r in rows] == [("#x", "#y", 1)]


def test_casefold_laws(spark):
    # Made-up tags: composed and decomposed e-acute, case variants, sharp s.
    texts = ["#Caf\u00e9 #CAF\u00c9", "#Cafe\u0301", "#stra\u00dfe #STRASSE", "#\u0130z"]
    posts = _posts(spark, [(i, t) for i, t in enumerate(texts)])
    got = {r["tag_key"]: (r["n"], r["n_variants"]) for r in H.casefold_counts(posts).collect()}
    assert got["#caf\u00e9"] == (3, 3)
    assert got["#stra\u00dfe"] == (1, 1) and got["#strasse"] == (1, 1)
    assert got["#i\u0307z"] == (1, 1)


def test_casefold_key_is_composed_again(spark):
    # Lower-casing J with a caron gives letters that have a composed form.
    posts = spark.createDataFrame([(1, "#J\u030c"), (2, "#\u01f0")], "post_id long, text string")
    assert [tuple(r) for r in H.casefold_counts(posts).collect()] == [("#\u01f0", 2, 2)]
