"""Hashtag analytics over posts.

Tags are the space-delimited tokens that start with '#', kept exactly as
written (see :func:`trellis.functions.text.hashtag_tokens`). Every row
counts, redeliveries included, unless an operator says otherwise.

Sliding windows are computed from panes: occurrences are first counted per
slide-wide pane and tag (one hash probe per occurrence, combined map-side),
and only those pane counts are fanned out to the size/slide windows that
hold each pane. That keeps the per-occurrence work independent of how many
windows overlap.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.text import hashtag_tokens
from trellis.functions.timebuckets import bucket_start, sliding_window_starts
from trellis.session import fresh_scratch, ship_package, stored

WINDOW_SECONDS = 10
SLIDE_SECONDS = 2
TOP_K = 10


# -- extraction ---------------------------------------------------------------

def extract_hashtags(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence: the ``keep`` columns and ``tag``.

    ``keep`` defaults to post_id and received_at. Null texts give no rows.
    """
    keep = ["post_id", "received_at"] if keep is None else keep
    return posts.select(*keep, F.explode(hashtag_tokens(F.col("text"))).alias("tag"))


# -- whole-table counts ---------------------------------------------------------

def total_counts(posts: DataFrame) -> DataFrame:
    """Per exact tag: n (occurrences) and n_posts (distinct post_id)."""
    tags = extract_hashtags(posts, ["post_id"])
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"),
                                   F.countDistinct("post_id").alias("n_posts"))


@F.pandas_udf(T.StringType())
def casefold_key(tags: pd.Series) -> pd.Series:
    """NFC normal form, then lower-cased by the Unicode default mapping
    (no locale rules) and brought to NFC again: '#Café' in composed or decomposed
    form and '#CAFÉ' share one key, while 'ß' and 'SS' stay apart."""
    def key(tag: str) -> str:
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", tag).lower())

    return tags.map(key, na_action="ignore")


def casefold_counts(posts: DataFrame) -> DataFrame:
    """Per case-folded key: tag_key, n (occurrences), n_variants (distinct
    exact tags with that key).

    Exact tags are counted first in the JVM, so the Python normalisation
    runs once per distinct tag, not once per occurrence.
    """
    ship_package(posts.sparkSession)
    exact = extract_hashtags(posts, []).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    keyed = exact.withColumn("tag_key", casefold_key(F.col("tag")))
    return keyed.groupBy("tag_key").agg(F.sum("n").alias("n"),
                                        F.count(F.lit(1)).alias("n_variants"))


def hourly_counts(posts: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Occurrences per epoch-aligned hour of ``time_col`` and tag:
    hour_start, tag, n. Rows with a null time are left out."""
    tags = extract_hashtags(posts.where(F.col(time_col).isNotNull()), [time_col])
    return (tags.groupBy(bucket_start(F.col(time_col), 3600).alias("hour_start"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


# -- sliding windows -------------------------------------------------------------

def pane_counts(tags: DataFrame, time_col: str = "received_at",
                slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences per slide-wide pane and tag: pane_start, tag, n."""
    return (tags.where(F.col(time_col).isNotNull())
            .groupBy(bucket_start(F.col(time_col), slide_seconds).alias("pane_start"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def window_counts(tags: DataFrame, time_col: str = "received_at",
                  size_seconds: int = WINDOW_SECONDS,
                  slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences per sliding window and tag.

    Windows are [s, s + size) with s a multiple of the slide since the
    epoch; an occurrence counts in every window holding its time. Columns:
    window_start, window_end, tag, n.
    """
    panes = pane_counts(tags, time_col, slide_seconds)
    fanned = panes.select(
        F.explode(sliding_window_starts(F.col("pane_start"), size_seconds, slide_seconds))
        .alias("window_start"), "tag", "n")
    counts = fanned.groupBy("window_start", "tag").agg(F.sum("n").alias("n"))
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_seconds} SECONDS")).alias("window_end"),
        "tag", "n")


def window_totals(counts: DataFrame) -> DataFrame:
    """Distinct tags per window: window_start, window_end, total_tags."""
    return (counts.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("total_tags")))


def _rank_window():
    # Largest count first; equal counts by tag in UTF-8 byte order, which is
    # Spark's binary string order.
    return Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("tag"))


def rank_tags(counts: DataFrame) -> DataFrame:
    """Every tag of each window with its rank (1 = most frequent)."""
    return counts.withColumn("rank", F.row_number().over(_rank_window()).cast("int"))


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent tags of each window (all when it has fewer).

    The rank filter lets Spark cut each window to k rows before the shuffle
    (a window group limit), so a busy window never moves whole."""
    return rank_tags(counts).where(F.col("rank") <= k)


def _ranked_with_totals(counts: DataFrame, k: int) -> DataFrame:
    """Top-k rows of each window with the window's distinct-tag total.

    Both are cut down before they are shuffled, the ranks to k rows and the totals to one
    per task and window, so no task receives all tags of a busy window. ``counts``
    are read twice and should be stored or persisted."""
    totals = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("total_tags"))
    return top_k(counts, k).join(totals, "window_start")


def top_k_with_totals(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k rows of each window next to the window's distinct-tag total:
    window_start, window_end, rank, tag, n, total_tags."""
    return _ranked_with_totals(counts, k).select(
        "window_start", "window_end", "rank", "tag", "n", "total_tags")


def top_k_arrays(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per window: window_start, window_end, total_tags and top_tags,
    the first k tags in rank order as ARRAY<STRUCT<tag, n>>."""
    ranked = _ranked_with_totals(counts, k)
    tops = (ranked.groupBy("window_start", "window_end")
            .agg(F.first("total_tags").alias("total_tags"),
                 F.sort_array(F.collect_list(F.struct("rank", "tag", "n"))).alias("ranked")))
    return tops.select("window_start", "window_end", "total_tags",
                       F.transform("ranked", lambda r: F.struct(r["tag"].alias("tag"), r["n"].alias("n")))
                       .alias("top_tags"))


def burst_windows(posts: DataFrame, time_col: str = "received_at", least: int = 5, jump: float = 4.0,
                  history: int = 20) -> DataFrame:
    """Windows in which a tag is suddenly frequent: window_start, window_end, tag, n,
    trailing_avg.

    ``n`` is at least ``least`` and ``jump`` times the tag's mean count over the ``history`` windows
    before, in which a window without the tag counts as 0. Windows that start before there is a full history
    since the first post are left out. Only counts are compared, a tag's few
    rows per window, however many posts there are."""
    first = posts.agg(F.min(bucket_start(F.col(time_col), SLIDE_SECONDS)).alias("first")).first()["first"]
    counts = window_counts(extract_hashtags(posts, [time_col]), time_col)
    second = F.unix_seconds("window_start")
    before = (Window.partitionBy("tag").orderBy(second)
              .rangeBetween(-history * SLIDE_SECONDS, -SLIDE_SECONDS))
    average = F.coalesce(F.sum("n").over(before), F.lit(0)) / history
    # The first window that holds a post ends a slide after that post's bucket starts.
    opening = F.unix_seconds(F.lit(first).cast("timestamp")) - WINDOW_SECONDS + SLIDE_SECONDS
    return (counts.withColumn("trailing_avg", average)
            .where((F.col("n") >= least) & (F.col("n") >= jump * F.col("trailing_avg"))
                   & (second >= opening + history * SLIDE_SECONDS))
            .select("window_start", "window_end", "tag", "n", "trailing_avg"))


def trend_stays(counts: DataFrame, k: int = TOP_K, block_windows: int = 3600) -> DataFrame:
    """Every unbroken stay of a tag in the top k of successive windows: tag, first_window,
    last_window, n_windows, best_rank, peak_n.

    Stays are first put together within blocks of ``block_windows`` windows and then joined where
    one block goes over into the next. So a tag that always trends leaves one row per
    block, and no task has to sort all of its windows."""
    slot = F.unix_seconds("window_start") / SLIDE_SECONDS
    top = top_k(counts, k).withColumn("slot", slot.cast("long")).withColumn("block", F.floor(F.col("slot") / block_windows))
    # Successive slots keep the same distance to their place in the block.
    place = F.row_number().over(Window.partitionBy("tag", "block").orderBy("slot"))
    parts = (top.withColumn("run", F.col("slot") - place).groupBy("tag", "block", "run")
             .agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.min("rank").alias("rank"),
                  F.max("n").alias("n")))
    in_order = Window.partitionBy("tag").orderBy("first")
    goes_on = F.col("first") == F.lag("last").over(in_order) + 1
    stays = (parts.withColumn("starts", F.when(goes_on, 0).otherwise(1))
             .withColumn("stay", F.sum("starts").over(in_order)).groupBy("tag", "stay")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("rank").alias("best_rank"),
                  F.max("n").alias("peak_n")))
    return stays.select("tag", F.timestamp_seconds(F.col("first") * SLIDE_SECONDS).alias("first_window"),
                        F.timestamp_seconds(F.col("last") * SLIDE_SECONDS).alias("last_window"),
                        (F.col("last") - F.col("first") + 1).alias("n_windows"), "best_rank", "peak_n")


# -- sketches ----------------------------------------------------------------------

def distinct_users(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per tag: tag, users_est.

    A HyperLogLog sketch per tag (relative standard error about 0.8% at the
    default size, exact-in-practice for small counts). Sketches merge across
    partitions, so a tag used by millions of users costs a fixed-size state.
    """
    tags = extract_hashtags(posts, ["user_id"])
    return (tags.groupBy("tag")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_est")))


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of the ``tag`` column.

    Memory stays at ``counters`` tags plus one Arrow batch. Each tag's
    estimate undercounts by at most the partition's occurrences divided by
    ``counters + 1``. A row with a null tag carries the partition's total.
    """
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            tags = pdf["tag"]
            total += len(tags)
            summary = summary.add(tags.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"tag": summary.index.astype(object),
                            "n_est": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"tag": [None], "n_est": [total]})],
                        ignore_index=True)
    return summarise


def heavy_hitters(posts: DataFrame, support: float = 0.005,
                  epsilon: float = 0.0005) -> DataFrame:
    """Tags holding at least ``support`` of all occurrences: tag, n_est.

    One pass with bounded memory: every partition keeps a Misra-Gries summary
    of ceil(1/epsilon) counters, the summaries are summed per tag, and a tag
    is reported when its estimate reaches (support - epsilon) * N. Estimates
    undercount by at most epsilon * N, so every tag at or above the support
    is reported and none below support - epsilon is.
    """
    ship_package(posts.sparkSession)
    counters = int(-(-1 // epsilon))
    tags = extract_hashtags(posts, [])
    schema = T.StructType([T.StructField("tag", T.StringType()),
                           T.StructField("n_est", T.LongType())])
    summaries = tags.mapInPandas(_misra_gries(counters), schema)
    # The summaries are stored, so that the total (the rows without a tag) and
    # the tags above it come from one pass over the posts.
    spark, path = posts.sparkSession, fresh_scratch(posts.sparkSession, "tag-summaries")
    summaries.write.parquet(path)
    merged = spark.read.schema(schema).parquet(path).groupBy("tag").agg(F.sum("n_est").alias("n_est"))
    total = merged.where(F.col("tag").isNull()).first()
    least = (support - epsilon) * (total["n_est"] if total else 0)
    return merged.where(F.col("tag").isNotNull() & (F.col("n_est") >= F.lit(least)))


# -- co-occurrence -------------------------------------------------------------------

def cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts carrying each unordered pair of different tags:
    tag_a, tag_b (tag_a first in UTF-8 byte order), n_posts.

    Each post's tag set is the distinct tags of all its rows (redeliveries
    add nothing). Pairs are generated one tag at a time, so a post with d
    tags holds at most d tags in memory while emitting its d(d-1)/2 pairs.
    """
    per_row = posts.select("post_id", F.array_distinct(hashtag_tokens(F.col("text"))).alias("tags"))
    per_post = (per_row.where(F.size("tags") >= 1)
                .groupBy("post_id")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
                .where(F.size("tags") >= 2))
    firsts = per_post.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags")))
                          .alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def companions(posts: DataFrame) -> DataFrame:
    """The tag that each tag shares most posts with: tag, n_posts, companion, strength.

    The strength of two tags is the share of posts with both among those with
    either. Ties go to the first tag in UTF-8 byte order. Tags that are always alone are left out."""
    per_tag = stored(extract_hashtags(posts, ["post_id"]).groupBy("tag")
                     .agg(F.countDistinct("post_id").alias("n_posts")), "tag-posts")
    pairs = cooccurrence(posts).withColumnRenamed("n_posts", "together")
    for side in "ab":
        pairs = pairs.join(per_tag.select(F.col("tag").alias(f"tag_{side}"), F.col("n_posts").alias(f"n_{side}")),
                           f"tag_{side}")
    strength = F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))
    # Each pair counts for both of its tags.
    ends = [F.struct(F.col(f"tag_{x}").alias("tag"), F.col(f"n_{x}").alias("n_posts"),
                     F.struct((-strength).alias("apart"), F.col(f"tag_{y}").alias("companion")).alias("choice"))
            for x, y in ("ab", "ba")]
    best = pairs.select(F.inline(F.array(*ends))).groupBy("tag", "n_posts").agg(F.min("choice").alias("best"))
    return best.select("tag", "n_posts", "best.companion", (-F.col("best.apart")).alias("strength"))


def topics(posts: DataFrame) -> DataFrame:
    """Tags joined into topics by their companions: the columns of :func:`companions`, ``topic`` (the
    topic's first tag in UTF-8 byte order) and ``n_tags`` (its size).

    From companion to companion the strength never falls and ties go to the first tag, so every
    path ends in two tags that are each other's companion. Every tag first looks at its companion, the first of
    such two at itself. Then each looks where its target looks until nothing changes, which
    doubles the length of the path with every round."""
    found = stored(companions(posts), "companions")
    back = found.select(F.col("tag").alias("companion"), F.col("companion").alias("back"))
    mutual_first = (F.col("back") == F.col("tag")) & (F.col("tag") < F.col("companion"))
    looks = stored(found.join(back, "companion")
                   .select("tag", F.when(mutual_first, F.col("tag")).otherwise(F.col("companion")).alias("at")), "topic-paths")
    moving = True
    while moving:
        further = looks.select(F.col("tag").alias("at"), F.col("at").alias("next"))
        step = stored(looks.join(further, "at").select("tag", F.col("next").alias("at"),
                                                       (F.col("next") != F.col("at")).alias("moved")), "topic-paths")
        looks, moving = step.select("tag", "at"), not step.where("moved").isEmpty()
    groups = looks.groupBy("at").agg(F.min("tag").alias("topic"), F.count("*").alias("n_tags"))
    return (found.join(looks, "tag").join(groups, "at")
            .select("tag", "n_posts", "companion", "strength", "topic", "n_tags"))
