"""Tracked-phrase matching.

Words are maximal runs of Unicode letters, digits and '_', compared
lower-cased. A text matches a phrase when every word of the phrase is among
the text's words; phrases without words match nothing; a null text matches
nothing. Phrases are the job's arguments, a short list: their words are
tokenised by Spark (the same expression as the texts) and embedded in the
plan as a literal, so matching is a map-only filter with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.text import hashtag_tokens, word_set


def phrase_word_lists(spark: SparkSession, phrases: list[str | None]) -> list[list[str]]:
    """Distinct lower-cased words of each phrase, in phrase order."""
    schema = T.StructType([T.StructField("i", T.IntegerType()),
                           T.StructField("phrase", T.StringType())])
    df = spark.createDataFrame(list(enumerate(phrases)), schema)
    rows = df.select("i", word_set(F.col("phrase")).alias("w")).orderBy("i").collect()
    return [list(r["w"] or []) for r in rows]


PRESENT = "_tracked_words"


def with_tracked_words(posts: DataFrame, word_lists: list[list[str]],
                       text: str = "text") -> DataFrame:
    """Adds the text's words that occur in some phrase, as a column.

    Computing the word set once per row (a column, not an expression
    repeated inside each phrase test) keeps the regex pass to one per text;
    intersecting with the phrases' vocabulary keeps the array tiny."""
    vocabulary = sorted({w for ws in word_lists for w in ws})
    if not vocabulary:
        return posts.withColumn(PRESENT, F.array().cast("array<string>"))
    return posts.withColumn(PRESENT, F.array_intersect(word_set(F.col(text)), F.lit(vocabulary)))


def _phrase_test(ws: list[str]) -> Column:
    test = F.array_contains(F.col(PRESENT), ws[0])
    for w in ws[1:]:
        test = test & F.array_contains(F.col(PRESENT), w)
    return test


def matched_phrases(word_lists: list[list[str]]) -> Column:
    """ARRAY<INT> of the indices of the phrases matched by a row that
    carries :func:`with_tracked_words`."""
    tests = [F.when(_phrase_test(ws), F.lit(i)) for i, ws in enumerate(word_lists) if ws]
    if not tests:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*tests))


def matches_any(word_lists: list[list[str]]) -> Column:
    """True when a row carrying :func:`with_tracked_words` matches at least
    one phrase; false for null text."""
    tests = [_phrase_test(ws) for ws in word_lists if ws]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def keyword_filter(posts: DataFrame, phrases: list[str | None]) -> DataFrame:
    """Rows of ``posts`` whose text matches a tracked phrase, unchanged."""
    lists = phrase_word_lists(posts.sparkSession, phrases)
    return (with_tracked_words(posts, lists).where(matches_any(lists))
            .select(*posts.columns))


def phrases_from_table(phrases: DataFrame) -> list[tuple[int, str | None]]:
    """(phrase_id, phrase) pairs of a tracked-phrase table, in order
    (the table is a job's argument list)."""
    rows = phrases.select("phrase_id", "phrase").orderBy("phrase_id").collect()
    return [(r["phrase_id"], r["phrase"]) for r in rows]


def match_counts(posts: DataFrame, phrases: list[tuple[int, str | None]]) -> DataFrame:
    """Per tracked phrase: phrase_id, phrase, n_rows (matching rows, repeats
    included), n_posts (distinct post_id). Phrases matching nothing give 0.

    Each row emits the indices of the phrases it matches; one grouped
    aggregation then counts rows and distinct posts per phrase.
    """
    spark = posts.sparkSession
    lists = phrase_word_lists(spark, [p for _, p in phrases])
    hits = (with_tracked_words(posts.select("post_id", "text"), lists)
            .select("post_id", F.explode(matched_phrases(lists)).alias("i")))
    counts = hits.groupBy("i").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.countDistinct("post_id").alias("n_posts"))
    schema = T.StructType([T.StructField("i", T.IntegerType()),
                           T.StructField("phrase_id", T.LongType()),
                           T.StructField("phrase", T.StringType())])
    table = spark.createDataFrame([(i, pid, p) for i, (pid, p) in enumerate(phrases)], schema)
    # Both sides hold at most one row per phrase.
    return table.join(counts, "i", "left").select("phrase_id", "phrase",
                                                  F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                                                  F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"))


def phrases_by_word(word_lists: list[list[str]]) -> Column:
    """ARRAY<INT> of the phrases matched by a row that carries
    :func:`with_tracked_words`, found through an index.

    Every phrase is listed under its longest word, and only the phrases listed under the row's
    own words are compared, so the work per row does not grow with the number
    of phrases."""
    listed: dict[str, list[int]] = {}
    for i, words in enumerate(word_lists):
        if words:
            listed.setdefault(max(words, key=lambda w: (len(w), w)), []).append(i)
    if not listed:
        return F.array().cast("array<int>")
    index = F.create_map(*(F.lit(x) for pair in listed.items() for x in pair))
    words_of = F.create_map(*(F.lit(x) for i, words in enumerate(word_lists) if words for x in (i, words)))
    near = F.flatten(F.transform(PRESENT, lambda w: F.coalesce(index[w], F.array().cast("array<int>"))))
    return F.filter(near, lambda i: F.size(F.array_except(words_of[i], F.col(PRESENT))) == 0)


def phrase_hashtags(posts: DataFrame, phrases: list[tuple[int, str | None]], k: int = 10) -> DataFrame:
    """Per tracked phrase its k most frequent hashtags: phrase_id, rank, tag, n_posts
    (distinct post_id with a row that matches the phrase and has the tag).

    Ties go to the tag that is first in byte order. Phrases without words or matches have no rows."""
    lists = phrase_word_lists(posts.sparkSession, [p for _, p in phrases])
    tags = F.array_distinct(hashtag_tokens(F.col("text")))
    tagged = posts.select("post_id", "text", tags.alias("tags")).where(F.size("tags") > 0)
    matched = (with_tracked_words(tagged, lists)
               .select("post_id", "tags", F.explode(phrases_by_word(lists)).alias("i"))
               .select("post_id", "i", F.explode("tags").alias("tag")))
    counts = matched.groupBy("i", "tag").agg(F.countDistinct("post_id").alias("n_posts"))
    best = Window.partitionBy("i").orderBy(F.desc("n_posts"), "tag")
    top = counts.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    ids = F.element_at(F.array(*(F.lit(i).cast("long") for i, _ in phrases)), F.col("i") + 1) if phrases else F.lit(None)
    return top.select(ids.alias("phrase_id"), "rank", "tag", "n_posts")
