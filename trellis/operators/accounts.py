"""How accounts post: four numbers per user, and segments of alike users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import hashtag_tokens
from trellis.operators import kmeans
from trellis.session import stored

_HOUR_MICROS = 3_600_000_000
_MEASURES = ["posts", "tags", "variety", "hours"]


def posting_habits(posts: DataFrame) -> DataFrame:
    """Per user_id: ``posts`` (distinct posts), ``tags`` (the share of hashtags among the tokens
    between spaces), ``variety`` (distinct texts per post) and ``hours`` (UTC hours of the day in
    which the user posts).

    Spark counts the distinct posts and texts per user and value first, so an automated
    account with a large part of all rows is spread over the tasks."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.filter(F.split(text, " ", -1), lambda t: t != "")
    hour = F.pmod(F.floor(F.unix_micros("created_at") / _HOUR_MICROS), F.lit(24))
    habits = (posts.select("user_id", "post_id", "text", hour.alias("hour"), F.size(tokens).alias("n_tokens"),
                           F.size(hashtag_tokens(text)).alias("n_tags"))
              .groupBy("user_id")
              .agg(F.countDistinct("post_id").alias("posts"), F.countDistinct("text").alias("texts"),
                   F.try_divide(F.sum("n_tags"), F.sum("n_tokens")).alias("tags"),
                   F.size(F.collect_set("hour")).alias("hours"))
              .withColumn("variety", F.try_divide("texts", "posts")))
    return habits.select("user_id", *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in _MEASURES))


def scaled_habits(habits: DataFrame) -> DataFrame:
    """user_id and ``features``: the four numbers, each divided by its largest value (0 if that is 0)."""
    habits = stored(habits, "posting-habits")
    largest = habits.agg(*(F.max(m).alias(m) for m in _MEASURES)).first()
    return habits.select("user_id", F.array(*(F.col(m) / F.lit(largest[m] or 1.0) for m in _MEASURES)).alias("features"))


@dataclass
class Segments:
    """Outputs of :func:`segment`."""
    users: DataFrame     # user_id, features, cluster, center, sq_dist
    centers: DataFrame   # cluster, center, n_points, sse
    n_centers: int
    cost: float          # sum of sq_dist


def segment(features: DataFrame, k: int, max_iterations: int = kmeans.MAX_ITERATIONS,
            seed: int = kmeans.DEFAULT_SEED) -> Segments:
    """Cluster all users together by k-means on their ``features``."""
    users = features.withColumn("segmented", F.lit("users"))
    cached = users.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = kmeans.fit_models(cached, {"users": k}, {"users": "users"}, max_iterations, seed, by="segmented")
        found = kmeans.report_frame(features.sparkSession, cached, models, "segmented").collect()
    finally:
        cached.unpersist()
    centers = features.sparkSession.createDataFrame(
        [(r["cluster"], r["center"], r["n_points"], r["sse"]) for r in found],
        "cluster int, center array<double>, n_points long, sse double")
    assigned = (kmeans.assign_models(users, models, "segmented").join(centers.select("cluster", "center"), "cluster")
                .select("user_id", "features", "cluster", "center", "sq_dist"))
    return Segments(assigned, centers, len(found), found[0]["cost"] if found else 0.0)
