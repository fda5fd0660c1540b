"""Cluster centres that follow a stream of points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trellis.operators import kmeans
from trellis.sources.points import classify_points
from trellis.streaming.runner import read_batches, run_until_done, with_trigger

# What a centre's weight keeps from one batch to the next.
DECAY = 0.9

_STATE = ("point_set string, batch int, cluster int, n_points long, weight double, center array<double>,"
          "updated boolean")


def moved_centres(points: DataFrame, state: DataFrame, batch: int, decay: float = DECAY) -> DataFrame:
    """The centres of ``state`` after one batch of ``points``.

    Each point counts for its nearest centre as it stood before the batch. A centre with points moves
    to the mean of these and of its own place, which counts with its decayed weight. Sets without points
    stay as they are and are marked as not ``updated``. The points are summed up where they lie;
    only centres and their sums reach the Spark driver."""
    before = state.collect()
    stats = kmeans.model_stats(points, kmeans.models_from_table(state))
    met = {point_set for point_set, _ in stats}
    rows = []
    for row in before:
        n, _, sums = stats.get((row["point_set"], row["cluster"]), (0, 0.0, None))
        updated = row["point_set"] in met
        kept = row["weight"] * (decay if updated else 1.0)
        center = row["center"]
        if n:
            center = ((kept * np.array(center) + np.array(sums)) / (kept + n)).tolist()
        rows.append((row["point_set"], batch, row["cluster"], n, kept + n, center, updated))
    return state.sparkSession.createDataFrame(rows, _STATE)


def start_centre_updates(spark: SparkSession, lines: DataFrame, centroids: DataFrame, out_dir: str,
                         decay: float = DECAY, available_now: bool = False) -> StreamingQuery:
    """Move the centres of each point set with every micro-batch of ``lines``, a stream of
    point lines (``point_set`` and ``value``). Lines that are not points of their centres' width are left out.

    The centres start from ``centroids`` with weight 0. Those after a batch are stored under its
    number, and the next batch starts from there. So a batch that is repeated after a
    failure or a restart replaces its own result and counts once."""
    output = f"{out_dir}/centres"

    def update(batch_lines: DataFrame, batch_id: int) -> None:
        if batch_id:
            state = spark.read.schema(_STATE).parquet(f"{output}/batch_id={batch_id - 1}")
        else:
            state = centroids.select("point_set", "cluster", F.lit(0.0).alias("weight"), "center")
        widths = state.groupBy("point_set").agg(F.max(F.size("center")).alias("width"))
        points = classify_points(batch_lines, widths).where("valid and width is not null")
        (moved_centres(points, state, batch_id + 1, decay).coalesce(1)
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
    return with_trigger(writer, available_now).start()


def centre_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The centres after every batch that had points of their set: ``point_set``, ``batch`` (from 1),
    ``cluster``, ``n_points``, ``weight`` and ``center``."""
    return read_batches(spark, f"{out_dir}/centres", f"{_STATE}, batch_id int").where("updated").drop("updated")


def replay(spark: SparkSession, lines: DataFrame, centroids: DataFrame, out_dir: str,
           decay: float = DECAY) -> DataFrame:
    """Follow the lines that are there now and return the history of the centres."""
    run_until_done(start_centre_updates(spark, lines, centroids, out_dir, decay, available_now=True))
    return centre_history(spark, out_dir)
