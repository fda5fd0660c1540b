"""Evaluation of (prediction, label) pairs: residuals, squared error, RMSE
and error quantiles per evaluation run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.functions.numbers import is_finite
from trellis.operators.arrivals import ACCURACY, QUANTILES
from trellis.session import stored


def collapse_copies(pairs: DataFrame, keys: tuple[str, ...] = ("run_id", "row_id")) -> DataFrame:
    """One row per key; re-sent rows are exact copies, so any one is kept."""
    return pairs.dropDuplicates(list(keys))


def residuals(pairs: DataFrame) -> DataFrame:
    """Adds ``difference`` = label - prediction (actual minus predicted);
    null when either is null, IEEE arithmetic otherwise."""
    return pairs.withColumn("difference", F.col("label") - F.col("prediction"))


def _usable() -> Column:
    return is_finite(F.col("prediction")) & is_finite(F.col("label"))


def squared_error(pairs: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: n_pairs (usable pairs, both values finite) and sse, the sum of
    their squared errors (null when there are none)."""
    err = F.col("prediction") - F.col("label")
    return pairs.groupBy(by).agg(
        F.count_if(_usable()).alias("n_pairs"),
        F.sum(F.when(_usable(), err * err)).alias("sse"))


def rmse(pairs: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: n_pairs and rmse = sqrt(sse / n_pairs), null when empty."""
    return (squared_error(pairs, by)
            .select(by, "n_pairs",
                    F.when(F.col("n_pairs") > 0, F.sqrt(F.col("sse") / F.col("n_pairs")))
                    .alias("rmse")))


def error_quantiles(pairs: DataFrame, by: str = "run_id", accuracy: int = ACCURACY) -> DataFrame:
    """Per run: n_pairs and approximate p50, p90, p99 of |prediction - label|
    over usable pairs (rank error at most n_pairs / accuracy)."""
    err = F.when(_usable(), F.abs(F.col("prediction") - F.col("label")))
    q = F.percentile_approx(err, list(QUANTILES), accuracy)
    return (pairs.groupBy(by).agg(F.count_if(_usable()).alias("n_pairs"), q.alias("q"))
            .select(by, "n_pairs", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def calibration(pairs: DataFrame, parts: int = 10, by: str = "run_id", key: str = "row_id") -> DataFrame:
    """Mean prediction and mean label of each run's predictions, cut into ``parts`` equal
    parts by size: <by>, decile (from 1), n_pairs, max_prediction, mean_prediction, mean_label.

    Ranks are exact. All pairs are sorted by range over all tasks, and a pair's rank is its
    place in its task plus what the tasks before hold of its run. So a run with
    most of the rows is never sorted in one task. Ties go by ``key``."""
    # Adding 0.0 turns -0.0 into 0.0.
    usable = pairs.where(_usable()).select(by, key, (F.col("prediction") + 0.0).alias("prediction"), "label")
    order = [by, "prediction", key]
    placed = stored(usable.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "sorted-pairs")
    task = F.shiftright("place", 33)
    held = placed.groupBy(by, task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    run = Window.partitionBy(by)
    starts = held.select(by, "task", (F.sum("n").over(run.orderBy("task")) - F.col("n") - F.col("first")).alias("to_rank"),
                         F.sum("n").over(run).alias("m"))
    ranked = placed.withColumn("task", task).join(starts, [by, "task"])
    part = F.floor(parts * (F.col("place") + F.col("to_rank")) / F.col("m")).cast("int") + 1
    return ranked.groupBy(by, part.alias("decile")).agg(
        F.count("*").alias("n_pairs"), F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"), F.avg("label").alias("mean_label"))
