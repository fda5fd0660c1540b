"""Predictions paired with what they were made for.

A regression prediction sits next to its label and feature vector; a
cluster assignment sits next to the point vector it was made for. Both come
out of the same row that produced them (no positional zip, no join back).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import kmeans, linear
from trellis.plans.clustering import DEFAULT_K, _points
from trellis.plans.datasets import _lines
from trellis.sources import keel


def regression_pairs(spark: SparkSession, tables_dir: str,
                     iterations: int = linear.ITERATIONS) -> DataFrame:
    """Every valid dataset row scored with its file's weights."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    rows = keel.labelled_rows(lines, header)
    weights = linear.fit_groups(rows, "path", iterations)
    scored = linear.predict(rows, "path", weights)
    return scored.select(F.lit("regression").alias("kind"), F.col("path").alias("source"),
                         F.col("line_no").cast("long").alias("item"), "prediction", "label", "features")


def cluster_pairs(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every valid point with the cluster fitted for it (as the prediction)."""
    points = (_points(spark, tables_dir).select("line_id", "point_set", "features")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        models = kmeans.fit(points, k)
    finally:
        points.unpersist()
    assigned = kmeans.assign_models(points, models)
    return assigned.select(F.lit("clustering").alias("kind"), F.col("point_set").alias("source"),
                           F.col("line_id").alias("item"),
                           F.col("cluster").cast("double").alias("prediction"),
                           F.lit(None).cast("double").alias("label"), "features")


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind ('regression' or 'clustering'), source (file or point set), item
    (line number or line id), prediction, label (null for clusters) and the
    feature vector the prediction was made for."""
    return regression_pairs(spark, tables_dir).unionByName(cluster_pairs(spark, tables_dir))
