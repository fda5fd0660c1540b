"""Declared schemas of the input tables and a reader for a folder of them.

Each table is one Parquet file or folder ``<folder>/<name>.parquet``.
Reading with the declared schema keeps column types stable and lets the
scan prune to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUSES = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

TRACK_PHRASES = T.StructType([
    T.StructField("phrase_id", T.LongType()),
    T.StructField("phrase", T.StringType()),
])

POINT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("point_set", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

CENTROIDS = T.StructType([
    T.StructField("centroid_id", T.LongType()),
    T.StructField("point_set", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

DATASET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

LOAN_APPLICANTS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
])

SCORE_PAIRS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
])

SCHEMAS = {
    "statuses": STATUSES,
    "track_phrases": TRACK_PHRASES,
    "point_lines": POINT_LINES,
    "centroids": CENTROIDS,
    "dataset_lines": DATASET_LINES,
    "loan_applicants": LOAN_APPLICANTS,
    "score_pairs": SCORE_PAIRS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
