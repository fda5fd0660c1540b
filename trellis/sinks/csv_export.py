"""Headerless ``prediction,label`` CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType([T.StructField("prediction", T.DoubleType()),
                            T.StructField("label", T.DoubleType())])


def write_pairs(pairs: DataFrame, dst: str, partition_by: str | None = None) -> None:
    """Write ``prediction,label`` lines (no header, no quotes) under ``dst``,
    replacing earlier output there. Doubles are written so they read back
    to the same value (for example 1.0E-4, NaN, Infinity).

    With ``partition_by`` every value of that column gets its own folder.
    No row order is promised; tasks write their part files in parallel and
    nothing is funnelled through one writer.
    """
    cols = ["prediction", "label"] + ([partition_by] if partition_by else [])
    writer = pairs.select(*cols).write.mode("overwrite").option("header", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(dst)


def read_pairs(spark: SparkSession, src: str, partition_by: str | None = None,
               partition_type: T.DataType = T.LongType()) -> DataFrame:
    """Read pairs written by :func:`write_pairs`."""
    schema = PAIR_SCHEMA
    if partition_by:
        schema = T.StructType(PAIR_SCHEMA.fields + [T.StructField(partition_by, partition_type)])
    return spark.read.schema(schema).option("header", "false").csv(src)
