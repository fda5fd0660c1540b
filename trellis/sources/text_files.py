"""Text folders read back as one row per line."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder`` as ``value``, split on '\\n'
    only, so a carriage return inside or at the end of a line is kept.

    Hidden files (names starting with '.' or '_') are skipped, as for any
    Spark file source.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(folder))


def _relative_path(folder: str) -> Column:
    # The metadata path is an encoded URI ('file:/...%20...', 's3://bucket/...'); the
    # relative part starts right after the folder's path without its scheme.
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", folder.rstrip("/") + "/")
    root = re.sub(r"^/+", "/", root)
    # url_decode would read a '+' as a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.locate(root, path) + len(root))


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the files below ``folder``: path, value.

    ``path`` is the file's path relative to ``folder``. A carriage return
    ending a line is not part of it (files written with CRLF endings read
    the same as with LF); empty lines are kept as empty strings, and nothing
    else is trimmed, split or joined.
    """
    return (read_lines(spark, folder)
            .select(_relative_path(folder).alias("path"),
                    F.regexp_replace("value", r"\r\z", "").alias("value")))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files below ``folder`` with its number: ``line_id`` (from
    0, over all files in the order of their paths), ``path``, ``line_no`` (from 1
    within the file) and ``value``, as :func:`scan_text` reads it.

    Files are read in parallel, in blocks. Only the blocks' line counts are
    added up in order, one row per block. They are broadcast, so that lines stay
    in the partitions they were read in.
    """
    lines = read_lines(spark, folder).select(
        _relative_path(folder).alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("value"))
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("path", "block")) - F.col("n")
    before_in_file = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    starts = blocks.select("path", "block", (before - F.col("first_at")).alias("to_id"),
                           (before_in_file - F.col("first_at") + 1).alias("to_no"))
    return lines.join(F.broadcast(starts), ["path", "block"]).select(
        (F.col("at") + F.col("to_id")).alias("line_id"), "path",
        (F.col("at") + F.col("to_no")).cast("int").alias("line_no"), "value")
