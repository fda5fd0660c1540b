"""Text-folder reports: line scans and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.sinks.compaction import compact_text
from trellis.sources.text_files import read_lines, scan_text


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files below ``folder``: path (relative), value."""
    return scan_text(spark, folder)


def compact_files(spark: SparkSession, src: str, dst: str, n: int = 1) -> DataFrame:
    """Compact ``src`` into ``n`` files in ``dst`` and return the lines read
    back from ``dst``: value."""
    compact_text(spark, src, dst, n)
    return read_lines(spark, dst).select("value")
