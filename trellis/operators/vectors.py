"""Grouped element-wise sums of ARRAY<DOUBLE> columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def element(vec: Column, i: int) -> Column:
    """Element i (0-based) or null when the array is shorter."""
    return F.try_element_at(vec, F.lit(i + 1))


def merge_partials(partials: DataFrame, by: list[str], vec: str, counts: list[str]) -> DataFrame:
    """Merge the partial sums that tasks have made: per group the sums of the
    ``counts`` columns and the element-wise sum of the arrays in ``vec``."""
    parts = (partials.select(*by, *counts, F.posexplode(vec).alias("_i", "_v"))
             .groupBy(*by, "_i").agg(F.sum("_v").alias("_s"), *(F.sum(c).alias(c) for c in counts)))
    return (parts.groupBy(*by).agg(*(F.max(c).alias(c) for c in counts),
                                   F.sort_array(F.collect_list(F.struct("_i", "_s"))).alias("_l"))
            .select(*by, *counts, F.transform("_l", lambda s: s["_s"]).alias(vec)))
