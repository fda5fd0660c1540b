"""Seeded, partition-independent random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key: Column, seed: int) -> Column:
    """A uniform value in [0, 1) fixed by ``seed`` and the row's key.

    The first 32 bits of md5('<seed>:<key>') scaled by 2^-32. The draw of a
    row never depends on partitioning, task retries or row order, so a split
    made from it is reproducible and repeatable on any cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double")
            / F.lit(4294967296.0))
