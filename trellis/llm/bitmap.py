"""Bitmaps of hashed keys: a filter of one size, whatever the number of keys.

A key whose bit is not set is certainly not among them; one whose bit is set may be.
So the filter can only spare work, and an exact step has to follow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
_BUCKET_BITS = 1 << 15


def key_bitmap(keys: DataFrame, hashed: Column) -> np.ndarray:
    """One megabyte with the bits of ``hashed``, a long, of every row of ``keys`` set."""
    slot = F.pmod(hashed, F.lit(FILTER_BITS)) + 1
    parts = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in parts:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.reshape(-1)


def may_hold(bitmap: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Which of the hashed keys may be in the bitmap."""
    slot = hashed.view(np.int64) % FILTER_BITS
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
