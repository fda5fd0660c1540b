"""Epoch-aligned time buckets and sliding windows.

Arithmetic is on microseconds since the epoch, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the [s, s + seconds) bucket holding ``ts``; s is a multiple
    of ``seconds`` since the epoch."""
    width = seconds * _MICROS
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def sliding_window_starts(pane_start: Column, size_seconds: int,
                          slide_seconds: int) -> Column:
    """Starts of every sliding window [s, s + size) that holds a pane.

    ``pane_start`` is the start of a slide-wide bucket; the windows holding it
    start at pane, pane - slide, ... (size / slide of them).
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    n = size_seconds // slide_seconds
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.timestamp_micros(
            F.unix_micros(pane_start) - i.cast("long") * F.lit(slide_seconds * _MICROS)))
