"""Reusable column expressions; all evaluate inside the JVM."""

from trellis.functions.numbers import (
    DECIMAL_PATTERN, as_float32, finite_or_null, is_finite, parse_decimal,
)
from trellis.functions.text import hashtag_tokens, word_set, WORD_PATTERN
from trellis.functions.timebuckets import bucket_start, sliding_window_starts
from trellis.functions.draws import uniform_draw
from trellis.functions.vectors import dot

__all__ = [
    "DECIMAL_PATTERN", "WORD_PATTERN", "as_float32", "bucket_start", "dot",
    "finite_or_null", "hashtag_tokens", "is_finite",
    "parse_decimal", "sliding_window_starts", "uniform_draw",
    "word_set",
]
