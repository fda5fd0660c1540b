"""Text tokenisation: hashtags and keyword words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for keyword matching: maximal runs of Unicode letters, decimal digits
# and underscores (Java regex syntax).
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def hashtag_tokens(text: Column) -> Column:
    """Array of the space-delimited tokens of ``text`` that start with '#'.

    Only the single space character separates tokens, so case, trailing
    punctuation, tabs and newlines stay inside a tag; a bare '#' is a tag and
    'mid#x' is not. Repeats are kept. A null text gives null (no tags).
    """
    return F.filter(F.split(text, " ", -1), lambda t: t.startswith("#"))


def word_set(text: Column) -> Column:
    """Distinct lower-cased words of ``text`` (letters, digits, '_')."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                    lambda w: F.lower(w)))
