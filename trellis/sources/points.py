"""Point files: one point per line, coordinates separated by single spaces.

A line is valid when, after dropping trailing spaces and a final carriage
return, it splits on single spaces into plain decimal numbers, all finite,
and has as many of them as its point set's width. The width of a set is the
most frequent token count among its all-numeric lines (ties go to the
smaller count). Repeated lines are separate points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.numbers import NUMBER, all_finite
from trellis.session import stored

# Trailing spaces and one final carriage return, in either order.
_LINE_END = r" *(\r *)?\z"
# A whole line of plain decimals separated by single spaces.
_NUMBERS_LINE = rf"^{NUMBER}( {NUMBER})*\z"


def tokenize_points(lines: DataFrame) -> DataFrame:
    """Add the parse of each line: token count, coordinates and a reason code.

    Adds ``n_tok`` (token count), ``features`` (ARRAY<DOUBLE>, null unless
    every token is a plain decimal) and ``local_reason`` (null when all
    tokens are finite decimals; otherwise why not). One anchored regex
    checks a whole line and a plain array cast converts it, both in
    generated code; the reason is worked out only for lines that fail.
    """
    clean = F.regexp_replace("value", _LINE_END, "")
    tokens = F.split(clean, " ", -1)
    numeric = clean.rlike(_NUMBERS_LINE)
    features = F.when(numeric, tokens.cast("array<double>"))
    return (lines
            .withColumn("_clean", clean)
            .withColumn("n_tok", F.size(tokens))
            .withColumn("features", features)
            .withColumn("local_reason", F
                        .when(F.col("features").isNotNull() & all_finite(F.col("features")), F.lit(None))
                        .when(F.col("_clean") == "", F.lit("empty_line"))
                        .when(F.col("_clean").startswith("#"), F.lit("comment"))
                        .when(F.exists(F.split(F.col("_clean"), " ", -1), lambda t: t == ""),
                              F.lit("bad_spacing"))
                        .when(F.col("features").isNull(), F.lit("not_a_number"))
                        .otherwise(F.lit("not_finite")).cast("string"))
            .drop("_clean"))


def set_widths(tokenized: DataFrame) -> DataFrame:
    """One row per point set with all-numeric lines: point_set, width."""
    counts = (tokenized.where(F.col("local_reason").isNull())
              .groupBy("point_set", "n_tok").count())
    # Largest count wins; among equal counts the smaller width (larger -n_tok).
    return (counts.groupBy("point_set")
            .agg(F.max_by("n_tok", F.struct(F.col("count"), -F.col("n_tok"))).alias("width")))


def classify_points(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Every line with ``valid``, ``width`` and ``reason`` (null when valid).

    There is one width per set. They are stored first, so that Spark knows how few
    they are and broadcasts them: the lines then stay in the partitions they were
    read in, instead of moving to one partition per set.
    ``widths`` may be given when the caller has already computed them.
    """
    tok = tokenize_points(lines)
    widths = stored(set_widths(tok), "widths") if widths is None else widths
    joined = tok.join(widths, "point_set", "left")
    reason = (F.when(F.col("local_reason").isNotNull(), F.col("local_reason"))
              .when(F.col("n_tok") != F.col("width"), F.lit("width_mismatch")))
    return (joined.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("local_reason"))


def load_vectors(lines: DataFrame) -> DataFrame:
    """Valid lines as points: line_id, point_set, path, line_no, features."""
    return (classify_points(lines).where("valid")
            .select("line_id", "point_set", "path", "line_no", "features"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid points, with a short reason code:
    line_id, point_set, path, line_no, value, reason."""
    return (classify_points(lines).where(~F.col("valid"))
            .select("line_id", "point_set", "path", "line_no", "value", "reason"))
