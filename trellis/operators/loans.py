"""Loan applicants: rating scores, max scaling and the probability label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.draws import uniform_draw
from trellis.functions.numbers import as_float32

# Credit rating scores: exactly 'A', exactly 'B', anything else (null too).
RATING_A = 0.8
RATING_B = 0.6
RATING_OTHER = 0.3


def collapse_copies(applicants: DataFrame) -> DataFrame:
    """One row per person_id; a repeated person_id is always an exact copy."""
    return applicants.dropDuplicates(["person_id"])


def rating_score(rating: Column) -> Column:
    """0.8 for 'A', 0.6 for 'B', else 0.3; case and spaces matter."""
    return (F.when(rating == "A", F.lit(RATING_A))
            .when(rating == "B", F.lit(RATING_B))
            .otherwise(F.lit(RATING_OTHER)))


def column_maxima(applicants: DataFrame) -> DataFrame:
    """One row: max_income, max_age over all rows (nulls ignored)."""
    return applicants.agg(F.max("income").cast("double").alias("max_income"),
                          F.max("age").cast("int").alias("max_age"))


def observed_maxima(applicants: DataFrame) -> tuple[float | None, int | None]:
    """The two maxima as Python values on the Spark driver (one aggregate, one row)."""
    row = column_maxima(applicants).first()
    return row["max_income"], row["max_age"]


def _scaled(x: Column, maximum) -> Column:
    if maximum is None or maximum == 0:
        return F.lit(None).cast("double")
    return x.cast("double") / F.lit(float(maximum))


def scale_by_maxima(applicants: DataFrame, max_income, max_age) -> DataFrame:
    """Adds income_scaled = income / max_income and age_scaled = age /
    max_age; a null value, or a zero or null maximum, gives null. Negative
    and out-of-range values are scaled the same way."""
    return (applicants
            .withColumn("income_scaled", _scaled(F.col("income"), max_income))
            .withColumn("age_scaled", _scaled(F.col("age"), max_age)))


def loan_probability(f0: Column, f1: Column, f2: Column) -> Column:
    """min(f1 * r * f0, 1) with q = float32(float32(f2) / 100) and
    r = float32(1 + q): the age factor is 32-bit arithmetic, the rest
    doubles. Null when f1 or f2 is null."""
    q = as_float32(as_float32(f2) / F.lit(100.0))
    r = as_float32(F.lit(1.0) + q)
    p = (f1 * r) * f0
    return F.when(p > 1.0, F.lit(1.0)).otherwise(p)


def features_and_label(applicants: DataFrame, max_income, max_age) -> DataFrame:
    """Adds features = [score, income_scaled, age_scaled] and the label."""
    scaled = scale_by_maxima(applicants, max_income, max_age)
    f0, f1, f2 = rating_score(F.col("rating")), F.col("income_scaled"), F.col("age_scaled")
    return scaled.select("*", F.array(f0, f1, f2).alias("features"),
                         loan_probability(f0, f1, f2).alias("label"))


def generate_applicants(spark, n: int, seed: int = 42):
    """A synthetic applicant table of ``n`` rows, generated on the executors.

    rating is uniform over 'A', 'B', 'C'; income uniform over 0..99,000 in
    steps of 1,000; age uniform over 18..107. Each column takes its own
    salted draw from the row id, so the table is reproducible from the seed
    and independent of partitioning: person_id, rating, income, age."""
    ids = spark.range(n).withColumnRenamed("id", "person_id")
    key = F.col("person_id")

    def pick(salt: int, k: int) -> Column:
        """A uniform integer in [0, k) from the column's own salted draw."""
        return F.floor(uniform_draw(key, seed * 1000 + salt) * F.lit(k)).cast("int")

    return ids.select(
        "person_id",
        F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")), pick(1, 3) + 1).alias("rating"),
        (pick(2, 100) * F.lit(1000.0)).alias("income"),
        (pick(3, 90) + F.lit(18)).alias("age"))
