"""Loan-probability reports and the loan job over ``loan_applicants``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import linear, loans
from trellis.operators.splits import DEFAULT_SEED, is_training
from trellis.session import fresh_scratch
from trellis.sinks.compaction import compact_text
from trellis.sinks.csv_export import write_pairs
from trellis.sources.tables import read_table


def _applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applicants")


def column_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the largest income and the largest age."""
    return loans.column_maxima(_applicants(spark, tables_dir))


def rating_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant's rating and its numeric score."""
    a = loans.collapse_copies(_applicants(spark, tables_dir))
    return a.select("person_id", "rating", loans.rating_score(F.col("rating")).alias("score"))


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _applicants(spark, tables_dir)
    max_income, max_age = loans.observed_maxima(raw)
    return loans.scale_by_maxima(loans.collapse_copies(raw), max_income, max_age)


def max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and age divided by their observed maxima."""
    return _scaled(spark, tables_dir).select("person_id", "income_scaled", "age_scaled")


def feature_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[rating score, scaled income, scaled age] per applicant."""
    s = _scaled(spark, tables_dir)
    return s.select("person_id", F.array(loans.rating_score(F.col("rating")),
                                         F.col("income_scaled"), F.col("age_scaled")).alias("features"))


def labelled_applicants(spark: SparkSession, applicants: DataFrame) -> DataFrame:
    """Distinct applicants with features and the capped probability label,
    maxima taken over all rows."""
    max_income, max_age = loans.observed_maxima(applicants)
    return loans.features_and_label(loans.collapse_copies(applicants), max_income, max_age)


def loan_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and the loan-probability label per applicant."""
    return labelled_applicants(spark, _applicants(spark, tables_dir)).select(
        "person_id", "features", "label")


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct applicant with the part it goes to: person_id, split
    ('train' about 80%, else 'test'), reproducible from the seed."""
    a = loans.collapse_copies(_applicants(spark, tables_dir))
    return a.select("person_id", F.when(is_training(F.col("person_id"), seed), F.lit("train"))
                    .otherwise(F.lit("test")).alias("split"))


@dataclass
class LoanResult:
    """Outputs of :func:`run_loan_job`."""
    predictions: DataFrame    # person_id, prediction, label (test rows)
    n_train: int
    n_test: int
    rmse: float | None
    weights: list
    csv_dir: str
    merged_dir: str


@dataclass
class LoanModel:
    """A fitted loan model and the labelled applicants it was fitted on."""
    labelled: DataFrame       # person_id, ..., features, label, train
    weights: list
    n_train: int
    n_test: int


def fit_loan_model(spark: SparkSession, applicants: DataFrame,
                   iterations: int = linear.ITERATIONS, seed: int = DEFAULT_SEED) -> LoanModel:
    """Label applicants, split them about 80/20 and fit the linear model on
    the training part (one moments aggregation, then the recurrence).

    Scaling uses maxima over all rows, before the split. Rows with a null
    feature are left out."""
    labelled = (labelled_applicants(spark, applicants)
                .where(F.forall("features", lambda v: v.isNotNull()))
                .withColumn("train", is_training(F.col("person_id"), seed)))
    counts = labelled.agg(F.count_if("train").alias("tr"), F.count_if(~F.col("train")).alias("te")).first()
    n_train, n_test = int(counts["tr"]), int(counts["te"])
    if n_train == 0:
        raise ValueError("the training part is empty")
    m = linear.moments(labelled.where("train").withColumn("_g", F.lit("all")), "_g").first()
    w = linear.gradient_descent(np.array(m["xtx"], dtype=float).reshape(3, 3),
                                np.array(m["xty"], dtype=float), iterations)
    return LoanModel(labelled, [float(v) for v in w], n_train, n_test)


def held_out_predictions(model: LoanModel) -> DataFrame:
    """person_id, prediction, label for the test part."""
    return (model.labelled.where(~F.col("train"))
            .select("person_id", linear.predict_with(F.col("features"), model.weights).alias("prediction"),
                    "label"))


def run_loan_job(spark: SparkSession, applicants: DataFrame, csv_dir: str, merged_dir: str,
                 iterations: int = linear.ITERATIONS, seed: int = DEFAULT_SEED) -> LoanResult:
    """Turn applicants into three features and a capped probability label,
    fit a linear model on about 80%, predict the rest, export the test
    predictions as headerless 'prediction,label' CSV (replacing earlier
    output) and compact those part files into one file, keeping them."""
    model = fit_loan_model(spark, applicants, iterations, seed)
    predictions = held_out_predictions(model)
    err = (F.col("prediction") - F.col("label"))
    rmse = predictions.agg(F.sqrt(F.avg(err * err))).first()[0] if model.n_test else None
    write_pairs(predictions, csv_dir)
    compact_text(spark, csv_dir, merged_dir, 1, replace=True)
    return LoanResult(predictions, model.n_train, model.n_test, rmse, model.weights,
                      csv_dir, merged_dir)


def loan_rmse(spark: SparkSession, tables_dir: str,
              iterations: int = linear.ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row: n_train, n_test and the held-out RMSE of the loan model
    (null when the test part is empty)."""
    model = fit_loan_model(spark, _applicants(spark, tables_dir), iterations, seed)
    err = F.col("prediction") - F.col("label")
    return (held_out_predictions(model)
            .agg(F.sqrt(F.avg(err * err)).alias("rmse"))
            .select(F.lit(model.n_train).cast("long").alias("n_train"),
                    F.lit(model.n_test).cast("long").alias("n_test"), "rmse"))


def loan_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
             iterations: int = linear.ITERATIONS) -> DataFrame:
    """The loan job's test-row predictions; its CSV export and merged file
    go below ``out_dir`` (default: a new folder below the session's
    checkpoint root)."""
    out_dir = out_dir or fresh_scratch(spark, "loan-job")
    result = run_loan_job(spark, _applicants(spark, tables_dir), f"{out_dir}/predictions",
                          f"{out_dir}/merged", iterations)
    return result.predictions


# -- reference SQL (DuckDB, over a `loan_applicants` view) ------------------------

_APPLICANTS_SQL = """
people AS (SELECT DISTINCT person_id, rating, income, age FROM loan_applicants),
maxima AS (SELECT max(income) AS mi, max(age) AS ma FROM loan_applicants),
scaled AS (
  SELECT p.*, CASE WHEN p.rating = 'A' THEN 0.8e0 WHEN p.rating = 'B' THEN 0.6e0 ELSE 0.3e0 END AS f0,
         CASE WHEN m.mi IS NULL OR m.mi = 0 THEN NULL ELSE p.income / m.mi END AS f1,
         CASE WHEN m.ma IS NULL OR m.ma = 0 THEN NULL ELSE p.age / m.ma END AS f2
  FROM people p, maxima m),
probability AS (
  SELECT *, (f1 * CAST(CAST(1 AS FLOAT) + CAST(CAST(f2 AS FLOAT) / CAST(100 AS FLOAT) AS FLOAT) AS FLOAT))
            * f0 AS p
  FROM scaled),
labelled AS (SELECT *, CASE WHEN p > 1 THEN 1.0e0 ELSE p END AS label FROM probability)"""

COLUMN_MAXIMA_SQL = """
SELECT CAST(max(income) AS DOUBLE) AS max_income, CAST(max(age) AS INTEGER) AS max_age
FROM loan_applicants"""

RATING_ENCODE_SQL = "WITH" + _APPLICANTS_SQL + """
SELECT person_id, rating, f0 AS score FROM scaled"""

MAX_SCALE_SQL = "WITH" + _APPLICANTS_SQL + """
SELECT person_id, f1 AS income_scaled, f2 AS age_scaled FROM scaled"""

FEATURE_ASSEMBLE_SQL = "WITH" + _APPLICANTS_SQL + """
SELECT person_id, [f0, f1, f2] AS features FROM scaled"""

LOAN_PROBABILITY_SQL = "WITH" + _APPLICANTS_SQL + """
SELECT person_id, [f0, f1, f2] AS features, label FROM labelled"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT person_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(person_id AS VARCHAR)), 1, 8))::BIGINT
                 / 4294967296e0 < 0.8e0 THEN 'train' ELSE 'test' END AS split
FROM loan_applicants"""
