"""Reports over scored (prediction, label) pairs in ``score_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import evaluation
from trellis.session import fresh_scratch
from trellis.sinks.csv_export import read_pairs, write_pairs
from trellis.sources.tables import read_table


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.collapse_copies(read_table(spark, tables_dir, "score_pairs"))


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residuals(_pairs(spark, tables_dir)).select(
        "run_id", "row_id", "prediction", "label", "difference")


def squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.squared_error(_pairs(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rmse(_pairs(spark, tables_dir))


def error_quantiles_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.error_quantiles(_pairs(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean prediction against mean label in each tenth of a run's predictions."""
    return evaluation.calibration(_pairs(spark, tables_dir))


def export_predictions(spark: SparkSession, pairs: DataFrame, dst: str) -> DataFrame:
    """Write each run's kept pairs as headerless 'prediction,label' CSV under
    one folder per run_id (replacing earlier output at ``dst``) and return
    the written lines parsed back: run_id, prediction, label."""
    kept = evaluation.collapse_copies(pairs).where(
        F.col("prediction").isNotNull() & F.col("label").isNotNull())
    write_pairs(kept, dst, partition_by="run_id")
    return read_pairs(spark, dst, partition_by="run_id").select("run_id", "prediction", "label")


def predictions_csv(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Export score_pairs per run to ``dst`` (default: a new folder below the
    session's checkpoint root) and read the lines back."""
    dst = dst or fresh_scratch(spark, "predictions-csv")
    return export_predictions(spark, read_table(spark, tables_dir, "score_pairs"), dst)


# -- reference SQL (DuckDB, over a `score_pairs` view) ----------------------------

_PAIRS_SQL = """
pairs AS (SELECT DISTINCT run_id, row_id, prediction, label FROM score_pairs),
usable AS (
  SELECT run_id, prediction - label AS err,
         prediction IS NOT NULL AND label IS NOT NULL AND isfinite(prediction) AND isfinite(label) AS ok
  FROM pairs)"""

RESIDUALS_SQL = "WITH" + _PAIRS_SQL + """
SELECT run_id, row_id, prediction, label, label - prediction AS difference FROM pairs"""

SQUARED_ERROR_SQL = "WITH" + _PAIRS_SQL + """
SELECT run_id, count(*) FILTER (WHERE ok) AS n_pairs, sum(err * err) FILTER (WHERE ok) AS sse
FROM usable GROUP BY run_id"""

RMSE_SQL = "WITH" + _PAIRS_SQL + """
SELECT run_id, count(*) FILTER (WHERE ok) AS n_pairs,
       sqrt(sum(err * err) FILTER (WHERE ok) / count(*) FILTER (WHERE ok)) AS rmse
FROM usable GROUP BY run_id"""

PREDICTIONS_CSV_SQL = """
SELECT run_id, prediction, label FROM (
  SELECT DISTINCT run_id, row_id, prediction, label FROM score_pairs
  WHERE prediction IS NOT NULL AND label IS NOT NULL)"""


SCORE_CALIBRATION_SQL = """
WITH usable AS (
  SELECT DISTINCT run_id, row_id, prediction + 0.0 AS prediction, label FROM score_pairs
  WHERE isfinite(prediction) AND isfinite(label)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction, row_id) - 1 AS r,
         count(*) OVER (PARTITION BY run_id) AS m FROM usable)
SELECT run_id, CAST(10 * r // m + 1 AS INTEGER) AS decile, count(*) AS n_pairs, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(label) AS mean_label
FROM ranked GROUP BY ALL"""
