"""Dataset (KEEL-style file) reports and the regression job over
``dataset_lines``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.draws import uniform_draw
from trellis.functions.vectors import dot
from trellis.operators import linear
from trellis.operators.splits import DEFAULT_SEED, is_training, split_counts as count_split
from trellis.session import fresh_scratch
from trellis.sources import keel
from trellis.sources.tables import read_table
from trellis.sources.text_files import numbered_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dataset_lines")


def row_key():
    """Split key of a dataset row: its file and line number."""
    return F.concat_ws(":", F.col("path"), F.col("line_no").cast("string"))


def dataset_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.route_sections(_lines(spark, tables_dir))


def dataset_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.attribute_table(_lines(spark, tables_dir))


def dataset_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.role_table(_lines(spark, tables_dir))


def dataset_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.dataset_rows(_lines(spark, tables_dir))


def dataset_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.header_check(_lines(spark, tables_dir))


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.catalog(_lines(spark, tables_dir))


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.normalize_rows(_lines(spark, tables_dir)).select("path", "line_no", "normalized")


def label_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keel.labelled_rows(_lines(spark, tables_dir)).select("path", "line_no", "features", "label")


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset with an ok header: n, xtx (mean x_i x_j, row-major) and
    xty (mean x_i y) of the normalised rows; null moments when n = 0."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    rows = keel.labelled_rows(lines, header)
    m = linear.moments(rows, "path")
    ok = header.where("ok").select("path")
    return (ok.join(m, "path", "left")
            .select("path", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "xtx", "xty"))


def linear_fit(spark: SparkSession, tables_dir: str,
               iterations: int = linear.ITERATIONS) -> DataFrame:
    """Weights per dataset fitted on all its valid rows: path, position, weight."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    rows = keel.labelled_rows(lines, header)
    weights = linear.fit_groups(rows, "path", iterations)
    return linear.weights_frame(weights, "path")


def linear_predict(spark: SparkSession, tables_dir: str,
                   iterations: int = linear.ITERATIONS) -> DataFrame:
    """Every valid row scored with its file's weights: path, line_no,
    prediction, label."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    rows = keel.labelled_rows(lines, header)
    weights = linear.fit_groups(rows, "path", iterations)
    return linear.predict(rows, "path", weights).select("path", "line_no", "prediction", "label")


def split_counts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per dataset with an ok header: rows sent to training and to test."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    rows = keel.labelled_rows(lines, header)
    counts = count_split(rows, row_key(), "path", seed)
    return (header.where("ok").select("path").join(counts, "path", "left")
            .select("path", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test")))


@dataclass
class RegressionResult:
    """Outputs of :func:`run_regression`."""
    predictions: DataFrame   # path, line_no, prediction, label, difference (test rows)
    files: DataFrame         # path, ok, problem, n_train, n_test, rmse, header_ok
    malformed: DataFrame     # path, line_no, line_id, value: data lines that are not rows
    weights: DataFrame       # path, w, problem
    rows: DataFrame          # path, split, features, label, prediction (null in training)


def run_regression(spark: SparkSession, lines: DataFrame, iterations: int = linear.ITERATIONS,
                   seed: int = DEFAULT_SEED) -> RegressionResult:
    """Load each dataset file, normalise by its declared bounds, split about
    80/20, fit least squares by gradient steps on the training part and
    score the test part.

    Files with header errors are rejected with the reason; malformed data
    lines are set aside; a file without training rows, or whose weights
    diverge, fails on its own while the others complete."""
    header = keel.header_summary(lines)
    data = keel.data_lines(lines, header)
    malformed = data.where(~F.col("row_ok")).select("path", "line_no", "line_id", "value")
    labelled = keel.labelled_rows(lines, header).withColumn("train", is_training(row_key(), seed))
    weights = linear.fit_groups(labelled.where("train"), "path", iterations, tolerate=True)
    test = labelled.where(~F.col("train"))
    predictions = linear.predict(test, "path", weights).select(
        "path", "line_no", "prediction", "label", (F.col("label") - F.col("prediction")).alias("difference"))
    counts = labelled.groupBy("path").agg(F.count_if("train").alias("n_train"),
                                          F.count_if(~F.col("train")).alias("n_test"))
    errors = predictions.groupBy("path").agg(F.sqrt(F.avg(F.col("difference") ** 2)).alias("rmse"))
    n_train = F.coalesce("n_train", F.lit(0)).cast("long")
    problem = (F.when(~F.col("ok"), F.col("header_problem")).when(n_train == 0, F.lit("no training rows"))
               .otherwise(F.col("problem")))
    files = (header.select("path", "ok", F.col("problem").alias("header_problem"))
             .join(counts, "path", "left").join(weights.select("path", "problem"), "path", "left")
             .join(errors, "path", "left")
             .select("path", problem.isNull().alias("ok"), problem.alias("problem"), n_train.alias("n_train"),
                     F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "rmse",
                     F.col("ok").alias("header_ok")))
    scored = (labelled.join(weights.select("path", "w"), "path", "left")
              .select("path", F.when(F.col("train"), "train").otherwise("test").alias("split"), "features", "label",
                      F.when(~F.col("train"), dot(F.col("w"), F.col("features"))).alias("prediction")))
    return RegressionResult(predictions, files, malformed, weights, scored)


def save_regression(result: RegressionResult, out_dir: str) -> DataFrame:
    """Write ``predictions``, ``files`` (the report) and ``malformed`` as tables below
    ``out_dir``, which must not hold them yet. Returns the written predictions."""
    for name in ("files", "malformed", "predictions"):
        getattr(result, name).write.parquet(f"{out_dir}/{name}")
    return result.predictions.sparkSession.read.parquet(f"{out_dir}/predictions")


def regression_job(spark: SparkSession, tables_dir: str, iterations: int = linear.ITERATIONS,
                   out_dir: str | None = None) -> DataFrame:
    """Train and test on each file of the ``dataset_lines`` table. Returns the
    held-out residuals; the malformed rows and the report per file, with the
    reason for each that failed, lie beside them in ``out_dir``."""
    result = run_regression(spark, _lines(spark, tables_dir), iterations)
    return save_regression(result, out_dir or fresh_scratch(spark, "regression"))


def regress_text_files(spark: SparkSession, folder: str, out_dir: str,
                       iterations: int = linear.ITERATIONS) -> DataFrame:
    """The regression job on a folder of dataset files: ``path``, ``split``, ``features``,
    ``label`` and ``prediction`` (of test rows) of every valid row.

    The report per file, the malformed rows and the residuals lie beside them in ``out_dir``."""
    result = run_regression(spark, numbered_lines(spark, folder), iterations)
    save_regression(result, out_dir)
    result.rows.write.parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def regression_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5,
                                iterations: int = linear.ITERATIONS, seed: int = DEFAULT_SEED,
                                out_dir: str | None = None) -> DataFrame:
    """Every valid row with its fold and a prediction by weights that have not seen
    the fold: line_id, path, fold, prediction, label.

    The RMSE per file and fold, and per file over all folds (fold null), lies
    beside it in ``out_dir``, as the table ``rmse``."""
    out_dir = out_dir or fresh_scratch(spark, "cross-validation")
    fold = F.floor(uniform_draw(row_key(), seed) * folds).cast("int")
    rows = keel.labelled_rows(_lines(spark, tables_dir)).withColumn("fold", fold)
    scored = linear.cross_validate(rows, "path", "fold", folds, iterations)
    scored.select("line_id", "path", "fold", "prediction", "label").write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    error = F.col("label") - F.col("prediction")
    (predictions.rollup("path", "fold").agg(F.grouping("path").alias("all"), F.count("prediction").alias("n"),
                                            F.sqrt(F.avg(error * error)).alias("rmse"))
     .where("all = 0").drop("all").write.parquet(f"{out_dir}/rmse"))
    return predictions


def attribute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared domain and found values of every attribute."""
    return keel.attribute_profile(_lines(spark, tables_dir))


def attribute_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each normalised attribute moves its file's target, and how surely:
    path, position (0 is the intercept), n, weight, std_error, r2.

    Every file with an ok header has its rows; the figures are null if it has too few
    valid rows or attributes that depend on each other."""
    lines = _lines(spark, tables_dir)
    header = keel.header_summary(lines)
    fits = linear.fit_exactly(keel.labelled_rows(lines, header), "path")
    positions = header.where("ok").select("path", F.explode(F.expr("sequence(0, int(n_attributes) - 1)")).alias("position"))
    return (positions.join(fits, "path", "left")
            .select("path", "position", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.get("w", F.col("position")).alias("weight"),
                    F.get("std_error", F.col("position")).alias("std_error"), "r2"))


def dataset_rmse_report(spark: SparkSession, tables_dir: str,
                        iterations: int = linear.ITERATIONS) -> DataFrame:
    """Per dataset file: whether its header is ok, training and test counts
    and the held-out RMSE."""
    files = run_regression(spark, _lines(spark, tables_dir), iterations).files
    return files.select("path", F.col("header_ok").alias("ok"), "n_train", "n_test", "rmse")


# -- reference SQL (DuckDB, over a `dataset_lines` view) --------------------------

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_HEADER_SQL = r"""
attr_lines AS (
  SELECT path, line_no, value,
         CASE WHEN starts_with(value, '@attribute ') THEN substr(value, 12) ELSE substr(value, 11) END AS rest,
         contains(value, '{') AS is_set,
         NOT contains(value, '{') AND contains(value, '[') AS is_range
  FROM dataset_lines WHERE starts_with(value, '@attribute')),
attr_parsed AS (
  SELECT *,
         CASE WHEN is_set THEN 'set' WHEN is_range THEN 'range' ELSE 'none' END AS kind,
         CASE WHEN is_set THEN split_part(rest, '{', 1)
              WHEN is_range THEN split_part(rest, '[', 1) ELSE rest END AS raw_name,
         CASE WHEN is_set AND regexp_matches(value, '\{[^}]*\}') THEN regexp_extract(value, '\{([^}]*)\}', 1)
              WHEN is_range AND regexp_matches(value, '\[[^\]]*\]') THEN regexp_extract(value, '\[([^\]]*)\]', 1)
         END AS inner_text
  FROM attr_lines),
attr_nums AS (
  SELECT *, list_transform(string_split(inner_text, ','), lambda s:
              CASE WHEN regexp_full_match(trim(s, ' '), '@DEC@') AND isfinite(CAST(trim(s, ' ') AS DOUBLE))
                   THEN CAST(trim(s, ' ') AS DOUBLE) END) AS nums
  FROM attr_parsed),
attributes AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS position,
         list_filter(string_split(raw_name, ' '), lambda w: w <> '')[1] AS name, raw_name, kind,
         CASE WHEN inner_text IS NOT NULL AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL))
              THEN nums END AS domain
  FROM attr_nums),
bounds AS (SELECT *, list_min(domain) AS lo, list_max(domain) AS hi FROM attributes),
headers AS (
  SELECT p.path, count(b.position) AS n_attributes,
         count(b.position) > 0 AND coalesce(bool_and(b.domain IS NOT NULL), true) AS usable,
         count(b.position) > 0 AND coalesce(bool_and(b.domain IS NOT NULL AND b.lo < b.hi), true) AS ok,
         list(b.lo ORDER BY b.position) FILTER (WHERE b.position IS NOT NULL) AS los,
         list(b.hi ORDER BY b.position) FILTER (WHERE b.position IS NOT NULL) AS his
  FROM (SELECT DISTINCT path FROM dataset_lines) p LEFT JOIN bounds b USING (path)
  GROUP BY p.path),
data AS (
  SELECT d.path, d.line_no, d.value,
         list_transform(string_split(regexp_replace(d.value, ',+$', ''), ','), lambda s:
           CASE WHEN regexp_full_match(trim(s, ' '), '@DEC@') AND isfinite(CAST(trim(s, ' ') AS DOUBLE))
                THEN CAST(trim(s, ' ') AS DOUBLE) END) AS vals
  FROM dataset_lines d WHERE NOT starts_with(d.value, '@')),
checked AS (
  SELECT d.*, h.usable, h.ok, h.los, h.his, h.n_attributes,
         list_bool_and(list_transform(d.vals, lambda x: x IS NOT NULL)) AND len(d.vals) = h.n_attributes AS row_ok
  FROM data d JOIN headers h USING (path)),
normalized AS (
  SELECT path, line_no,
         list_transform(range(1, len(vals) + 1), lambda i: (vals[i] - los[i]) / (his[i] - los[i])) AS nv
  FROM checked WHERE ok AND row_ok)""".replace("@DEC@", _DEC)

DATASET_SECTIONS_SQL = """
SELECT line_id, path, line_no,
       CASE WHEN starts_with(value, '@attribute') THEN 'attribute'
            WHEN starts_with(value, '@inputs') THEN 'inputs'
            WHEN starts_with(value, '@outputs') THEN 'outputs' ELSE 'data' END AS section, value
FROM dataset_lines
WHERE NOT starts_with(value, '@') OR starts_with(value, '@attribute')
   OR starts_with(value, '@inputs') OR starts_with(value, '@outputs')"""

DATASET_ATTRIBUTES_SQL = "WITH" + _HEADER_SQL + """
SELECT path, position, name, raw_name, kind, domain, lo, hi FROM bounds"""

DATASET_ROLES_SQL = """
WITH roles AS (
  SELECT path, line_no,
         CASE WHEN starts_with(value, '@inputs ') THEN 'inputs' ELSE 'outputs' END AS role,
         string_split(CASE WHEN starts_with(value, '@inputs ') THEN substr(value, 9)
                           ELSE substr(value, 10) END, ', ') AS names
  FROM dataset_lines
  WHERE starts_with(value, '@inputs ') OR starts_with(value, '@outputs ')),
named AS (
  SELECT path, role, line_no, unnest(names) AS name, generate_subscripts(names, 1) AS k FROM roles)
SELECT path, role,
       CAST(row_number() OVER (PARTITION BY path, role ORDER BY line_no, k) AS INTEGER) AS position, name
FROM named"""

DATASET_ROWS_SQL = "WITH" + _HEADER_SQL + """
SELECT path, line_no, vals FROM checked WHERE usable AND row_ok"""

DATASET_HEADER_OK_SQL = "WITH" + _HEADER_SQL + """
SELECT path, CAST(n_attributes AS INTEGER) AS n_attributes, ok FROM headers"""

DATASET_CATALOG_SQL = "WITH" + _HEADER_SQL + """,
rel AS (
  SELECT path, arg_min(substr(value, 11), line_no) AS relation
  FROM dataset_lines WHERE starts_with(value, '@relation ') GROUP BY path),
role_counts AS (
  SELECT path,
         sum(CASE WHEN starts_with(value, '@inputs ') THEN len(string_split(substr(value, 9), ', ')) ELSE 0 END) AS n_inputs,
         sum(CASE WHEN starts_with(value, '@outputs ') THEN len(string_split(substr(value, 10), ', ')) ELSE 0 END) AS n_outputs,
         count(*) FILTER (WHERE NOT starts_with(value, '@')) AS n_data_lines
  FROM dataset_lines GROUP BY path),
valid AS (SELECT path, count(*) FILTER (WHERE row_ok) AS n_valid_rows FROM checked GROUP BY path)
SELECT h.path, rel.relation, h.n_attributes, CAST(rc.n_inputs AS BIGINT) AS n_inputs,
       CAST(rc.n_outputs AS BIGINT) AS n_outputs, rc.n_data_lines,
       coalesce(v.n_valid_rows, 0) AS n_valid_rows, rc.n_data_lines - coalesce(v.n_valid_rows, 0) AS n_malformed
FROM headers h JOIN role_counts rc USING (path) LEFT JOIN rel USING (path) LEFT JOIN valid v USING (path)"""

MINMAX_NORMALIZE_SQL = "WITH" + _HEADER_SQL + """
SELECT path, line_no, nv AS normalized FROM normalized"""

LABEL_FEATURES_SQL = "WITH" + _HEADER_SQL + """
SELECT path, line_no, nv[1:len(nv) - 1] AS features, nv[len(nv)] AS label FROM normalized"""

FEATURE_MOMENTS_SQL = "WITH" + _HEADER_SQL + """,
xy AS (SELECT path, nv[1:len(nv) - 1] AS x, nv[len(nv)] AS y, len(nv) - 1 AS d FROM normalized),
cells AS (
  SELECT path, i, j, avg(x[i] * x[j]) AS m
  FROM xy, range(1, 64) AS a(i), range(1, 64) AS b(j) WHERE i <= d AND j <= d GROUP BY ALL),
xtx AS (SELECT path, list(m ORDER BY i, j) AS xtx FROM cells GROUP BY path),
xty AS (
  SELECT path, list(m ORDER BY i) AS xty FROM (
    SELECT path, i, avg(x[i] * y) AS m FROM xy, range(1, 64) AS a(i) WHERE i <= d GROUP BY ALL)
  GROUP BY path),
n AS (SELECT path, count(*) AS n FROM xy GROUP BY path)
SELECT h.path, coalesce(n.n, 0) AS n, xtx.xtx, xty.xty
FROM headers h LEFT JOIN n USING (path) LEFT JOIN xtx USING (path) LEFT JOIN xty USING (path)
WHERE h.ok"""

SPLIT_COUNTS_SQL = "WITH" + _HEADER_SQL + """,
drawn AS (
  SELECT path, ('0x' || substr(md5('42:' || path || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT
               / 4294967296e0 < 0.8e0 AS train
  FROM normalized)
SELECT h.path, count(*) FILTER (WHERE d.train) AS n_train, count(*) FILTER (WHERE NOT d.train) AS n_test
FROM headers h LEFT JOIN drawn d USING (path) WHERE h.ok GROUP BY h.path"""


ATTRIBUTE_PROFILE_SQL = "WITH" + _HEADER_SQL + """,
valid AS (SELECT path, unnest(vals) AS v, generate_subscripts(vals, 1) AS position FROM checked WHERE row_ok)
SELECT b.path, b.position, b.name, b.lo, b.hi, count(v.v) AS n_rows,
       CASE WHEN b.lo IS NOT NULL THEN count(v.v) FILTER (WHERE v.v < b.lo OR v.v > b.hi OR
            (b.kind = 'set' AND NOT list_contains(b.domain, v.v))) END AS n_outside,
       min(v.v) AS min_value, max(v.v) AS max_value, avg(v.v) AS mean_value
FROM bounds b LEFT JOIN valid v USING (path, position)
GROUP BY b.path, b.position, b.name, b.lo, b.hi, b.kind, b.domain"""
