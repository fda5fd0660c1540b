"""Point-set reports and the clustering job over ``point_lines`` and
``centroids``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.operators import kmeans, silhouette
from trellis.session import fresh_scratch, stored
from trellis.sources.points import (classify_points, load_vectors, malformed_lines,
                                    set_widths, tokenize_points)
from trellis.sources.tables import read_table
from trellis.sources.text_files import numbered_lines

DEFAULT_K = 5


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_vectors(read_table(spark, tables_dir, "point_lines"))


def _centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "centroids")


def vector_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid point lines parsed into vectors."""
    return load_vectors(read_table(spark, tables_dir, "point_lines"))


def malformed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lines that cannot be read as a vector of their set's width."""
    return malformed_lines(read_table(spark, tables_dir, "point_lines"))


def point_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point set: line counts, width and per-dimension min, max, mean.

    The largest width fixes how many
    per-dimension aggregates are needed; counts and statistics then come
    from a single aggregation over the classified lines."""
    lines = read_table(spark, tables_dir, "point_lines")
    widths = stored(set_widths(tokenize_points(lines)), "widths")
    classified = classify_points(lines, widths)
    wmax = widths.agg(F.max("width")).first()[0] or 0
    valid = F.col("valid")
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"),
            F.max(F.when(valid, F.col("width"))).alias("width")]
    for i in range(wmax):
        xi = F.when(valid, F.try_element_at(x, F.lit(i + 1)))
        aggs += [F.min(xi).alias(f"_mn{i}"), F.max(xi).alias(f"_mx{i}"), F.avg(xi).alias(f"_av{i}")]
    stats = classified.groupBy("point_set").agg(*aggs)
    w = F.col("width")

    def arr(prefix: str):
        if not wmax:
            return F.lit(None).cast("array<double>")
        return F.slice(F.array(*[F.col(f"{prefix}{i}") for i in range(wmax)]), 1, w)

    return stats.select("point_set", "n_lines", "n_valid",
                        (F.col("n_lines") - F.col("n_valid")).alias("n_malformed"),
                        w.cast("int").alias("width"),
                        arr("_mn").alias("min_values"), arr("_mx").alias("max_values"),
                        arr("_av").alias("mean_values"))


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest given centre of every valid point."""
    return (kmeans.assign(_points(spark, tables_dir), _centroids(spark, tables_dir))
            .select("line_id", "point_set", "cluster", "sq_dist"))


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point set with centres: n_points and cost to the given centres."""
    assigned = kmeans.assign(_points(spark, tables_dir), _centroids(spark, tables_dir))
    costs = assigned.groupBy("point_set").agg(F.count(F.lit(1)).alias("n_points"),
                                              F.sum("sq_dist").alias("cost"))
    sets = read_table(spark, tables_dir, "centroids").select("point_set").distinct()
    return (sets.join(costs, "point_set", "left")
            .select("point_set", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


def kmeans_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given centre: n_points and sse, empty clusters included."""
    assigned = kmeans.assign(_points(spark, tables_dir), _centroids(spark, tables_dir))
    stats = assigned.groupBy("point_set", "cluster").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("sq_dist").alias("sse"))
    given = read_table(spark, tables_dir, "centroids").select("point_set", "cluster")
    return (given.join(stats, ["point_set", "cluster"], "left")
            .select("point_set", "cluster",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse")))


def kmeans_farthest_points(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n valid points of each set farthest from their nearest centre."""
    assigned = kmeans.assign(_points(spark, tables_dir), _centroids(spark, tables_dir))
    return kmeans.farthest(assigned, n)


def kmeans_lloyd_steps(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Given centres refined by exactly ``rounds`` Lloyd rounds."""
    return kmeans.lloyd_from_table(_points(spark, tables_dir),
                                   read_table(spark, tables_dir, "centroids"), rounds)


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
               max_iterations: int = kmeans.MAX_ITERATIONS,
               seed: int = kmeans.DEFAULT_SEED) -> DataFrame:
    """k-means per point set: centres found, their sizes and the set's cost."""
    points = _points(spark, tables_dir).select("line_id", "point_set", "features") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = kmeans.fit(points, k, max_iterations, seed)
        return kmeans.report_frame(spark, points, models).select(
            "point_set", "cluster", "center", "n_points", "cost")
    finally:
        points.unpersist()


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str, k_max: int = 10,
                     max_iterations: int = kmeans.MAX_ITERATIONS,
                     seed: int = kmeans.DEFAULT_SEED) -> DataFrame:
    """Per point set and k in 1..k_max: centres found and the clustering
    cost, to help choose k (look for the elbow).

    Every (point set, k) pair is its own model."""
    points = _points(spark, tables_dir).select("line_id", "point_set", "features") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sets = [r["point_set"] for r in points.select("point_set").distinct().collect()]
        k_of = {f"{k}|{s}": k for s in sets for k in range(1, k_max + 1)}
        group_of = {key: key.split("|", 1)[1] for key in k_of}
        models = kmeans.fit_models(points, k_of, group_of, max_iterations, seed)
        report = kmeans.report_frame(spark, points, models).collect()
    finally:
        points.unpersist()
    per: dict = {}
    for r in report:
        per.setdefault(r["model"], [r["point_set"], 0, r["cost"]])[1] += 1
    rows = [(s, k_of[m], n, cost) for m, (s, n, cost) in per.items()]
    schema = T.StructType([T.StructField("point_set", T.StringType()),
                           T.StructField("k", T.IntegerType()),
                           T.StructField("n_centers", T.IntegerType()),
                           T.StructField("cost", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


@dataclass
class ClusteringResult:
    """Outputs of :func:`run_clustering`."""
    assignments: DataFrame   # line_id, path, point_set, features, cluster, center, sq_dist
    malformed: DataFrame     # line_id, point_set, path, line_no, value, reason
    centers: DataFrame       # point_set, cluster, center, n_points, cost
    n_centers: dict          # point_set -> number of centres found
    cost: dict               # point_set -> sum of sq_dist


def run_clustering(spark: SparkSession, lines: DataFrame, k: int = DEFAULT_K,
                   max_iterations: int = kmeans.MAX_ITERATIONS,
                   seed: int = kmeans.DEFAULT_SEED) -> ClusteringResult:
    """Parse point lines, quarantine malformed ones, fit k-means per point
    set, assign every valid point to a centre and report the cost.

    Points are cached while the models are fitted, and released before this returns."""
    classified = classify_points(lines)
    points = (classified.where("valid").select("line_id", "path", "point_set", "features")
              .persist(StorageLevel.MEMORY_AND_DISK))
    malformed = (classified.where(~F.col("valid"))
                 .select("line_id", "point_set", "path", "line_no", "value", "reason"))
    try:
        models = kmeans.fit(points, k, max_iterations, seed)
        report = kmeans.report_frame(spark, points, models)
        rows = report.collect()
    finally:
        points.unpersist()
    centers = spark.createDataFrame(
        [(r["point_set"], r["cluster"], r["center"]) for r in rows],
        "point_set string, cluster int, center array<double>")
    assignments = (kmeans.assign_models(points, models)
                   .join(F.broadcast(centers), ["point_set", "cluster"])
                   .select("line_id", "path", "point_set", "features", "cluster", "center", "sq_dist"))
    n_centers: dict = {}
    cost: dict = {}
    for r in rows:
        n_centers[r["point_set"]] = n_centers.get(r["point_set"], 0) + 1
        cost[r["point_set"]] = r["cost"]
    return ClusteringResult(assignments, malformed,
                            spark.createDataFrame(rows, report.schema).select(
                                "point_set", "cluster", "center", "n_points", "cost"),
                            n_centers, cost)


def save_clustering(result: ClusteringResult, out_dir: str) -> DataFrame:
    """Write ``assignments``, ``malformed`` and ``centers`` as tables below
    ``out_dir``, which must not hold them yet. Returns the written assignments."""
    for name in ("centers", "malformed", "assignments"):
        getattr(result, name).write.parquet(f"{out_dir}/{name}")
    return result.assignments.sparkSession.read.parquet(f"{out_dir}/assignments")


def clustering_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                   max_iterations: int = kmeans.MAX_ITERATIONS, out_dir: str | None = None) -> DataFrame:
    """Cluster the ``point_lines`` table. Returns the assignments; the malformed
    lines and the centres with their costs lie beside them in ``out_dir``."""
    result = run_clustering(spark, read_table(spark, tables_dir, "point_lines"), k, max_iterations)
    return save_clustering(result, out_dir or fresh_scratch(spark, "clustering")).select(
        "line_id", "point_set", "cluster", "center", "sq_dist")


def kmeans_assign_fitted(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                         max_iterations: int = kmeans.MAX_ITERATIONS) -> DataFrame:
    """Every valid point with its nearest fitted centre and the cost of its set's
    fit, so that a fit can be checked against its own points."""
    result = run_clustering(spark, read_table(spark, tables_dir, "point_lines"), k, max_iterations)
    costs = result.centers.select("point_set", "cost").distinct()
    # One row per set; broadcast, so that a set's points don't move to one task.
    return result.assignments.join(F.broadcast(costs), "point_set").select(
        "line_id", "point_set", "cluster", "center", "sq_dist", "cost")


def kmeans_choose_k(spark: SparkSession, tables_dir: str, ks: range = range(2, 11),
                    max_iterations: int = kmeans.MAX_ITERATIONS, out_dir: str | None = None) -> DataFrame:
    """Every valid point with the number of clusters that suits its set best, its
    cluster and its silhouette. The mean silhouettes of all ``ks`` lie beside the result in
    ``out_dir``, as the table ``by_k``."""
    out_dir = out_dir or fresh_scratch(spark, "choose-k")
    points = (_points(spark, tables_dir).select("line_id", "point_set", "features")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        chosen = silhouette.choose_k(points, ks, max_iterations)
        chosen.by_k.write.parquet(f"{out_dir}/by_k")
        chosen.points.write.parquet(f"{out_dir}/points")
    finally:
        points.unpersist()
    return spark.read.parquet(f"{out_dir}/points")


def cluster_text_files(spark: SparkSession, folder: str, out_dir: str, k: int = DEFAULT_K,
                       max_iterations: int = kmeans.MAX_ITERATIONS) -> DataFrame:
    """Cluster text files of points: ``path``, ``point_set``, ``features``, ``cluster``,
    ``center`` and ``sq_dist`` of every valid line.

    The files of one subfolder are one point set and bear the subfolder's name ('' for
    files in ``folder`` itself). The tables in ``out_dir`` name it by its path,
    since subfolders of different parents can share a name."""
    lines = numbered_lines(spark, folder).withColumn("point_set", F.regexp_extract("path", "^(.*)/", 1))
    saved = save_clustering(run_clustering(spark, lines, k, max_iterations), out_dir)
    return saved.select("path", F.substring_index("point_set", "/", -1).alias("point_set"), "features", "cluster",
                        "center", "sq_dist")


# -- reference SQL (DuckDB, over `point_lines` and `centroids` views) --------------

_POINTS_SQL = r"""
cleaned AS (
  SELECT *, string_split(regexp_replace(value, ' *(\r *)?$', ''), ' ') AS toks FROM point_lines),
parsed AS (
  SELECT *, len(toks) AS n_tok,
         list_bool_and(list_transform(toks, lambda x:
             regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(x AS DOUBLE)))) AS numeric
  FROM cleaned),
widths AS (
  SELECT point_set, arg_max(n_tok, cnt * 100000 - n_tok) AS width
  FROM (SELECT point_set, n_tok, count(*) AS cnt FROM parsed WHERE numeric GROUP BY ALL)
  GROUP BY point_set),
points AS (
  SELECT p.line_id, p.point_set, p.path, p.line_no,
         list_transform(p.toks, lambda x: CAST(x AS DOUBLE)) AS features
  FROM parsed p JOIN widths w ON p.point_set = w.point_set AND p.numeric AND p.n_tok = w.width),
distances AS (
  SELECT p.line_id, p.point_set, c.cluster,
         list_sum(list_transform(range(1, len(p.features) + 1),
                  lambda i: (p.features[i] - c.center[i]) * (p.features[i] - c.center[i]))) AS sq_dist
  FROM points p JOIN centroids c ON p.point_set = c.point_set),
assigned AS (
  SELECT line_id, point_set, cluster, sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) AS k FROM distances)
  WHERE k = 1)"""

VECTOR_LOAD_SQL = "WITH" + _POINTS_SQL + """
SELECT line_id, point_set, path, line_no, features FROM points"""

MALFORMED_LINE_IDS_SQL = "WITH" + _POINTS_SQL + """
SELECT line_id, point_set, path, line_no, value FROM point_lines
WHERE line_id NOT IN (SELECT line_id FROM points)"""

KMEANS_ASSIGN_SQL = "WITH" + _POINTS_SQL + """
SELECT line_id, point_set, CAST(cluster AS INTEGER) AS cluster, sq_dist FROM assigned"""

KMEANS_COST_SQL = "WITH" + _POINTS_SQL + """
SELECT s.point_set, count(a.line_id) AS n_points, coalesce(sum(a.sq_dist), 0.0) AS cost
FROM (SELECT DISTINCT point_set FROM centroids) s LEFT JOIN assigned a USING (point_set)
GROUP BY ALL"""

KMEANS_CLUSTER_SIZES_SQL = "WITH" + _POINTS_SQL + """
SELECT c.point_set, CAST(c.cluster AS INTEGER) AS cluster, count(a.line_id) AS n_points,
       coalesce(sum(a.sq_dist), 0.0) AS sse
FROM centroids c LEFT JOIN assigned a ON a.point_set = c.point_set AND a.cluster = c.cluster
GROUP BY ALL"""

KMEANS_FARTHEST_SQL = "WITH" + _POINTS_SQL + """
SELECT point_set, rank, line_id, sq_dist FROM (
  SELECT point_set, CAST(row_number() OVER (PARTITION BY point_set ORDER BY sq_dist DESC, line_id)
                         AS INTEGER) AS rank, line_id, sq_dist FROM assigned)
WHERE rank <= 20"""

POINT_SET_SUMMARY_SQL = "WITH" + _POINTS_SQL + """,
dims AS (
  SELECT point_set, i, min(features[i]) AS mn, max(features[i]) AS mx, avg(features[i]) AS av
  FROM points, range(1, 200) AS r(i) WHERE i <= len(features) GROUP BY ALL),
stats AS (
  SELECT point_set, list(mn ORDER BY i) AS min_values, list(mx ORDER BY i) AS max_values,
         list(av ORDER BY i) AS mean_values FROM dims GROUP BY point_set),
counts AS (
  SELECT l.point_set, count(*) AS n_lines, count(p.line_id) AS n_valid
  FROM point_lines l LEFT JOIN points p USING (line_id) GROUP BY l.point_set)
SELECT c.point_set, c.n_lines, c.n_valid, c.n_lines - c.n_valid AS n_malformed,
       CAST(w.width AS INTEGER) AS width, s.min_values, s.max_values, s.mean_values
FROM counts c LEFT JOIN widths w USING (point_set) LEFT JOIN stats s USING (point_set)"""
