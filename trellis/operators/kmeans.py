"""Euclidean k-means per point set.

Points are ``(line_id, <group>, features)`` rows. A *model* is one set of
centres for one group (a point set); several models may share a group (for
example one per k). Spark's own k-means fits them; assignments, statistics and
exact Lloyd rounds cover all models in a single pass over the points.

Each task assigns its points to the nearest centre of every model of their
group with numpy (distances summed dimension by dimension, ties to the
lowest cluster index) and emits only per-cluster partial statistics: count,
squared error and coordinate sums. Spark shuffles and merges those partials
(a few rows per task), so a set holding a third of the points never lands
in one task, and only centres and their statistics reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.operators.vectors import merge_partials
from trellis.session import ship_package

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
INIT_STEPS = 5
DEFAULT_SEED = 42
FITS_AT_ONCE = 8

# model key -> (group, cluster ids sorted ascending, centres as an m x w array)
Models = dict


def make_models(centers: dict) -> Models:
    """{group: [center, ...]} as one model per group, clusters 0..m-1."""
    return {g: (g, np.arange(len(cs)), np.asarray(cs, dtype=float)) for g, cs in centers.items()}


def _by_group(models: Models) -> dict:
    out: dict = {}
    for key, (group, ids, cents) in models.items():
        out.setdefault(group, []).append((key, ids, cents))
    return out


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """n x m squared distances, summed over dimensions in order so that the
    rounding equals a left-to-right sum of squared differences."""
    d = np.zeros((x.shape[0], c.shape[0]))
    for j in range(x.shape[1]):
        diff = x[:, j:j + 1] - c[None, :, j]
        d += diff * diff
    return d


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest centre, its squared distance); ties go to the
    lowest index."""
    d = squared_distances(x, c)
    a = d.argmin(axis=1)
    return a, d[np.arange(len(a)), a]


def _group_batches(batches: Iterator[pd.DataFrame], by: str):
    for pdf in batches:
        if len(pdf) == 0:
            continue
        for group, sub in pdf.groupby(by, sort=False):
            yield group, sub


_STATS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
])


def _partial_stats(models: Models, by: str):
    grouped = _by_group(models)

    def run(batches):
        acc: dict = {}
        for group, sub in _group_batches(batches, by):
            specs = grouped.get(group)
            if not specs:
                continue
            x = np.vstack(sub["features"].to_numpy())
            for key, ids, cents in specs:
                a, sq = nearest(x, cents)
                m = len(ids)
                n = np.bincount(a, minlength=m)
                sse = np.bincount(a, weights=sq, minlength=m)
                sums = np.stack([np.bincount(a, weights=x[:, j], minlength=m)
                                 for j in range(x.shape[1])], axis=1)
                prev = acc.get(key)
                acc[key] = (n, sse, sums) if prev is None else \
                    (prev[0] + n, prev[1] + sse, prev[2] + sums)
        rows = []
        for key, (n, sse, sums) in acc.items():
            ids = models[key][1]
            for i in np.nonzero(n)[0]:
                rows.append((key, int(ids[i]), int(n[i]), float(sse[i]), sums[i].tolist()))
        if rows:
            yield pd.DataFrame(rows, columns=_STATS_SCHEMA.names)
    return run


def model_stats(points: DataFrame, models: Models, by: str = "point_set") -> dict:
    """{(model, cluster): (n_points, sse, sums)} for clusters with points."""
    ship_package(points.sparkSession)
    partial = points.select(by, "features").mapInPandas(_partial_stats(models, by), _STATS_SCHEMA)
    merged = merge_partials(partial, ["model", "cluster"], "sums", ["n_points", "sse"])
    return {(r["model"], r["cluster"]): (r["n_points"], r["sse"], r["sums"]) for r in merged.collect()}


# -- per-row assignment ----------------------------------------------------------------

_NEAREST_TYPE = "struct<cluster:int,sq_dist:double>"


def _nearest_udf(models: Models):
    grouped = {g: specs[0] for g, specs in _by_group(models).items()}

    def nearest_centre(groups: pd.Series, feats: pd.Series) -> pd.DataFrame:
        cluster = pd.array([None] * len(groups), dtype="Int32")
        dist = np.full(len(groups), np.nan)
        widths = feats.map(len)
        for (group, w), idx in groups.groupby([groups, widths], sort=False).groups.items():
            spec = grouped.get(group)
            if spec is None or w != spec[2].shape[1]:
                continue
            pos = groups.index.get_indexer(idx)
            a, sq = nearest(np.vstack(feats.iloc[pos].to_numpy()), spec[2])
            cluster[pos] = spec[1][a]
            dist[pos] = sq
        return pd.DataFrame({"cluster": cluster, "sq_dist": dist})

    # Marked non-deterministic so the optimizer neither duplicates the call
    # into inferred filters nor moves it below the filters that select
    # valid points.
    return F.pandas_udf(nearest_centre, _NEAREST_TYPE).asNondeterministic()


def assign_models(points: DataFrame, models: Models, by: str = "point_set") -> DataFrame:
    """Adds cluster and sq_dist to the nearest centre of the row's group
    (one model per group). Points of groups without centres are dropped."""
    ship_package(points.sparkSession)
    groups = sorted({g for g, _, _ in models.values()})
    near = _nearest_udf(models)(F.col(by), F.col("features"))
    cols = points.columns
    return (points.where(F.col(by).isin(groups))
            .select(*cols, near.alias("_near"))
            .select(*cols, F.col("_near.cluster").alias("cluster"),
                    F.col("_near.sq_dist").alias("sq_dist")))


def models_from_table(centroids: DataFrame, by: str = "point_set") -> Models:
    """Given centres (<by>, cluster, center) as one model per group, clusters
    sorted so that ties go to the lowest cluster."""
    rows = centroids.select(by, "cluster", "center").collect()
    per: dict = {}
    for r in rows:
        per.setdefault(r[by], []).append((r["cluster"], r["center"]))
    out = {}
    for g, cs in per.items():
        cs.sort(key=lambda t: t[0])
        out[g] = (g, np.array([c for c, _ in cs]), np.asarray([v for _, v in cs], dtype=float))
    return out


def assign(points: DataFrame, centroids: DataFrame, by: str = "point_set") -> DataFrame:
    """Nearest given centre per point: adds cluster and sq_dist."""
    return assign_models(points, models_from_table(centroids, by), by)


# -- Lloyd rounds ----------------------------------------------------------------------

def lloyd(points: DataFrame, models: Models, rounds: int, by: str = "point_set",
          tolerance: float | None = None) -> tuple[Models, int]:
    """Refine every model by up to ``rounds`` Lloyd rounds.

    A round assigns every point to its nearest centre and moves each centre
    to its points' mean; a centre without points stays. With a tolerance,
    rounds stop once no centre moves farther than it. ``points`` should be
    persisted by the caller. Returns (models, rounds run)."""
    models = dict(models)
    done = 0
    for _ in range(rounds):
        stats = model_stats(points, models, by)
        moved = 0.0
        new = {}
        for key, (group, ids, cents) in models.items():
            cents = cents.copy()
            for i, cid in enumerate(ids):
                s = stats.get((key, int(cid)))
                if s is None:
                    continue
                mean = np.asarray(s[2][:cents.shape[1]], dtype=float) / s[0]
                moved = max(moved, float(np.sqrt(np.sum((mean - cents[i]) ** 2))))
                cents[i] = mean
            new[key] = (group, ids, cents)
        models = new
        done += 1
        if tolerance is not None and moved <= tolerance:
            break
    return models, done


def report_frame(spark: SparkSession, points: DataFrame, models: Models, by: str = "point_set") -> DataFrame:
    """Per centre of every model: model, <by>, cluster, center, n_points, sse
    and cost (the model's total squared error)."""
    stats = model_stats(points, models, by)
    rows = []
    for key, (group, ids, cents) in models.items():
        cost = float(sum(stats.get((key, int(c)), (0, 0.0))[1] for c in ids))
        for i, cid in enumerate(ids):
            n, sse, _ = stats.get((key, int(cid)), (0, 0.0, None))
            rows.append((key, group, int(cid), [float(v) for v in cents[i]], int(n), float(sse), cost))
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField(by, T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("n_points", T.LongType()), T.StructField("sse", T.DoubleType()),
        T.StructField("cost", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


# -- fitting ---------------------------------------------------------------------------

def _centres(vectors: DataFrame, k: int, max_iterations: int, seed: int, tolerance: float,
             init_steps: int) -> np.ndarray:
    """Centres of Spark's k-means on the ``features`` vectors; for one centre, their mean."""
    if k == 1:
        mean = vectors.select(Summarizer.mean(F.col("features")).alias("mean")).first()["mean"]
        return mean.toArray()[None]
    fitted = KMeans(k=k, maxIter=max_iterations, seed=seed, tol=tolerance, initSteps=init_steps).fit(vectors)
    return np.array(fitted.clusterCenters())


def fit_models(points: DataFrame, k_of: dict, group_of: dict,
               max_iterations: int = MAX_ITERATIONS, seed: int = DEFAULT_SEED,
               tolerance: float = TOLERANCE, init_steps: int = INIT_STEPS,
               by: str = "point_set") -> Models:
    """Fit one k-means model per key of ``k_of`` on the points of its group
    (``group_of``).

    Several fits run at a time, since small groups leave executors idle. A model can
    end with fewer than k centres when its group has fewer distinct points.
    ``points`` should be persisted by the caller."""
    if any(k < 1 for k in k_of.values()):
        raise ValueError("k must be at least 1")
    vectors = points.select(by, array_to_vector("features").alias("features"))

    @inheritable_thread_target(points.sparkSession)
    def fit_one(key: str) -> tuple:
        own = vectors.where(F.col(by) == group_of[key])
        cents = _centres(own, k_of[key], max_iterations, seed, tolerance, init_steps)
        return group_of[key], np.arange(len(cents)), cents

    with ThreadPool(FITS_AT_ONCE) as pool:
        return dict(zip(k_of, pool.map(fit_one, k_of)))


def fit(points: DataFrame, k: int, max_iterations: int = MAX_ITERATIONS,
        seed: int = DEFAULT_SEED, tolerance: float = TOLERANCE,
        init_steps: int = INIT_STEPS, by: str = "point_set") -> Models:
    """Fit k-means with at most k centres on each group (one model per group,
    keyed by the group)."""
    groups = [r[by] for r in points.select(by).distinct().collect()]
    return fit_models(points, {g: k for g in groups}, {g: g for g in groups},
                      max_iterations, seed, tolerance, init_steps, by)


def farthest(assigned: DataFrame, n: int = 20, by: str = "point_set") -> DataFrame:
    """The n points of each group farthest from their nearest centre, ties
    by line_id: <by>, rank, line_id, sq_dist. The rank filter becomes a
    window group limit, so each task keeps n rows per group before the
    shuffle."""
    w = Window.partitionBy(by).orderBy(F.desc("sq_dist"), F.asc("line_id"))
    return (assigned.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select(by, "rank", "line_id", "sq_dist"))


def lloyd_from_table(points: DataFrame, centroids: DataFrame, rounds: int,
                     by: str = "point_set") -> DataFrame:
    """Exactly ``rounds`` Lloyd rounds from a centroid table, then the final
    assignment statistics. One row per centroid row: <by>, cluster, center,
    n_points, sse."""
    spark = points.sparkSession
    models = models_from_table(centroids, by)
    points = points.select("line_id", by, "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        final, _ = lloyd(points, models, rounds, by, None)
        return report_frame(spark, points, final, by).select(
            by, "cluster", "center", "n_points", "sse")
    finally:
        points.unpersist()
