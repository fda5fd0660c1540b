"""Exact silhouettes of k-means clusters, without comparing pairs of points.

The mean squared distance from a point to the points of a cluster is its squared
distance to their mean plus their own mean squared distance to it. So the count,
mean and spread of each cluster are all that a point has to be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators import kmeans
from trellis.session import ship_package


@dataclass
class Clusters:
    """A fitted model's centres with the points nearest to each of them."""

    centers: np.ndarray
    n: np.ndarray
    means: np.ndarray
    spread: np.ndarray  # sum of squared distances of a cluster's points to their mean

    def silhouettes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster and silhouette of each point. It is 0 for a cluster's only
        point, where there is no second cluster, and where all distances are 0."""
        own, _ = kmeans.nearest(x, self.centers)
        row = np.arange(len(x))
        with np.errstate(divide="ignore", invalid="ignore"):
            total = self.n * kmeans.squared_distances(x, self.means) + self.spread
            within = total[row, own] / (self.n[own] - 1)
            other = np.where(self.n > 0, total / self.n, np.inf)
            other[row, own] = np.inf
            between = other.min(axis=1)
            found = (between - within) / np.maximum(between, within)
        return own, np.where((self.n[own] > 1) & np.isfinite(found), found, 0.0)


def measured(points: DataFrame, models: kmeans.Models, by: str = "point_set") -> dict[str, Clusters]:
    """The clusters that ``points`` form around the centres of every model."""
    stats = kmeans.model_stats(points, models, by)
    found = {}
    for key, (_, ids, centers) in models.items():
        n, means, spread = np.zeros(len(ids)), centers.copy(), np.zeros(len(ids))
        for i, cluster in enumerate(ids):
            if (key, int(cluster)) in stats:
                n[i], sse, sums = stats[key, int(cluster)]
                means[i] = np.array(sums) / n[i]
                spread[i] = max(sse - n[i] * ((means[i] - centers[i]) ** 2).sum(), 0)
        found[key] = Clusters(centers, n, means, spread)
    return found


def mean_silhouettes(points: DataFrame, clusters: dict[str, Clusters], group_of: dict[str, str],
                     by: str = "point_set") -> dict[str, float]:
    """The mean silhouette of every model, from one pass over the points."""
    ship_package(points.sparkSession)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = dict.fromkeys(clusters, 0.0)
        for batch in batches:
            for group, rows in batch.groupby(by, sort=False):
                x = np.vstack(rows["features"].to_numpy())
                for key, own in clusters.items():
                    if group_of[key] == group:
                        total[key] += own.silhouettes(x)[1].sum()
        yield pd.DataFrame(total.items(), columns=["model", "total"])

    sums = (points.select(by, "features").mapInPandas(partial, "model string, total double")
            .groupBy("model").agg(F.sum("total").alias("total")))
    return {row["model"]: row["total"] / clusters[row["model"]].n.sum() for row in sums.collect()}


@dataclass
class ChosenClusters:
    """Outputs of :func:`choose_k`."""
    points: DataFrame  # line_id, <by>, k, cluster, silhouette
    by_k: DataFrame    # <by>, k, n_centers, mean_silhouette, chosen


def choose_k(points: DataFrame, ks: range, max_iterations: int = kmeans.MAX_ITERATIONS,
             seed: int = kmeans.DEFAULT_SEED, by: str = "point_set") -> ChosenClusters:
    """Cluster every group with each of ``ks`` centres and keep the fit with the largest
    mean silhouette; ties go to the smaller k. A group without two distinct points is
    one cluster (k = 1). ``points`` should be persisted by the caller."""
    spark = points.sparkSession
    groups = [row[by] for row in points.select(by).distinct().collect()]
    k_of = {f"{k}|{group}": k for group in groups for k in ks}
    group_of = {key: key.split("|", 1)[1] for key in k_of}
    clusters = measured(points, kmeans.fit_models(points, k_of, group_of, max_iterations, seed, by=by), by)
    # One cluster with points is no choice.
    clusters = {key: own for key, own in clusters.items() if (own.n > 0).sum() > 1}
    means = mean_silhouettes(points, clusters, group_of, by)
    best = {}
    for key in sorted(means, key=lambda key: (-means[key], k_of[key])):
        best.setdefault(group_of[key], key)
    chosen = {group: (k_of[key], clusters[key]) for group, key in best.items()}

    @F.pandas_udf("k int, cluster int, silhouette double")
    def placed(group: pd.Series, features: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"k": 1, "cluster": 0, "silhouette": 0.0}, index=group.index)
        for name, rows in features.groupby(group, sort=False):
            if name in chosen:
                k, own = chosen[name]
                cluster, silhouette = own.silhouettes(np.vstack(rows.to_numpy()))
                found.loc[rows.index, ["k", "cluster", "silhouette"]] = np.column_stack(
                    (np.full(len(rows), k), cluster, silhouette))
        return found.astype({"k": "int32", "cluster": "int32"})

    # Else the optimizer could repeat the call for each of its fields.
    near = placed.asNondeterministic()(by, "features")
    report = [(group_of[key], k_of[key], int((clusters[key].n > 0).sum()), float(mean), best[group_of[key]] == key)
              for key, mean in means.items()]
    return ChosenClusters(points.select("line_id", by, near.alias("near")).select("line_id", by, "near.*"),
                          spark.createDataFrame(report, f"{by} string, k int, n_centers int, mean_silhouette double, "
                                                        "chosen boolean"))
