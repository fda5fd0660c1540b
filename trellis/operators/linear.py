"""Least-squares linear regression by full-batch gradient descent.

With G = mean(x x^T) and b = mean(x y) over the training rows, the weights
follow w(0) = 0 and w(t) = w(t-1) - step * (G w(t-1) - b) / sqrt(t) for
t = 1..n: no intercept, regularisation or early stop. G and b are the only
data-dependent quantities, so training is one aggregation pass over the
data (per dataset) and the recurrence runs on the d x d moments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.vectors import dot
from trellis.operators.vectors import element, merge_partials
from trellis.session import ship_package

ITERATIONS = 100
STEP = 1.0
# A column counts as constant if it varies by less than this part of its mean, and
# columns as dependent if their correlation matrix has a smaller eigenvalue.
RESOLUTION = 1e-11
LEAST_EIGENVALUE = 1e-12


class DivergedError(ArithmeticError):
    """Gradient descent produced a NaN or infinite weight."""


def moment_sums(df: DataFrame, by: str, features: str = "features", label: str = "label") -> DataFrame:
    """Per group: n, d (feature count), sxx (d*d sums of x_i x_j, row-major)
    and sxy (d sums of x_i y).

    Each task multiplies its rows as one matrix per group and emits only the
    products' sums, so a group holding most rows is spread over all tasks."""
    ship_package(df.sparkSession)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict = {}
        for batch in batches:
            for key, rows in batch.groupby(by, sort=False):
                x, y = np.vstack(rows[features].to_numpy()), rows[label].to_numpy()
                n, sums = total.get(key, (0, 0.0))
                total[key] = n + len(y), sums + np.concatenate(((x.T @ x).ravel(), x.T @ y))
        if total:
            yield pd.DataFrame([(key, n, sums) for key, (n, sums) in total.items()], columns=[by, "n", "sums"])

    partials = df.select(by, features, label).mapInPandas(partial, f"{by} string, n long, sums array<double>")
    return _cut_sums(merge_partials(partials, [by], "sums", ["n"]), by)


def _cut_sums(df: DataFrame, by: str) -> DataFrame:
    # d features give d * d + d sums.
    d = F.floor(F.sqrt(F.size("sums"))).cast("int")
    return df.withColumn("d", d).select(by, "n", "d", F.slice("sums", 1, F.col("d") * F.col("d")).alias("sxx"),
                                        F.slice("sums", F.col("d") * F.col("d") + 1, F.col("d")).alias("sxy"))


def _as_moments(df: DataFrame, by: str) -> DataFrame:
    return _means(_cut_sums(df, by), by)


def moments(df: DataFrame, by: str, features: str = "features", label: str = "label") -> DataFrame:
    """Per group: n, xtx (mean x_i x_j, row-major) and xty (mean x_i y)."""
    return _means(moment_sums(df, by, features, label), by)


def _means(sums: DataFrame, by: str) -> DataFrame:
    n = F.col("n")
    return sums.select(by, "n",
                       F.transform("sxx", lambda v: v / n).alias("xtx"),
                       F.transform("sxy", lambda v: v / n).alias("xty"))


def gradient_descent(xtx: np.ndarray, xty: np.ndarray, iterations: int = ITERATIONS,
                     step: float = STEP) -> np.ndarray:
    """Run the weight recurrence on the moments; raise on a non-finite weight."""
    w = np.zeros(len(xty))
    for t in range(1, iterations + 1):
        w = w - step * (xtx @ w - xty) / math.sqrt(t)
        if not np.all(np.isfinite(w)):
            raise DivergedError(f"weights became non-finite at step {t}")
    return w


def fit_groups(df: DataFrame, by: str, iterations: int = ITERATIONS, step: float = STEP,
               features: str = "features", label: str = "label", tolerate: bool = False) -> DataFrame:
    """Weights fitted on all rows of each group: <by>, w, problem.

    The recurrence runs on the executors, on one row of moments per group. A
    group whose weights diverge fails the job; with ``tolerate`` it gets null
    weights and the problem instead."""
    return descend_groups(moments(df, by, features, label), by, iterations, step, tolerate)


def descend_groups(found: DataFrame, by: str, iterations: int = ITERATIONS, step: float = STEP,
                   tolerate: bool = False) -> DataFrame:
    """:func:`fit_groups` on moments that are known already."""

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, xtx, xty in zip(batch[by], batch["xtx"], batch["xty"]):
                try:
                    w = gradient_descent(np.reshape(xtx, (len(xty), len(xty))), xty, iterations, step)
                    rows.append((key, w, None))
                except DivergedError as e:
                    if not tolerate:
                        raise
                    rows.append((key, None, f"training diverged: {e}"))
            yield pd.DataFrame(rows, columns=[by, "w", "problem"])

    return (found.select(by, "xtx", "xty")
            .mapInPandas(descend, f"{by} string, w array<double>, problem string"))


def cross_validate(df: DataFrame, by: str, fold: str, folds: int, iterations: int = ITERATIONS,
                   features: str = "features", label: str = "label") -> DataFrame:
    """Adds ``prediction`` with weights fitted on the rows of the group's other folds
    (``fold`` is from 0 to ``folds`` - 1); null if there are none, or if their weights diverge.

    One pass over the data gives the moments of every fold, and those of the other folds
    add up to a fold's training moments."""
    part = F.concat_ws("|", fold, by)
    own = moment_sums(df.withColumn("_part", part), "_part", features, label)
    others = own.select(
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)),
                           lambda f: f != F.substring_index("_part", "|", 1).cast("int"))).alias("_fold"),
        F.expr("substr(_part, locate('|', _part) + 1)").alias("_by"), "n", F.concat("sxx", "sxy").alias("sums"))
    training = merge_partials(others.select(F.concat_ws("|", "_fold", "_by").alias("_part"), "n", "sums"),
                              ["_part"], "sums", ["n"])
    weights = descend_groups(_as_moments(training, "_part"), "_part", iterations, tolerate=True)
    return (df.withColumn("_part", part).join(weights.select("_part", "w"), "_part", "left")
            .withColumn("prediction", dot(F.col("w"), F.col(features))).drop("_part", "w"))


def least_squares(n: int, means: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """Weights (intercept first), their standard errors and r2 of an ordinary least
    squares fit; r2 is None for a constant label.

    ``means`` are those of the features and then the label, ``products`` the sums of
    products of their differences from them. None if the rows are too few or the
    weights are not unique."""
    d = len(means) - 1
    spread = np.sqrt(np.diag(products) / max(n, 1))
    constant = spread <= RESOLUTION * np.abs(means)
    if n <= d + 1 or constant[:d].any():
        return None
    size = np.sqrt(np.diag(products)[:d])
    correlations = products[:d, :d] / np.outer(size, size)
    if d and np.linalg.eigvalsh(correlations)[0] <= LEAST_EIGENVALUE:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(size, size)
    slopes = np.zeros(d) if constant[d] else inverse @ products[:d, d]
    total = 0.0 if constant[d] else products[d, d]
    error = max(total - slopes @ products[:d, d], 0.0)
    variances = np.concatenate(([1 / n + means[:d] @ inverse @ means[:d]], np.diag(inverse)))
    weights = np.concatenate(([means[d] - slopes @ means[:d]], slopes))
    return weights, np.sqrt(variances * error / (n - d - 1)), None if constant[d] else 1 - error / total


def fit_exactly(df: DataFrame, by: str, features: str = "features", label: str = "label") -> DataFrame:
    """Ordinary least squares with an intercept on each group: <by>, n, w (intercept
    first), std_error, r2. They are null where :func:`least_squares` finds no unique fit.

    A first pass over the data takes means and a second one the products of the differences
    from them, which stay exact where a column hardly varies."""
    values = df.select(by, F.concat(F.col(features), F.array(label)).alias("values"), F.lit(1.0).alias("one"))
    means = moments(values, by, "values", "one").select(by, F.col("xty").alias("means"))
    apart = F.zip_with("values", "means", lambda value, mean: value - mean)
    products = moment_sums(values.join(means, by).withColumn("values", apart), by, "values", "one")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [least_squares(n, mean, np.reshape(sxx, (len(mean), len(mean)))) or (None, None, None)
                    for n, mean, sxx in zip(batch["n"], batch["means"], batch["sxx"])]
            yield pd.DataFrame([(key, n, *fit) for key, n, fit in zip(batch[by], batch["n"], fits)],
                               columns=[by, "n", "w", "std_error", "r2"])

    return (products.join(means, by).select(by, "n", "means", "sxx")
            .mapInPandas(solve, f"{by} string, n long, w array<double>, std_error array<double>, r2 double"))


def weights_frame(weights: DataFrame, by: str) -> DataFrame:
    """Weights as rows: <by>, position (from 1), weight."""
    return weights.select(by, F.posexplode("w").alias("_i", "weight")).select(
        by, (F.col("_i") + 1).alias("position"), "weight")


def predict(df: DataFrame, by: str, weights: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``prediction`` = w . features with the weights of each row's group;
    groups without weights are dropped."""
    return (df.join(weights.where(F.col("w").isNotNull()).select(by, "w"), by)
            .withColumn("prediction", dot(F.col("w"), F.col(features))).drop("w"))


def predict_with(features: Column, w: list[float]) -> Column:
    """w . features for one fixed weight vector, unrolled into plain
    arithmetic so it stays inside generated code."""
    terms = [F.lit(float(v)) * element(features, i) for i, v in enumerate(w)]
    out = terms[0] if terms else F.lit(0.0)
    for t in terms[1:]:
        out = out + t
    return out
