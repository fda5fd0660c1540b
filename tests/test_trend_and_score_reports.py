"""Bursts, calibration, phrase hashtags, attribute profiles and cross-validation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trellis.operators import linear
from trellis.plans import datasets, evaluation, hashtags, posts


@pytest.mark.parametrize("report,sql", [
    (hashtags.hashtag_burst_windows, hashtags.HASHTAG_BURSTS_SQL),
    (hashtags.trend_durations, hashtags.TREND_STAYS_SQL),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL),
    (posts.phrase_hashtags, posts.PHRASE_HASHTAGS_SQL),
    (datasets.attribute_profile, datasets.ATTRIBUTE_PROFILE_SQL),
], ids=["bursts", "stays", "calibration", "phrase_hashtags", "attribute_profile"])
def test_matches_reference_sql(spark, sql_dir, report, sql):
    assert assert_same_rows(report(spark, sql_dir), sql, sql_dir) > 0


def test_every_row_is_predicted_by_the_other_folds(spark):
    rng = np.random.default_rng(3)
    x, fold = rng.random((60, 3)), rng.integers(0, 5, 60)
    y = x @ [0.5, 0.2, 0.1]
    rows = [("a|b", int(f), v.tolist(), float(t)) for f, v, t in zip(fold, x, y)] + [("lonely", 2, [1.0, 2.0, 3.0], 1.0)]
    table = spark.createDataFrame(rows, "path string, fold int, features array<double>, label double")
    got = linear.cross_validate(table, "path", "fold", 5).collect()
    assert len(got) == 61
    for row in got:
        other = fold != row["fold"]
        if row["path"] == "lonely":
            assert row["prediction"] is None
        else:
            w = linear.gradient_descent(x[other].T @ x[other] / other.sum(), x[other].T @ y[other] / other.sum())
            assert row["prediction"] == pytest.approx(float(w @ row["features"]))


def test_cross_validation_report(spark, small_dir, scratch):
    rows = datasets.regression_cross_validation(spark, small_dir, out_dir=scratch + "/cv")
    assert rows.count() == datasets.label_features(spark, small_dir).count()
    report = spark.read.parquet(scratch + "/cv/rmse")
    error = F.avg((F.col("label") - F.col("prediction")) ** 2)
    want = {r["path"]: r["e"] for r in rows.groupBy("path").agg(F.sqrt(error).alias("e")).collect()}
    got = {r["path"]: r["rmse"] for r in report.where("fold is null").collect()}
    assert got == pytest.approx(want)
    assert report.where("fold is not null").count() == rows.select("path", "fold").distinct().count()


def test_stays_join_across_blocks(spark):
    slots = {"#a": [0, 1, 2, 3, 4, 5, 6, 9], "#b": [2, 3, 5]}
    rows = [(slot * 2, tag, 3 if slot == 4 else 1) for tag, found in slots.items() for slot in found]
    counts = spark.createDataFrame(rows, "s long, tag string, n long").selectExpr("timestamp_seconds(s) AS window_start", "tag", "n")
    got = hashtags.H.trend_stays(counts, 10, block_windows=3).selectExpr(
        "tag", "unix_seconds(first_window) div 2", "unix_seconds(last_window) div 2", "n_windows", "best_rank", "peak_n")
    assert sorted(map(tuple, got.collect())) == [
        ("#a", 0, 6, 7, 1, 3), ("#a", 9, 9, 1, 1, 1), ("#b", 2, 3, 2, 2, 1), ("#b", 5, 5, 1, 2, 1)]


def test_exact_fits_match_the_textbook_formula(spark):
    rng = np.random.default_rng(5)
    x = rng.random((50, 3))
    near = x * 1e-5 + 1000
    y = x @ [2.0, -1.0, 0.5] + 3 + rng.normal(size=50) / 10
    groups = {"plain": (x, y), "hardly varies": (near, y), "constant": (np.c_[x, np.full(50, 0.1)], y),
              "dependent": (np.c_[x, x[:, 0] + x[:, 1]], y), "few": (x[:4], y[:4]), "same label": (x, np.full(50, 0.1)),
              "no features": (x[:, :0], y)}
    rows = [(name, a.tolist(), float(b)) for name, (xs, ys) in groups.items() for a, b in zip(xs, ys)]
    table = spark.createDataFrame(rows, "path string, features array<double>, label double").repartition(5)
    got = {r["path"]: r for r in linear.fit_exactly(table, "path").collect()}
    assert {name: r["n"] for name, r in got.items()} == {name: len(ys) for name, (_, ys) in groups.items()}
    for name in ("constant", "dependent", "few"):
        assert (got[name]["w"], got[name]["std_error"], got[name]["r2"]) == (None, None, None)
    for name in ("plain", "hardly varies", "no features"):
        xs, ys = groups[name]
        # Shifting the features changes only the intercept, so compare slopes on centred ones.
        design = np.c_[np.ones(50), xs - xs.mean(axis=0)]
        w = np.linalg.lstsq(design, ys, rcond=None)[0]
        rest = ys - design @ w
        errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * (rest @ rest) / (50 - design.shape[1]))
        assert got[name]["w"][1:] == pytest.approx(w[1:], rel=1e-5)
        assert got[name]["w"][0] == pytest.approx(w[0] - w[1:] @ xs.mean(axis=0), rel=1e-5)
        assert got[name]["std_error"][1:] == pytest.approx(errors[1:], rel=1e-5)
        assert got[name]["r2"] == pytest.approx(1 - rest @ rest / ((ys - ys.mean()) ** 2).sum(), abs=1e-9)
    assert got["same label"]["w"] == pytest.approx([0.1, 0, 0, 0]) and got["same label"]["r2"] is None


def test_attribute_effects_report(spark, small_dir):
    rows = datasets.attribute_effects(spark, small_dir)
    counts = {r["path"]: r["n"] for r in datasets.feature_moments(spark, small_dir).collect()}
    assert {r["path"]: r["n"] for r in rows.collect()} == counts
    assert rows.where("weight is not null and std_error >= 0").count() > 0
    assert rows.count() == rows.select("path", "position").distinct().count()
