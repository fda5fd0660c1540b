"""Dataset loading, normalisation and regression against reference SQL and a
numpy model of the training recurrence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from trellis.operators import linear
from trellis.plans import datasets
from trellis.sources import keel

CASES = [
    ("dataset_sections", datasets.DATASET_SECTIONS_SQL),
    ("dataset_attributes", datasets.DATASET_ATTRIBUTES_SQL),
    ("dataset_roles", datasets.DATASET_ROLES_SQL),
    ("dataset_rows", datasets.DATASET_ROWS_SQL),
    ("dataset_catalog", datasets.DATASET_CATALOG_SQL),
    ("minmax_normalize", datasets.MINMAX_NORMALIZE_SQL),
    ("label_features", datasets.LABEL_FEATURES_SQL),
    ("feature_moments", datasets.FEATURE_MOMENTS_SQL),
    ("split_counts", datasets.SPLIT_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(datasets, name)(spark, sql_dir), sql, sql_dir) > 0


def test_header_check(spark, mid_dir):
    got = datasets.dataset_header_check(spark, mid_dir)
    assert_same_rows(got.drop("problem"), datasets.DATASET_HEADER_OK_SQL, mid_dir)
    assert got.where(F.col("ok") != F.col("problem").isNull()).count() == 0


TOY = ["@relation toy", "@attribute x1 real [0.0, 10.0]", "@attribute x2 {1, 3, 5}",
       "@attribute y real [100.0, 200.0]", "@inputs x1, x2", "@outputs y", "@data",
       "0.0, 1, 110.0", "5.0, 1, 130.0", "5.0, 5, 170.0", "10.0, 3, 180.0"]


def _file(spark, lines, path="keel/toy.dat"):
    # A made-up dataset file for the test.
    return spark.createDataFrame([(i, path, i + 1, v) for i, v in enumerate(lines)],
                                 "line_id long, path string, line_no int, value string")


def test_toy_weights(spark):
    rows = keel.labelled_rows(_file(spark, TOY))
    got = {r["line_no"]: (r["features"], r["label"]) for r in rows.collect()}
    assert got[8] == ([0.0, 0.0], pytest.approx(0.1))
    assert got[11][0] == [1.0, 0.5]
    for n, want in ((1, [0.325, 0.275]), (2, [0.420017, 0.351235]), (100, [0.588582, 0.412929])):
        w = linear.fit_groups(rows, "path", n).first()["w"]
        assert np.allclose(w, want, atol=1e-6)


def test_edge_lines(spark):
    lines = TOY + ["20.0, 1, 50.0", "", "% note", "?, 1, 2", "1, 2", "1, 2, 3, 4", "1,3,150,", "1,3,150, "]
    rows = {r["line_no"]: r["vals"] for r in keel.dataset_rows(_file(spark, lines)).collect()}
    assert rows[12] == [20.0, 1.0, 50.0] and rows[18] == [1.0, 3.0, 150.0]
    assert set(rows) == {8, 9, 10, 11, 12, 18}
    norm = {r["line_no"]: r["normalized"] for r in keel.normalize_rows(_file(spark, lines)).collect()}
    assert norm[12] == pytest.approx([2.0, 0.0, -0.5])


def test_header_problems(spark):
    bad = ["@attribute z real", "@attribute c {red, blue}", "@attribute e real [3, 3]", "1, 2, 3"]
    attrs = {r["position"]: r for r in keel.attribute_table(_file(spark, bad)).collect()}
    assert attrs[1]["kind"] == "none" and attrs[1]["domain"] is None and attrs[1]["raw_name"] == "z real"
    assert attrs[2]["kind"] == "set" and attrs[2]["domain"] is None
    assert attrs[3]["lo"] == attrs[3]["hi"] == 3.0
    check = keel.header_check(_file(spark, bad)).first()
    assert check["ok"] is False and "no domain" in check["problem"]
    roles = keel.role_table(_file(spark, ["@inputs x1,x2", "@outputs x1", "@inputs a, b"])).collect()
    assert sorted((r["role"], r["position"], r["name"]) for r in roles) == [
        ("inputs", 1, "x1,x2"), ("inputs", 2, "a"), ("inputs", 3, "b"), ("outputs", 1, "x1")]


def test_linear_fit_and_predict_match_numpy(spark, mid_dir):
    _, moments = duckdb_rows(datasets.FEATURE_MOMENTS_SQL, mid_dir)
    fitted = {}
    for path, n, xtx, xty in moments:
        d = len(xty)
        fitted[path] = linear.gradient_descent(np.array(xtx).reshape(d, d), np.array(xty))
    got = datasets.linear_fit(spark, mid_dir).collect()
    assert len(got) == sum(len(w) for w in fitted.values())
    for r in got:
        assert r["weight"] == pytest.approx(fitted[r["path"]][r["position"] - 1], rel=1e-9, abs=1e-12)
    preds = datasets.linear_predict(spark, mid_dir).join(
        datasets.label_features(spark, mid_dir), ["path", "line_no"]).collect()
    for r in preds[:500]:
        assert r["prediction"] == pytest.approx(float(np.dot(fitted[r["path"]], r["features"])), rel=1e-9, abs=1e-12)


def test_regression_job_reports(spark, mid_dir):
    result = datasets.run_regression(spark, datasets._lines(spark, mid_dir))
    files = {r["path"]: r for r in result.files.collect()}
    _, splits = duckdb_rows(datasets.SPLIT_COUNTS_SQL, mid_dir)
    for path, n_train, n_test in splits:
        assert (files[path]["n_train"], files[path]["n_test"]) == (n_train, n_test)
    preds = result.predictions
    assert preds.count() == sum(s[2] for s in splits)
    assert preds.where(F.abs(F.col("difference") - (F.col("label") - F.col("prediction"))) > 0).count() == 0
    bad = [p for p, r in files.items() if not r["ok"]]
    assert all(files[p]["problem"] for p in bad)
    report = {r["path"]: r for r in datasets.dataset_rmse_report(spark, mid_dir).collect()}
    for p, r in report.items():
        if r["ok"] and r["n_test"]:
            assert r["rmse"] == pytest.approx(files[p]["rmse"])
