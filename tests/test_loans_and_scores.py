"""Loan features, labels, the loan job, and evaluation of scored pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from trellis.operators import evaluation as E
from trellis.operators import loans as L
from trellis.plans import evaluation, loans

LOAN_CASES = [
    ("column_maxima", loans.COLUMN_MAXIMA_SQL),
    ("rating_encode", loans.RATING_ENCODE_SQL),
    ("max_scale", loans.MAX_SCALE_SQL),
    ("feature_assemble", loans.FEATURE_ASSEMBLE_SQL),
    ("loan_probability", loans.LOAN_PROBABILITY_SQL),
    ("train_test_split", loans.TRAIN_TEST_SPLIT_SQL),
]
SCORE_CASES = [
    ("residuals", evaluation.RESIDUALS_SQL),
    ("squared_error", evaluation.SQUARED_ERROR_SQL),
    ("rmse", evaluation.RMSE_SQL),
]


@pytest.mark.parametrize("name,sql", LOAN_CASES, ids=[c[0] for c in LOAN_CASES])
def test_loans_match_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(loans, name)(spark, sql_dir), sql, sql_dir, rel=1e-12, abs_tol=1e-15) > 0


@pytest.mark.parametrize("name,sql", SCORE_CASES, ids=[c[0] for c in SCORE_CASES])
def test_scores_match_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(evaluation, name)(spark, sql_dir), sql, sql_dir) > 0


def _applicants(spark, rows):
    # Made-up applicants for the test.
    return spark.createDataFrame(rows, "person_id long, rating string, income double, age int")


def test_fixture_labels(spark):
    a = _applicants(spark, [(1, "A", 80000.0, 100), (2, "B", 40000.0, 50), (3, "C", 20000.0, 25),
                            (4, "a", 80000.0, 100), (5, "A", 0.0, 20), (5, "A", 0.0, 20)])
    got = {r["person_id"]: r for r in loans.labelled_applicants(spark, a).collect()}
    assert len(got) == 5
    assert got[1]["label"] == pytest.approx(0.807999992371, abs=1e-12)
    assert got[1]["label"] != pytest.approx(0.808, abs=1e-12)
    assert got[2]["label"] == pytest.approx(0.301499998569, abs=1e-12)
    assert got[3]["label"] == pytest.approx(0.075187504292, abs=1e-12)
    assert got[4]["features"] == [0.3, 1.0, 1.0]
    assert got[5]["label"] == 0.0
    capped = spark.range(1).select(L.loan_probability(F.lit(0.8), F.lit(2.0), F.lit(1.0)).alias("p")).first()
    assert capped["p"] == 1.0


def test_zero_income_gives_null_label(spark):
    a = _applicants(spark, [(1, "A", 0.0, 30), (2, "B", 0.0, 40)])
    rows = loans.labelled_applicants(spark, a).collect()
    assert all(r["label"] is None for r in rows)


def test_loan_job(spark, mid_dir, scratch):
    applicants = loans._applicants(spark, mid_dir)
    result = loans.run_loan_job(spark, applicants, f"{scratch}/csv", f"{scratch}/merged")
    _, split = duckdb_rows(loans.TRAIN_TEST_SPLIT_SQL, mid_dir)
    _, labelled = duckdb_rows(loans.LOAN_PROBABILITY_SQL, mid_dir)
    complete = {p for p, f, _ in labelled if None not in f}
    sides = dict(split)
    assert result.n_train == sum(1 for p in complete if sides[p] == "train")
    assert result.n_test == sum(1 for p in complete if sides[p] == "test")
    feats = {p: (f, y) for p, f, y in labelled}
    train = np.array([feats[p][0] for p in complete if sides[p] == "train"])
    y = np.array([feats[p][1] for p in complete if sides[p] == "train"])
    g = train.T @ train / len(train)
    b = train.T @ y / len(train)
    w = np.zeros(3)
    for t in range(1, 101):
        w = w - (g @ w - b) / np.sqrt(t)
    assert np.allclose(result.weights, w, rtol=1e-9)
    preds = result.predictions.collect()
    assert len(preds) == result.n_test
    for r in preds[:200]:
        assert r["prediction"] == pytest.approx(float(np.dot(w, feats[r["person_id"]][0])), rel=1e-9)
    merged = [f for f in os.listdir(f"{scratch}/merged") if not f.startswith((".", "_"))]
    assert len(merged) == 1
    with open(f"{scratch}/merged/{merged[0]}") as fh:
        lines = fh.read().splitlines()
    assert len(lines) == result.n_test and all(len(line.split(",")) == 2 for line in lines)
    assert any(f.startswith("part-") for f in os.listdir(f"{scratch}/csv"))
    again = loans.run_loan_job(spark, applicants, f"{scratch}/csv", f"{scratch}/merged2")
    assert spark.read.text(f"{scratch}/csv").count() == again.n_test
    test_x = np.array([feats[p][0] for p in complete if sides[p] == "test"])
    test_y = np.array([feats[p][1] for p in complete if sides[p] == "test"])
    want_rmse = float(np.sqrt(np.mean((test_x @ w - test_y) ** 2)))
    assert result.rmse == pytest.approx(want_rmse, rel=1e-9)
    report = loans.loan_rmse(spark, mid_dir).first()
    assert (report["n_train"], report["n_test"]) == (result.n_train, result.n_test)
    assert report["rmse"] == pytest.approx(want_rmse, rel=1e-9)


def test_predictions_csv_round_trip(spark, mid_dir, scratch):
    got = evaluation.predictions_csv(spark, mid_dir, f"{scratch}/out")
    assert_same_rows(got, evaluation.PREDICTIONS_CSV_SQL, mid_dir) > 0
    runs = [d for d in os.listdir(f"{scratch}/out") if d.startswith("run_id=")]
    assert len(runs) == got.select("run_id").distinct().count()


def test_small_export_formats(spark, scratch):
    pairs = spark.createDataFrame([(1, 1, 0.5, 0.25), (1, 2, 0.0001, 1.0), (1, 3, float("nan"), 1.0)],
                                  "run_id long, row_id long, prediction double, label double")
    back = evaluation.export_predictions(spark, pairs, f"{scratch}/x").collect()
    assert sorted((r["prediction"], r["label"]) for r in back if r["prediction"] == r["prediction"]) == [
        (0.0001, 1.0), (0.5, 0.25)]
    text = sorted(r["value"] for r in spark.read.text(f"{scratch}/x/run_id=1").collect())
    assert text == ["0.5,0.25", "1.0E-4,1.0", "NaN,1.0"]


def test_error_quantiles_within_rank_error(spark, mid_dir):
    _, errs = duckdb_rows("""
        SELECT run_id, list(abs(prediction - label) ORDER BY 1) FROM (SELECT DISTINCT * FROM score_pairs)
        WHERE prediction IS NOT NULL AND label IS NOT NULL AND isfinite(prediction) AND isfinite(label)
        GROUP BY run_id""", mid_dir)
    got = {r["run_id"]: r for r in evaluation.error_quantiles_by_run(spark, mid_dir).collect()}
    for run, xs in errs:
        xs = sorted(xs)
        n = len(xs)
        assert got[run]["n_pairs"] == n
        for q, v in ((0.5, got[run]["p50"]), (0.9, got[run]["p90"]), (0.99, got[run]["p99"])):
            lo = xs[max(0, int(q * n - 0.01 * n) - 1)]
            hi = xs[min(n - 1, int(q * n + 0.01 * n))]
            assert lo * 0.99 <= v <= hi * 1.01


def test_empty_runs_give_nulls(spark):
    pairs = spark.createDataFrame([(1, 1, None, 1.0), (1, 2, float("inf"), 1.0)],
                                  "run_id long, row_id long, prediction double, label double")
    r = E.rmse(pairs).first()
    assert r["n_pairs"] == 0 and r["rmse"] is None
    q = E.error_quantiles(pairs).first()
    assert q["p50"] is None


def test_generated_applicants(spark):
    a = L.generate_applicants(spark, 20000, seed=7)
    rows = a.collect()
    assert len(rows) == 20000 and len({r["person_id"] for r in rows}) == 20000
    assert {r["rating"] for r in rows} == {"A", "B", "C"}
    assert all(0 <= r["income"] <= 99000 and r["income"] % 1000 == 0 for r in rows)
    assert all(18 <= r["age"] <= 107 for r in rows)
    again = L.generate_applicants(spark, 20000, seed=7).repartition(7).collect()
    assert sorted(rows) == sorted(again)
    share_a = sum(r["rating"] == "A" for r in rows) / len(rows)
    assert abs(share_a - 1 / 3) < 0.02


def test_split_is_disjoint_complete_and_stable(spark):
    from trellis.operators.splits import split_by_key
    df = spark.range(5000).withColumnRenamed("id", "k")
    train, test = split_by_key(df, F.col("k"), seed=3)
    a = {r["k"] for r in train.collect()}
    b = {r["k"] for r in test.repartition(5).collect()}
    assert not a & b and len(a | b) == 5000
    assert abs(len(b) / 5000 - 0.2) < 4 * (0.2 * 0.8 / 5000) ** 0.5
    again = {r["k"] for r in split_by_key(df.repartition(3), F.col("k"), seed=3)[0].collect()}
    assert again == a
