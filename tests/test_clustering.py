"""Point parsing and k-means against reference SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from trellis.operators import kmeans, silhouette
from trellis.plans import clustering
from trellis.sources.points import classify_points, load_vectors

CASES = [
    ("vector_load", clustering.VECTOR_LOAD_SQL),
    ("kmeans_assign", clustering.KMEANS_ASSIGN_SQL),
    ("kmeans_cost", clustering.KMEANS_COST_SQL),
    ("kmeans_cluster_sizes", clustering.KMEANS_CLUSTER_SIZES_SQL),
    ("kmeans_farthest_points", clustering.KMEANS_FARTHEST_SQL),
    ("point_set_summary", clustering.POINT_SET_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sql_dir, name, sql):
    assert_same_rows(getattr(clustering, name)(spark, sql_dir), sql, sql_dir) > 0


def test_malformed_lines_complement_valid(spark, mid_dir):
    got = clustering.malformed_points(spark, mid_dir)
    assert_same_rows(got.drop("reason"), clustering.MALFORMED_LINE_IDS_SQL, mid_dir)
    assert got.where(F.col("reason").isNull()).count() == 0


def _lines(spark, values, point_set="s"):
    # Made-up point lines for the test.
    return spark.createDataFrame(
        [(i, point_set, "points/s/a.txt", i + 1, v) for i, v in enumerate(values)],
        "line_id long, point_set string, path string, line_no int, value string")


def test_line_rules(spark):
    values = ["1 2 ", "1  2", " 1 2", "", "1 x", "1\t2", "1 2 3", "NaN 1", "1,5 2", "1 2\r",
              "# note", "-0 2.5", "1e3 2"]
    got = {r["line_id"]: r["reason"] for r in classify_points(_lines(spark, values)).collect()}
    valid = sorted(i for i, r in got.items() if r is None)
    assert valid == [0, 9, 11, 12]
    feats = {r["line_id"]: r["features"] for r in load_vectors(_lines(spark, values)).collect()}
    assert feats[0] == [1.0, 2.0] and feats[11] == [-0.0, 2.5] and feats[12] == [1000.0, 2.0]


@pytest.fixture()
def large_set(spark, scratch):
    """Made-up lines of one set in four files, more than Spark broadcasts."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    _lines(spark, [f"{i % 7} {i % 11}" for i in range(4000)]).repartition(4).write.parquet(f"{scratch}/point_lines.parquet")
    spark.conf.set(threshold, "10000")
    yield scratch
    spark.conf.set(threshold, before)


def _partitions_with_rows(df):
    return df.select(F.spark_partition_id().alias("part")).distinct().count()


def test_points_of_a_large_set_stay_in_many_partitions(spark, large_set):
    lines = spark.read.parquet(f"{large_set}/point_lines.parquet")
    points = load_vectors(lines).persist()
    try:
        assert points.count() == 4000
        assert _partitions_with_rows(points) == _partitions_with_rows(lines) > 1
        assert points.rdd.getNumPartitions() == lines.rdd.getNumPartitions()
    finally:
        points.unpersist()


def test_fitted_assignments_of_a_large_set_stay_in_many_partitions(spark, large_set):
    assigned = clustering.kmeans_assign_fitted(spark, large_set, k=2, max_iterations=2)
    assert "SortMergeJoin" not in assigned._jdf.queryExecution().executedPlan().toString()
    assert assigned.count() == 4000


def test_fit_on_two_squares(spark):
    values = ["0 0", "0 2", "2 0", "2 2", "10 10", "10 12", "12 10", "12 12"]
    points = load_vectors(_lines(spark, values))
    models = kmeans.fit(points, 2, 20, seed=1)
    assert sorted(tuple(np.round(c, 9)) for c in models["s"][2]) == [(1.0, 1.0), (11.0, 11.0)]
    report = kmeans.report_frame(spark, points, models).collect()
    assert all(r["cost"] == pytest.approx(16.0) for r in report)
    assert sorted(r["n_points"] for r in report) == [4, 4]
    one = kmeans.fit(points, 1, 20)
    assert np.allclose(one["s"][2][0], [6.0, 6.0])
    assert kmeans.report_frame(spark, points, one).first()["cost"] == pytest.approx(416.0)


def test_fewer_distinct_points_than_k(spark):
    points = load_vectors(_lines(spark, ["0", "0", "1"]))
    models = kmeans.fit(points, 4, 10)
    assert len(models["s"][2]) == 2


def test_lloyd_steps_match_numpy(spark, mid_dir):
    got = {(r["point_set"], r["cluster"]): r for r in clustering.kmeans_lloyd_steps(spark, mid_dir, 3).collect()}
    _, pts = duckdb_rows("WITH" + clustering._POINTS_SQL.split("distances AS")[0].rstrip().rstrip(",")
                         + " SELECT point_set, features FROM points", mid_dir)
    _, cents = duckdb_rows("SELECT point_set, cluster, center FROM centroids ORDER BY 1, 2", mid_dir)
    by_set = {}
    for s, f in pts:
        by_set.setdefault(s, []).append(f)
    for s, fs in by_set.items():
        x = np.array(fs)
        c = np.array([cc for ss, _, cc in cents if ss == s], dtype=float)
        for _ in range(3):
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            lab = d.argmin(axis=1)
            for j in range(len(c)):
                if (lab == j).any():
                    c[j] = x[lab == j].mean(axis=0)
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            r = got[(s, j)]
            assert np.allclose(r["center"], c[j], rtol=1e-9, atol=1e-9)
            assert r["n_points"] == int((lab == j).sum())
            assert r["sse"] == pytest.approx(float(d[lab == j, j].sum()), rel=1e-9, abs=1e-9)


def test_equidistant_point_takes_lower_cluster(spark):
    points = load_vectors(_lines(spark, ["6 6", "0 0"]))
    models = kmeans.make_models({"s": [[1.0, 1.0], [11.0, 11.0]]})
    got = {r["line_id"]: r["cluster"] for r in kmeans.assign_models(points, models).collect()}
    assert got == {0: 0, 1: 0}


def test_cost_by_k_decreases(spark, small_dir):
    rows = clustering.kmeans_cost_by_k(spark, small_dir, k_max=4, max_iterations=10).collect()
    per = {}
    for r in rows:
        per.setdefault(r["point_set"], {})[r["k"]] = r["cost"]
    for costs in per.values():
        assert set(costs) == {1, 2, 3, 4}
        assert costs[4] <= costs[1]


def test_fit_laws(spark, small_dir):
    rows = clustering.kmeans_fit(spark, small_dir, k=3, max_iterations=10).collect()
    valid = clustering.vector_load(spark, small_dir).groupBy("point_set").count().collect()
    for v in valid:
        mine = [r for r in rows if r["point_set"] == v["point_set"]]
        assert 1 <= len(mine) <= 3
        assert sum(r["n_points"] for r in mine) == v["count"]
        assert len({r["cost"] for r in mine}) == 1


def test_fit_recovers_planted_groups(spark, mid_dir):
    # Four well-separated groups built from the embeddings table: the label
    # shifts the first two coordinates by 10 along each axis.
    emb = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    blobs = emb.select(
        F.col("vec_id").alias("line_id"), F.lit("blobs").alias("point_set"),
        (F.col("label") % 4).alias("truth"),
        F.array(F.col("embedding")[0].cast("double") + 10 * (F.col("label") % 2),
                F.col("embedding")[1].cast("double") + 10 * (F.floor(F.col("label") / 2) % 2),
                F.col("embedding")[2].cast("double")).alias("features"))
    models = kmeans.fit(blobs, 4, 20, seed=1)
    assigned = kmeans.assign_models(blobs, models)
    pairs = {(r["truth"], r["cluster"]) for r in assigned.select("truth", "cluster").distinct().collect()}
    assert len(pairs) == 4
    assert len({t for t, _ in pairs}) == 4 and len({c for _, c in pairs}) == 4


def test_prediction_pairs(spark, small_dir):
    from trellis.plans import datasets, pairs
    got = pairs.prediction_pairs(spark, small_dir)
    reg = got.where("kind = 'regression'").select(
        F.col("source").alias("path"), F.col("item").cast("int").alias("line_no"), "prediction", "label")
    want = datasets.linear_predict(spark, small_dir)
    assert reg.count() == want.count()
    assert reg.exceptAll(want.select(*reg.columns)).count() == 0
    clusters = got.where("kind = 'clustering'")
    assert clusters.count() == clustering.vector_load(spark, small_dir).count()
    assert clusters.where(F.col("prediction").isNull() | F.col("label").isNotNull()).count() == 0


def test_chosen_k_and_silhouettes_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    spots = np.array([[0, 0], [40, 0], [0, 40], [300, 300]])
    groups = {"spots": np.repeat(spots, 25, axis=0) + rng.normal(size=(100, 2)), "same": np.ones((5, 2)),
              "two": np.array([[1.0, 1.0], [2.0, 2.0]]), "far": 1e6 + np.repeat(spots[:3], 9, axis=0) + rng.normal(size=(27, 2))}
    rows = [(i, g, [float(v) for v in x]) for i, (g, x) in enumerate((g, x) for g, xs in groups.items() for x in xs)]
    points = spark.createDataFrame(rows, "line_id long, point_set string, features array<double>").persist()
    chosen = silhouette.choose_k(points, range(2, 7))
    by_k = {(r["point_set"], r["k"]): r for r in chosen.by_k.collect()}
    got = {r["line_id"]: r for r in chosen.points.collect()}
    points.unpersist()
    assert len(got) == len(rows)
    for group, x in groups.items():
        mine = [got[i] for i, g, _ in rows if g == group]
        k, cluster = mine[0]["k"], np.array([r["cluster"] for r in mine])
        assert {r["k"] for r in mine} == {k}
        assert k == {"spots": 4, "same": 1, "two": 2, "far": 3}[group] or group == "spots" and k == 2
        distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        for i, row in enumerate(mine):
            own = cluster == cluster[i]
            want = 0.0
            if own.sum() > 1 and len(set(cluster)) > 1:
                a = distance[i, own].sum() / (own.sum() - 1)
                b = min(distance[i, cluster == c].mean() for c in set(cluster) - {cluster[i]})
                want = (b - a) / max(a, b)
            assert row["silhouette"] == pytest.approx(want, abs=1e-6)
        if k > 1:
            means = {kk: r["mean_silhouette"] for (g, kk), r in by_k.items() if g == group}
            assert means[k] == max(means.values()) == pytest.approx(np.mean([r["silhouette"] for r in mine]))


def test_fitted_assignments_laws(spark, small_dir):
    rows = clustering.kmeans_assign_fitted(spark, small_dir, k=3).collect()
    assert len(rows) == clustering.vector_load(spark, small_dir).count()
    for name in {r["point_set"] for r in rows}:
        mine = [r for r in rows if r["point_set"] == name]
        assert {r["cost"] for r in mine} == {mine[0]["cost"]}
        assert mine[0]["cost"] == pytest.approx(sum(r["sq_dist"] for r in mine))
