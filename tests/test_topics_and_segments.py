"""Hashtag topics, account segments and centres that follow a stream."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from trellis.operators import hashtags as operators
from trellis.plans import hashtags, posts
from trellis.streaming import centres


def test_topics_match_reference_sql(spark, sql_dir):
    assert assert_same_rows(hashtags.hashtag_topics(spark, sql_dir), hashtags.HASHTAG_TOPICS_SQL, sql_dir) > 0


def test_chains_of_companions_form_one_topic(spark):
    # Made-up posts: the strength of neighbours rises along the chain, so each tag prefers the next one.
    rows = [(1000 * i + n, f"#t{i} #t{i + 1}") for i in range(9) for n in range((i + 1) ** 2)]
    rows += [(9901, "#alone"), (9902, "#x #x"), (9903, None), (9904, "#é #z")]
    found = {r["tag"]: r for r in operators.topics(spark.createDataFrame(rows, "post_id long, text string")).collect()}
    assert set(found) == {f"#t{i}" for i in range(10)} | {"#é", "#z"}
    assert {(found[f"#t{i}"]["topic"], found[f"#t{i}"]["n_tags"]) for i in range(10)} == {("#t0", 10)}
    assert found["#t0"]["companion"] == "#t1" and found["#t0"]["strength"] == pytest.approx(1 / 5)
    assert found["#é"]["topic"] == "#z"


def test_account_segments(spark, sql_dir, scratch):
    found = posts.account_segments(spark, sql_dir, k=4, out_dir=f"{scratch}/segments")
    assert_same_rows(found.select("user_id", "features"), posts.ACCOUNT_FEATURES_SQL, sql_dir)
    rows = found.collect()
    centers = {r["cluster"]: r["center"] for r in rows}
    x, c = np.array([r["features"] for r in rows]), np.array([centers[i] for i in sorted(centers)])
    distances = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    assert np.allclose(distances.min(axis=1), [r["sq_dist"] for r in rows])
    assert len({(tuple(r["features"]), r["cluster"]) for r in rows}) == len({tuple(r["features"]) for r in rows})
    summary = spark.read.parquet(f"{scratch}/segments/summary").first()
    assert 1 < summary["n_centers"] <= 4
    assert summary["cost"] == pytest.approx(sum(r["sq_dist"] for r in rows))


def _followed(batches, centroids, decay):
    """The centres after every batch, point by point."""
    state = {key: [0.0, np.array(center)] for key, center in centroids.items()}
    out = {}
    for number, batch in enumerate(batches, 1):
        for point_set in {s for s, _ in batch}:
            own = sorted(k for k in state if k[0] == point_set)
            got = {k: [] for k in own}
            for x in (np.array(v) for s, v in batch if s == point_set):
                got[min(own, key=lambda k: (((x - state[k][1]) ** 2).sum(), k))].append(x)
            for key in own:
                weight, center = state[key]
                points = got[key]
                if points:
                    center = (decay * weight * center + np.sum(points, axis=0)) / (decay * weight + len(points))
                state[key] = [decay * weight + len(points), center]
                out[(point_set, number, key[1])] = (len(points), *state[key])
    return out


def test_centres_follow_a_stream_across_a_restart(spark, scratch):
    rng = np.random.default_rng(5)
    centroids = {("a", 0): [0.0, 0.0], ("a", 3): [4.0, 4.0], ("b", 1): [1.0]}
    batches = [[(s, rng.integers(0, 9, 2 if s == "a" else 1).astype(float).tolist()) for s in sets for _ in range(6)]
               for sets in ("a", "ab", "b", "a", "ab")]
    given = spark.createDataFrame([(s, c, v) for (s, c), v in centroids.items()],
                                  "point_set string, cluster int, center array<double>")

    def send(batch):
        # Made-up lines: besides points, one line of the wrong width, a comment and a set without centres.
        rows = [(s, " ".join(map(str, v))) for s, v in batch] + [("a", "1 2 3"), ("a", "# note"), ("c", "1 2")]
        (spark.createDataFrame(rows, "point_set string, value string").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/lines"))

    def follow():
        stream = (spark.readStream.schema("point_set string, value string").option("maxFilesPerTrigger", "1")
                  .parquet(f"{scratch}/lines"))
        return centres.replay(spark, stream, given, f"{scratch}/result").collect()

    for batch in batches[:2]:
        send(batch)
    follow()
    for batch in batches[2:]:
        send(batch)
    got = {(r["point_set"], r["batch"], r["cluster"]): r for r in follow()}
    expected = _followed(batches, centroids, centres.DECAY)
    assert got.keys() == expected.keys()
    for key, (n, weight, center) in expected.items():
        assert got[key]["n_points"] == n and got[key]["weight"] == pytest.approx(weight)
        assert got[key]["center"] == pytest.approx(center.tolist())
