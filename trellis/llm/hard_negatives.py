"""Hard negatives: rows of another label that score almost like an anchor's positives.

Anchors that point the same way form a cluster, and a cluster shares one list of
candidates. No member can score higher with a candidate than the product of both
lengths and the cosine of the smallest angle that the cluster's width leaves between
them. The list is sorted by this bound once; every member walks it from the top until the bound
says that nothing better can follow. So the result is exact.

Candidates are dealt to shards of bounded size, every anchor visits each of them, and
the best of all shards are the best overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.scratch import stored
from trellis.session import ship_package

POSITIVES = 5
NEGATIVES = 10
SCALE = 256
# Negatives score between these shares of the positive's score.
PERCENT_OF_POSITIVE = (30, 90)
CENTRES = 256
SHARD_VECTORS = 50_000
LIST_STEP = 512
CLUSTER_PIECE = 256
REQUEST = "anchor_id long, positive_id long, vec_id long, score long"


class Candidates:
    """A shard's vectors, with the shared lists of anchor clusters."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.length = np.linalg.norm(self.vectors, axis=1)
        # Whole numbers below 2**53 are exact as doubles.
        self.exact = np.float64 if self.length.max() ** 2 < 2 ** 52 else np.int64

    def shared_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows by what they can score at most with a member of length 1, and that bound."""
        length = np.linalg.norm(members, axis=1)
        unit = members / np.where(length > 0, length, 1)[:, None]
        centre = unit.sum(axis=0)
        centre /= np.linalg.norm(centre) or 1
        # A member of length 0 scores 0 with every row.
        widest = np.arccos(np.clip(unit[length > 0] @ centre, -1, 1)).max(initial=0)
        angle = np.arccos(np.clip(self.vectors @ centre / np.where(self.length > 0, self.length, 1), -1, 1))
        bound = self.length * np.cos(np.maximum(angle - widest, 0)) + 1e-6 * self.length
        order = np.argsort(-bound, kind="stable")
        return order, bound[order]

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of each member's ``k`` best with a score from ``low`` to
        ``high``; row -1 where there are fewer. Ties go to the smaller id."""
        order, bound = self.shared_list(vectors)
        length = np.linalg.norm(vectors, axis=1)
        exact = self.exact if length.max() * self.length.max() < 2 ** 52 else np.int64
        asked = vectors.astype(exact)
        scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        rows = np.full((len(ids), k), -1)
        walking = np.flatnonzero(low <= high)
        for at in range(0, len(order), LIST_STEP):
            reach = bound[at] * length[walking] + 1e-6
            walking = walking[(reach >= scores[walking, -1]) & (reach >= low[walking])]
            if not len(walking):
                break
            part = np.sort(order[at:at + LIST_STEP])
            found = (asked[walking] @ self.vectors[part].astype(exact).T).astype(np.int64)
            fits = (self.labels[part] == labels[walking, None]) == same_label
            fits &= (self.ids[part] != ids[walking, None]) & (found >= low[walking, None]) & (found <= high[walking, None])
            better = (fits & (found >= scores[walking, -1:])).any(axis=1)
            own = walking[better]
            both = np.concatenate((scores[own], np.where(fits, found, np.iinfo(np.int64).min)[better]), axis=1)
            where = np.concatenate((rows[own], np.where(fits, part, -1)[better]), axis=1)
            # Rows are in the order of ids.
            best = np.lexsort((where, -both.astype(np.float64) if exact is np.float64 else ~both), axis=1)[:, :k]
            scores[own] = np.take_along_axis(both, best, 1)
            rows[own] = np.take_along_axis(where, best, 1)
        return rows, scores


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(candidates: DataFrame, requests: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best ``vec_id`` and ``score`` for every ``anchor_id`` and ``positive_id`` in
    ``requests``, by rank."""
    kept = ["width", "shard", "cluster", "anchor_id", "positive_id", "low", "high", "label", "v"]
    none = F.lit(None).cast("long")
    offered = candidates.select("width", "shard", F.lit(-1).alias("cluster"), F.col("id").alias("anchor_id"),
                                none.alias("positive_id"), none.alias("low"), none.alias("high"), "label", "v")
    shards = candidates.select("width", "shards").distinct()
    asking = requests.withColumn("width", F.size("v")).join(F.broadcast(shards), "width").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards").cast("int") - 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shard = None, [], None
        for batch in batches:
            width, number, cluster = (batch.column(c).to_numpy() for c in range(3))
            cuts = np.flatnonzero((np.diff(width) != 0) | (np.diff(number) != 0) | (np.diff(cluster) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                if key != (width[start], number[start]):
                    key, held, shard = (width[start], number[start]), [], None
                if cluster[start] < 0:
                    held.append(batch.slice(start, stop - start))
                    continue
                if held:
                    own = pa.Table.from_batches(held).combine_chunks()
                    shard = Candidates(own.column("anchor_id").to_numpy(), own.column("label").to_numpy(),
                                       _matrix(own.column("v").combine_chunks()))
                    held = []
                if shard is None:
                    continue
                for at in range(start, stop, CLUSTER_PIECE):
                    piece = batch.slice(at, min(CLUSTER_PIECE, stop - at))
                    anchor, positive, low, high, label = (piece.column(c).to_numpy() for c in range(3, 8))
                    rows, scores = shard.search(anchor, label, _matrix(piece.column(8)), low, high, same_label, k)
                    member, place = np.nonzero(rows >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[member]), pa.array(positive[member]),
                         pa.array(shard.ids[rows[member, place]]), pa.array(scores[member, place])],
                        ["anchor_id", "positive_id", "vec_id", "score"])

    found = (offered.unionByName(asking.select(kept)).repartition("width", "shard")
             .sortWithinPartitions("width", "shard", "cluster").mapInArrow(search, REQUEST))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _clusters(anchors: DataFrame) -> Column:
    """The number of the centre that a vector ``v`` points to most. Centres are at most
    ``CENTRES`` anchors of each width, those with the smallest hashes."""
    first = F.row_number().over(Window.partitionBy(F.size("v")).orderBy(F.xxhash64("id"), "id"))
    centres = {}
    for row in anchors.withColumn("place", first).where(F.col("place") <= CENTRES).select("v").toLocalIterator():
        centres.setdefault(len(row["v"]), []).append(row["v"])
    shared = anchors.sparkSession.sparkContext.broadcast({
        width: np.array(v) / np.maximum(np.linalg.norm(v, axis=1), 1)[:, None] for width, v in centres.items()})

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        found = np.zeros(len(vectors), np.int32)
        for width in np.unique(sizes):
            rows = np.flatnonzero(sizes == width)
            found[rows] = np.argmax(_matrix(vectors.take(pa.array(rows))) @ shared.value[width].T, axis=1)
        return pa.array(found)

    return nearest("v")


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str | Column = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = PERCENT_OF_POSITIVE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score is between the two
    ``percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``. A component x counts as floor(256 * x), and a score is the inner product of
    these whole numbers; it has to fit a long. Ties go to the smaller id. Rows without an id, label or
    vector, or with a null or non-finite component, take no part; vectors of different
    width don't meet. An anchor without positives, and a positive without negatives in its range
    (as when its score is negative), have no rows. Equal rows count once. An empty
    table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    label = F.col(label) if isinstance(label, str) else label
    whole = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(SCALE * x).cast("double"))
    finite = F.forall(F.col(embedding).cast("array<double>"),
                      lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & label.isNotNull() & finite & (F.size(embedding) > 0))
            .select(F.col(vec_id).cast("long").alias("id"), label.cast("long").alias("label"), whole.alias("v"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).distinct())
    rows = stored(rows, "labelled-vectors")
    anchors = rows.where("is_anchor")
    anchors = stored(anchors.withColumn("cluster", _clusters(anchors)), "clustered-anchors")

    # Of equal vectors with one label, only those with the smallest ids can be among the best.
    first = F.row_number().over(Window.partitionBy("v", "label").orderBy("id"))
    apart = rows.withColumn("place", first).where(F.col("place") <= max(positives + 1, negatives))
    apart = stored(apart.select("id", "label", "v", F.size("v").alias("width")), "distinct-candidates")
    shards = apart.groupBy("width").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    candidates = (apart.join(F.broadcast(shards), "width")
                  .withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int")))

    limits = np.iinfo(np.int64)
    asked = anchors.select(F.col("id").alias("anchor_id"), F.lit(-1).cast("long").alias("positive_id"), "cluster", "label",
                           "v", F.lit(int(limits.min)).alias("low"), F.lit(int(limits.max)).alias("high"))
    found = stored(_best(candidates, asked, True, positives), "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    least, most = percent
    score = F.col("positive_score")
    # Whole-number bounds; pmod rounds towards the smaller number for negative scores too.
    low = F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100L)) div 100)")
    high = F.expr(f"({most} * positive_score - pmod({most} * positive_score, 100L)) div 100")
    again = (found.join(anchors.withColumnRenamed("id", "anchor_id"), "anchor_id")
             .select("anchor_id", "positive_id", "cluster", "label", "v", low.alias("low"), high.alias("high"))
             .where("low <= high"))
    return (_best(candidates, again, False, negatives).withColumnRenamed("score", "negative_score")
            .join(found, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    score, "negative_score"))
