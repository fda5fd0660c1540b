"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Giving every vector one more component makes all of them equally long, and then
the largest inner product belongs to the smallest distance. In each shard a
tree halves the vectors again and again by their distance from a vantage point.
The triangle inequality tells which halves can hold a nearer vector. Dividing
the search radius by ``relax`` skips more of them; 1 restores the exact search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.scratch import stored
from trellis.session import ship_package

SHARD_VECTORS = 20_000
LEAF_VECTORS = 256
QUERY_BLOCK = 1024
RELAX = 1.0


class VantagePointTree:
    """A shard's vectors, searched for many queries at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        """``length``: at least that of the longest vector of any shard."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rest = np.sqrt(np.maximum(length ** 2 - np.einsum("ij,ij->i", self.vectors, self.vectors), 0))
        self.points = np.column_stack((self.vectors, rest))
        self.length = length
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_VECTORS:
            return np.sort(rows)
        vantage = self.points[rows[len(rows) // 2]]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        half = len(rows) // 2
        order = np.argpartition(distance, half)
        near, far = rows[order[:half]], rows[order[half:]]
        return vantage, distance[order[:half]].max(), distance[order[half]], self._build(near), self._build(far)

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of each query's ``k`` nearest; row -1 where there are
        fewer. Ties go to the smaller id."""
        scores = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        norms = np.einsum("ij,ij->i", queries, queries)
        wide = np.column_stack((queries, np.zeros(len(queries))))

        def radius(asked: np.ndarray) -> np.ndarray:
            worst = scores[asked, -1]
            squared = norms[asked] + self.length ** 2 - 2 * worst
            return np.sqrt(np.maximum(squared, 0)) / relax + 1e-6 * self.length

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                found = queries[asked] @ self.vectors[node].T
                better = found.max(axis=1) >= scores[asked, -1]
                asked, found = asked[better], found[better]
                both = np.concatenate((scores[asked], found), axis=1)
                where = np.concatenate((rows[asked], np.broadcast_to(node, found.shape)), axis=1)
                # Rows are in the order of ids.
                order = np.lexsort((where, -both), axis=1)[:, :k]
                scores[asked] = np.take_along_axis(both, order, 1)
                rows[asked] = np.take_along_axis(where, order, 1)
                return
            vantage, inner, outer, near, far = node
            distance = np.linalg.norm(wide[asked] - vantage, axis=1)
            inside = distance <= (inner + outer) / 2
            visit(near, asked[inside])
            visit(far, asked[~inside])
            visit(far, asked[inside & (outer - distance <= radius(asked))])
            visit(near, asked[~inside & (distance - inner <= radius(asked))])

        visit(self.root, np.arange(len(queries)))
        return rows, scores


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding", relax: float = RELAX,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query but the
    one with the query's own id: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have an id and a vector. Vectors that are null or zero, or hold
    a null or non-finite component, take no part, nor do rows without an id. A
    query meets vectors of its own width only. Ties go to the smaller id; a
    query with fewer candidates gets them all. Equal vectors are searched once,
    with the ``k + 1`` smallest of their ids, which is all that can be found.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        values = df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return values.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct()

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    found = stored(usable(vectors).withColumn("place", first).where(F.col("place") <= k + 1)
                   .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    sizes = found.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), F.max(length).alias("length"))
    sizes = sizes.withColumn("shards", F.ceil(F.col("n") / shard_vectors))
    placed = (found.withColumn("width", F.size("v")).join(sizes, "width")
              .withColumn("shard", F.pmod(F.xxhash64("v"), "shards")).withColumn("asks", F.lit(False)))
    asked = (usable(queries).select(F.array("id").alias("ids"), "v", F.size("v").alias("width")).join(sizes, "width")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn("asks", F.lit(True)))
    columns = ["width", "shard", "asks", "ids", "v", "length"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, tree = None, [], None
        for batch in batches:
            width, shard, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            cuts = np.flatnonzero((np.diff(width) != 0) | (np.diff(shard) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                if key != (width[start], shard[start]):
                    key, held, tree = (width[start], shard[start]), [], None
                part = batch.slice(start, stop - start)
                if not asks[start]:
                    held.append(part)
                    continue
                if tree is None and held:
                    own = pa.Table.from_batches(held).combine_chunks()
                    ids = own.column("ids").to_pylist()
                    values = _matrix(own.column("v").combine_chunks(), key[0])
                    tree = VantagePointTree(np.array([i[0] for i in ids]), values, own.column("length")[0].as_py())
                    ids, held = dict((i[0], i) for i in ids), []
                if tree is None:
                    continue
                for at in range(0, part.num_rows, QUERY_BLOCK):
                    block = part.slice(at, QUERY_BLOCK)
                    wanted, own_ids = _matrix(block.column(4), key[0]), block.column(3).flatten().to_numpy()
                    rows, _ = tree.search(wanted, k + 1, relax)
                    query, place = np.nonzero(rows >= 0)
                    row = rows[query, place]
                    # The same sum for equal pairs, wherever they stand in a block.
                    score = (wanted[query] * tree.vectors[row]).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own_ids[query]), pa.array([ids[i] for i in tree.ids[row]], pa.list_(pa.int64())),
                         pa.array(score)], ["query_id", "ids", "score"])

    near = (placed.select(columns).unionByName(asked.select(columns)).repartition("width", "shard")
            .sortWithinPartitions("width", "shard", "asks")
            .mapInArrow(search, "query_id long, ids array<long>, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
