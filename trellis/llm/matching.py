"""Components of similar texts, from texts that share a key.

Only links between texts that are not yet connected matter for components. So
the texts of each key are first compared with one of them, the one that comes
first in an order the caller gives. What that connects needs no more comparisons; every
remaining pair of a key's texts from different components follows. The result
is that of comparing all pairs, without making them for a key that thousands
of similar texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.bitmap import key_bitmap, may_hold
from trellis.llm.components import connected_components
from trellis.llm.scratch import checkpointed, stored
from trellis.llm.wordhash import SKETCH_BITS, chunks, common, shingle_sets


def _first_shared_key(n_keys: int) -> Column:
    """Whether the key that made a pair is the first of those the two nodes share,
    so that nodes alike in many keys meet once."""
    shared = (F.when(F.col("keys_a")[i] == F.col("keys_b")[i], F.col("keys_a")[i]) for i in range(n_keys))
    return F.col("key") == F.coalesce(*shared)


def _candidates(pairs: DataFrame, sketches: DataFrame | None, percent: int) -> DataFrame:
    """Distinct pairs that can be similar: their sizes, the places of the key they
    share and the bits in which their sketches differ leave room for it."""
    enough = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    # Spelled out for each long of the sketch, this runs as compiled code.
    differ = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    near = (pairs.where("node_a <> node_b")
            .where(F.greatest("n_a", "n_b") * percent <= F.least("n_a", "n_b") * 100)
            .where(F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) >= enough)
            .withColumn("may_differ", F.col("n_a") + F.col("n_b") - 2 * enough))
    ends = F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")
    if sketches is None:
        return near.where(differ <= F.col("may_differ")).select(*ends).distinct()
    near = near.select(*ends, "may_differ").distinct()
    for side in "ab":
        near = near.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return near.where(differ <= F.col("may_differ")).select("a", "b")


def only_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node is in ``nodes``.

    A bitmap of hashed nodes, of one megabyte at any size, first leaves out most
    other rows, so that their texts need not be shuffled for the join."""
    shared = texts.sparkSession.sparkContext.broadcast(key_bitmap(nodes, F.xxhash64("node")))

    @F.arrow_udf("boolean")
    def wanted(hashed: pa.Array) -> pa.Array:
        return pa.array(may_hold(shared.value, hashed.to_numpy()))

    return texts.where(wanted(F.xxhash64("node"))).join(nodes, "node")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole texts reach the threshold."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        return (found for chunk in chunks(column) for found in shingle_sets(chunk))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(sets(batch.column(2)), sets(batch.column(3)))):
                shared = common(x, y)
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    pairs = stored(pairs, "candidate-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    found = stored(only_nodes(texts, nodes).groupBy("node").agg(F.min("text").alias("text")), "candidate-texts")
    for side in "ab":
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def matching_components(rows: DataFrame, texts: DataFrame, percent: int,
                        sketches: DataFrame | None = None, n_keys: int = 0) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that links.

    ``rows`` has a row for each ``key`` of a ``node``, with the size ``n`` of the
    node's shingle set and how many of its shingles cannot be shared before
    this key (``place``). The node with the least ``order`` is the one that a key's
    other nodes are compared with first. The parity ``sketch`` of a node's set
    stands in its rows or, where a node has many, in ``sketches``. If every node
    has ``n_keys`` keys, ``keys`` lists them in a fixed order. ``texts`` has the
    ``text`` of at least the nodes in ``rows``. Two nodes link if they share a key
    and the Jaccard similarity of their 5-word shingles reaches ``percent``.
    """
    columns = ["node", "n", "place"] + ["sketch"] * (sketches is None)
    front = rows.groupBy("key").agg(F.min(F.struct("order", *columns)).alias("front"))
    nearest = rows.join(front, "key").select(*(F.col(f"front.{c}").alias(f"{c}_a") for c in columns),
                                             *(F.col(c).alias(f"{c}_b") for c in columns))
    links = checkpointed(_similar(_candidates(nearest, sketches, percent), texts, percent))

    placed = (rows.join(connected_components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = (placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("key"))
    placed = placed.join(apart, "key", "left_semi")
    columns += ["component"] + ["keys"] * (n_keys > 0)
    left, right = (placed.select("key", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    unconnected = left.join(right, "key").where("component_a < component_b")
    if n_keys:
        unconnected = unconnected.where(_first_shared_key(n_keys))
    more = _similar(_candidates(unconnected, sketches, percent), texts, percent)
    return connected_components(links.unionByName(more))
