"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.scratch import checkpointed


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink the neighbours of every node to its smallest neighbour (or to
    the node itself, if that is smaller)."""
    if larger_only:
        ends = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    else:
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = ends.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = ends.join(least, "node")
    if larger_only:
        near = moved.select(F.col("least").alias("a"), F.col("near").alias("b"))
        own = least.select(F.col("least").alias("a"), F.col("node").alias("b"))
        moved = near.unionByName(own)
    else:
        moved = moved.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``, one row per link in either
    direction; self links and rows with a null are ignored. Returns ``node``
    and ``component`` for nodes that have a link. Alternates relinking larger
    neighbours and smaller neighbours to each neighbourhood's minimum, which
    turns every component into a star in a number of rounds logarithmic in
    its size. Each round is checkpointed, so a lost executor costs one round.
    """
    links = checkpointed(links.where("a <> b")
                         .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = checkpointed(_towards_smallest(_towards_smallest(links, larger_only=False), larger_only=True))
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
