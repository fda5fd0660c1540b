"""Sharding into parts of near equal bytes, by histogram sort.

Rows are put in the order of a key: the hash of the text, then that of the id.
Splitters that cut this order into equal parts are found without sorting: each
round counts the exact bytes below candidate keys over all partitions, and
probes more closely around every cut until it is near enough. Only then do the
rows move, once and with all their columns, and are written shard by shard. Equal texts are neighbours in the order, so they share a
shard unless a group of them is too large for the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.scratch import stored, unused_name
from trellis.session import fresh_scratch, ship_package

PARTS_PER_SHARD = 16
TOLERANCE = 0.01
PROBES_PER_CUT = 16
HALF = 1 << 63


def _halves(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """128-bit keys as two signed 64-bit numbers, in the same order."""
    return (np.array([(k >> 64) - HALF for k in keys], dtype=np.int64),
            np.array([(k & (2 * HALF - 1)) - HALF for k in keys], dtype=np.int64))


def _place(cuts: tuple[np.ndarray, np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each row the number of cuts that are not above its key."""
    first = np.searchsorted(cuts[0], high, side="left")
    last = np.searchsorted(cuts[0], high, side="right")
    # Only where cuts have the row's own first half does the second one count.
    for start in np.unique(first[first < last]):
        rows = np.flatnonzero((first == start) & (first < last))
        stop = last[rows[0]]
        last[rows] = start + np.searchsorted(cuts[1][start:stop], low[rows], side="right")
    return last


def _histogram(keys: DataFrame, cuts: list[int]) -> np.ndarray:
    """Bytes and rows between neighbouring cuts, exact over all partitions."""
    halves = _halves(cuts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(cuts) + 1), dtype=np.int64)
        for batch in batches:
            high, low, size = (c.to_numpy() for c in batch.columns)
            place = _place(halves, high, low)
            total[0] += np.bincount(place, weights=size, minlength=total.shape[1]).astype(np.int64)
            total[1] += np.bincount(place, minlength=total.shape[1])
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                                         ["part", "bytes", "rows"])

    found = (keys.select("high", "low", "size").mapInArrow(count, "part long, bytes long, rows long")
             .groupBy("part").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).toPandas())
    total = np.zeros((2, len(cuts) + 1), dtype=np.int64)
    total[:, found["part"].to_numpy(dtype=np.int64)] = found[["bytes", "rows"]].to_numpy(dtype=np.int64).T
    return total


def find_cuts(keys: DataFrame, parts: int, tolerance: float) -> list[int]:
    """``parts - 1`` keys that cut the rows into parts of equal bytes. A cut is
    off by at most ``tolerance`` bytes, or else lies at the nearest row."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / parts for k in range(1, parts)]
    low, high = [(0, 0)] * len(targets), [(1 << 128, total)] * len(targets)
    best = [min(pair, key=lambda e: abs(e[1] - t)) for pair, t in zip(zip(low, high), targets)]
    while True:
        probes = set()
        for (a, _), (b, _), (_, size), target in zip(low, high, best, targets):
            if abs(size - target) > tolerance and b - a > 1:
                # Whole first halves come first: such a cut parts no equal texts.
                unit = 1 << 64 if b - a > 1 << 64 else 1
                for k in range(1, PROBES_PER_CUT):
                    probe = (a + (b - a) * k // PROBES_PER_CUT + unit - 1) // unit * unit
                    if a < probe < b:
                        probes.add(probe)
        if not probes:
            return sorted(min(key, (1 << 128) - 1) for key, _ in best)
        cuts = sorted(probes)
        below = np.cumsum(_histogram(keys, cuts)[0])[:-1]
        for i, target in enumerate(targets):
            at = int(np.searchsorted(below, target, side="right"))
            if at and cuts[at - 1] > low[i][0]:
                low[i] = (cuts[at - 1], int(below[at - 1]))
            if at < len(cuts) and cuts[at] < high[i][0]:
                high[i] = (cuts[at], int(below[at]))
            best[i] = min(low[i], high[i], key=lambda e: abs(e[1] - target))


def write_shards(docs: DataFrame, shards: int, path: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 parts_per_shard: int = PARTS_PER_SHARD, tolerance: float = TOLERANCE) -> DataFrame:
    """Write every row, with all its columns, into one of ``shards`` parts of near equal
    bytes, and return the rows as written.

    ``path``, by default a new folder in the shared scratch space, gets a folder of Parquet
    files ``shard=0``, ``shard=1`` and so on; it must not exist. ``slot`` is a row's place
    in its shard, without gaps from 0. Columns of ``docs`` with these two names are
    replaced. A row's size is its text's UTF-8 bytes plus 8; a null text has none.
    ``tolerance`` is a share of a shard's bytes. Rows without an id and repeated rows are
    placed like others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("shard", "slot")
    high, low = F.xxhash64(text), F.xxhash64(F.col(doc_id).cast("long"))
    keys = stored(docs.select(text_size(text).alias("size"), high.alias("high"), low.alias("low")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = find_cuts(keys, shards * parts_per_shard, tolerance * total / shards)
    rows = _histogram(keys, cuts)[1].reshape(shards, parts_per_shard)
    before = (np.cumsum(rows, axis=1) - rows).reshape(-1)
    halves = _halves(cuts)

    @F.arrow_udf("long")
    def part_of(high: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array(_place(halves, high.to_numpy(), low.to_numpy()))

    @F.arrow_udf("long")
    def rows_before(part: pa.Array) -> pa.Array:
        return pa.array(before[part.to_numpy()])

    part = unused_name(docs, "part")
    order = Window.partitionBy(part).orderBy(high, low, doc_id)
    placed = (docs.withColumn(part, part_of(high, low))
              .withColumn("slot", F.row_number().over(order) - 1 + rows_before(F.col(part)))
              .withColumn("shard", F.floor(F.col(part) / parts_per_shard).cast("int")).drop(part))
    path = path or fresh_scratch(spark, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def text_size(text: str) -> Column:
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 8).cast("long")


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                   parts_per_shard: int = PARTS_PER_SHARD, tolerance: float = TOLERANCE) -> DataFrame:
    """Write shards to the scratch space and list their rows: ``doc_id``, ``size``,
    ``text_crc32`` (0 for a null text), ``shard`` and ``slot``."""
    written = write_shards(docs, shards, None, doc_id, text, parts_per_shard, tolerance)
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return written.select(F.col(doc_id).cast("long").alias("doc_id"), text_size(text).alias("size"),
                          F.crc32(data).alias("text_crc32"), "shard", "slot")
