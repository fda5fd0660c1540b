"""Grouped prefix join: near-duplicate documents by word 5-gram overlap.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold, 0.8 unless given. The search is exact:

1. Documents with equal sets collapse into one class, which bounds the work
   for a text copied any number of times.
2. Each class orders its shingles from rare to common and keeps the first
   ones, its prefix. Two similar sets always share a prefix shingle. How
   common a shingle is comes from a table of hashed counts over all
   documents, so passages that many documents share end up outside.
3. Classes with the same prefix and size form one group, which is looked up
   once. Groups that share a prefix shingle are expanded to their members;
   pairs whose sizes and shingle places still allow the threshold are
   compared by their whole texts.
4. Links only matter between documents that are not yet connected. So each
   shingle's documents are first compared with the one that has it nearest the
   front; what that connects needs no more comparisons, and every remaining pair follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.matching import matching_components
from trellis.llm.scratch import stored
from trellis.llm.wordhash import chunks, mix, parity_sketches, shingle_sets
from trellis.session import ship_package

SIMILARITY_PERCENT = 80
COUNT_BUCKETS = 1 << 18


def _as_signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def shingle_counts(docs: DataFrame, text: str, buckets: int = COUNT_BUCKETS) -> np.ndarray:
    """In how many documents the shingles of each hash bucket occur. The table
    has ``buckets`` entries whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = np.concatenate(shingle_sets(chunk))
                total += np.bincount((found % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (docs.select(text).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(buckets, np.int64)
    table[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return table


def shingle_prefixes(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Per document: set size ``n``, set hash, prefix shingles from rare to
    common, the hash of that prefix, and a sketch of the set. The set hash has 128
    bits, from two hashes of every shingle, as equal ones make documents copies."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                size, whole, front, kept = [], [], [], []
                sets = shingle_sets(chunk)
                for own, other in zip(sets, shingle_sets(chunk, seed=1)):
                    n = len(own)
                    commonness = table[(own % np.uint64(len(table))).astype(np.int64)]
                    own_front = own[np.lexsort((own, commonness))][:n - -(-percent * n // 100) + 1]
                    size.append(n)
                    whole.append((own.sum(), other.sum()) if n else (0, 0))
                    front.append(mix(own_front).sum() if n else 0)
                    kept.append(own_front if n else own)
                whole = np.array(whole, dtype=np.uint64).reshape(-1, 2)
                lengths = np.cumsum([0, *map(len, kept)])
                owner = np.repeat(np.arange(chunk.n_docs), size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.n_docs),
                    pa.array(size, pa.int64()),
                    pa.array(_as_signed(whole[:, 0].copy())),
                    pa.array(_as_signed(whole[:, 1].copy())),
                    pa.array(_as_signed(np.array(front, dtype=np.uint64))),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                             pa.array(_as_signed(np.concatenate(kept)))),
                    parity_sketches(owner, np.concatenate(sets), chunk.n_docs),
                ], ["doc_id", "n", "set_a", "set_b", "prefix_hash", "prefix", "sketch"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        prefixes, "doc_id long, n long, set_a long, set_b long, prefix_hash long, prefix array<long>,"
        "sketch array<long>")


def _shared_only(tokens: DataFrame) -> DataFrame:
    """Keep the prefix rows whose shingle stands in more than one group."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_shared = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            value = whole.column("shingle").to_numpy()
            same = value[1:] == value[:-1]
            keep = np.concatenate(([held_shared], same)) | np.concatenate((same, [False]))
            # The last row waits for the next batch, which may continue its run.
            held_shared = bool(keep[-1])
            keep[-1] = False
            rows = whole.to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            yield rows.filter(pa.array(keep))
        if held is not None and held_shared:
            yield held

    return (tokens.repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(runs, tokens.schema))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links reach from it (its own if it has no link).

    A null or blank text has an empty set, which links with nothing. Repeated
    equal rows give that many result rows; an id should not stand for
    different texts. Other columns are ignored, and an empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    sets = stored(shingle_prefixes(docs, doc_id, text, percent), "shingle-prefixes")
    key = ["set_a", "set_b", "n"]
    group = ["prefix_hash", "n"]
    classes = stored(sets.where("n > 0").groupBy(*key, "prefix_hash").agg(F.min("doc_id").alias("rep")),
                     "shingle-classes")
    prefixes = sets.where("n > 0").groupBy(*group).agg(F.first("prefix").alias("prefix"))
    shared = _shared_only(prefixes.select(F.posexplode("prefix").alias("place", "shingle"), *group))
    # Members of one group may still differ behind their common prefix.
    alike = (classes.groupBy(*group).agg(F.count("*").alias("classes")).where("classes > 1")
             .select(F.lit(0).alias("place"), F.col("prefix_hash").alias("shingle"), *group))
    rows = stored(shared.unionByName(alike).join(classes.select(*group, "rep"), group)
                  .select(F.col("shingle").alias("key"), "place", F.col("place").alias("order"), "n",
                          F.col("rep").alias("node")), "shared-shingles")
    sketches = sets.select(F.col("doc_id").alias("node"), "sketch")
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    reached = matching_components(rows, texts, percent, sketches)

    placed = (classes.join(reached.withColumnRenamed("node", "rep"), "rep", "left")
              .select(*key, F.coalesce("component", "rep").alias("component")))
    return (sets.select("doc_id", *key).join(placed, key, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))
