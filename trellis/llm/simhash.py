"""SimHash near-duplicates, joined by meet-in-the-middle ball hashing.

A text's fingerprint holds, for each of 64 bits, whether most of its word
shingles' hashes have that bit. Two fingerprints that differ in at most ``2 * FLIPS``
bits both become the same value when at most ``FLIPS`` bits of each are flipped.
So every distinct fingerprint is sent to all its variants with that many
flips, and fingerprints that meet at one are close. At most as many
fingerprints meet at a variant as a fingerprint has variants, however many
documents there are; and as all that meet are close, linking neighbours in
their order connects them without making every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.components import connected_components
from trellis.llm.scratch import stored
from trellis.session import ship_package

SHINGLE_WORDS = 3
FLIPS = 1
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z read as a-z, repeats counted.

    A text with fewer words is one shingle; one without words has fingerprint 0."""
    # On bytes, lower() and split() know only ASCII letters and white space.
    words = (text or "").encode().lower().split()
    ones, n = np.zeros(64, np.int64), max(len(words) - shingle_words + 1, min(len(words), 1))
    for start in range(0, n, BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                  for i in range(start, min(start + BLOCK, n))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed long, of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(scan, "doc_id long, fingerprint long")


def close_fingerprints(distinct: DataFrame, flips: int = FLIPS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most
    ``2 * flips`` bits. ``distinct`` holds each ``fingerprint`` once."""
    masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(64), n)]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    # A mask's number is small, so it packs better than the fingerprint itself.
    sent = distinct.select("fingerprint", F.posexplode(signed).alias("mask", "flipped")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flipped")).alias("variant"), "mask")
    met = Window.partitionBy("variant").orderBy("mask")
    pairs = sent.select("variant", "mask", F.lag("mask").over(met).alias("before")).where("before is not null")

    def back(mask: str):
        return F.col("variant").bitwiseXOR(F.element_at(signed, F.col(mask) + 1))

    links = pairs.select(back("before").alias("a"), back("mask").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * flips
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().where(close)


def simhash_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", flips: int = FLIPS) -> DataFrame:
    """Per row ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links reach from it, its own included.

    Documents link when their fingerprints differ in at most ``2 * flips`` bits.
    Null and blank texts have fingerprint 0 and link like any other. Rows that
    repeat an id or a text keep a result row each; a row with a null id gets its
    component's smallest id. Other columns are ignored, and an empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)
    found = stored(fingerprints(docs, doc_id, text), "fingerprints")
    classes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    reached = connected_components(close_fingerprints(classes.select("fingerprint"), flips))
    placed = (classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.select("fingerprint", "component").join(least, "component")
    return found.join(placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
