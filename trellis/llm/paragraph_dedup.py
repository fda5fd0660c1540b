"""Repeated passages: similar paragraphs by MinHash banding, verified and clustered,
and equal runs of words wherever they stand.

A paragraph is a line of text with at least ``MIN_WORDS`` words. Paragraphs
whose MinHash signatures agree in a whole band collide; colliding paragraphs
are compared by the exact Jaccard similarity of their 5-word shingles, and the
connected components of similar paragraphs are the repeated passages.

With 12 bands of 4 values, a pair at a similarity of 0.8 collides with a
probability of 0.998; the exact comparison removes what collides by chance.

A passage inside a longer line, or over several lines, is no paragraph. Such
passages are found as runs of equal words, in their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.matching import matching_components
from trellis.llm.scratch import stored
from trellis.llm.word_runs import repeated_word_runs
from trellis.llm.wordhash import chunks, lines, mix, parity_sketches, word_ngrams, words
from trellis.session import ship_package

MIN_WORDS = 40
BANDS = 12
BAND_VALUES = 4
SIMILARITY_PERCENT = 80


def _band_keys(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band hashes, one row per paragraph; ``starts`` cuts ``grams`` into
    paragraphs."""
    keys = np.zeros((BANDS, len(starts)), dtype=np.uint64)
    for band in range(BANDS):
        for value in range(BAND_VALUES):
            seed = np.uint64((band * BAND_VALUES + value + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            permuted = (grams ^ seed) * np.uint64(0xD6E8FEB86659FD93 + 2 * int(band * BAND_VALUES + value))
            least = np.minimum.reduceat(permuted ^ (permuted >> np.uint64(32)), starts)
            keys[band] = mix(keys[band] + least + np.uint64(band + 1))
    return keys.T


def paragraphs(docs: DataFrame, doc_id: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Every paragraph: ``doc_id``, ``line`` (from 0), ``start`` and ``length`` in
    UTF-8 bytes, number of shingles ``n``, hash of its text, band keys, and a sketch of
    its shingles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for chunk in chunks(batch.column(1)):
                found, rows = words(chunk), lines(chunk)
                line_of = np.searchsorted(rows.start, found.start, side="right") - 1
                long = np.flatnonzero(np.bincount(line_of, minlength=len(rows.start)) >= max(min_words, 5))
                # Shingles of one line: words of different lines never mix.
                grams, first = word_ngrams(found._replace(doc=line_of), 5)
                chosen = np.isin(line_of[first], long)
                grams, owner = grams[chosen], line_of[first][chosen]
                starts = np.searchsorted(owner, long)
                keys = _band_keys(grams, starts) if len(long) else np.zeros((0, BANDS), np.uint64)
                order = np.lexsort((grams, owner))
                fresh = np.ones(len(order), dtype=bool)
                fresh[1:] = (grams[order][1:] != grams[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                fresh = order[fresh]
                size = np.bincount(owner[fresh], minlength=len(rows.start))[long]
                sketches = parity_sketches(np.searchsorted(long, owner[fresh]), grams[fresh], len(long))
                doc = rows.doc[long]
                first_line = np.searchsorted(rows.doc, doc)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(chunk.first + doc)),
                    pa.array(long - first_line, pa.int32()),
                    pa.array(rows.start[long] - chunk.offsets[doc], pa.int64()),
                    pa.array(rows.end[long] - rows.start[long], pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(rows.hash[long].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(long) + 1) * BANDS, pa.int32()),
                                             pa.array(keys.reshape(-1).view(np.int64))),
                    sketches,
                ], ["doc_id", "line", "start", "length", "n", "hash", "bands", "sketch"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        scan, "doc_id long, line int, start long, length long, n long, hash long,"
              "bands array<long>, sketch array<long>")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence of a passage that stands in more than one place: a similar
    line, or a run of equal words inside a line or over several.

    Returns ``doc_id``, ``line`` (from 0) where it starts, ``start`` and ``length`` of the passage
    in UTF-8 bytes, ``passage_id`` (equal for similar passages), ``occurrences``
    of that passage, and ``removed``: false for its first occurrence by document
    id and line, true for the others. Documents that repeat nothing have no
    row, and places of different passages may overlap. Null, empty and short texts have no paragraphs; rows that repeat a
    document id are ignored beyond one of each text; other columns don't matter.
    """
    ship_package(docs.sparkSession)
    found = stored(paragraphs(docs.where(F.col(doc_id).isNotNull()), doc_id, text, min_words), "paragraphs")
    place = F.struct("doc_id", "line", "start", "length")
    classes = stored(found.groupBy("hash").agg(F.min("n").alias("n"), F.min(place).alias("first"),
                                               F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
                     "paragraph-classes")
    keys = classes.select(F.explode("bands").alias("key"), F.col("hash").alias("node"))
    shared = keys.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1")
    # The paragraph that collides most is likely the original of its near copies,
    # so the others are compared with it first.
    colliding = stored(keys.join(shared, "key").groupBy("node")
                       .agg(F.collect_set("key").alias("shared"), (-F.sum("classes")).alias("order")),
                       "colliding-paragraphs")
    keys = stored(colliding.join(classes.withColumnRenamed("hash", "node"), "node")
                  .select(F.explode("shared").alias("key"), F.lit(0).alias("place"), "order", "n", "node", "sketch",
                          F.col("bands").alias("keys")), "colliding-bands")
    line = F.decode(F.substring(F.encode(F.col(text), "UTF-8"), F.col("start").cast("int") + 1,
                                F.col("length").cast("int")), "UTF-8")
    wanted = colliding.select(F.col("node").alias("hash")).join(classes, "hash").select("hash", "first.*")
    texts = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).join(wanted, "doc_id")
                   .select(F.col("hash").alias("node"), line.alias("text")), "paragraph-texts")
    reached = matching_components(keys, texts, SIMILARITY_PERCENT, n_keys=BANDS)
    classes = (classes.select("hash", "first").join(reached.withColumnRenamed("node", "hash"), "hash", "left")
               .select("hash", "first", F.coalesce("component", "hash").alias("passage_id")))
    occurrences = found.select("doc_id", "line", "start", "length", "hash").distinct()
    counts = (occurrences.groupBy("hash").agg(F.count("*").alias("n")).join(classes, "hash")
              .groupBy("passage_id").agg(F.sum("n").alias("occurrences"), F.min("first").alias("first"))
              .where("occurrences > 1"))
    repeated = stored(classes.select("hash", "passage_id").join(counts, "passage_id"), "repeated-passages")
    similar = (occurrences.join(repeated, "hash")
               .select("doc_id", "line", "start", "length", "passage_id", "occurrences",
                       (F.struct("doc_id", "line") != F.struct("first.doc_id", "first.line")).alias("removed")))
    runs = repeated_word_runs(docs.where(F.col(doc_id).isNotNull()), doc_id, text, min_words)
    return similar.unionByName(runs)
