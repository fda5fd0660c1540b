"""Equal runs of words that stand in several places, whatever the line breaks.

Every window of ``min_words`` words is identified by its hash. Of the shorter word
runs inside a window the one with the smallest hash is its anchor, and about one word
in ``min_words / 4`` starts an anchor. Equal windows have equal anchors, so windows are
told apart only around anchors that stand in several places. Where all places of
an anchor have the same windows, one row stands for all of these; only the others
are looked at window by window. Overlapping windows make up the longest equal run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.bitmap import key_bitmap, may_hold
from trellis.llm.scratch import stored
from trellis.llm.wordhash import Chunk, chunks, lines, mix, word_ngrams, words

PIECE = ("key long, same long, doc_id long, word int, last int, start long, end long, line int, "
         "opens boolean, closes int")


def _pieces(chunk: Chunk, ids: pa.Array, min_words: int, wanted: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per anchor with the windows it stands for, from the one at ``word`` to
    the one at ``last``; or, for the ``wanted`` anchors (document in the chunk, then
    ``word``, in one number), one row per window.

    ``closes`` is the line that ends with the last window, or -1 if none does."""
    found, rows = words(chunk), lines(chunk)
    window, first = word_ngrams(found, min_words)
    grams, at = word_ngrams(found, min_words // 2)
    gram = np.zeros(len(found.hash), np.uint64)
    gram[at] = grams
    anchor, least = first.copy(), gram[first]
    for k in range(1, min_words - min_words // 2 + 1):
        other = gram[first + k]
        anchor = np.where(other < least, first + k, anchor)
        least = np.minimum(least, other)
    fresh = np.ones(len(first), dtype=bool)
    fresh[1:] = anchor[1:] != anchor[:-1]
    head = np.flatnonzero(fresh)
    tail = np.append(head[1:], len(first))[:len(head)] - 1
    word_0 = np.searchsorted(found.doc, np.arange(chunk.n_docs))
    key = least[head]
    if wanted is not None:
        doc = found.doc[first[head]]
        chosen = np.isin((doc << 32) + first[head] - word_0[doc], wanted)
        head = tail = np.flatnonzero(np.repeat(chosen, tail - head + 1))
        key = window[head]
    # Windows of one anchor overlap, so the outer two tell all words between them.
    same = mix(window[head] * np.uint64(0x9E3779B97F4A7C15) + window[tail] + (tail - head).astype(np.uint64))
    begin, stop = first[head], first[tail] + min_words - 1
    doc = found.doc[begin]
    line_of = np.searchsorted(rows.start, found.start, side="right") - 1
    edge = np.ones(len(line_of) + 1, dtype=bool)
    edge[1:-1] = line_of[1:] != line_of[:-1]
    line_0 = np.searchsorted(rows.doc, doc)
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)), pa.array(same.view(np.int64)), ids.take(pa.array(chunk.first + doc)),
        pa.array(begin - word_0[doc], pa.int32()), pa.array(first[tail] - word_0[doc], pa.int32()),
        pa.array(found.start[begin] - chunk.offsets[doc]), pa.array(found.end[stop] - chunk.offsets[doc]),
        pa.array(line_of[begin] - line_0, pa.int32()), pa.array(edge[begin]),
        pa.array(np.where(edge[stop + 1], line_of[stop] - line_0, -1), pa.int32()),
    ], ["key", "same", "doc_id", "word", "last", "start", "end", "line", "opens", "closes"])


def _islands(pieces: DataFrame, *owner: str) -> DataFrame:
    """Add ``island``, the first ``word`` of the unbroken row of windows that a piece is in."""
    order = Window.partitionBy(*owner).orderBy("word", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("head", F.when(before.isNull() | (F.col("word") > before + 1), F.col("word")))
            .withColumn("island", F.last("head", ignorenulls=True).over(order)).drop("head"))


def _spans(pieces: DataFrame, *owner: str) -> DataFrame:
    """Join the pieces of each island of an ``owner`` into one span of text."""
    return (pieces.groupBy(*owner, "island")
            .agg(F.min(F.struct("word", "start", "line", "opens")).alias("a"),
                 F.max(F.struct("last", "end", "closes")).alias("b"))
            .select(*owner, F.col("a.line").alias("line"), F.col("a.start").alias("start"),
                    (F.col("b.end") - F.col("a.start")).alias("length"),
                    (F.col("a.opens") & (F.col("a.line") == F.col("b.closes"))).alias("whole_line")))


def repeated_word_runs(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """Every place of a run of at least ``min_words`` equal words (A-Z count as a-z)
    that stands in several places.

    Returns ``doc_id``, ``line``, ``start``, ``length``, ``passage_id``, ``occurrences`` and
    ``removed``. The first place of a run holds all that later places repeat of it, and
    every word of a place to remove stands in an earlier one too. Runs that are one
    whole line in all their places are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                yield _pieces(chunk, batch.column(0), min_words)

    def scan_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in scan(batches):
            yield rows.filter(pa.array(may_hold(shared.value, rows.column(0).to_numpy())))

    def scan_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            for chunk in chunks(batch.column(1)):
                part = listed.slice(chunk.first, chunk.n_docs)
                owner = np.repeat(np.arange(chunk.n_docs), part.value_lengths().to_numpy(zero_copy_only=False))
                yield _pieces(chunk, batch.column(0), min_words, (owner << 32) + part.flatten().to_numpy())

    place = F.struct("doc_id", "word", "last", "start", "end", "line", "opens", "closes")
    spot = F.struct("doc_id", "word")
    # As a number, a place needs no sorting to be aggregated.
    at = F.xxhash64("doc_id", "word")
    # Most anchors stand in one place. Texts are read again for the others, as that takes
    # less disk than keeping all anchors.
    met = stored(docs.mapInArrow(scan, PIECE).groupBy("key")
                 .agg(F.min(at).alias("least"), F.max(at).alias("most"),
                      (F.min("same") == F.max("same")).alias("alike"))
                 .where("least <> most").select("key", "alike"), "shared-anchor-keys")
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(met, F.col("key")))
    met = stored(docs.mapInArrow(scan_shared, PIECE).join(met, "key"), "shared-anchors")
    listed = met.where("not alike").groupBy("doc_id").agg(F.collect_set("word").alias("listed"))
    windows = docs.join(listed, "doc_id").select("doc_id", "text", "listed").mapInArrow(scan_wanted, PIECE)
    pieces = stored(met.where("alike").drop("alike", "same").union(windows.drop("same")), "shared-windows")

    origins = (pieces.groupBy("key").agg(F.min(place).alias("first"), F.max(spot).alias("most"))
               .where("first.doc_id <> most.doc_id or first.word <> most.word").select("key", "first.*"))
    origins = stored(_islands(origins, "doc_id")
                     .withColumn("passage_id", F.xxhash64("doc_id", "island")), "first-windows")
    source = origins.select("key", "passage_id", F.col("doc_id").alias("from_doc"), F.col("word").alias("from_word"))
    # A window that overlaps its own first place is part of it.
    later = pieces.join(source, "key").where(
        (F.col("doc_id") != F.col("from_doc")) | (F.col("word") >= F.col("from_word") + min_words))
    copies = _spans(_islands(later, "doc_id", "passage_id"), "doc_id", "passage_id").withColumn("removed", F.lit(True))
    firsts = _spans(origins, "doc_id", "passage_id").withColumn("removed", F.lit(False))
    spans = stored(copies.unionByName(firsts), "word-runs")
    counts = (spans.groupBy("passage_id").agg(F.count("*").alias("occurrences"), F.min("whole_line").alias("lines_only"))
              .where("occurrences > 1 and not lines_only"))
    return spans.join(counts, "passage_id").select("doc_id", "line", "start", "length", "passage_id", "occurrences",
                                                   "removed")
