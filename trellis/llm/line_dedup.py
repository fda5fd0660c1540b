"""Removal of repeated runs of lines, found by winnowing line hashes.

A document is the sequence of its lines that hold a word. A run counts if it has
``RUN_LINES`` such lines or ``RUN_WORDS`` words, or is a whole document. Of every
window of ``RUN_LINES`` lines, and of every shorter one that counts, the smallest line
hash is its fingerprint, so two documents that share a run share a fingerprint. Where a
fingerprint stands in several places, the windows around it, to both sides,
are compared; overlapping equal windows make up the longest equal run. A run
stays where it stands first, by document id and line, and is deleted from
every later place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.scratch import stored, unused_name
from trellis.llm.wordhash import Spans, chunks, lines, word_counts, word_ngrams
from trellis.session import ship_package

RUN_LINES = 3
RUN_WORDS = 50


def fingerprints(docs: DataFrame, doc_id: str, text: str, run_lines: int, run_words: int) -> DataFrame:
    """One row per line window: its fingerprint, its own hash in two longs (equal
    windows are deleted, so 64 bits are too few), its first and last line, and the
    line that gave the fingerprint."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for chunk in chunks(batch.column(1)):
                found = lines(chunk)
                number = np.arange(len(found.doc)) - np.searchsorted(found.doc, found.doc)
                n_words = word_counts(chunk, found)
                full = n_words > 0
                again = found._replace(hash=lines(chunk, seed=1).hash)
                again = Spans(*(part[full] for part in again))
                found, number = Spans(*(part[full] for part in found)), number[full]
                words_before = np.concatenate(([0], np.cumsum(n_words[full])))
                doc_lines = np.bincount(found.doc, minlength=chunk.n_docs)
                for size in range(1, run_lines + 1):
                    window, first = word_ngrams(found, size)
                    check = word_ngrams(again, size)[0]
                    if size < run_lines:
                        counts = ((doc_lines[found.doc[first]] == size)
                                  | (words_before[first + size] - words_before[first] >= run_words))
                        window, check, first = window[counts], check[counts], first[counts]
                    least, at = found.hash[first], first
                    for k in range(1, size):
                        at = np.where(found.hash[first + k] < least, first + k, at)
                        least = found.hash[at]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(least.view(np.int64)), pa.array(window.view(np.int64)),
                        pa.array(check.view(np.int64)),
                        ids.take(pa.array(chunk.first + found.doc[first])),
                        pa.array(number[first], pa.int32()), pa.array(number[first + size - 1], pa.int32()),
                        pa.array(number[at], pa.int32()),
                    ], ["fingerprint", "window", "check", "doc_id", "first_line", "last_line", "at_line"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        winnow, "fingerprint long, window long, check long, doc_id long, first_line int, last_line int, at_line int")


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Line ranges to delete: ``doc_id``, ``first_line`` and ``last_line``, from 0.
    Ranges of one document may overlap."""
    ship_package(docs.sparkSession)
    windows = stored(fingerprints(docs.where(F.col(doc_id).isNotNull()), doc_id, text, run_lines, run_words),
                     "line-windows")
    spot = F.struct("doc_id", "at_line")
    met = (windows.groupBy("fingerprint").agg(F.min(spot).alias("least"), F.max(spot).alias("most"))
           .where("least <> most").select("fingerprint"))
    matched = windows.join(met, "fingerprint", "left_semi")
    place = F.struct("doc_id", "first_line", "last_line")
    origin = matched.groupBy("window", "check").agg(F.min(place).alias("origin"), F.count("*").alias("places"))
    later = matched.join(origin.where("places > 1"), ["window", "check"]).where(place != F.col("origin"))
    # A run that repeats itself keeps its first window whole.
    start = F.when(F.col("doc_id") == F.col("origin.doc_id"),
                   F.greatest("first_line", F.col("origin.last_line") + 1)).otherwise(F.col("first_line"))
    return later.select("doc_id", start.alias("first_line"), "last_line").where("first_line <= last_line")


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut out of ``text``.

    Every row stays, with its other columns as they are. A null text stays
    null, and a text all of whose lines are repeated becomes empty. Rows with a
    null id are left alone; rows that repeat an id are treated alike. Lines
    without a word never start or end a run. A run has ``run_lines`` lines or
    ``run_words`` words, or is a whole document.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        def one(value: pa.StringScalar, bounds: pa.ListScalar) -> str | None:
            if not value.is_valid or not bounds.is_valid:
                return value.as_py()
            rows, bounds = value.as_py().split("\n"), bounds.values.to_numpy()
            change = np.zeros(len(rows) + 1, dtype=np.int64)
            np.add.at(change, bounds[0::2], 1)
            np.add.at(change, bounds[1::2] + 1, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            return "\n".join([rows[i] for i in kept])

        return pa.array([one(*pair) for pair in zip(texts, ranges)], pa.string())

    ranges, owner = unused_name(docs, "ranges"), unused_name(docs, "range_doc_id")
    runs = (repeated_runs(docs, doc_id, text, run_lines, run_words).groupBy(F.col("doc_id").alias(owner))
            .agg(F.flatten(F.collect_set(F.array("first_line", "last_line"))).alias(ranges)))
    joined = docs.join(runs, F.col(doc_id).cast("long") == F.col(owner), "left")
    return joined.select(*(cut(text, ranges).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
