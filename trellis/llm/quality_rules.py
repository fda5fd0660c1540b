"""Quality rules: text statistics, and a likelihood ratio against trusted text.

Words and word pairs are hashed into a fixed number of buckets. Their
frequencies in trusted documents and in the whole corpus make two multinomial
models; a document's score is the mean log ratio of the two over its n-grams,
so it does not depend on the document's length. Documents at or above a fixed
threshold are kept, unless a statistic already rules them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.matching import only_nodes
from trellis.llm.wordhash import Chunk, chunks, has_word, lines, word_ngrams, words
from trellis.session import ship_package

BUCKETS = 1 << 16
LEAST_SCORE = -0.05
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"


def _buckets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and word pair."""
    found = words(chunk, fold_case=False)
    pairs, first = word_ngrams(found, 2)
    return ((np.concatenate((found.hash, pairs)) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate((found.doc, found.doc[first])))


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of the n-grams of each bucket in a one-column table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                total += np.bincount(_buckets(chunk)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray, prior: float = 50.0) -> np.ndarray:
    """Log of trusted over corpus frequency of each bucket. The corpus
    frequencies, worth ``prior`` observations in an average bucket, smooth the
    trusted ones, so what trusted texts are too few to show counts for little."""
    share = (corpus + 1) / (corpus + 1).sum()
    weight = prior * len(corpus)
    return np.log((trusted + weight * share) / (trusted.sum() + weight)) - np.log(share)


def _repeated_words(found, n_docs: int) -> np.ndarray:
    """Per document, its words inside a 5-word window that it has twice."""
    window, first = word_ngrams(found, WINDOW_WORDS)
    order = np.lexsort((window, found.doc[first]))
    same = ((window[order][1:] == window[order][:-1])
            & (found.doc[first][order][1:] == found.doc[first][order][:-1]))
    twice = np.zeros(len(order), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(found.doc) + 1, dtype=np.int64)
    change[first[twice]] += 1
    change[first[twice] + WINDOW_WORDS] -= 1
    return np.bincount(found.doc[np.cumsum(change[:-1]) > 0], minlength=n_docs)


def text_statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and
    repeated words of each document."""
    found, n_docs = words(chunk, fold_case=False), chunk.n_docs
    byte_doc = np.repeat(np.arange(n_docs), np.diff(chunk.offsets))
    # A character starts at every byte that does not continue one.
    starts = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
    chars = np.bincount(found.doc, weights=starts[found.end] - starts[found.start], minlength=n_docs)
    rows = lines(chunk)
    full = has_word(chunk, rows)
    # Two hashes, since a wrong match would count a line as repeated.
    line_keys = np.stack((rows.hash, lines(chunk, seed=1).hash, rows.doc.astype(np.uint64)))[:, full]
    line_keys = line_keys[:, np.lexsort(line_keys)]
    again = (line_keys[:, 1:] == line_keys[:, :-1]).all(axis=0)
    symbol = np.isin(chunk.data, np.frombuffer(SYMBOLS, np.uint8))
    return {
        "n_words": np.bincount(found.doc, minlength=n_docs),
        "word_chars": chars.astype(np.int64),
        "n_symbols": np.bincount(byte_doc[symbol], minlength=n_docs),
        "n_dup_lines": np.bincount(line_keys[2, 1:][again].astype(np.int64), minlength=n_docs),
        "n_repeat_words": _repeated_words(found, n_docs),
    }


def quality_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", least_score: float = LEAST_SCORE) -> DataFrame:
    """Statistics, ``score`` and the decision ``kept`` for every row of ``docs``.

    Trusted are all documents that ``labels`` marks 1; the corpus model counts
    every document. ``base_failed`` documents have under 10
    words or over 20% of their words in repeated 5-word windows. A null text
    counts as empty; without trusted documents all scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    good = labels.where(F.col(label) == 1).select(F.col(doc_id).cast("long").alias("node")).distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    # Trusted texts are shuffled at every size, so that no table of ids has to fit an executor.
    trusted = ngram_counts(only_nodes(texts, good.hint("merge")).select("text"))
    model = spark.sparkContext.broadcast(log_ratios(trusted, ngram_counts(docs.select(text))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                counted = text_statistics(chunk)
                bucket, doc = _buckets(chunk)
                total = np.bincount(doc, weights=model.value[bucket], minlength=chunk.n_docs)
                score = total / np.maximum(np.bincount(doc, minlength=chunk.n_docs), 1)
                n = counted["n_words"]
                failed = (n < MIN_WORDS) | (100 * counted["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n_docs), *(pa.array(counted[c]) for c in names),
                     pa.array(failed), pa.array(~failed & (score >= least_score)), pa.array(score)],
                    ["doc_id", *names, "base_failed", "kept", "score"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        judge, f"doc_id long, {', '.join(f'{c} long' for c in names)}, base_failed boolean, kept boolean, score double")
