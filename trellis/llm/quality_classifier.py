"""Text quality classifier: logistic regression on hashed word n-grams.

A text's features are the counts of its words and word pairs, hashed into a
fixed number of slots and divided by the root of their number. Weights are
learned by follow-the-regularised-leader updates: each learner goes through its
share of the labelled texts one by one, and after every pass the learners'
sums are averaged. A score is the sparse dot product of counts and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.labelled import labelled_sample, texts_of
from trellis.llm.scratch import stored
from trellis.llm.wordhash import Chunk, chunks, word_ngrams, words
from trellis.session import ship_package

SLOTS = 1 << 18
MAX_TRAINING_TEXTS = 20_000
LEARNERS = 4
PASSES = 4
KEEP_SCORE = 0.7
SAME_WORD_AGAIN = 1


class Ftrl(NamedTuple):
    """Step size, its offset, and the L1 and L2 penalties."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs, grouped by document, and the offset
    of each document's first. Slot 0 is the constant term, once a document. All
    pairs that repeat a word share a slot, so that stuttering is one feature."""
    found = words(chunk, fold_case=False)
    pairs, first = word_ngrams(found, 2)
    pairs[found.hash[first] == found.hash[first + 1]] = SAME_WORD_AGAIN
    every = np.arange(chunk.n_docs)
    slots = np.concatenate((np.zeros(chunk.n_docs, np.int64),
                            (found.hash % np.uint64(SLOTS - 1)).astype(np.int64) + 1,
                            (pairs % np.uint64(SLOTS - 1)).astype(np.int64) + 1))
    doc = np.concatenate((every, found.doc, found.doc[first]))
    order = np.argsort(doc, kind="stable")
    return slots[order], np.searchsorted(doc[order], every)


def _learn(texts: DataFrame, settings: Ftrl) -> np.ndarray:
    """Average of the learners' states after all passes, as weights."""
    spark = texts.sparkSession
    state = np.zeros((2, SLOTS))
    for _ in range(PASSES):
        start = spark.sparkContext.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (z, n), seen = start.value.copy(), 0
            for batch in batches:
                labels = batch.column(1).to_numpy()
                for chunk in chunks(batch.column(0)):
                    slots, offsets = features(chunk)
                    for d, own in enumerate(np.split(slots, offsets[1:])):
                        slot, count = np.unique(own, return_counts=True)
                        x = count / np.sqrt(len(own))
                        w = settings.weights(z[slot], n[slot])
                        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
                        g = (p - labels[chunk.first + d]) * x
                        z[slot] += g - (np.sqrt(n[slot] + g * g) - np.sqrt(n[slot])) / settings.alpha * w
                        n[slot] += g * g
                        seen += 1
            if seen:
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(z[used]), pa.array(n[used])],
                                                 ["slot", "z", "n"])

        learned = (texts.repartition(LEARNERS, "learner").sortWithinPartitions(F.xxhash64("doc_id"), "text")
                   .select("text", "label").mapInArrow(learn, "slot long, z double, n double")
                   .groupBy("slot").agg(F.avg("z").alias("z"), F.avg("n").alias("n")).toPandas())
        state = np.zeros((2, SLOTS))
        state[:, learned["slot"].to_numpy(dtype=np.int64)] = learned[["z", "n"]].to_numpy().T
        start.unpersist()
    return settings.weights(*state)


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", max_texts: int = MAX_TRAINING_TEXTS,
                        settings: Ftrl = Ftrl()) -> np.ndarray:
    """Weights of all slots, learned from at most ``max_texts`` labelled texts.

    Labels are 1 (good) and 0; rows without an id or a label are left out.
    Without any labelled text all weights are 0, and every score is 0.5."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(labels, doc_id, label, max_texts)
    texts = texts_of(docs, doc_id, text, sample).select(
        "doc_id", "text", F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(LEARNERS)).alias("learner"))
    return _learn(stored(texts, "labelled-texts"), settings)


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column | str) -> Column:
    """The score of a text column, from 0 to 1. A null text counts as an empty
    one, which has the score of the constant term alone."""
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for chunk in chunks(texts):
            slots, offsets = features(chunk)
            size = np.diff(np.append(offsets, len(slots)))
            total = np.add.reduceat(model.value[slots], offsets) / np.sqrt(size)
            found.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(found))

    return score(text)
