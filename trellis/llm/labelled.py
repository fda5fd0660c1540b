"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, doc_id: str, label: str, limit: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``limit`` rows that have both.

    The rows with the smallest id hashes are taken, so the choice neither
    depends on how the table is stored nor prefers any source."""
    rows = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).alias("label"))
    return (rows.where("doc_id is not null and label is not null")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))


def texts_of(docs: DataFrame, doc_id: str, text: str, sample: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the sampled rows. The sample's bound
    makes it safe to broadcast, so the texts are only scanned."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "doc_id"))
