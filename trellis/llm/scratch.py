"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trellis.session import checkpoint_root, stored

__all__ = ["checkpointed", "stored", "unused_name"]


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table that loops rewrite again and again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
