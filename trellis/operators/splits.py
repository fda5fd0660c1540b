"""Reproducible random train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.draws import uniform_draw

TRAIN_FRACTION = 0.8
DEFAULT_SEED = 42


def is_training(key: Column, seed: int = DEFAULT_SEED,
                fraction: float = TRAIN_FRACTION) -> Column:
    """True for rows that go to training.

    Each row is sent independently with probability ``fraction``, from a
    draw fixed by the seed and the row's key, so the split is disjoint,
    complete and unaffected by partitioning or retries."""
    return uniform_draw(key, seed) < F.lit(fraction)


def split_by_key(df: DataFrame, key: Column, seed: int = DEFAULT_SEED,
                 fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """(training, test) parts of ``df``."""
    flag = is_training(key, seed, fraction)
    return df.where(flag), df.where(~flag)


def split_counts(df: DataFrame, key: Column, by: str, seed: int = DEFAULT_SEED,
                 fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per ``by`` group: n_train and n_test."""
    flag = is_training(key, seed, fraction)
    return df.groupBy(by).agg(F.count_if(flag).alias("n_train"),
                              F.count_if(~flag).alias("n_test"))
