"""Posts from a message queue: one JSON object per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.sources.tables import STATUSES

NEEDED = ("post_id", "user_id", "received_at")


def read_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """The columns of a status, ``message`` (the text as it came) and ``problem``, for
    every row of any batch or streaming DataFrame with the message in ``value`` (a string, or
    bytes as a queue hands them over).

    The declared schema is applied, never inferred; other fields of a message are ignored.
    ``problem`` is null for a post. Else it tells why the message is none: it is not a
    JSON object with fields of the declared types, or lacks a needed field."""
    schema = T.StructType([*STATUSES.fields, T.StructField("_unread", T.StringType())])
    text = F.col(value).cast("string")
    parsed = messages.select(text.alias("message"), F.from_json(
        text, schema, {"columnNameOfCorruptRecord": "_unread"}).alias("post"))
    unread = F.col("post").isNull() | F.col("post._unread").isNotNull()
    problem = F.when(unread, "not a post in JSON")
    for name in NEEDED:
        problem = problem.when(F.col(f"post.{name}").isNull(), f"no {name}")
    return parsed.select(*(F.col(f"post.{c}").alias(c) for c in STATUSES.names), "message", problem.alias("problem"))


def posts_of(read: DataFrame) -> DataFrame:
    """The messages that are posts, as statuses."""
    return read.where(F.col("problem").isNull()).select(STATUSES.names)


def unreadable(read: DataFrame) -> DataFrame:
    """The other messages: ``message`` and ``problem``."""
    return read.where(F.col("problem").isNotNull()).select("message", "problem")
