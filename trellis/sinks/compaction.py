"""Compaction of a text folder's many part files into n files."""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from trellis.sinks.paths import check_not_inside
from trellis.sources.text_files import read_lines


def compact_text(spark: SparkSession, src: str, dst: str, n: int = 1,
                 replace: bool = False) -> None:
    """Merge every line below ``src`` into exactly ``n`` files in ``dst``.

    The source is left unchanged and the destination may not lie inside it;
    an existing destination is refused, unless ``replace`` is set.
    Lines are moved byte for byte (split on '\\n' only); their order is not
    kept. Lines are numbered and dealt to n tasks in turn, so all n files are
    written in parallel and none is empty unless there are fewer than n
    lines.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    check_not_inside(dst, src)
    lines = read_lines(spark, src)
    place = F.monotonically_increasing_id()
    numbered = lines.select("value", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("line"))
    # One row per input partition; joined, so that the plan does not grow with them.
    held = numbered.groupBy("part").agg(F.count("*").alias("n"))
    starts = held.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    (numbered.join(starts, "part").repartitionById(n, F.pmod(F.col("start") + F.col("line"), F.lit(n)).cast("int"))
     .select("value")
     .write.mode("overwrite" if replace else "errorifexists")
     .option("lineSep", "\n")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .text(dst))
