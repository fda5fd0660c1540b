"""The status (post) stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trellis.sources.tables import STATUSES


class SchemaMismatch(ValueError):
    """Input files do not carry the declared status schema."""


def check_status_files(spark: SparkSession, folder: str, file_glob: str | None = None) -> None:
    """Compare the schema stored in the input files with the declared one.

    Reads only file footers."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    check_status_schema(reader.parquet(folder).schema)


def check_status_schema(schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` on a missing column or a different type."""
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for f in STATUSES.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_status_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       check: bool = True) -> DataFrame:
    """Statuses as an unbounded stream of Parquet files with the declared
    schema (never inferred): post_id, user_id, created_at, received_at,
    lang, text. New files dropped into ``folder`` are picked up by later
    micro-batches; ``file_glob`` restricts which file names are read."""
    if check:
        check_status_files(spark, folder, file_glob)
    reader = spark.readStream.schema(STATUSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
