"""File streams: read a table folder as an unbounded source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.sources.tables import SCHEMAS

MAX_FILES = 1000  # files of a micro-batch where a job names no other bound


def read_stream(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream with a declared schema (never inferred).

    ``pattern`` restricts the files by name (``pathGlobFilter``); ``max_files`` caps the files per
    micro-batch, so a backlog is consumed in several batches in arrival order.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of the folder ``root`` read as a file stream with its declared schema.

    The table may be one file or a folder of part files; the path is a pattern (``[t]`` matches just
    ``t``), because a file stream takes a single file only as a match. A micro-batch takes at most
    ``max_files`` new files, ``MAX_FILES`` by default, the oldest first.
    """
    return read_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", SCHEMAS[name], max_files=max_files or MAX_FILES)
