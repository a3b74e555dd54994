"""Streaming sources: arriving transaction files and landed text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def transaction_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of transaction rows arriving under ``path``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_file_stream(
    spark: SparkSession, path: str, name_pattern: str | None = None, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Landed text files as lines: file_name, line_no (1-based) and line.

    Each new file is read whole (as bytes, decoded as UTF-8) and split on newlines, which is
    what gives lines their numbers. ``file_name`` is the file's path below ``path``;
    ``name_pattern``, a regular expression with one group, can extract it from the path instead.
    A micro-batch can be bounded by files or by bytes, which suits many small files.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    files = reader.load(path)
    root = path.rstrip("/") + "/"
    pattern = name_pattern or (re.escape(root) + "(.*)$")
    name = F.regexp_extract(F.col("path"), pattern, 1)
    parts = F.split(F.decode(F.col("content"), "UTF-8"), "\n")
    # A file ending in a newline has no line after it.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select(name.alias("file_name"), F.posexplode(parts).alias("_i", "line"))
    return lines.select(
        "file_name", (F.col("_i") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )
