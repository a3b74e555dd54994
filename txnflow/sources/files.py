"""Landed files read from a path, in the shapes the feed readers take.

``landed_lines`` gives the lines of text files (CSV or JSON lines) as
(file_name, line_no, line, landed_ts); ``landed_archives`` gives ZIP archives as
(path, modified_ts, length, content). Files are read whole by Spark's binary file source and
split into numbered lines on the executors, so the line numbers of a file survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _binary(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def landed_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of the text files under ``path``; ``landed_ts`` is the file's modification
    time read as wall-clock UTC. A file's final newline does not start another line."""
    files = _binary(spark, path, glob)
    parts = F.split(F.decode(F.col("content"), "UTF-8"), "\n")
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select(
        F.col("path").alias("file_name"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modificationTime")).alias("landed_ts"),
        F.posexplode(parts).alias("_i", "line"),
    )
    return lines.select(
        "file_name", (F.col("_i") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"), "landed_ts",
    )


def landed_archives(spark: SparkSession, path: str, glob: str | None = "*.zip") -> DataFrame:
    """ZIP archives under ``path`` as (path, modified_ts, length, content)."""
    files = _binary(spark, path, glob)
    return files.select(
        "path",
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modificationTime")).alias("modified_ts"),
        "length", "content",
    )
