"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` (recursively) as ``value``, without its newline.

    Only a newline ends a line; a carriage return is text like any other.
    """
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of lines."""
    r = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)


def stream_numbered_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of lines with file_path and line_no (from 1).

    Each file is read whole, as only its start tells where a line stands. Use it for deliveries of many files that each
    fit in a task.
    """
    r = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = r.load(path).select(F.col("_metadata.file_path").alias("file_path"), F.posexplode(F.split("value", "\n")).alias("at", "value"))
    return lines.select("file_path", (F.col("at") + 1).alias("line_no"), "value")
