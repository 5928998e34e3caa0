"""Line filters and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def blank(value: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(r"^\s*\z")


def contains_term(lines: DataFrame, term: str, column: str = "value") -> DataFrame:
    """Lines containing a literal, case-sensitive, with no trimming or folding."""
    return lines.where(F.col(column).contains(F.lit(term)))


def count_lines_containing(lines: DataFrame, terms: dict[str, str], column: str = "value") -> DataFrame:
    """One row: for each output name, the number of lines containing its term (once per line)."""
    return lines.agg(*[F.count_if(F.col(column).contains(F.lit(t))).alias(name)
                       for name, t in terms.items()])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Distinct line texts held by more than one row, with their row and file counts."""
    g = lines.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"),
                                   F.count_distinct("file_path").alias("files"))
    return g.where(F.col("occurrences") > 1)
