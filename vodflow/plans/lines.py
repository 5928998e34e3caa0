"""Jobs over line-oriented inputs: ingest logs and landing-folder action files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vodflow.operators.lines import blank, contains_term, count_lines_containing, duplicate_lines
from vodflow.sources.tables import read_table
from vodflow.sources.text import read_lines

# The literal the log filter keeps.
LOG_TERM = "ERROR"


def line_contains_filter(spark: SparkSession, folder: str, term: str = LOG_TERM) -> DataFrame:
    """Log lines containing the term (case-sensitive substring), unchanged."""
    return contains_term(read_table(spark, folder, "text_lines"), term).select("file_path", "line_no", "value")


def replay_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Action lines delivered more than once across the landing folder."""
    lines = read_table(spark, folder, "action_lines").where(~blank("value"))
    return duplicate_lines(lines)


# --- DuckDB statements of what each job returns (checked by the tests) ----------------

LINE_CONTAINS_FILTER_SQL = "SELECT file_path, line_no, value FROM text_lines WHERE contains(value, 'ERROR')"

REPLAY_DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS occurrences, count(DISTINCT file_path) AS files FROM action_lines
WHERE NOT regexp_full_match(value, '\\s*') GROUP BY value HAVING count(*) > 1
"""

TEXT_SOURCE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b FROM text_lines
"""


def text_line_counts(spark: SparkSession, path: str, a: str = "a", b: str = "b") -> DataFrame:
    """Smoke test of a text source: lines containing ``a`` and lines containing ``b``."""
    return count_lines_containing(read_lines(spark, path), {"lines_with_a": a, "lines_with_b": b})
