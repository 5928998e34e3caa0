"""Catalog checks before enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.functions.keys import catalog_key_wellformed
from vodflow.operators.enrich import select_catalog
from vodflow.operators.snapshots import changed_keys
from vodflow.plans import inputs
from vodflow.schemas import CATALOG_COLUMNS
from vodflow.sources.tables import read_table


def duplicate_keys(cat: DataFrame) -> DataFrame:
    g = cat.where(F.col("qsversionid").isNotNull()).groupBy("qsversionid").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_distinct("uuid").alias("distinct_uuids"),
        F.count_distinct("feingenre").alias("distinct_genres"))
    return g.where(F.col("catalog_rows") >= 2)


def catalog_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys held by two or more rows, with their distinct uuids and genres."""
    return duplicate_keys(inputs.catalog(spark, folder))


def quality_report(cat: DataFrame) -> DataFrame:
    """One row of defect counters over the catalog.

    The catalog is first reduced to its distinct rows with their multiplicity (rows with
    a NULL key stay spread over their other values), one aggregate over those gives
    every counter but one, and the rows of repeated keys come from a scalar subquery
    over the per-key counts.
    """
    g = cat.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    k, genre = F.col("qsversionid"), F.col("feingenre")
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    per_key = cat.where(k.isNotNull()).groupBy("qsversionid").agg(F.count(F.lit(1)).alias("c"))
    dup_rows = per_key.where(F.col("c") > 1).agg(F.sum("c")).scalar()
    counters = g.agg(
        F.sum(n).cast("bigint").alias("catalog_rows"),
        rows_where(k.isNull()).alias("null_keys"),
        rows_where(k.isNotNull() & ~catalog_key_wellformed(k)).alias("malformed_keys"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
        rows_where(genre.isNull()).alias("null_genres"),
        rows_where(genre == F.lit("")).alias("empty_genres"),
        rows_where(genre.rlike(r"^[ \t\r\n]") | genre.rlike(r"[ \t\r\n]\z")).alias("padded_genres"),
        rows_where(F.col("uuid").isNull()).alias("null_uuids"),
    ).withColumn("duplicate_key_rows", dup_rows)
    return counters.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "catalog_rows", "null_keys", "malformed_keys", "duplicate_key_rows", "repeated_rows",
        "null_genres", "empty_genres", "padded_genres", "null_uuids"]])


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's defects summarised in one row."""
    return quality_report(inputs.catalog(spark, folder))


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Catalog keys that two snapshots disagree on, and whether their actions differ too.

    Brand ids never reach an action, so a key for which only these changed doesn't affect any.
    """
    return changed_keys(select_catalog(old), select_catalog(new), "qsversionid", ["uuid", "feingenre", "beitragmrgid"],
                        part=["uuid", "feingenre"]).withColumnRenamed("part_differs", "affects_actions")


def catalog_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the catalog from one day to the next."""
    return catalog_changes(inputs.catalog(spark, folder), read_table(spark, folder, "content_catalog_next"))


# --- DuckDB statements of what each report returns (checked by the tests) -------------

CATALOG_DUPLICATE_KEYS_SQL = """
SELECT qsversionid, count(*) AS catalog_rows, count(DISTINCT uuid) AS distinct_uuids,
       count(DISTINCT feingenre) AS distinct_genres
FROM content_catalog WHERE qsversionid IS NOT NULL GROUP BY qsversionid HAVING count(*) >= 2
"""

CATALOG_QUALITY_REPORT_SQL = """
WITH k AS (SELECT qsversionid, count(*) AS n FROM content_catalog WHERE qsversionid IS NOT NULL GROUP BY 1),
r AS (SELECT count(*) - 1 AS extra FROM content_catalog GROUP BY qsversionid, uuid, feingenre, beitragmrgid)
SELECT (SELECT count(*) FROM content_catalog) AS catalog_rows,
       (SELECT count(*) FROM content_catalog WHERE qsversionid IS NULL) AS null_keys,
       (SELECT count(*) FROM content_catalog WHERE qsversionid IS NOT NULL
          AND NOT regexp_full_match(qsversionid, '[0-9]{8}')) AS malformed_keys,
       (SELECT coalesce(sum(n), 0) FROM k WHERE n > 1) AS duplicate_key_rows,
       (SELECT coalesce(sum(extra), 0) FROM r) AS repeated_rows,
       (SELECT count(*) FROM content_catalog WHERE feingenre IS NULL) AS null_genres,
       (SELECT count(*) FROM content_catalog WHERE feingenre = '') AS empty_genres,
       (SELECT count(*) FROM content_catalog WHERE regexp_matches(feingenre, '^[ \\t\\r\\n]')
          OR regexp_matches(feingenre, '[ \\t\\r\\n]$')) AS padded_genres,
       (SELECT count(*) FROM content_catalog WHERE uuid IS NULL) AS null_uuids
"""

# DuckDB: the rows of each key as a sorted list, on either side.
CATALOG_SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT qsversionid AS k, count(*) AS n, list_sort(list((uuid, feingenre, beitragmrgid)::VARCHAR || (uuid IS NULL)::INT
             || (feingenre IS NULL)::INT || (beitragmrgid IS NULL)::INT)) AS whole,
             list_sort(list((uuid, feingenre)::VARCHAR || (uuid IS NULL)::INT || (feingenre IS NULL)::INT)) AS used
           FROM content_catalog WHERE qsversionid IS NOT NULL GROUP BY 1),
n AS (SELECT qsversionid AS k, count(*) AS n, list_sort(list((uuid, feingenre, beitragmrgid)::VARCHAR || (uuid IS NULL)::INT
             || (feingenre IS NULL)::INT || (beitragmrgid IS NULL)::INT)) AS whole,
             list_sort(list((uuid, feingenre)::VARCHAR || (uuid IS NULL)::INT || (feingenre IS NULL)::INT)) AS used
      FROM content_catalog_next WHERE qsversionid IS NOT NULL GROUP BY 1)
SELECT coalesce(o.k, n.k) AS qsversionid, CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows, o.used IS DISTINCT FROM n.used AS affects_actions
FROM o FULL JOIN n ON o.k = n.k WHERE o.whole IS DISTINCT FROM n.whole
"""
