"""Jobs over the title table and its change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vodflow.operators.titles import catalog_mismatch, change_conflicts, merge_titles, update_rejects
from vodflow.plans import inputs
from vodflow.sources.tables import read_table


def title_update_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Title changes without a key, which cannot be applied."""
    return update_rejects(read_table(spark, folder, "title_updates"))


def title_catalog_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose content key or uuid the catalog does not confirm."""
    return catalog_mismatch(read_table(spark, folder, "title_records"), inputs.catalog(spark, folder))


def title_merge_result(spark: SparkSession, folder: str) -> DataFrame:
    """The title table after applying the change batch (computed in Spark)."""
    return merge_titles(read_table(spark, folder, "title_records"), read_table(spark, folder, "title_updates"))


def title_update_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose changes contradict each other, found before the batch is merged."""
    return change_conflicts(read_table(spark, folder, "title_change_feed"))


# --- DuckDB statements of what each job returns (checked by the tests) ----------------

TITLE_UPDATE_REJECTS_SQL = "SELECT change_id, 'null_key' AS reason FROM title_updates WHERE record_id IS NULL"

TITLE_CATALOG_MISMATCH_SQL = """
SELECT record_id, videoid, CASE
         WHEN NOT EXISTS (SELECT 1 FROM content_catalog c WHERE c.qsversionid = substring(t.videoid, 3, 8))
           THEN 'no_key'
         ELSE 'uuid_differs' END AS problem
FROM title_records t
WHERE videoid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM content_catalog c WHERE c.qsversionid = substring(t.videoid, 3, 8) AND c.uuid = t.uuid)
"""

TITLE_MERGE_RESULT_SQL = """
WITH w AS (SELECT * EXCLUDE (change_id, rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY change_id DESC) AS rn
             FROM title_updates WHERE record_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM title_records WHERE record_id NOT IN (SELECT record_id FROM w)
UNION ALL SELECT * FROM w
"""

TITLE_UPDATE_CONFLICTS_SQL = """
WITH c AS (SELECT *, max(change_id) OVER (PARTITION BY record_id) AS top FROM title_change_feed WHERE record_id IS NOT NULL)
SELECT record_id, top AS winning_change_id, count(*) FILTER (change_id = top) AS winning_rows,
       count(DISTINCT videoid) + CAST(bool_or(videoid IS NULL) AS BIGINT) AS videoids
FROM c GROUP BY 1, 2 HAVING winning_rows > 1 OR videoids > 1
"""
