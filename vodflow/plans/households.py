"""Household-level jobs: viewing sessions, active devices, identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.operators.components import connected_components
from vodflow.operators.sessions import sessionize
from vodflow.plans import inputs
from vodflow.plans.oracle import TIMED_EVENTS_SQL as _TEV
from vodflow.session import checkpoint_root

def household_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing sessions of each household of the default provider."""
    ev = inputs.timed_decoded(spark, folder)
    ev = ev.where((F.col("provider") == F.lit(inputs.DEFAULT_PROVIDER))
                  & F.col("householdId").isNotNull() & F.col("event_time").isNotNull())
    checkpoint_root(spark)
    return sessionize(ev)


def sliding_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and events in one-hour windows sliding every fifteen minutes."""
    ev = inputs.timed_decoded(spark, folder)
    ev = ev.where((F.col("provider") == F.lit(inputs.DEFAULT_PROVIDER))
                  & F.col("deviceId").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w")).agg(
        F.count_distinct("deviceId").alias("devices"), F.count(F.lit(1)).alias("events"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "devices", "events")


def identity_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (user:, household:, device:) and the links between nodes seen in one event."""
    tagged = events.select(
        F.when(F.col("userId").isNotNull(), F.concat(F.lit("user:"), "userId")).alias("u"),
        F.when(F.col("householdId").isNotNull(), F.concat(F.lit("household:"), "householdId")).alias("h"),
        F.when(F.col("deviceId").isNotNull(), F.concat(F.lit("device:"), "deviceId")).alias("d"),
    ).distinct()
    nodes = tagged.select(F.explode(F.array("u", "h", "d")).alias("node")).where(
        F.col("node").isNotNull()).distinct()
    pairs = [("u", "h"), ("u", "d"), ("h", "d")]
    edges = None
    for a, b in pairs:
        e = tagged.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
            F.col(a).alias("src"), F.col(b).alias("dst"))
        edges = e if edges is None else edges.unionByName(e)
    return nodes, edges.distinct()


def household_device_components(spark: SparkSession, folder: str) -> DataFrame:
    """Identity groups: users, households and devices linked through shared events."""
    checkpoint_root(spark)
    nodes, edges = identity_graph(inputs.decoded(spark, folder))
    return connected_components(edges, nodes)


# --- DuckDB statements of what each job returns (checked by the tests) ----------------

HOUSEHOLD_SESSIONS_SQL = f"""
WITH e AS (SELECT householdId, event_time, contentId FROM ({_TEV})
           WHERE provider = 'VIDORA' AND householdId IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY householdId ORDER BY event_time)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY householdId ORDER BY event_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT householdId, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT contentId) AS titles
FROM s GROUP BY householdId, sid
"""

SLIDING_ACTIVE_DEVICES_SQL = f"""
WITH e AS (SELECT deviceId, event_time FROM ({_TEV})
           WHERE provider = 'VIDORA' AND deviceId IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT deviceId, to_timestamp(
        (floor(epoch(event_time) / 900) * 900 - k * 900)) AS window_start
      FROM e, (VALUES (0), (1), (2), (3)) AS t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT deviceId) AS devices, count(*) AS events
FROM w GROUP BY window_start
"""
