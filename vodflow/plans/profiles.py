"""Reports over every decoded playback message: feed health, schema drift, time layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.functions.jsonpack import json_of
from vodflow.functions.keys import content_id_shape
from vodflow.functions.timeformats import LAYOUTS, layouts_table_rows
from vodflow.functions.timeutil import seconds_between, utc_hour
from vodflow.operators.decode import quarantine, unknown_fields
from vodflow.operators.offsets import offset_gaps as gaps_of
from vodflow.plans import inputs
from vodflow.plans.oracle import DECODED_EVENTS_SQL as _EV, TIMED_EVENTS_SQL as _TEV
from vodflow.schemas import EVENT_FIELDS
from vodflow.session import work_folder

POS_ARRIVAL = ("partition", "offset", "timestamp")


def provider_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per exact provider value (NULL includes undecodable messages)."""
    return inputs.decoded(spark, folder).groupBy("provider").agg(F.count(F.lit(1)).alias("messages"))


def household_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per household: events, distinct users, devices and platforms, over every provider."""
    ev = inputs.decoded(spark, folder).where(F.col("householdId").isNotNull())
    return ev.groupBy("householdId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("userId").alias("users"),
        F.count_distinct("deviceId").alias("devices"),
        F.count_distinct("devicePlatform").alias("platforms"))


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the 22 event fields: NULL rows, empty-string rows and all rows.

    One aggregation pass computes every counter; the single result row is then turned
    into one row per field.
    """
    ev = inputs.decoded(spark, folder)
    aggs = [F.count(F.lit(1)).alias("total")]
    for n in EVENT_FIELDS:
        aggs.append(F.count_if(F.col(n).isNull()).alias(f"n_{n}"))
        empty = F.lit(0) if n == "geoIP" else F.count_if(F.col(n) == F.lit(""))
        aggs.append(empty.cast("bigint").alias(f"e_{n}"))
    wide = ev.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"n_{n}").alias("null_rows"),
                              F.col(f"e_{n}").alias("empty_rows"), F.col("total").alias("total_rows"))
                     for n in EVENT_FIELDS])
    return wide.select(F.inline(rows))


def content_id_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per content-id shape: null, standard, hd or other."""
    ev = inputs.decoded(spark, folder)
    return ev.groupBy(content_id_shape("contentId").alias("shape")).agg(
        F.count(F.lit(1)).alias("messages"))


def roaming_playbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Playbacks whose provider territory differs from the home territory, per pair."""
    ev = inputs.decoded(spark, folder).where(
        F.col("providerTerritory").isNotNull() & F.col("homeTerritory").isNotNull()
        & (F.col("providerTerritory") != F.col("homeTerritory")))
    return ev.groupBy("homeTerritory", "providerTerritory").agg(F.count(F.lit(1)).alias("playbacks"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Requests held by two or more messages, with their distinct positions and arrival span."""
    ev = inputs.decoded(spark, folder, POS_ARRIVAL).where(F.col("requestId").isNotNull())
    g = ev.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("partition", "offset").alias("distinct_offsets"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    return g.where(F.col("deliveries") >= 2)


def hourly_provider_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC arrival hour and exact provider value."""
    ev = inputs.decoded(spark, folder, ("timestamp",))
    return ev.groupBy(utc_hour("timestamp").alias("hour"), "provider").agg(
        F.count(F.lit(1)).alias("messages"))


def unknown_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level message keys the fixed event schema does not know, with message counts."""
    return unknown_fields(inputs.messages(spark, folder)).groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"))


def playback_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload cannot be decoded, with position, reason and raw text, written
    to their own folder and read back."""
    out = work_folder(spark, "quarantine")
    quarantine(inputs.messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "reason", "raw")


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return gaps_of(inputs.messages(spark, folder))


def activity_time_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Values per timestamp layout (1..14), and layout 0 for text matching none."""
    ev = inputs.timed_decoded(spark, folder).where(F.col("activityTimestamp").isNotNull())
    counts = ev.groupBy(F.coalesce("layout_no", F.lit(0)).alias("layout_no")).agg(
        F.count(F.lit(1)).alias("values_count"))
    layouts = spark.createDataFrame(layouts_table_rows(), "layout_no int, layout string")
    return (layouts.join(counts, "layout_no", "left")
            .select("layout_no", "layout", F.coalesce("values_count", F.lit(0)).alias("values_count")))


def activity_time_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's activity time as a UTC instant, with the layout it matched."""
    return inputs.timed_decoded(spark, folder).select(
        "partition", "offset", "activityTimestamp", "layout_no", "event_time")


def unparsed_activity_times(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-time texts matching none of the layouts, with how often each occurs."""
    ev = inputs.timed_decoded(spark, folder).where(
        F.col("activityTimestamp").isNotNull() & F.col("layout_no").isNull())
    return ev.groupBy(F.col("activityTimestamp").alias("activity_text")).agg(
        F.count(F.lit(1)).alias("messages"))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    ev = inputs.timed_decoded(spark, folder, POS_ARRIVAL).where(F.col("event_time").isNotNull())
    return ev.withColumn("lag_seconds", seconds_between("timestamp", "event_time"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived more than an hour after they happened, or claim a later time."""
    lags = _lags(spark, folder)
    kind = F.when(F.col("lag_seconds") > 3600, F.lit("late")).when(F.col("lag_seconds") < 0, F.lit("early"))
    return lags.select("partition", "offset", "event_time", F.col("timestamp").alias("arrival"),
                       "lag_seconds", kind.alias("kind")).where(F.col("kind").isNotNull())


# Quantiles reported for the arrival delay, and the sketch accuracy (rank error 1/accuracy).
LAG_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of arrival minus event time, from one mergeable sketch pass."""
    lags = _lags(spark, folder)
    qs = F.array(*[F.lit(q) for q in LAG_QUANTILES])
    est = lags.agg(F.percentile_approx("lag_seconds", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.posexplode("v").alias("i", "lag_seconds")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("lag_seconds").cast("double"))


def playback_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded message serialised back to normalised JSON (schema order, NULLs omitted)."""
    ev = inputs.decoded(spark, folder)
    return ev.select("partition", "offset", json_of(EVENT_FIELDS).alias("value"))


# --- DuckDB statements of what each report returns (checked by the tests) -------------

PROVIDER_VALUE_COUNTS_SQL = f"SELECT provider, count(*) AS messages FROM ({_EV}) GROUP BY provider"

HOUSEHOLD_DEVICE_COUNTS_SQL = f"""
SELECT householdId, count(*) AS events, count(DISTINCT userId) AS users,
       count(DISTINCT deviceId) AS devices, count(DISTINCT devicePlatform) AS platforms
FROM ({_EV}) WHERE householdId IS NOT NULL GROUP BY householdId
"""

FIELD_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS field, count(*) FILTER (WHERE {n} IS NULL) AS null_rows, "
    + ("0" if n == "geoIP" else f"count(*) FILTER (WHERE {n} = '')")
    + f" AS empty_rows, count(*) AS total_rows FROM ({_EV})"
    for n in EVENT_FIELDS)

CONTENT_ID_SHAPES_SQL = f"""
SELECT CASE WHEN contentId IS NULL THEN 'null'
            WHEN regexp_full_match(contentId, 'TF[0-9]{{8}}') THEN 'standard'
            WHEN regexp_full_match(contentId, 'TF[0-9]{{8}}HD') THEN 'hd'
            ELSE 'other' END AS shape, count(*) AS messages
FROM ({_EV}) GROUP BY 1
"""

ROAMING_PLAYBACKS_SQL = f"""
SELECT homeTerritory, providerTerritory, count(*) AS playbacks FROM ({_EV})
WHERE homeTerritory IS NOT NULL AND providerTerritory IS NOT NULL AND homeTerritory <> providerTerritory
GROUP BY 1, 2
"""

REDELIVERED_MESSAGES_SQL = f"""
SELECT requestId, count(*) AS deliveries, count(DISTINCT ("partition", "offset")) AS distinct_offsets,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM ({_EV}) WHERE requestId IS NOT NULL GROUP BY requestId HAVING count(*) >= 2
"""

HOURLY_PROVIDER_VOLUME_SQL = f"""
SELECT date_trunc('hour', arrival) AS hour, provider, count(*) AS messages FROM ({_EV}) GROUP BY 1, 2
"""

UNKNOWN_EVENT_FIELDS_SQL = f"""
WITH k AS (
  SELECT DISTINCT "partition", "offset", rid, unnest(json_keys(j)) AS field
  FROM (SELECT *, row_number() OVER () AS rid,
               CASE WHEN json_valid(decode(value)) THEN (CASE WHEN json_type(decode(value)) = 'OBJECT'
                    THEN decode(value) END) END AS j FROM playback_messages) WHERE j IS NOT NULL)
SELECT field, count(*) AS messages FROM k
WHERE field NOT IN ({", ".join("'" + n + "'" for n in EVENT_FIELDS)}) GROUP BY field
"""

PLAYBACK_DECODE_QUARANTINE_SQL = """
SELECT "partition", "offset", reason, raw FROM (
  SELECT "partition", "offset", decode(value) AS raw,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
              WHEN NOT json_valid(decode(value)) THEN 'malformed'
              WHEN json_type(decode(value)) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(decode(value), '$.geoIP') NOT IN ('OBJECT', 'NULL') THEN 'bad_field' END AS reason
  FROM playback_messages) WHERE reason IS NOT NULL
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT "partition", "offset" FROM playback_messages),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM p)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

ACTIVITY_TIME_FORMATS_SQL = f"""
WITH c AS (SELECT coalesce(layout_no, 0) AS layout_no, count(*) AS n FROM ({_TEV})
           WHERE activityTimestamp IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{p}')" for i, p in [(0, "")] + [(i + 1, p.replace("'", "''")) for i, p in enumerate(LAYOUTS)])}) AS t(layout_no, layout))
SELECT l.layout_no, l.layout, coalesce(c.n, 0) AS values_count FROM l LEFT JOIN c USING (layout_no)
"""

ACTIVITY_TIME_NORMALISE_SQL = f"""
SELECT "partition", "offset", activityTimestamp, layout_no, event_time FROM ({_TEV})
"""

UNPARSED_ACTIVITY_TIMES_SQL = f"""
SELECT activityTimestamp AS activity_text, count(*) AS messages FROM ({_TEV})
WHERE activityTimestamp IS NOT NULL AND layout_no IS NULL GROUP BY 1
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT "partition", "offset", event_time, arrival, lag_seconds,
       CASE WHEN lag_seconds > 3600 THEN 'late' ELSE 'early' END AS kind
FROM (SELECT *, (epoch_us(arrival) - epoch_us(event_time)) / 1e6 AS lag_seconds FROM ({_TEV})
      WHERE event_time IS NOT NULL)
WHERE lag_seconds > 3600 OR lag_seconds < 0
"""
