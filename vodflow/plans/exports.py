"""Exports of canonical actions: Avro records and rejects, partitioned JSON folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.functions.timeformats import parse_activity_time
from vodflow.functions.timeutil import utc_date
from vodflow.operators.avro import (avro_messages, conform, parse_action_lines, read_avro, rejects,
                                    with_contract_check, write_avro)
from vodflow.operators.decode import quarantine, valid_events
from vodflow.operators.landing import IDENTITY, decoded_landing_rows, land, new_messages, table_exists
from vodflow.operators.privacy import NOT_EXPORTED, PERSONAL_IDS, with_pseudonyms
from vodflow.plans import inputs
from vodflow.plans.oracle import (DECODED_EVENTS_SQL, EVENT_COLUMNS_SQL, PLAYBACK_ACTIONS_SQL, TIMED_ACTIONS_SQL,
                                  event_time_sql)
from vodflow.schemas import ACTION_FIELDS, ACTION_TYPES, EVENT_FIELDS
from vodflow.session import work_folder
from vodflow.sources.tables import read_table


def export_actions_avro(actions: DataFrame, records_path: str, rejects_path: str,
                        keep: list[str] = (), messages_path: str | None = None) -> None:
    """Validate every action, write valid ones as Avro files and rejects (with reason) as JSON.

    With ``messages_path`` the valid records are also published as key-less Avro message
    values (captured as parquet there). The validated rows are written to the work folder once, and all
    outputs are made from there.
    """
    spark = actions.sparkSession
    once = work_folder(spark, "checked_actions")
    with_contract_check(actions).write.parquet(once)
    checked = spark.read.parquet(once)
    write_avro(conform(checked), records_path)
    rejects(checked, list(keep) or ACTION_FIELDS).write.mode("overwrite").json(rejects_path)
    if messages_path:
        avro_messages(conform(checked)).write.mode("overwrite").parquet(messages_path)


def playback_actions_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Provider actions as Avro action records (epoch-ms times); contract breakers set aside."""
    out = work_folder(spark, "actions_avro")
    export_actions_avro(inputs.actions(spark, folder), f"{out}/records", f"{out}/rejects",
                        messages_path=f"{out}/messages")
    return read_avro(spark, f"{out}/records").select(*ACTION_FIELDS)


def playback_actions_avro_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The same records encoded as key-less Avro message values."""
    return avro_messages(conform(with_contract_check(inputs.actions(spark, folder))))


def action_avro_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-folder action lines converted to Avro files; invalid lines set aside."""
    out = work_folder(spark, "action_avro_files")
    parsed = parse_action_lines(read_table(spark, folder, "action_lines"))
    export_actions_avro(parsed, f"{out}/records", f"{out}/rejects", keep=["file_path", "line_no"])
    return read_avro(spark, f"{out}/records").select(*ACTION_FIELDS)


def action_avro_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Action lines that break the Avro action contract, with the first failing field."""
    parsed = parse_action_lines(read_table(spark, folder, "action_lines"))
    return rejects(with_contract_check(parsed), ["file_path", "line_no"])


def export_partitioned(actions: DataFrame, path: str) -> None:
    """Write actions as JSON lines partitioned by UTC event day and territory.

    Dynamic partition overwrite replaces exactly the partitions this run writes, so a
    rerun over the same input does not duplicate rows. Rows are clustered by day and
    territory, and Spark splits the busy ones by size. Folder names can't tell an empty territory
    from a missing one, so each line also holds it as ``territory_text``.
    """
    rows = actions.withColumn("event_day", utc_date(parse_activity_time("timestamp"))).withColumn(
        "territory_text", F.col("territory"))
    (rows.hint("rebalance", "event_day", "territory").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day", "territory").json(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The exported actions with their event day, every field as it was written."""
    schema = ", ".join(f"{c} string" for c in ACTION_FIELDS) + ", territory_text string, event_day date"
    df = spark.read.schema(schema).option("basePath", path).json(path)
    return df.withColumn("territory", F.col("territory_text")).select(*ACTION_FIELDS, "event_day")


def actions_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Provider actions exported to a folder partitioned by event day and territory."""
    out = work_folder(spark, "actions_by_day")
    export_partitioned(inputs.actions(spark, folder), out)
    return read_partitioned(spark, out)


# --- DuckDB statements of what each job returns (checked by the tests) ----------------

def _checked_sql(source: str, keys: str) -> str:
    """DuckDB: rows of ``source`` with the first failing contract field and epoch millis."""
    ts = event_time_sql('"timestamp"')
    symbols = ", ".join(f"'{s}'" for s in ACTION_TYPES)
    return f"""
SELECT {keys}*, CASE WHEN territory IS NULL THEN 'territory'
                     WHEN proposition IS NULL THEN 'proposition'
                     WHEN "timestamp" IS NULL OR {ts} IS NULL THEN 'timestamp'
                     WHEN actionType IS NULL OR actionType NOT IN ({symbols}) THEN 'actionType'
                     WHEN sourceId IS NULL THEN 'sourceId'
                     WHEN uuid IS NULL THEN 'uuid'
                     WHEN videoId IS NULL THEN 'videoId' END AS reason,
       epoch_ms({ts}) AS epoch_ms
FROM ({source})"""


_LINES_SQL = ("SELECT file_path, line_no, " + ", ".join(
    f"CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.{c}') END AS \"{c}\""
    for c in ACTION_FIELDS)
    + " FROM (SELECT file_path, line_no, CASE WHEN json_valid(value) THEN value END AS j"
    + " FROM action_lines WHERE NOT regexp_full_match(value, '\\s*'))")

_AVRO_COLUMNS = ", ".join('epoch_ms AS "timestamp"' if c == "timestamp" else f'"{c}"' for c in ACTION_FIELDS)

PLAYBACK_ACTIONS_AVRO_SQL = f"SELECT {_AVRO_COLUMNS} FROM ({_checked_sql(PLAYBACK_ACTIONS_SQL, '')}) WHERE reason IS NULL"

ACTION_AVRO_FILES_SQL = f"SELECT {_AVRO_COLUMNS} FROM ({_checked_sql(_LINES_SQL, '')}) WHERE reason IS NULL"

ACTION_AVRO_REJECTS_SQL = f"SELECT file_path, line_no, reason FROM ({_checked_sql(_LINES_SQL, '')}) WHERE reason IS NOT NULL"


def merge_messages(spark: SparkSession, messages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Land messages into the decoded events table, inserting only new identities.

    New messages that can't be decoded are also written to ``quarantine_path`` (position, reason, raw
    text). Merging the same or an overlapping input again adds nothing to either, also after a run that
    stopped between the two writes.
    """
    messages = new_messages(spark, messages, table_path)
    bad = quarantine(messages, keep=IDENTITY)
    if table_exists(spark, quarantine_path):
        held = spark.read.schema("topic string, partition int, offset long").json(quarantine_path)
        bad = bad.join(held, IDENTITY, "left_anti")
    bad.write.mode("append").json(quarantine_path)
    land(decoded_landing_rows(messages), table_path)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "arrival", "arrival_day"] + EVENT_FIELDS
    return spark.read.parquet(table_path).select(*cols)


def playback_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All messages merged into the landed events table, then merged again (a rerun adds nothing)."""
    out = work_folder(spark, "events_landed")
    msgs = inputs.messages(spark, folder)
    merge_messages(spark, msgs, f"{out}/events", f"{out}/quarantine")
    merge_messages(spark, msgs, f"{out}/events", f"{out}/quarantine")
    return read_landed(spark, f"{out}/events")


# DuckDB: one row per message identity with its decoded fields.
PLAYBACK_EVENTS_MERGE_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", arrival, CAST(arrival AS DATE) AS arrival_day,
       {EVENT_COLUMNS_SQL}
FROM ({DECODED_EVENTS_SQL})
"""

# DuckDB: the exported rows as reading the folder back must give them.
ACTIONS_PARTITIONED_EXPORT_SQL = f"""
SELECT territory, proposition, "timestamp", actionType, sourceId, deviceId, uuid, "language", videoId, genre,
       channel, day AS event_day
FROM ({TIMED_ACTIONS_SQL})
"""


def export_pseudonymised(messages: DataFrame, path: str, secret: str) -> None:
    """Write all decodable events for analysts, with keyed pseudonyms in place of personal ids.

    Network addresses, tickets and the position of the message are left out.
    """
    events = valid_events(messages).drop(*NOT_EXPORTED)
    with_pseudonyms(events, PERSONAL_IDS, secret).write.mode("overwrite").parquet(path)


def playback_events_pseudonymised(spark: SparkSession, folder: str, secret: str = "demo-secret") -> DataFrame:
    """The events of all providers as analysts get them."""
    out = work_folder(spark, "events_pseudonymised")
    export_pseudonymised(inputs.messages(spark, folder), out, secret)
    return spark.read.parquet(out)


# DuckDB: the exported events for the secret 'demo-secret'.
_ANALYST_COLUMNS = ", ".join(f"sha256('demo-secret:' || {c}) AS {c}" if c in PERSONAL_IDS else c
                             for c in EVENT_FIELDS if c not in NOT_EXPORTED)
PLAYBACK_EVENTS_PSEUDONYMISED_SQL = f"SELECT {_ANALYST_COLUMNS} FROM ({DECODED_EVENTS_SQL} WHERE j IS NOT NULL)"
