"""Streaming jobs over the playback topic and the landing folder.

Each job reads its source as a stream, checkpoints its progress in a folder of its own,
and writes to a sink that commits output together with progress (files or tables), so
a restart neither loses nor repeats rows. The ``(spark, folder)`` functions run the job
as a bounded (available-now) query over a data folder and return what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from vodflow.functions.jsonpack import json_of
from vodflow.functions.timeformats import with_activity_time
from vodflow.functions.timeutil import seconds_between
from vodflow.operators.avro import avro_messages, conform, parse_action_lines, rejects, with_contract_check
from vodflow.operators.decode import decode_events, provider_events
from vodflow.operators.enrich import (CANONICAL_MAPPING_SQL, action_json, canonical_actions,
                                      join_catalog, select_catalog)
from vodflow.operators.pipeline import build_actions
from vodflow.operators.redelivery import drop_redeliveries
from vodflow.operators.sessions import sessionize
from vodflow.plans import inputs
from vodflow.plans.oracle import ENRICHED_SQL, event_time_sql
from vodflow.schemas import ACTION_FIELDS, ACTION_SCHEMA, CATALOG_COLUMNS, EVENT_FIELDS, MESSAGE_SCHEMA
from vodflow.session import work_folder
from vodflow.sources.catalog import read_catalog
from vodflow.sources.messages import kafka_topic_stream, stream_message_table
from vodflow.sources.tables import table_path
from vodflow.sources.text import stream_lines, stream_numbered_lines
from vodflow.streaming.compaction import BatchTable
from vodflow.streaming.runner import publish_to_topic, run_to_end, sql_over_stream, start


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_message_table(spark, table_path(folder, "playback_messages"))


# --- topic intake ------------------------------------------------------------------------

def topic_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages read as a stream from the earliest offset and landed unchanged."""
    out = work_folder(spark, "topic_intake")
    run_to_end(_message_stream(spark, folder), f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/data")


# --- the playback-to-action stream ----------------------------------------------------

def actions_stream(messages: DataFrame, catalog: DataFrame, provider: str) -> DataFrame:
    """The playback-to-action transform on a message stream (catalog read once, at start)."""
    return build_actions(messages, catalog, provider)


def run_actions_stream(spark: SparkSession, messages_path: str | None, catalog_path: str, out: str,
                       provider: str = inputs.DEFAULT_PROVIDER, catalog_format: str = "parquet",
                       topic: str = "viewing-actions", bootstrap_servers: str | None = None,
                       available_now: bool = True, source_servers: str | None = None,
                       source_topic: str | None = None, avro: bool = False,
                       source_connection: dict[str, str] | None = None, connection: dict[str, str] | None = None):
    """Start the stream: publish each new action (key NULL) with its own checkpoint.

    Messages come from ``source_topic`` on ``source_servers`` (every partition from the
    earliest offset) or, without them, from message files under ``messages_path``. With
    ``bootstrap_servers`` the values go to the topic on the message bus; otherwise they
    are captured under ``out``/topic. Progress lives in ``out``/_checkpoint. ``source_connection``
    and ``connection`` hold further ``kafka.`` settings of the two.

    Values are JSON texts or, with ``avro``, Avro action records. Actions that break the Avro contract
    are then not published; a second query with its own checkpoint keeps them, with the first
    failing field, under ``out``/rejects. The query returned is the publishing one.
    """
    if source_servers and source_topic:
        messages = kafka_topic_stream(spark, source_servers, source_topic, options=source_connection)
    else:
        messages = stream_message_table(spark, messages_path)
    catalog = read_catalog(spark, catalog_path, catalog_format)
    actions = actions_stream(messages, catalog, provider)
    if avro:
        return _publish_avro(with_contract_check(actions), ACTION_FIELDS, out, topic, bootstrap_servers, available_now, connection)
    values = action_json(actions).withColumn(
        "key", F.lit(None).cast("binary")).withColumn("value", F.encode("value", "UTF-8"))
    return publish_to_topic(values, f"{out}/_checkpoint", topic, bootstrap_servers=bootstrap_servers,
                            folder=f"{out}/topic", available_now=available_now, connection=connection)


def _publish_avro(checked: DataFrame, keep: list[str], out: str, topic: str, bootstrap_servers: str | None,
                  available_now: bool, connection: dict[str, str] | None = None):
    """Publish the valid actions as Avro records; a second query writes the others to ``out``/rejects."""
    aside = start(rejects(checked, keep), f"{out}/_checkpoint_rejects", fmt="json", path=f"{out}/rejects", available_now=available_now)
    if available_now:
        aside.awaitTermination()
    return publish_to_topic(avro_messages(conform(checked)), f"{out}/_checkpoint", topic, bootstrap_servers=bootstrap_servers,
                            folder=f"{out}/topic", available_now=available_now, connection=connection)


def read_published_actions(spark: SparkSession, topic_folder: str) -> DataFrame:
    """Actions captured from the topic, parsed back into the 11 fields."""
    vals = spark.read.parquet(topic_folder).select(F.col("value").cast("string").alias("v"))
    return vals.select(F.from_json("v", ACTION_SCHEMA).alias("a")).select(
        *[F.col("a").getField(c).alias(c) for c in ACTION_FIELDS])


def playback_actions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the action stream to the end of the input and return every published action."""
    out = work_folder(spark, "actions_stream")
    q = run_actions_stream(spark, table_path(folder, "playback_messages"),
                           table_path(folder, "content_catalog"), out)
    q.awaitTermination()
    return read_published_actions(spark, f"{out}/topic")


def actions_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Actions published as key-less JSON messages; returns the values as the topic holds them."""
    out = work_folder(spark, "actions_topic")
    q = run_actions_stream(spark, table_path(folder, "playback_messages"),
                           table_path(folder, "content_catalog"), out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/topic").select(F.col("value").cast("string").alias("value"))


def actions_avro_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Actions published by the stream as key-less Avro records; returns the messages as the topic holds them."""
    out = work_folder(spark, "actions_avro_topic")
    run_actions_stream(spark, table_path(folder, "playback_messages"), table_path(folder, "content_catalog"), out,
                       avro=True).awaitTermination()
    return spark.read.parquet(f"{out}/topic").select("key", "value")


def actions_to_folder(spark: SparkSession, messages_path: str, catalog: DataFrame, out: str,
                      provider: str = inputs.DEFAULT_PROVIDER):
    """Run the action stream into a parquet folder (exactly once), bounded to what is there."""
    messages = stream_message_table(spark, messages_path)
    actions = actions_stream(messages, catalog, provider)
    return run_to_end(actions, f"{out}/_checkpoint", path=f"{out}/data")


def append_actions(messages: DataFrame, catalog: DataFrame, table: BatchTable, checkpoint: str,
                   provider: str = inputs.DEFAULT_PROVIDER, available_now: bool = True):
    """Append the stream's actions to a table that can be compacted while the stream goes on."""
    return start(actions_stream(messages, catalog, provider), checkpoint, foreach_batch=table.append, available_now=available_now)


# --- enrichment into a queryable table ------------------------------------------------

def enriched_stream(messages: DataFrame, catalog: DataFrame, provider: str) -> DataFrame:
    """Decoded provider events paired with catalog rows: 22 event columns + 4 catalog columns."""
    events = provider_events(decode_events(messages, keep=[]), provider)
    return join_catalog(events, select_catalog(catalog)).select(*EVENT_FIELDS, *CATALOG_COLUMNS)


def append_to_table(spark: SparkSession, stream: DataFrame, table: str, out: str, available_now: bool = True):
    """Append each micro-batch to a named table (stored under ``out``) that SQL can read."""
    return start(stream, f"{out}/_checkpoint", fmt="parquet", table=table, path=f"{out}/table",
                 available_now=available_now)


def actions_queryable_table(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched stream appended to a named table; returns the table after the input ends."""
    out = work_folder(spark, "enriched_table")
    name = "enriched_playback_" + out.rsplit("-", 1)[-1]
    q = append_to_table(spark, enriched_stream(_message_stream(spark, folder), inputs.catalog(spark, folder),
                                               inputs.DEFAULT_PROVIDER), name, out)
    q.awaitTermination()
    return spark.table(name)


def map_table_with_sql(spark: SparkSession, table: str) -> DataFrame:
    """The canonical mapping as a SQL query over a named table of enriched rows."""
    return spark.sql(CANONICAL_MAPPING_SQL.format(table=table))


def run_metastore_job(spark: SparkSession, messages_path: str, catalog_table: str, out: str,
                      table: str, provider: str = inputs.DEFAULT_PROVIDER) -> DataFrame:
    """Catalog from the metastore -> enriched stream appended to ``table`` -> SQL mapping.

    The stream runs bounded to the available input; the mapping runs once it has
    finished (or, with a continuous trigger, against the table while it grows).
    """
    catalog = read_catalog(spark, catalog_table, "table")
    q = append_to_table(spark, enriched_stream(stream_message_table(spark, messages_path), catalog, provider),
                        table, out)
    q.awaitTermination()
    return map_table_with_sql(spark, table)


# --- per-batch catalog refresh --------------------------------------------------------

def run_refreshing_catalog_stream(spark: SparkSession, messages_path: str, catalog_path: str, out: str,
                                  provider: str = inputs.DEFAULT_PROVIDER, catalog_format: str = "parquet",
                                  available_now: bool = True):
    """Action stream that re-reads the catalog for every micro-batch.

    Titles added to the catalog while the stream runs enrich the events of later
    batches. Each batch is written to its own ``batch=<id>`` folder with overwrite, so a
    batch replayed after a failure replaces its earlier attempt instead of duplicating it.
    """
    messages = stream_message_table(spark, messages_path)
    events = provider_events(decode_events(messages, keep=[]), provider)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        catalog = read_catalog(spark, catalog_path, catalog_format)
        acts = canonical_actions(join_catalog(batch, select_catalog(catalog)))
        acts.write.mode("overwrite").parquet(f"{out}/data/batch={batch_id}")

    return start(events, f"{out}/_checkpoint", foreach_batch=per_batch, available_now=available_now)


def catalog_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refreshing-catalog stream to the end of the input; returns its actions."""
    out = work_folder(spark, "catalog_refresh")
    q = run_refreshing_catalog_stream(spark, table_path(folder, "playback_messages"),
                                      table_path(folder, "content_catalog"), out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data").select(*ACTION_FIELDS)


# --- console preview ---------------------------------------------------------------------

def stream_preview(spark: SparkSession, folder: str, rows: int = 20, truncate: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Show each micro-batch of the mapped stream on the console; returns per-batch message counts.

    Each count lands in the folder of its batch, so the list is whole however long the stream runs.
    """
    out = work_folder(spark, "preview")
    counts = "batch_id long, input_rows long"
    spark.createDataFrame([], counts).write.parquet(f"{out}/counts/none")
    catalog = inputs.catalog(spark, folder)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enriched_stream(batch, catalog, inputs.DEFAULT_PROVIDER)
        acts = sql_over_stream(enriched, "enriched_preview_" + out.rsplit("-", 1)[-1], CANONICAL_MAPPING_SQL)
        print(f"Batch: {batch_id}")
        acts.show(rows, truncate)
        batch.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.count(F.lit(1)).alias("input_rows")) \
            .write.mode("overwrite").parquet(f"{out}/counts/{batch_id}")

    messages = stream_message_table(spark, table_path(folder, "playback_messages"), max_files_per_trigger)
    run_to_end(messages, f"{out}/_checkpoint", foreach_batch=per_batch)
    return spark.read.schema(counts).option("recursiveFileLookup", "true").parquet(f"{out}/counts")


# --- JSON normalisation on the stream --------------------------------------------------

def playback_events_json_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages serialised back to normalised JSON, run as a stream."""
    out = work_folder(spark, "events_json")
    ev = decode_events(_message_stream(spark, folder))
    run_to_end(ev.select("partition", "offset", json_of(EVENT_FIELDS).alias("value")),
               f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data")


# --- windowed counts and request dedup --------------------------------------------------

# Drop actions whose event time is more than this before their own arrival.
LATE_LIMIT_SECONDS = 2 * 3600

def title_windows(actions_with_times: DataFrame) -> DataFrame:
    """Plays per (UTC hour window, videoId) of a bounded set of actions, late actions dropped."""
    a = actions_with_times.where(
        F.col("event_time").isNotNull()
        & (seconds_between("arrival", "event_time") <= F.lit(LATE_LIMIT_SECONDS)))
    g = a.groupBy(F.window("event_time", "1 hour").alias("w"), "videoId").agg(F.count(F.lit(1)).alias("plays"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "videoId", "plays")


def timed_actions_stream(messages: DataFrame, catalog: DataFrame, provider: str) -> DataFrame:
    events = provider_events(decode_events(messages, keep=["timestamp"]), provider)
    acts = join_catalog(events, select_catalog(catalog)).select(
        F.col("timestamp").alias("arrival"), F.col("contentId").alias("videoId"),
        F.col("activityTimestamp"))
    return with_activity_time(acts, "activityTimestamp", "layout_no", "event_time")


def run_title_windows(actions: DataFrame, out: str, available_now: bool = True):
    """Count each micro-batch on its own, into its ``batch=<id>`` folder (overwritten if the batch is replayed).

    No state is kept and no watermark drops a row, so the sums over all batches don't depend on how
    the input was split or in which order it came.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        title_windows(batch).write.mode("overwrite").parquet(f"{out}/data/batch={batch_id}")

    return start(actions, f"{out}/_checkpoint", foreach_batch=per_batch, available_now=available_now)


def window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Plays of every (window_start, videoId) over all micro-batches so far."""
    return spark.read.parquet(path).groupBy("window_start", "window_end", "videoId").agg(F.sum("plays").alias("plays"))


def stream_title_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-title play counts over the action stream, one final row per window."""
    out = work_folder(spark, "title_windows")
    acts = timed_actions_stream(_message_stream(spark, folder), inputs.catalog(spark, folder),
                                inputs.DEFAULT_PROVIDER)
    run_title_windows(acts, out).awaitTermination()
    return window_counts(spark, f"{out}/data")


def stream_request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered messages dropped from the stream by request id within one hour."""
    out = work_folder(spark, "request_dedup")
    ev = decode_events(_message_stream(spark, folder), keep=["partition", "offset", "timestamp"])
    ev = ev.withColumnRenamed("timestamp", "arrival")
    run_to_end(ev.select("partition", "offset", "requestId", "arrival"), f"{out}/_checkpoint", path=f"{out}/data")
    return drop_redeliveries(spark.read.parquet(f"{out}/data"))


# --- landing-folder replay -----------------------------------------------------------------

def replay_values(lines: DataFrame) -> DataFrame:
    """Action JSON lines -> compact JSON of the 11 fields in wire order (key NULL).

    Blank lines give nothing; a line that is not a JSON object gives '{}'.
    """
    parsed = parse_action_lines(lines, keep=[])
    return parsed.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(json_of(ACTION_FIELDS), "UTF-8").alias("value"))


def run_action_replay(spark: SparkSession, landing: str, out: str, topic: str = "viewing-actions",
                      bootstrap_servers: str | None = None, available_now: bool = True, avro: bool = False):
    """Republish actions from new landing-folder files; the checkpoint records which files
    were read, so a restart republishes none of them.

    Values are JSON texts or, with ``avro``, Avro action records. Lines that break the Avro contract are then not
    published; a second query with its own checkpoint keeps their file, line number and first failing field
    under ``out``/rejects. The query returned is the publishing one.
    """
    if avro:
        checked = with_contract_check(parse_action_lines(stream_numbered_lines(spark, landing)))
        return _publish_avro(checked, ["file_path", "line_no"], out, topic, bootstrap_servers, available_now)
    return publish_to_topic(replay_values(stream_lines(spark, landing)), f"{out}/_checkpoint", topic,
                            bootstrap_servers=bootstrap_servers, folder=f"{out}/topic",
                            available_now=available_now)


# --- DuckDB statement of what the windowed count returns (checked by the tests) ------------

STREAM_TITLE_WINDOWS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       contentId AS videoId, count(*) AS plays
FROM (SELECT *, {event_time_sql('activityTimestamp')} AS event_time FROM ({ENRICHED_SQL}))
WHERE event_time IS NOT NULL AND (epoch_us(arrival) - epoch_us(event_time)) <= 7200000000
GROUP BY 1, 2, 3
"""


# --- viewing sessions on the stream ---------------------------------------------------------

SESSION_BUCKETS = 256  # groups of households whose events lie together


def run_session_stream(events: DataFrame, out: str, available_now: bool = True):
    """Keep viewing sessions up to date: each micro-batch recomputes those of the households it touches.

    Events are stored by household bucket, so a batch reads only buckets that it has events for, and of these only
    the households in question; as their whole history counts, events may come in any order. Each batch writes
    folders of its own, which a repeated batch overwrites. ``sessions_so_far`` reads the result.
    """
    bucket = F.pmod(F.xxhash64("householdId"), F.lit(SESSION_BUCKETS)).cast("int").alias("bucket")
    narrow = events.select("householdId", "event_time", "contentId", bucket)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, landed = batch.sparkSession, f"{out}/events/batch={batch_id}"
        batch.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(landed)
        schema = StructType([f for f in batch.schema if f.name != "bucket"]).add("batch", "long").add("bucket", "integer")
        history = spark.read.schema(schema).parquet(f"{out}/events").where(F.col("batch") <= batch_id)
        touched = history.where(F.col("batch") == batch_id).select("bucket", "householdId").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        theirs = history.where(F.col("bucket").isin(buckets)).join(touched, ["bucket", "householdId"], "left_semi")
        sessionize(theirs).write.mode("overwrite").parquet(f"{out}/sessions/batch={batch_id}")

    return start(narrow, f"{out}/_checkpoint", foreach_batch=per_batch, available_now=available_now)


def sessions_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The sessions of each household as the last batch that touched it left them."""
    versions = spark.read.parquet(f"{out}/sessions")
    latest = versions.groupBy("householdId").agg(F.max("batch").alias("batch"))
    return versions.join(latest, ["householdId", "batch"]).drop("batch")


def household_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing sessions of the default provider's households, maintained on the message stream."""
    out = work_folder(spark, "sessions_stream")
    ev = with_activity_time(provider_events(decode_events(_message_stream(spark, folder), keep=[]),
                                            inputs.DEFAULT_PROVIDER))
    ev = ev.where(F.col("householdId").isNotNull() & F.col("event_time").isNotNull())
    run_session_stream(ev, out).awaitTermination()
    return sessions_so_far(spark, out)
