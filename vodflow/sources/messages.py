"""Playback message sources: a message-bus topic, or a table of delivered messages.

Both give the same columns (key, value, topic, partition, offset, timestamp,
timestampType), so every downstream transform works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vodflow.schemas import MESSAGE_SCHEMA
from vodflow.sources.tables import stream_parquet

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Messages captured to parquet (batch)."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def stream_message_table(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages captured to parquet, read as a stream of new files."""
    return stream_parquet(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic, every partition from the earliest offset by default.

    Consumer settings go through ``options`` with their ``kafka.`` prefix; Spark keeps
    the consumed offsets in the query's checkpoint, not in the consumer group.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def kafka_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Everything currently in a topic, earliest to latest, as a batch."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)
