"""Inputs of the jobs: the tables of a data folder, and the derived relations most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vodflow.functions.timeformats import with_activity_time
from vodflow.operators.decode import decode_events, provider_events
from vodflow.operators.enrich import canonical_actions, select_catalog
from vodflow.operators.pipeline import enrich_messages
from vodflow.sources.messages import read_message_table
from vodflow.sources.tables import read_table, table_path

# The provider whose events become actions unless a job is told otherwise.
DEFAULT_PROVIDER = "VIDORA"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_table(spark, table_path(folder, "playback_messages"))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return select_catalog(read_table(spark, folder, "content_catalog"))


def decoded(spark: SparkSession, folder: str, keep=("partition", "offset")) -> DataFrame:
    return decode_events(messages(spark, folder), keep=list(keep))


def provider_decoded(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER,
                     keep=("partition", "offset")) -> DataFrame:
    return provider_events(decoded(spark, folder, keep), provider)


def enriched(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER,
             keep=("partition", "offset")) -> DataFrame:
    return enrich_messages(messages(spark, folder), catalog(spark, folder), provider, list(keep))


def actions(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Canonical actions of one provider (the rows the batch job writes)."""
    return canonical_actions(enriched(spark, folder, provider))


def timed_decoded(spark: SparkSession, folder: str, keep=("partition", "offset")) -> DataFrame:
    """Decoded events plus layout_no and event_time read from activityTimestamp."""
    return with_activity_time(decoded(spark, folder, keep))
