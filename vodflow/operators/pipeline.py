"""The playback-to-action pipeline as one DataFrame transform (batch or stream)."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from vodflow.operators.decode import decode_events, provider_events
from vodflow.operators.enrich import (DEFAULT_BROADCAST_BYTES, HOT_SAMPLE_FRACTION, canonical_actions,
                                      catalog_bytes, detect_hot_keys, join_catalog, select_catalog)


def kept_for_batches(catalog: DataFrame, broadcast: bool) -> DataFrame:
    """The catalog, read once for all micro-batches of a stream and kept on the executors' disks.

    A catalog that isn't broadcast is also dealt out by its key once, so each batch shuffles events only. The copy
    stays until the session ends. Spark gives kept data to any query of the same plan; the mark makes this plan
    unique, so that streams and jobs that start later read the catalog anew.
    """
    marked = catalog.withColumn("__stream", F.lit(uuid.uuid4().hex))
    if not broadcast:
        marked = marked.repartition(int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions")), "qsversionid")
    return marked.persist(StorageLevel.DISK_ONLY).drop("__stream")


def enrich_messages(messages: DataFrame, catalog: DataFrame, provider: str,
                    keep: list[str] = ()) -> DataFrame:
    """Messages -> decoded events of one provider -> paired with their catalog rows.

    The catalog is broadcast when its measured size allows. Otherwise, for a bounded
    input, hot content keys are found from a small sample of the raw messages (only the
    sample is decoded) and salted in the shuffle join. A stream reads the catalog once, at its start.
    """
    events = provider_events(decode_events(messages, keep=list(keep)), provider)
    cat = select_catalog(catalog).where(F.col("qsversionid").isNotNull())
    small = not cat.isStreaming and catalog_bytes(cat) <= DEFAULT_BROADCAST_BYTES
    if messages.isStreaming and not cat.isStreaming:
        cat = kept_for_batches(cat, small)
    if small or cat.isStreaming or messages.isStreaming:
        return join_catalog(events, cat, broadcast=small)
    sample = provider_events(decode_events(messages.sample(HOT_SAMPLE_FRACTION, seed=17), keep=[]), provider)
    return join_catalog(events, cat, broadcast=False, hot_keys=detect_hot_keys(sample))


def build_actions(messages: DataFrame, catalog: DataFrame, provider: str) -> DataFrame:
    """Messages -> decoded events -> one provider -> catalog pairs -> canonical actions."""
    return canonical_actions(enrich_messages(messages, catalog, provider))
