"""Catalog enrichment and the canonical action mapping."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from vodflow.functions.jsonpack import json_of
from vodflow.functions.keys import content_key
from vodflow.schemas import ACTION_FIELDS, CATALOG_COLUMNS

# Catalogs up to this size (bytes of their four text columns) are broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead added to the text bytes when sizing a catalog for broadcast.
ROW_OVERHEAD_BYTES = 64


def select_catalog(catalog: DataFrame) -> DataFrame:
    """The four catalog columns chosen by name, every one as text."""
    return catalog.select(*[F.col(c).cast("string").alias(c) for c in CATALOG_COLUMNS])


def catalog_bytes(catalog: DataFrame) -> int:
    """Exact size of the catalog's joinable rows: text bytes plus a per-row overhead.

    One aggregate pass over the (small) catalog; this is the size check that decides
    whether the catalog may be broadcast.
    """
    size = F.coalesce(F.octet_length("qsversionid"), F.lit(0))
    for c in CATALOG_COLUMNS[1:]:
        size = size + F.coalesce(F.octet_length(c), F.lit(0))
    row = (catalog.where(F.col("qsversionid").isNotNull())
           .agg(F.sum(size + F.lit(ROW_OVERHEAD_BYTES)).alias("b")).first())
    return int(row["b"] or 0)


def with_content_key(events: DataFrame, source: str = "contentId", name: str = "content_key") -> DataFrame:
    return events.withColumn(name, content_key(source))


# A content key holding at least this share of sampled events is treated as hot.
HOT_KEY_SHARE = 0.005
# Salted sub-keys of a hot key should each hold about this share of all events.
TARGET_SUBKEY_SHARE = 0.0005
MAX_HOT_KEYS = 1000
MAX_SALT = 4096
# Fraction of raw messages decoded to find hot keys (only the sample is decoded).
HOT_SAMPLE_FRACTION = 0.01


def detect_hot_keys(sample: DataFrame, share: float = HOT_KEY_SHARE,
                    limit: int = MAX_HOT_KEYS) -> dict[str, float]:
    """Content keys holding at least ``share`` of a sample of events, with their shares.

    The sample is read once: a rollup counts the keys and all events together. Only the
    ``limit`` commonest keys and the total reach the driver.
    """
    keyed = sample if "content_key" in sample.columns else with_content_key(sample)
    counts = keyed.rollup("content_key").agg(F.grouping("content_key").alias("all"), F.count(F.lit(1)).alias("n"))
    rows = (counts.where((F.col("all") == 1) | F.col("content_key").isNotNull())
            .orderBy(F.col("all").desc(), F.col("n").desc()).limit(limit + 1).collect())
    return {r["content_key"]: r["n"] / rows[0]["n"] for r in rows[1:] if r["n"] >= share * rows[0]["n"]}


def _salted_join(keyed: DataFrame, cat: DataFrame, hot: dict[str, float]) -> DataFrame:
    """Shuffle join where each hot key is split over several salted sub-keys.

    An event of a hot key gets a salt from a hash of its own fields (stable across task
    retries); the catalog rows of that key are replicated once per salt. Other keys keep
    salt 0, so only the (few) hot catalog rows are copied.
    """
    salts = {k: max(1, min(MAX_SALT, int(math.ceil(v / TARGET_SUBKEY_SHARE)))) for k, v in hot.items()}
    n_of = F.create_map(*[x for k, n in salts.items() for x in (F.lit(k), F.lit(n))])
    n = F.coalesce(F.element_at(n_of, F.col("content_key")), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in keyed.columns if c != "content_key"])
    ev = keyed.withColumn("__salt", F.pmod(row_hash, n))
    cn = F.coalesce(F.element_at(n_of, F.col("qsversionid")), F.lit(1))
    cs = cat.withColumn("__salt", F.explode(F.sequence(F.lit(0), cn - 1)))
    joined = ev.join(cs, (ev["content_key"] == cs["qsversionid"]) & (ev["__salt"] == cs["__salt"]), "inner")
    return joined.drop(ev["__salt"]).drop(cs["__salt"])


def join_catalog(events: DataFrame, catalog: DataFrame, broadcast: bool | None = None,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                 hot_keys: dict[str, float] | None = None) -> DataFrame:
    """Pair each event with every catalog row whose qsversionid equals its content key.

    Inner equi-join on exact text: leading zeros, white space and case matter and NULL
    never matches. Repeated events or catalog keys multiply rows.

    Join strategy: a catalog whose measured size is within ``broadcast_bytes`` is
    broadcast, so the (much larger) event side is never shuffled and a hot title cannot
    skew a task. A larger catalog is joined by shuffling both sides on the key; keys
    known to be hot (``hot_keys``, from ``detect_hot_keys``) are salted over several
    reducers, and adaptive execution splits any other skewed partition.
    """
    cat = select_catalog(catalog).where(F.col("qsversionid").isNotNull())
    if broadcast is None:
        broadcast = not cat.isStreaming and catalog_bytes(cat) <= broadcast_bytes
    keyed = events if "content_key" in events.columns else with_content_key(events)
    if broadcast:
        return keyed.join(F.broadcast(cat), keyed["content_key"] == cat["qsversionid"], "inner")
    if hot_keys:
        return _salted_join(keyed, cat, hot_keys)
    return keyed.join(cat, keyed["content_key"] == cat["qsversionid"], "inner")


def canonical_actions(enriched: DataFrame) -> DataFrame:
    """Map enriched rows to the eleven canonical action fields, in wire order.

    territory <- providerTerritory, timestamp <- activityTimestamp (text unchanged),
    actionType is always 'WATCH_VOD', sourceId <- householdId, uuid and genre come from
    the catalog, videoId is the whole contentId, language and channel are ''.
    """
    return enriched.select(
        F.col("providerTerritory").alias("territory"),
        F.col("proposition"),
        F.col("activityTimestamp").alias("timestamp"),
        F.lit("WATCH_VOD").alias("actionType"),
        F.col("householdId").alias("sourceId"),
        F.col("deviceId"),
        F.col("uuid"),
        F.lit("").alias("language"),
        F.col("contentId").alias("videoId"),
        F.col("feingenre").alias("genre"),
        F.lit("").alias("channel"),
    )


# The canonical mapping as SQL over a named table of enriched rows.
CANONICAL_MAPPING_SQL = """
SELECT providerTerritory AS territory,
       proposition,
       activityTimestamp AS timestamp,
       'WATCH_VOD'       AS actionType,
       householdId       AS sourceId,
       deviceId,
       uuid,
       ''                AS language,
       contentId         AS videoId,
       feingenre         AS genre,
       ''                AS channel
FROM {table}
"""


def action_json(actions: DataFrame) -> DataFrame:
    """One JSON text per action, keys in wire order, NULLs omitted, '' kept."""
    return actions.select(json_of(ACTION_FIELDS).alias("value"))
