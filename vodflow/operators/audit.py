"""What became of every delivered message."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vodflow.functions.timeformats import with_activity_time
from vodflow.functions.timeutil import utc_date
from vodflow.operators.decode import parsed_events
from vodflow.operators.enrich import DEFAULT_BROADCAST_BYTES, catalog_bytes, select_catalog, with_content_key


def delivery_audit(messages: DataFrame, catalog: DataFrame, provider: str) -> DataFrame:
    """Messages per arrival day and outcome, with the actions that they gave and those that break the Avro contract.

    The outcome is the first that fits: undecodable, other_provider, no_catalog_entry, published (at least one valid
    action) or rejected. Messages are neither lost nor doubled: each is joined with one row that counts the
    catalog entries of its title. Of an action's required fields only the uuid comes from the catalog,
    so these counts tell how many of its actions are valid.
    """
    entries = select_catalog(catalog).where(F.col("qsversionid").isNotNull())
    titles = entries.groupBy(F.col("qsversionid").alias("content_key")).agg(F.count(F.lit(1)).alias("entries"), F.count("uuid").alias("named"))
    if catalog_bytes(entries) <= DEFAULT_BROADCAST_BYTES:
        titles = F.broadcast(titles)
    parsed = parsed_events(messages, keep=["timestamp"]).select("timestamp", F.col("event").isNotNull().alias("decoded"), "event.*")
    mine = F.col("provider").eqNullSafe(F.lit(provider))
    timed = with_activity_time(with_content_key(parsed).withColumn("content_key", F.when(mine, F.col("content_key"))))
    events = timed.join(titles, "content_key", "left")
    whole = F.col("event_time").isNotNull()
    for field in ("providerTerritory", "proposition", "householdId"):
        whole = whole & F.col(field).isNotNull()
    valid = F.when(whole, F.col("named")).otherwise(F.lit(0))
    outcome = (F.when(~F.col("decoded"), "undecodable").when(~mine, "other_provider").when(F.col("entries").isNull(), "no_catalog_entry")
               .when(valid > 0, "published").otherwise("rejected"))
    return events.groupBy(utc_date("timestamp").alias("arrival_day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(valid), F.lit(0)).alias("actions"),
        F.coalesce(F.sum(F.col("entries") - valid), F.lit(0)).alias("rejects"))
