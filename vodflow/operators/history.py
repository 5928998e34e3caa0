"""Rows as they were at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from vodflow.operators.titles import TITLE_KEY


def title_versions(titles: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every state that a title had, with the time from which (NULL: always) until which (NULL: still) it held.

    At any time the change with the highest change_id among those made so far holds; before the first one it is the
    row of ``titles``, if there is one. A change that is entered late, below a higher change_id, never holds.
    Changes without a title or a time are ignored. Returns record_id, change_id, ``columns``, since and until.
    """
    made = changes.where(F.col(TITLE_KEY).isNotNull() & F.col("updated_at").isNotNull())
    highest = F.expr(f"max(change_id) OVER (PARTITION BY {TITLE_KEY} ORDER BY updated_at RANGE UNBOUNDED PRECEDING)")
    held = made.withColumn("highest", highest).where("change_id = highest")
    until = F.expr(f"lead(updated_at) OVER (PARTITION BY {TITLE_KEY} ORDER BY updated_at)")
    later = held.select(TITLE_KEY, "change_id", *columns, F.col("updated_at").alias("since"), until.alias("until"))
    first = made.groupBy(TITLE_KEY).agg(F.min("updated_at").alias("until"))
    start = titles.join(first, TITLE_KEY, "left").select(TITLE_KEY, F.lit(None).cast("long").alias("change_id"), *columns,
                                                         F.lit(None).cast("timestamp").alias("since"), "until")
    return start.unionByName(later)


def as_of(events: DataFrame, versions: DataFrame, event_key: str, version_key: str, time: str = "event_time") -> DataFrame:
    """Events paired with each version whose key equals theirs and that held at their time; none without a time.

    An equi-join on the key with the time as a further condition, so no event meets versions of other keys. Adaptive
    execution broadcasts the versions if they are few, and splits a key with many events otherwise.
    """
    held = (F.col("since").isNull() | (F.col(time) >= F.col("since"))) & (F.col("until").isNull() | (F.col(time) < F.col("until")))
    return events.where(F.col(time).isNotNull()).join(versions, (F.col(event_key) == F.col(version_key)) & held)
