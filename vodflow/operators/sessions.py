"""Viewing sessions: runs of events per key separated by an idle gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vodflow.functions.timeutil import MICROS_PER_HOUR

GAP_MICROS = 30 * 60 * 1_000_000


def sessionize(events: DataFrame, key: str = "householdId", time: str = "event_time",
               item: str = "contentId", gap_micros: int = GAP_MICROS,
               chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sessions per key: maximal runs in which each event is less than the gap after the
    previous one. One row per session: key, session_start (first event), session_end
    (last event plus the gap), events, and distinct non-NULL ``item`` values.

    Needs the session's checkpoint folder. Skew-safe in three steps, none of which
    gathers one key's events in one task:
    1. sub-sessions per (key, time chunk), a session window over each chunk;
    2. per key, sub-sessions whose spans [first, last + gap) overlap are merged in time
       order (a key has about one sub-session per busy chunk, so this step is small);
    3. events are matched to their merged session through their (key, chunk) and counted,
       with distinct items combined map-side.
    """
    us = F.unix_micros(time)
    # The narrow (key, time, item, chunk) projection is checkpointed to the shared
    # checkpoint folder: both uses below read it instead of decoding the input twice.
    ev = events.select(key, time, item, F.floor(us / F.lit(chunk_micros)).alias("__chunk")).checkpoint()
    # Spark's session window joins spans that merely touch; one microsecond less makes an
    # event exactly one gap after the previous start a new session, as the rule requires.
    gap = f"{gap_micros - 1} microseconds"
    sub = (ev.groupBy(key, "__chunk", F.session_window(time, gap).alias("s"))
           .agg(F.count(F.lit(1)).alias("n"))
           .select(key, "__chunk", F.col("s.start").alias("sub_start"),
                   F.timestamp_micros(F.unix_micros("s.end") + F.lit(1)).alias("sub_end")))
    w = Window.partitionBy(key).orderBy("sub_start", "sub_end")
    prev_end = F.max("sub_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col("sub_start") >= prev_end), 1).otherwise(0)
    sub = sub.withColumn("__new", new).withColumn(
        "__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_session = Window.partitionBy(key, "__sid")
    sub = sub.select(key, "__chunk", "sub_start", "sub_end",
                     F.min("sub_start").over(per_session).alias("session_start"),
                     F.max("sub_end").over(per_session).alias("session_end"))
    tagged = ev.join(sub, [key, "__chunk"]).where(
        (F.col(time) >= F.col("sub_start")) & (F.col(time) < F.col("sub_end")))
    return tagged.groupBy(key, "session_start", "session_end").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(item).alias("titles"))
