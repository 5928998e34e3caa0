"""Raw message -> decoded playback event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from vodflow.functions.jsonpack import one_object
from vodflow.schemas import EVENT_FIELDS, EVENT_SCHEMA

POSITION = ["partition", "offset"]


def message_text(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Key and value bytes read as UTF-8 text; NULL stays NULL."""
    return messages.select(*keep, F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def event_struct(value: Column | str = "value") -> Column:
    """A message value parsed with the fixed 22-field event schema (never inferred).

    NULL unless the value is exactly one valid JSON object. Names match case-sensitively and
    unknown names are ignored. A number, boolean, object or array given for a text field becomes
    its JSON text. A geoIP that is not an object becomes NULL while the other fields are kept.
    """
    return F.get(_event_array(value), F.lit(0))


def _event_array(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return one_object(v.cast("string"), EVENT_SCHEMA)


def decode_events(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """One row per message: the ``keep`` columns followed by the 22 event fields.

    The parse runs inside a generator (``inline`` of a one-element array), which filters
    on decoded fields cannot be pushed beneath; so each payload is parsed exactly once
    however many predicates and columns later steps use.
    """
    parsed = messages.select(*keep, F.inline(_event_array("value")))
    return parsed.select(*keep, *EVENT_FIELDS)


def parsed_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and ``event``, a struct that is NULL unless the message is one valid JSON object."""
    parsed = messages.select(*keep, F.explode(_event_array("value")).alias("event"))
    fields = F.struct(*[F.col("event").getField(c).alias(c) for c in EVENT_FIELDS])
    return parsed.withColumn("event", F.when(F.col("event").isNotNull(), fields))


def valid_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As ``decode_events``, without messages that aren't one valid JSON object."""
    return parsed_events(messages, keep).where(F.col("event").isNotNull()).select(*keep, "event.*")


def provider_events(events: DataFrame, provider: str) -> DataFrame:
    """Events of one provider, matched exactly: case and white space matter, NULL never matches."""
    return events.where(F.col("provider") == F.lit(provider))


def object_keys(value: Column | str = "value") -> Column:
    """Top-level keys of a JSON object payload; NULL when it is not one valid object."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(event_struct(v).isNotNull(), F.json_object_keys(v.cast("string")))


def with_decode_verdict(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Tag each message with why it cannot be decoded, or NULL when it can.

    'empty': value NULL or zero-length. 'malformed': not exactly one valid JSON object
    (truncated, an array, a scalar). 'bad_field': an object whose geoIP is present and
    neither an object nor null. Unknown or wrongly cased names and numbers in text
    fields are not faults.
    """
    text = F.col("value").cast("string")
    raw_geo = F.get_json_object(text, "$.geoIP")
    event = F.col("__event")
    reason = (F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
              .when(event.isNull(), F.lit("malformed"))
              .when(event["geoIP"].isNull() & raw_geo.isNotNull(), F.lit("bad_field")))
    parsed = messages.select(*keep, "value", F.explode(_event_array("value")).alias("__event"))
    return parsed.select(*keep, "value", reason.alias("reason"))


def quarantine(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Messages that cannot be decoded: position, reason and the raw text."""
    tagged = with_decode_verdict(messages, keep)
    return tagged.where(F.col("reason").isNotNull()).select(
        *keep, "reason", F.col("value").cast("string").alias("raw"))


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Per message, the top-level keys the fixed event schema does not know."""
    known = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    keys = object_keys("value")
    return messages.select(F.explode(F.array_distinct(F.array_except(keys, known))).alias("field"))
