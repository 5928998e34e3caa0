"""Record layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 22 fields of a playback event message, in schema order.
EVENT_FIELDS = [
    "activityTimestamp", "activityType", "provider", "providerTerritory", "homeTerritory",
    "proposition", "userId", "userType", "householdId", "deviceId", "deviceType",
    "devicePlatform", "deviceModel", "countryCode", "contentId", "ipAddress", "geoIP",
    "personaId", "offerType", "requestId", "streamingTicket", "originatingSystem",
]

GEO_IP_TYPE = T.StructType([T.StructField("ipAddress", S), T.StructField("countryCode", S)])

EVENT_SCHEMA = T.StructType(
    [T.StructField(n, GEO_IP_TYPE if n == "geoIP" else S) for n in EVENT_FIELDS]
)

# Text fields of the event (every field except the nested geoIP).
EVENT_TEXT_FIELDS = [n for n in EVENT_FIELDS if n != "geoIP"]

# Columns of a raw message as a message bus delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The content catalog: four text columns; qsversionid is the join key.
CATALOG_COLUMNS = ["qsversionid", "uuid", "feingenre", "beitragmrgid"]
CATALOG_SCHEMA = T.StructType([T.StructField(c, S) for c in CATALOG_COLUMNS])

# The canonical action, in wire order.
ACTION_FIELDS = [
    "territory", "proposition", "timestamp", "actionType", "sourceId", "deviceId",
    "uuid", "language", "videoId", "genre", "channel",
]
ACTION_SCHEMA = T.StructType([T.StructField(n, S) for n in ACTION_FIELDS])

# Symbols of the action-type enum, in wire order (the index is what Avro encodes).
ACTION_TYPES = [
    "WATCH_VOD", "WATCH_LINEAR", "DOWNLOAD", "WATCH_STORE", "WATCH_LIVE", "WATCH_PVR", "PLAY_VOD",
]

# Fields the Avro action contract requires to be present, in wire order.
AVRO_REQUIRED_FIELDS = [
    "territory", "proposition", "timestamp", "actionType", "sourceId", "uuid", "videoId",
]

# The Avro action record: timestamp is epoch milliseconds, four fields are nullable.
AVRO_ACTION_SCHEMA_JSON = """{
  "type": "record", "name": "ViewingAction", "namespace": "vodflow.actions",
  "fields": [
    {"name": "territory", "type": "string"},
    {"name": "proposition", "type": "string"},
    {"name": "timestamp", "type": "long"},
    {"name": "actionType", "type": {"type": "enum", "name": "ActivityType",
      "symbols": ["WATCH_VOD", "WATCH_LINEAR", "DOWNLOAD", "WATCH_STORE", "WATCH_LIVE", "WATCH_PVR", "PLAY_VOD"]}},
    {"name": "sourceId", "type": "string"},
    {"name": "deviceId", "type": ["null", "string"]},
    {"name": "uuid", "type": "string"},
    {"name": "language", "type": ["null", "string"]},
    {"name": "videoId", "type": "string"},
    {"name": "genre", "type": ["null", "string"]},
    {"name": "channel", "type": ["null", "string"]}
  ]
}"""

AVRO_ACTION_SPARK_SCHEMA = T.StructType([
    T.StructField(n, T.LongType() if n == "timestamp" else S, n not in AVRO_REQUIRED_FIELDS)
    for n in ACTION_FIELDS
])
