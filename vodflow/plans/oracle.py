"""DuckDB SQL that states what the decode and the action pipeline return.

These statements run over the same tables (registered as views under their names) and
serve as an independent check of the Spark plans in the tests. They are not used by the
jobs themselves.
"""

# A payload is decoded only when it is one valid JSON object; text fields take the JSON
# text of non-string values; geoIP is kept only when it is an object.
DECODED_EVENTS_SQL = """
SELECT "partition", "offset", topic, "timestamp" AS arrival,
       json_extract_string(j, '$.activityTimestamp') AS activityTimestamp,
       json_extract_string(j, '$.activityType') AS activityType,
       json_extract_string(j, '$.provider') AS provider,
       json_extract_string(j, '$.providerTerritory') AS providerTerritory,
       json_extract_string(j, '$.homeTerritory') AS homeTerritory,
       json_extract_string(j, '$.proposition') AS proposition,
       json_extract_string(j, '$.userId') AS userId,
       json_extract_string(j, '$.userType') AS userType,
       json_extract_string(j, '$.householdId') AS householdId,
       json_extract_string(j, '$.deviceId') AS deviceId,
       json_extract_string(j, '$.deviceType') AS deviceType,
       json_extract_string(j, '$.devicePlatform') AS devicePlatform,
       json_extract_string(j, '$.deviceModel') AS deviceModel,
       json_extract_string(j, '$.countryCode') AS countryCode,
       json_extract_string(j, '$.contentId') AS contentId,
       json_extract_string(j, '$.ipAddress') AS ipAddress,
       CASE WHEN json_type(j, '$.geoIP') = 'OBJECT' THEN struct_pack(
            ipAddress := json_extract_string(j, '$.geoIP.ipAddress'),
            countryCode := json_extract_string(j, '$.geoIP.countryCode')) END AS geoIP,
       json_extract_string(j, '$.personaId') AS personaId,
       json_extract_string(j, '$.offerType') AS offerType,
       json_extract_string(j, '$.requestId') AS requestId,
       json_extract_string(j, '$.streamingTicket') AS streamingTicket,
       json_extract_string(j, '$.originatingSystem') AS originatingSystem
FROM (
  SELECT *, CASE WHEN json_valid(t) THEN (CASE WHEN json_type(t) = 'OBJECT' THEN t END) END AS j
  FROM (SELECT *, decode(value) AS t FROM playback_messages)
)
"""

EVENT_COLUMNS_SQL = """activityTimestamp, activityType, provider, providerTerritory, homeTerritory,
       proposition, userId, userType, householdId, deviceId, deviceType, devicePlatform,
       deviceModel, countryCode, contentId, ipAddress, geoIP, personaId, offerType, requestId,
       streamingTicket, originatingSystem"""

PLAYBACK_EVENT_DECODE_SQL = f"""
SELECT "partition", "offset", {EVENT_COLUMNS_SQL}
FROM ({DECODED_EVENTS_SQL})
"""

PROVIDER_EVENTS_SQL = f"""
SELECT "partition", "offset", {EVENT_COLUMNS_SQL}
FROM ({DECODED_EVENTS_SQL}) WHERE provider = 'VIDORA'
"""

ENRICHED_SQL = f"""
SELECT e.*, c.qsversionid, c.uuid, c.feingenre, c.beitragmrgid
FROM ({DECODED_EVENTS_SQL}) e
JOIN content_catalog c ON substring(e.contentId, 3, 8) = c.qsversionid
WHERE e.provider = 'VIDORA'
"""

PLAYBACK_ACTIONS_SQL = f"""
SELECT providerTerritory AS territory, proposition, activityTimestamp AS "timestamp",
       'WATCH_VOD' AS actionType, householdId AS sourceId, deviceId, uuid, '' AS "language",
       contentId AS videoId, feingenre AS genre, '' AS channel
FROM ({ENRICHED_SQL})
"""

# DuckDB shapes and strptime formats of the fourteen activity-time layouts, in order.
LAYOUT_CHECKS_SQL = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}", "%Y-%m-%dT%H:%M:%S%z"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", "%Y-%m-%dT%H:%M:%S.%gZ"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}", "%Y-%m-%dT%H:%M:%S.%g%z"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%m/%d/%Y %H:%M:%S"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", "%m/%d/%YT%H:%M:%S.%gZ"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}", "%m/%d/%YT%H:%M:%S.%g%z"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", "%m/%d/%YT%H:%M:%S.%g"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}", "%m/%d/%YT%H:%M:%S%z"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%m/%d/%YT%H:%M:%S"),
    (r"[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y:%m:%d %H:%M:%S"),
    (r"[0-9]{8}", "%Y%m%d"),
]


def event_time_sql(text: str) -> str:
    """DuckDB expression: the UTC instant a text names under its matching layout."""
    arms = " ".join(
        f"WHEN regexp_full_match({text}, '{rx}') THEN CAST(try_strptime({text}, '{fmt}') AS TIMESTAMPTZ)"
        for rx, fmt in LAYOUT_CHECKS_SQL)
    return f"(CASE {arms} END)"


def layout_no_sql(text: str) -> str:
    """DuckDB expression: the number of the layout a text matches with a real instant."""
    arms = " ".join(
        f"WHEN regexp_full_match({text}, '{rx}') THEN CASE WHEN try_strptime({text}, '{fmt}') IS NOT NULL THEN {i + 1} END"
        for i, (rx, fmt) in enumerate(LAYOUT_CHECKS_SQL))
    return f"(CASE {arms} END)"


TIMED_EVENTS_SQL = f"""
SELECT *, {layout_no_sql('activityTimestamp')} AS layout_no, {event_time_sql('activityTimestamp')} AS event_time
FROM ({DECODED_EVENTS_SQL})
"""

TIMED_ACTIONS_SQL = f"""
SELECT *, {event_time_sql('"timestamp"')} AS event_time,
       CAST({event_time_sql('"timestamp"')} AS DATE) AS day
FROM ({PLAYBACK_ACTIONS_SQL})
"""

MESSAGE_TEXT_CAST_SQL = """
SELECT "partition", "offset", decode("key") AS "key", decode(value) AS value FROM playback_messages
"""

CONTENT_JOIN_KEY_SQL = f"""
SELECT "partition", "offset", contentId, substring(contentId, 3, 8) AS content_key FROM ({DECODED_EVENTS_SQL})
"""

CATALOG_ENRICH_SQL = f"""
SELECT "partition", "offset", requestId, contentId, qsversionid, uuid, feingenre, beitragmrgid FROM ({ENRICHED_SQL})
"""

ENRICHED_ROWS_SQL = f"SELECT {EVENT_COLUMNS_SQL}, qsversionid, uuid, feingenre, beitragmrgid FROM ({ENRICHED_SQL})"

# JSON text of the actions: keys in wire order, NULL fields omitted.
ACTION_JSON_SQL = f"""
SELECT CAST(json_merge_patch('{{}}', to_json(struct_pack(territory, proposition, "timestamp", actionType,
       sourceId, deviceId, uuid, "language", videoId, genre, channel))) AS VARCHAR) AS value
FROM ({PLAYBACK_ACTIONS_SQL})
"""

# Normalised JSON of every decoded message: schema order, NULL fields (nested ones too) omitted.
EVENTS_JSON_SQL = f"""
SELECT "partition", "offset", CAST(json_merge_patch('{{}}', to_json(struct_pack({EVENT_COLUMNS_SQL}))) AS VARCHAR) AS value
FROM ({DECODED_EVENTS_SQL})
"""

# Landing-folder lines replayed as compact JSON of the 11 fields; blank lines give nothing,
# lines that are not one JSON object give '{{}}'.
REPLAY_JSON_SQL = """
SELECT CAST(json_merge_patch('{}', to_json(struct_pack(
         territory := json_extract_string(j, '$.territory'), proposition := json_extract_string(j, '$.proposition'),
         "timestamp" := json_extract_string(j, '$.timestamp'), actionType := json_extract_string(j, '$.actionType'),
         sourceId := json_extract_string(j, '$.sourceId'), deviceId := json_extract_string(j, '$.deviceId'),
         uuid := json_extract_string(j, '$.uuid'), "language" := json_extract_string(j, '$.language'),
         videoId := json_extract_string(j, '$.videoId'), genre := json_extract_string(j, '$.genre'),
         channel := json_extract_string(j, '$.channel')))) AS VARCHAR) AS value
FROM (SELECT CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
      FROM action_lines WHERE NOT regexp_full_match(value, '\\s*'))
"""

# DuckDB: actions of events whose title only the newer catalog snapshot has.
CATALOG_BACKFILL_SQL = PLAYBACK_ACTIONS_SQL.replace("JOIN content_catalog c", """JOIN (
  SELECT * FROM content_catalog_next WHERE qsversionid NOT IN (SELECT qsversionid FROM content_catalog WHERE qsversionid IS NOT NULL)) c""")

# DuckDB: actions under either snapshot, for titles that the older one has, and their difference in copies.
_KNOWN_TITLES = "SELECT * FROM content_catalog_next WHERE qsversionid IN (SELECT qsversionid FROM content_catalog)"
_COLUMNS = 'territory, proposition, "timestamp", actionType, sourceId, deviceId, uuid, "language", videoId, genre, channel'
CATALOG_CORRECTIONS_SQL = f"""
SELECT {_COLUMNS}, CASE WHEN sum(n) < 0 THEN 'retract' ELSE 'publish' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM (SELECT *, -1 AS n FROM ({PLAYBACK_ACTIONS_SQL})
      UNION ALL SELECT *, 1 FROM ({PLAYBACK_ACTIONS_SQL.replace("JOIN content_catalog c", f"JOIN ({_KNOWN_TITLES}) c")}))
GROUP BY {_COLUMNS} HAVING sum(n) <> 0
"""

# DuckDB: every message with the number of its actions and of the valid ones.
DELIVERY_AUDIT_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, * FROM ({DECODED_EVENTS_SQL} WHERE j IS NOT NULL)),
a AS (SELECT id, count(*) AS n, count(*) FILTER (providerTerritory IS NOT NULL AND proposition IS NOT NULL AND householdId IS NOT NULL
               AND uuid IS NOT NULL AND {event_time_sql("activityTimestamp")} IS NOT NULL) AS ok
      FROM e JOIN content_catalog c ON substring(contentId, 3, 8) = c.qsversionid WHERE provider = 'VIDORA' GROUP BY id),
o AS (SELECT arrival, 'undecodable' AS outcome, 0 AS n, 0 AS ok FROM ({DECODED_EVENTS_SQL} WHERE j IS NULL)
      UNION ALL
      SELECT arrival, CASE WHEN provider IS DISTINCT FROM 'VIDORA' THEN 'other_provider' WHEN n IS NULL THEN 'no_catalog_entry'
                           WHEN ok > 0 THEN 'published' ELSE 'rejected' END, coalesce(n, 0), coalesce(ok, 0)
      FROM e LEFT JOIN a USING (id))
SELECT CAST(arrival AS DATE) AS arrival_day, outcome, count(*) AS messages, CAST(sum(ok) AS BIGINT) AS actions, CAST(sum(n - ok) AS BIGINT) AS rejects
FROM o GROUP BY 1, 2
"""

# DuckDB: for each event and title the change with the highest number at that time, else the title's own row.
TITLES_AS_OF_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, "partition", "offset", householdId, contentId, event_time FROM ({TIMED_EVENTS_SQL})
           WHERE provider = 'VIDORA' AND contentId IS NOT NULL AND event_time IS NOT NULL),
u AS (SELECT * FROM title_updates WHERE record_id IS NOT NULL AND updated_at IS NOT NULL),
may AS (SELECT DISTINCT e.id, e.event_time, t.record_id FROM e
        JOIN (SELECT record_id, videoid FROM u UNION SELECT record_id, videoid FROM title_records) t ON t.videoid = e.contentId),
top AS (SELECT may.id, may.record_id, max(u.change_id) AS change_id
        FROM may LEFT JOIN u ON u.record_id = may.record_id AND u.updated_at <= may.event_time GROUP BY 1, 2)
SELECT e.* EXCLUDE (id), top.record_id, top.change_id, s.genre, s.tags, s.is_kids, s.popularity, s.rating, s.duration_min, s.age_rating, s.price
FROM top JOIN e USING (id)
JOIN (SELECT * FROM u UNION ALL SELECT NULL, * FROM title_records) s
  ON s.record_id = top.record_id AND s.change_id IS NOT DISTINCT FROM top.change_id AND s.videoid = e.contentId
"""
