"""Operators on small hand-built rows, including odd ones. All values are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vodflow.functions.keys import content_id_shape, content_key
from vodflow.functions.timeformats import LAYOUTS, with_activity_time
from vodflow.operators.avro import avro_encode, conform, parse_action_lines, with_contract_check
from vodflow.operators.decode import decode_events, provider_events, quarantine, unknown_fields
from vodflow.operators.enrich import action_json, canonical_actions, join_catalog
from vodflow.operators.lines import blank, count_lines_containing
from vodflow.schemas import ACTION_FIELDS, ACTION_TYPES, EVENT_FIELDS


def _messages(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), "t", 0, i, dt.datetime(2026, 3, 2), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def test_decode_edge_cases(spark):
    values = [
        '{bad', '[{"provider":"VIDORA"}]', '', None, '{}', '{"provider":"VIDORA","extra":1}',
        '{"Provider":"VIDORA"}', '{"provider":3}', '{"provider":"VIDORA","geoIP":"x"}',
        '{"geoIP":{"ipAddress":"198.51.100.1","countryCode":"AT"},"deviceModel":"Konsole Ⅱ"}',
    ]
    rows = decode_events(_messages(spark, values)).orderBy("offset").collect()
    assert [r.provider for r in rows] == [None, None, None, None, None, "VIDORA", None, "3", "VIDORA", None]
    assert rows[8].geoIP is None
    assert rows[9].geoIP.countryCode == "AT" and rows[9].deviceModel == "Konsole Ⅱ"
    assert all(getattr(rows[0], n) is None for n in EVENT_FIELDS)


def test_quarantine_reasons(spark):
    values = ['', None, '{bad', '[1]', '3', '{"geoIP":"x"}', '{"geoIP":null}', '{"ContentId":"TF1"}', '{"a":1}']
    got = {r.offset: r.reason for r in quarantine(_messages(spark, values)).collect()}
    assert got == {0: "empty", 1: "empty", 2: "malformed", 3: "malformed", 4: "malformed", 5: "bad_field"}


def test_unknown_fields_counted_once_per_message(spark):
    values = ['{"ContentId":"x","debug":1,"debug":2}', '{"contentId":"TF1"}', '[{"debug":1}]']
    got = sorted((r.field) for r in unknown_fields(_messages(spark, values)).collect())
    assert got == ["ContentId", "debug"]


def test_provider_filter_is_exact(spark):
    values = ['{"provider":"VIDORA"}', '{"provider":"vidora"}', '{"provider":" VIDORA"}', '{"provider":""}', '{}']
    assert provider_events(decode_events(_messages(spark, values)), "VIDORA").count() == 1


def test_content_key_and_shape(spark):
    df = spark.createDataFrame([("TF00000042",), ("TF00000042HD",), ("TF42",), ("TF",), (None,), ("tf00000042",),
                                ("TF0000004é2",)], "c string")
    rows = df.select(content_key("c").alias("k"), content_id_shape("c").alias("s")).collect()
    assert [r.k for r in rows] == ["00000042", "00000042", "42", "", None, "00000042", "0000004é"]
    assert [r.s for r in rows] == ["standard", "hd", "other", "other", "null", "other", "other"]


LAYOUT_EXAMPLES = [
    ("2024-02-03T04:05:06Z", 1, "2024-02-03 04:05:06"),
    ("2024-02-03T04:05:06+0200", 2, "2024-02-03 02:05:06"),
    ("2024-02-03T04:05:06", 3, "2024-02-03 04:05:06"),
    ("2024-02-03T04:05:06.789Z", 4, "2024-02-03 04:05:06.789"),
    ("2024-02-03T04:05:06.789+0200", 5, "2024-02-03 02:05:06.789"),
    ("2024-02-03 04:05:06", 6, "2024-02-03 04:05:06"),
    ("02/03/2024 04:05:06", 7, "2024-02-03 04:05:06"),
    ("02/03/2024T04:05:06.789Z", 8, "2024-02-03 04:05:06.789"),
    ("02/03/2024T04:05:06.789+0200", 9, "2024-02-03 02:05:06.789"),
    ("02/03/2024T04:05:06.789", 10, "2024-02-03 04:05:06.789"),
    ("02/03/2024T04:05:06+0200", 11, "2024-02-03 02:05:06"),
    ("02/03/2024T04:05:06", 12, "2024-02-03 04:05:06"),
    ("2024:02:03 04:05:06", 13, "2024-02-03 04:05:06"),
    ("20240203", 14, "2024-02-03 00:00:00"),
    ("2024-02-03T04:05:06-0130", 2, "2024-02-03 05:35:06"),
]
NO_MATCH = [None, "", "junk", "20240231", "2024-02-03T04:05:06+02:00", "2024-02-30 04:05:06",
            "2024-02-03T24:05:06Z", "1772409600000", " 2024-02-03 04:05:06", "2024-02-03 04:05:06\n"]


def test_time_layouts(spark):
    assert len(LAYOUTS) == 14
    data = [(t,) for t, _, _ in LAYOUT_EXAMPLES] + [(t,) for t in NO_MATCH]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # results must not depend on it
    try:
        rows = with_activity_time(spark.createDataFrame(data, "activityTimestamp string")).select(
            "layout_no", F.date_format(F.to_utc_timestamp("event_time", "America/New_York"),
                                       "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, no, want), r in zip(LAYOUT_EXAMPLES, rows):
        assert r.layout_no == no, text
        assert r.t.rstrip("0").rstrip(".") == want.rstrip("0").rstrip(".") or r.t.startswith(want), (text, r.t)
    for text, r in zip(NO_MATCH, rows[len(LAYOUT_EXAMPLES):]):
        assert r.layout_no is None and r.t is None, text


def test_enrichment_and_mapping(spark):
    values = [
        '{"provider":"VIDORA","contentId":"TF00000001","householdId":"H1","userId":"U1","providerTerritory":"DE",'
        '"activityTimestamp":"2026-03-02T00:00:00.000Z","activityType":"PLAY_VOD"}',
        '{"provider":"VIDORA","contentId":"TF00000002HD","householdId":null}',
        '{"provider":"VIDORA","contentId":"TF1"}',
        '{"provider":"VIDORA"}',
    ]
    catalog = spark.createDataFrame(
        [("00000001", "u1", "Drama", "b"), ("00000001", "u1b", None, "b"), ("00000002", "u2", "", "b"),
         (" 00000001", "ux", "x", "b"), (None, "un", "x", "b"), ("1", "u", "x", "b")],
        "qsversionid string, uuid string, feingenre string, beitragmrgid string")
    events = provider_events(decode_events(_messages(spark, values)), "VIDORA")
    acts = canonical_actions(join_catalog(events, catalog, broadcast=False)).collect()
    assert sorted((a.videoId, a.uuid) for a in acts) == [("TF00000001", "u1"), ("TF00000001", "u1b"),
                                                         ("TF00000002HD", "u2"), ("TF1", "u")]
    a = [x for x in acts if x.uuid == "u1"][0]
    assert (a.territory, a.sourceId, a.actionType, a.language, a.channel, a.genre) == \
        ("DE", "H1", "WATCH_VOD", "", "", "Drama")
    payloads = [json.loads(r.value, object_pairs_hook=list) for r in action_json(
        canonical_actions(join_catalog(events, catalog, broadcast=True))).collect()]
    for p in payloads:
        keys = [k for k, _ in p]
        assert keys == [f for f in ACTION_FIELDS if f in keys]
        assert ("language", "") in p and ("channel", "") in p
        assert all(v is not None for _, v in p)


def test_avro_contract_reasons(spark):
    good = {"territory": "DE", "proposition": "P", "timestamp": "2026-03-02T10:00:00.123Z", "actionType": "WATCH_VOD",
            "sourceId": "H", "uuid": "u", "videoId": "TF1", "language": ""}
    cases = [
        (dict(good), None),
        ({**good, "territory": None}, "territory"),
        ({**good, "timestamp": "junk", "actionType": "x"}, "timestamp"),
        ({**good, "actionType": "watch_vod"}, "actionType"),
        ({k: v for k, v in good.items() if k != "sourceId"}, "sourceId"),
        ({**good, "uuid": None, "videoId": None}, "uuid"),
        ({**good, "sourceId": ""}, None),
    ]
    lines = [(f"f{i}", i, json.dumps(c)) for i, (c, _) in enumerate(cases)] + [
        ("g", 1, "[1,2]"), ("g", 2, "   "), ("g", 3, "not json")]
    df = spark.createDataFrame(lines, "file_path string, line_no int, value string")
    checked = with_contract_check(parse_action_lines(df)).collect()
    got = {(r.file_path, r.line_no): r.reason for r in checked}
    for i, (_, want) in enumerate(cases):
        assert got[(f"f{i}", i)] == want
    assert got[("g", 1)] == "territory" and got[("g", 3)] == "territory" and ("g", 2) not in got
    valid = conform(with_contract_check(parse_action_lines(df))).collect()
    assert {r.timestamp for r in valid} == {1772445600123}


def _read_long(b, i):
    shift, acc = 0, 0
    while True:
        byte = b[i]
        i += 1
        acc |= (byte & 0x7F) << shift
        shift += 7
        if not byte & 0x80:
            break
    return (acc >> 1) ^ -(acc & 1), i


def _decode_action(b):
    """A minimal Avro binary reader for the flat action record (test helper)."""
    i, out = 0, {}
    for f in ACTION_FIELDS:
        if f in ("deviceId", "language", "genre", "channel"):
            branch, i = _read_long(b, i)
            if branch == 0:
                out[f] = None
                continue
        if f == "timestamp":
            out[f], i = _read_long(b, i)
        elif f == "actionType":
            idx, i = _read_long(b, i)
            out[f] = ACTION_TYPES[idx]
        else:
            n, i = _read_long(b, i)
            out[f] = b[i:i + n].decode("utf-8")
            i += n
    assert i == len(b)
    return out


def test_avro_binary_encoding_round_trip(spark):
    rows = [("DE", "P", 1772445600123, "PLAY_VOD", "Hé", None, "u", "", "TF1", "Komödie", None),
            ("CH", "B", -5, "WATCH_VOD", "x" * 300, "d", "u2", None, "TF2", None, "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'timestamp' else 'string'}" for c in ACTION_FIELDS))
    encoded = [bytes(r.value) for r in avro_encode(df).collect()]
    for raw, row in zip(encoded, rows):
        assert _decode_action(raw) == dict(zip(ACTION_FIELDS, row))


def test_blank_lines_and_line_counts(spark):
    df = spark.createDataFrame([("a",), ("aa",), ("B",), ("bab",), ("",), ("   ",), ("\t",), ("x",)], "value string")
    assert df.where(blank("value")).count() == 3
    r = count_lines_containing(df, {"lines_with_a": "a", "lines_with_b": "b"}).first()
    assert (r.lines_with_a, r.lines_with_b) == (3, 1)


def test_partitioned_export_rerun_replaces(spark, tmp_path):
    from vodflow.plans.exports import export_partitioned, read_partitioned
    rows = [("DE", "P", "2026-03-02T10:00:00.000Z", "WATCH_VOD", "H", None, "u", "", "TF1", "Drama", ""),
            (None, "P", "junk", "WATCH_VOD", "H", "d", "u", "", "TF2", None, ""),
            ("AT", None, "2026-03-03 23:59:59", "WATCH_VOD", None, "d", "u", "", "TF3", "", ""),
            ("", "P", "2026-03-03 23:59:59", "WATCH_VOD", "H", "d", "u", "", "TF4", "", "")]
    df = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in ACTION_FIELDS))
    out = str(tmp_path / "by_day")
    export_partitioned(df, out)
    export_partitioned(df, out)
    back = read_partitioned(spark, out).collect()
    assert sorted((tuple(r)[:-1] for r in back), key=repr) == sorted(rows * 2, key=repr)
    assert {(r.territory, str(r.event_day)) for r in back} == {("DE", "2026-03-02"), (None, "None"),
                                                               ("AT", "2026-03-03"), ("", "2026-03-03")}


def test_truncated_action_line_has_no_fields(spark):
    lines = [("f", 1, '{"territory":"DE","proposition":"P","timestamp":"2026-03-02T10:00:00Z","actionType":"WATCH_VOD",'
                      '"sourceId":"H","uuid":"u","videoId":"TF1","genre":"Dra'),
             ("f", 2, '{"territory":"DE","proposition":3,"extra":{"a":1}}')]
    df = spark.createDataFrame(lines, "file_path string, line_no int, value string")
    rows = {r.line_no: r for r in parse_action_lines(df).collect()}
    assert all(rows[1][c] is None for c in ACTION_FIELDS)
    assert rows[2].territory == "DE" and rows[2].proposition == "3"
    reasons = {r.line_no: r.reason for r in with_contract_check(parse_action_lines(df)).collect()}
    assert reasons == {1: "territory", 2: "timestamp"}


def test_preview_counts_every_batch(spark, folder, tmp_path):
    from vodflow.plans import streams
    spark.read.parquet(f"{folder}/playback_messages.parquet").limit(500).repartition(5).write.parquet(f"{tmp_path}/playback_messages.parquet")
    spark.read.parquet(f"{folder}/content_catalog.parquet").write.parquet(f"{tmp_path}/content_catalog.parquet")
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    try:
        got = streams.stream_preview(spark, str(tmp_path), rows=1, max_files_per_trigger=1).collect()
    finally:
        spark.conf.unset(kept)
    assert sorted(r.batch_id for r in got) == list(range(5)) and sum(r.input_rows for r in got) == 500
