"""Jobs that follow changes: snapshots, backfills, conflicting changes, and tables that grow batch by batch.

All rows are made up for the tests."""

import datetime as dt
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from vodflow.plans import catalog, exports, streams
from vodflow.sources.messages import stream_message_table
from vodflow.streaming.compaction import BatchTable

CATALOG = "qsversionid string, uuid string, feingenre string, beitragmrgid string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_swapped_snapshots_give_the_swapped_difference(spark):
    old = [("1", "a", "g", "x"), ("1", "a", "g", "x"), ("2", "a", "", None), ("3", "a", "g", "x"), ("4", "a", "g", "x"), (None, "a", "g", "x"), ("5", "a", "g", "x"), ("5", "b", None, "y")]
    new = [("1", "a", "g", "x"), ("2", "a", None, None), ("3", "a", "g", "y"), (" 4", "a", "g", "x"), ("5", "b", None, "y"), ("5", "a", "g", "x"), (None, "z", "g", "x")]
    old, new = spark.createDataFrame(old, CATALOG), spark.createDataFrame(new, CATALOG)
    got = rows(catalog.catalog_changes(old, new))
    assert got == [(" 4", "added", 0, 1, True), ("1", "changed", 2, 1, True), ("2", "changed", 1, 1, True), ("3", "changed", 1, 1, False), ("4", "removed", 1, 0, True)]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(catalog.catalog_changes(new, old)) == sorted(((k, swap[c], n, o, a) for k, c, o, n, a in got), key=repr)
    assert rows(catalog.catalog_changes(old, old)) == []


def test_the_secret_is_in_no_file_and_no_plan(spark, folder, tmp_path):
    from vodflow.operators.privacy import with_pseudonyms
    secret = "made-up-secret-4711"
    people = spark.createDataFrame([("a", "b"), ("b", None), ("", "a")], "u string, h string")
    hidden = with_pseudonyms(people, ["u", "h"], secret)
    got = hidden.collect()
    assert got[0].u == got[2].h and got[0].h == got[1].u and got[1].h is None and len(got[2].u) == 64
    hidden.collect()
    assert secret not in hidden._jdf.queryExecution().toString()
    out = tmp_path / "events"
    exports.export_pseudonymised(spark.read.parquet(f"{folder}/playback_messages.parquet").limit(50), str(out), secret)
    assert all(secret.encode() not in p.read_bytes() for p in out.rglob("*") if p.is_file())


def test_a_table_of_many_batches_stays_in_few_files(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), spark.range(1).schema)
    assert table.read().count() == 0
    for k in range(100):
        table.append(spark.range(k, k + 2, numPartitions=1), k)
        if k == 40:
            reader = table.read()
            assert table.compact() == 41
    want = sorted([*range(100), *range(1, 101)])
    values = lambda df: sorted(r.id for r in df.collect())
    assert values(table.read()) == want
    assert values(reader) == sorted([*range(41), *range(1, 42)])  # its files are still there
    # A compaction that stopped midway leaves a folder without a success mark.
    shutil.copytree(tmp_path / "table" / table.parts()[0].name, tmp_path / "table" / "batches-0-99-stopped")
    os.remove(tmp_path / "table" / "batches-0-99-stopped" / "_SUCCESS")
    assert values(table.read()) == want
    table.compact()
    assert values(table.read()) == want and table.compact() == 0
    assert table.remove_replaced(idle_seconds=0) == 101
    assert values(table.read()) == want and len(table.parts()) == 1
    table.append(spark.range(5), 99)  # a batch that a restarted stream repeats
    assert values(table.read()) == want
    assert table.compact(large=1) == 0  # nothing is small enough


def test_compaction_leaves_a_folder_larger_than_all_later_ones(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), spark.range(1).schema)
    table.append(spark.range(100_000), 0)
    rewritten = []
    for k in range(1, 9):
        table.append(spark.range(k * 1000, k * 1000 + 1000, numPartitions=1), k)
        rewritten.append(table.compact())
    assert table.parts()[0][1:3] == (0, 0) and sum(rewritten) > 0
    assert len(table.parts()) <= 5
    assert sorted(r.id for r in table.read().collect()) == sorted([*range(100_000), *range(1000, 9000)])


def test_sessions_are_recomputed_for_touched_households_only(spark, tmp_path):
    from vodflow.operators.sessions import sessionize
    rnd = random.Random(3)
    schema = "householdId string, event_time timestamp, contentId string"
    at = lambda: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=rnd.randint(0, 600))
    batches = [[(h, at(), rnd.choice("xyz")) for h in homes for _ in range(9)] for homes in ("ABCD", "AC", "C")]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    everything = []
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(src)
        if k == 1:  # unreadable from here on: the events of households that no later batch touches
            safe = {r.b for r in spark.createDataFrame([("A",), ("C",)], "h string").select(F.expr(f"pmod(xxhash64(h), {streams.SESSION_BUCKETS})").alias("b")).collect()}
            hidden = [p for p in (tmp_path / "out" / "events").rglob("*.parquet") if int(p.parent.name.split("=")[1]) not in safe]
            assert hidden
            for p in hidden:
                p.write_bytes(b"not parquet")
                p.with_name(f".{p.name}.crc").unlink(missing_ok=True)
        streams.run_session_stream(spark.readStream.schema(schema).parquet(src), out).awaitTermination()
        everything += batch
        assert rows(streams.sessions_so_far(spark, out)) == rows(sessionize(spark.createDataFrame(everything, schema)))


def test_a_merge_that_stopped_between_its_writes_can_run_again(spark, tmp_path, monkeypatch):
    at = dt.datetime(2026, 3, 2, 12)
    messages = [(b"k", v, "t", 0, k, at, 0) for k, v in enumerate([b'{"provider":"V"}', b"broken", None])]
    messages = spark.createDataFrame(messages, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    table, bad = str(tmp_path / "events"), str(tmp_path / "bad")
    with monkeypatch.context() as m:
        m.setattr(exports, "land", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            exports.merge_messages(spark, messages, table, bad)
    for _ in range(2):
        exports.merge_messages(spark, messages, table, bad)
        assert rows(spark.read.json(bad).select("offset")) == [(1,), (2,)]
        assert exports.read_landed(spark, table).count() == 3


def test_landing_files_are_republished_as_avro_records_once(spark, folder, tmp_path):
    from vodflow.operators.avro import avro_messages, conform, parse_action_lines, rejects, with_contract_check
    lines = spark.read.parquet(f"{folder}/action_lines.parquet")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    files = {}
    for r in lines.orderBy("file_path", "line_no").collect():
        files.setdefault(r.file_path, []).append(r.value)
    landing.mkdir()
    for k, (_, values) in enumerate(sorted(files.items())):
        (landing / f"{k}.json").write_text("\n".join(values) + "\n")
    for _ in range(2):
        streams.run_action_replay(spark, str(landing), out, avro=True).awaitTermination()
    names = {name: k for k, name in enumerate(sorted(files))}
    numbered = lines.groupBy("file_path").count().collect()
    assert all(r["count"] == len(files[r.file_path]) for r in numbered)
    checked = with_contract_check(parse_action_lines(lines))
    assert rows(spark.read.parquet(f"{out}/topic").select("key", "value")) == rows(avro_messages(conform(checked)).select("key", "value"))
    got = {(int(os.path.basename(r.file_path)[:-5]), r.line_no, r.reason) for r in spark.read.json(f"{out}/rejects").collect()}
    want = [(names[r.file_path], r.line_no, r.reason) for r in rejects(checked, ["file_path", "line_no"]).collect()]
    assert got == set(want) and spark.read.json(f"{out}/rejects").count() == len(want)


def test_streams_read_files_and_folders_given_as_urls(spark, folder, tmp_path):
    url = f"file://{os.path.abspath(folder)}"
    table = spark.read.parquet(f"{folder}/playback_messages.parquet")
    assert streams.topic_intake(spark, url).count() == table.count()
    assert streams.stream_preview(spark, url).first().input_rows == table.count()
    table.limit(60).repartition(3).write.parquet(str(tmp_path / "in" / "playback_messages.parquet"))
    assert streams.topic_intake(spark, f"file://{tmp_path}/in").count() == 60
    assert stream_message_table(spark, f"{tmp_path}/in/playback_messages.parquet/").isStreaming


def test_title_versions_ignore_changes_entered_late(spark):
    from vodflow.operators.history import as_of, title_versions
    day = lambda n: dt.datetime(2026, 3, n)
    titles = spark.createDataFrame([(1, "A", "old"), (2, "B", "old")], "record_id long, videoid string, genre string")
    changes = [(10, 1, "A", "x", day(3)), (12, 1, "A", "y", day(5)), (11, 1, "A", "late", day(6)), (13, 1, "Z", "z", day(7)),
               (20, 3, "C", "a", day(4)), (21, 3, "C", "b", day(4)), (30, 2, "B", "no time", None), (31, None, "B", "no title", day(2))]
    changes = spark.createDataFrame(changes, "change_id long, record_id long, videoid string, genre string, updated_at timestamp")
    versions = title_versions(titles, changes, ["videoid", "genre"])
    events = spark.createDataFrame([(k, t) for k in "ABC" for t in [day(n) for n in range(1, 9)] + [None]], "contentId string, event_time timestamp")
    got = {}
    for r in as_of(events, versions, "contentId", "videoid").collect():
        got.setdefault(r.contentId, {})[r.event_time.day] = r.genre
    assert got == {"A": {1: "old", 2: "old", 3: "x", 4: "x", 5: "y", 6: "y"}, "B": dict.fromkeys(range(1, 9), "old"), "C": dict.fromkeys(range(4, 9), "b")}
