"""Distributed algorithms against brute-force versions, and approximate reports against exact counts.

Hand-built inputs in this module are made up for the tests.
"""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vodflow.operators.components import connected_components
from vodflow.operators.minhash import candidate_pairs, similar_pairs
from vodflow.operators.offsets import offset_gaps
from vodflow.operators.redelivery import drop_redeliveries
from vodflow.plans import inputs, profiles
from vodflow.streaming.runner import run_to_end


def test_offset_gaps_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for p in range(5):
        offs = sorted(rnd.sample(range(1000 * p, 1000 * p + 60), 30 if p else 1))
        rows += [(p, o) for o in offs] + [(p, offs[0])]  # one offset delivered twice
    df = spark.createDataFrame(rows, "partition int, offset long")
    want = set()
    for p in range(5):
        offs = sorted({o for q, o in rows if q == p})
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    for block in (7, 100_000):
        got = sorted(tuple(r) for r in offset_gaps(df, block).collect())
        assert got == sorted(want)


def _dedup_brute(rows):
    kept, last = [], {}
    for p, o, rid, t in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        if rid is None:
            kept.append((p, o, rid, t))
        elif rid not in last or (t - last[rid]).total_seconds() > 3600:
            kept.append((p, o, rid, t))
            last[rid] = t
    return sorted(kept, key=repr)


def _dedup_rows():
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(40):
        rid = None if i % 9 == 0 else f"r{i % 7}"
        rows.append((i % 3, i, rid, base + dt.timedelta(minutes=25 * i)))
    rows.append(rows[5])  # a row repeated whole
    rows.append((1, 999, "r2", rows[2][3] + dt.timedelta(minutes=60)))  # exactly one hour later: dropped
    return rows


def test_request_dedup_batch_and_stream(spark):
    rows = _dedup_rows()
    schema = "partition int, offset long, requestId string, arrival timestamp"
    df = spark.createDataFrame(rows, schema)
    def norm(rs):
        return sorted(((r[0], r[1], r[2], r[3]) for r in rs), key=repr)
    assert norm(drop_redeliveries(df).collect()) == _dedup_brute(rows)
    src = tempfile.mkdtemp(prefix="dedup-src-")
    ordered = sorted(rows, key=lambda r: (r[3], r[0], r[1]))
    for k in range(4):  # the input arrives as four files, in arrival order
        spark.createDataFrame(ordered[k * 11:(k + 1) * 11], schema).coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="dedup-out-")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_to_end(stream, os.path.join(out, "cp"), path=os.path.join(out, "data"))
    assert norm(drop_redeliveries(spark.read.parquet(os.path.join(out, "data"))).collect()) == _dedup_brute(rows)


def test_connected_components_brute_force(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [("n000", "n119"), ("n119", "n050")]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in connected_components(e, v).collect()}
    assert got == want


def test_similar_pairs_equal_exact(spark):
    rnd = random.Random(11)
    sets = {f"t{i}": set(rnd.sample(range(400), 60)) for i in range(12)}
    sets["t_copy"] = set(sets["t0"])
    sets["t_near"] = set(list(sets["t1"])[:55]) | {1000, 1001, 1002, 1003, 1004}
    pairs = spark.createDataFrame([(t, f"h{m}") for t, ms in sets.items() for m in ms], "title string, household string")
    got = {(r.item_a, r.item_b): r.similarity
           for r in similar_pairs(pairs, "title", "household", threshold=0.6).collect()}
    assert got[("t0", "t_copy")] == 1.0
    exact = len(sets["t1"] & sets["t_near"]) / len(sets["t1"] | sets["t_near"])
    assert got[("t1", "t_near")] == exact
    for (a, b), s in got.items():
        assert s == len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.6, (a, b, s)


def test_a_busy_household_does_not_pair_all_its_titles(spark):
    own = spark.range(1500).selectExpr("concat('t', id) AS item", "explode(array('busy', concat('h', id))) AS member", "2L AS size")
    assert candidate_pairs(own, 0.5).count() == 0
    alone = spark.sql("SELECT 'a' AS item, 'busy' AS member, 1L AS size")
    assert candidate_pairs(own.union(alone), 0.5).count() == 1500  # each shares half of its audience with this one


def test_lag_quantiles_rank_bound(spark, folder):
    lags = sorted(r.lag_seconds for r in profiles._lags(spark, folder).select("lag_seconds").collect())
    n = len(lags)
    for r in profiles.approx_arrival_lag_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(lags) if v == r.lag_seconds]
        assert ranks and any(abs(k / n - r.quantile) <= 0.01 for k in ranks), r


def test_titles_with_one_audience_are_linked_once(spark):
    pairs = spark.range(1000).selectExpr("format_string('t%04d', id) AS title", "explode(sequence(1, 5)) AS household")
    pairs = pairs.union(spark.sql("SELECT 't9999', explode(sequence(1, 6))"))
    got = similar_pairs(pairs, "title", "household", threshold=0.0).collect()
    assert {r.item_a for r in got} == {"t0000"} and len(got) == 1000
    assert all((r.similarity == 1.0) == (r.item_b != "t9999") for r in got)


def _vectors(spark, values):
    return spark.createDataFrame([(n, v) for n, v in enumerate(values.astype("float32").tolist())], "id int, features array<float>")


def test_salted_join_equals_broadcast_join(spark, folder):
    from vodflow.operators.decode import decode_events, provider_events
    from vodflow.operators.enrich import detect_hot_keys, join_catalog
    msgs = inputs.messages(spark, folder)
    events = provider_events(decode_events(msgs), "VIDORA")
    hot = detect_hot_keys(provider_events(decode_events(msgs.sample(0.2, seed=3)), "VIDORA"))
    assert "00000007" in hot  # the feed's hot title
    cat = inputs.catalog(spark, folder)
    cols = ["partition", "offset", "qsversionid", "uuid"]
    salted = join_catalog(events, cat, broadcast=False, hot_keys=hot).select(*cols)
    plain = join_catalog(events, cat, broadcast=True).select(*cols)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_hot_keys_of_odd_samples_in_one_pass(spark, monkeypatch):
    """Events without a key count in the total only. The sample is read by a single query."""
    from vodflow.operators.enrich import detect_hot_keys
    queries = []
    for name in ("collect", "count", "first"):
        monkeypatch.setattr(type(spark.range(1)), name, lambda df, f=getattr(type(spark.range(1)), name): queries.append(1) or f(df))
    sample = lambda keys: spark.createDataFrame([(k,) for k in keys], "content_key string")
    assert detect_hot_keys(sample(["a"] * 5 + ["b"] * 2 + [""] * 2 + [None] * 11), share=0.1) == {"a": 0.25, "b": 0.1, "": 0.1}
    assert len(queries) == 1
    assert detect_hot_keys(sample(["a"] * 5 + ["b"] * 2), share=0.1, limit=1) == {"a": 5 / 7}
    assert detect_hot_keys(sample([None] * 3)) == detect_hot_keys(sample([])) == {}


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_stream_reads_the_catalog_once(spark, folder, tmp_path, monkeypatch, broadcast_bytes):
    """Later batches don't need the catalog's files; a stream that starts later reads them anew."""
    from vodflow.operators import pipeline
    from vodflow.sources.messages import stream_message_table
    monkeypatch.setattr(pipeline, "DEFAULT_BROADCAST_BYTES", broadcast_bytes)
    source, path, found = str(tmp_path / "messages"), tmp_path / "catalog", []
    inputs.messages(spark, folder).repartition(3).write.parquet(source)
    want = inputs.actions(spark, folder).count()

    def per_batch(batch, number):
        rows = batch.select("uuid").collect()
        found.append((len(rows), {r.uuid for r in rows}))
        (path / "rows.parquet").unlink(missing_ok=True)

    path.mkdir()
    for uuid in ("first", "other"):
        inputs.catalog(spark, folder).toPandas().assign(uuid=uuid).to_parquet(path / "rows.parquet")
        found.clear()
        actions = pipeline.build_actions(stream_message_table(spark, source, 1), spark.read.parquet(str(path)), "VIDORA")
        run_to_end(actions, str(tmp_path / uuid), foreach_batch=per_batch)
        assert len(found) == 3 and sum(n for n, _ in found) == want and all(u == {uuid} for _, u in found)


def test_events_merge_over_overlapping_runs(spark, folder, duck, tmp_path):
    from rowcompare import diff, rows_of_duck, rows_of_spark
    from vodflow.plans import exports
    msgs = inputs.messages(spark, folder)
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    first = msgs.where(F.col("partition") < 12)
    second = msgs.where(F.col("partition") >= 6)
    sizes = []
    for m in (first, second, msgs):
        exports.merge_messages(spark, m, table, quarantine)
        sizes.append((spark.read.parquet(table).count(), spark.read.json(quarantine).count()))
    assert sizes[1] == sizes[2]
    got = rows_of_spark(exports.read_landed(spark, table))
    a, b = diff(got, rows_of_duck(duck, exports.PLAYBACK_EVENTS_MERGE_SQL))
    assert not a and not b


def test_messages_move_once_to_be_landed(spark, folder, tmp_path):
    from vodflow.operators.landing import decoded_landing_rows, land, new_messages
    msgs = inputs.messages(spark, folder)
    plan = decoded_landing_rows(msgs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    table = str(tmp_path / "events")
    land(decoded_landing_rows(msgs), table)
    rest = new_messages(spark, msgs, table)
    assert rest.count() == 0 and "Exchange hashpartitioning" not in rest._jdf.queryExecution().executedPlan().toString()


def test_sessions_across_chunks_brute_force(spark):
    from vodflow.operators.sessions import sessionize
    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for h in ["A", "B", "C"]:
        t = base
        for _ in range(80):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 7, 29, 30, 31, 55, 200]))
            rows.append((h, t, rnd.choice(["x", "y", "z", None])))
    rows += rows[:5]  # repeated rows
    df = spark.createDataFrame(rows, "householdId string, event_time timestamp, contentId string")
    want = []
    for h in ["A", "B", "C"]:
        evs = sorted(((t, c) for k, t, c in rows if k == h), key=lambda e: (e[0], e[1] or ""))
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() < 1800:
                cur.append(e)
            else:
                want.append((h, cur[0][0], cur[-1][0] + dt.timedelta(minutes=30), len(cur),
                             len({c for _, c in cur if c})))
                cur = [e]
        want.append((h, cur[0][0], cur[-1][0] + dt.timedelta(minutes=30), len(cur), len({c for _, c in cur if c})))
    for chunk_minutes in (10, 60):
        got = sessionize(df, chunk_micros=chunk_minutes * 60_000_000).collect()
        assert sorted(tuple(r) for r in got) == sorted(want), chunk_minutes


def test_catalog_refresh_sees_rows_added_between_batches(spark, tmp_path):
    """Made-up messages and catalog rows: a title added to the catalog after the first
    batch enriches later events only."""
    from vodflow.plans import streams
    from vodflow.schemas import MESSAGE_SCHEMA

    def msgs(ids, offset0):
        rows = [(None, ('{"provider":"VIDORA","contentId":"TF%s","householdId":"H%d"}' % (k, i)).encode(), "t", 0,
                 offset0 + i, dt.datetime(2026, 3, 2), 0) for i, k in enumerate(ids)]
        return spark.createDataFrame(rows, MESSAGE_SCHEMA)

    src, cat, out = str(tmp_path / "msgs"), str(tmp_path / "catalog"), str(tmp_path / "out")
    catalog_schema = "qsversionid string, uuid string, feingenre string, beitragmrgid string"
    spark.createDataFrame([("00000001", "u1", "g", "b")], catalog_schema).write.parquet(cat)
    msgs(["00000001", "00000002"], 0).write.parquet(src)
    streams.run_refreshing_catalog_stream(spark, src, cat, out).awaitTermination()
    spark.createDataFrame([("00000002", "u2", "g", "b")], catalog_schema).write.mode("append").parquet(cat)
    msgs(["00000001", "00000002"], 10).write.mode("append").parquet(src)
    streams.run_refreshing_catalog_stream(spark, src, cat, out).awaitTermination()
    got = sorted((r.videoId, r.sourceId) for r in spark.read.parquet(f"{out}/data").collect())
    assert got == [("TF00000001", "H0"), ("TF00000001", "H0"), ("TF00000002", "H1")]


def test_sql_over_stream_equals_dataframe_mapping(spark, folder, tmp_path):
    from vodflow.operators.enrich import CANONICAL_MAPPING_SQL
    from vodflow.plans import streams
    from vodflow.sources.messages import stream_message_table
    from vodflow.streaming.runner import sql_over_stream
    enriched = streams.enriched_stream(stream_message_table(spark, f"{folder}/playback_messages.parquet"),
                                       inputs.catalog(spark, folder), "VIDORA")
    mapped = sql_over_stream(enriched, "enriched_for_test", CANONICAL_MAPPING_SQL)
    assert mapped.isStreaming
    run_to_end(mapped, str(tmp_path / "cp"), path=str(tmp_path / "data"))
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "data")).collect()), key=repr)
    want = sorted(map(tuple, inputs.actions(spark, folder).collect()), key=repr)
    assert got == want


def test_identity_groups_brute_force_on_events(spark, folder):
    from vodflow.plans import households
    rows = inputs.decoded(spark, folder).select("userId", "householdId", "deviceId").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        nodes = [p + v for p, v in (("user:", r.userId), ("household:", r.householdId), ("device:", r.deviceId)) if v]
        for n in nodes:
            find(n)
        for a in nodes[1:]:
            ra, rb = find(nodes[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = {r.node: r.component for r in households.household_device_components(spark, folder).collect()}
    assert got == want


def test_action_stream_restart_adds_only_new_files(spark, folder, tmp_path):
    from vodflow.plans import streams
    msgs = inputs.messages(spark, folder)
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    msgs.where(F.col("partition") < 10).write.parquet(src)
    cat = f"{folder}/content_catalog.parquet"
    streams.run_actions_stream(spark, src, cat, out).awaitTermination()
    first = spark.read.parquet(f"{out}/topic").count()
    streams.run_actions_stream(spark, src, cat, out).awaitTermination()
    assert spark.read.parquet(f"{out}/topic").count() == first
    msgs.where(F.col("partition") >= 10).write.mode("append").parquet(src)
    streams.run_actions_stream(spark, src, cat, out).awaitTermination()
    got = sorted(map(tuple, streams.read_published_actions(spark, f"{out}/topic").collect()), key=repr)
    want = sorted(map(tuple, inputs.actions(spark, folder).collect()), key=repr)
    assert got == want


def test_stream_sessions_equal_batch_over_many_batches(spark, tmp_path):
    from vodflow.operators.sessions import sessionize
    from vodflow.plans import streams
    rnd = random.Random(21)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for h in ["A", "B", "C", "D"]:
        t = base
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([0, 3, 12, 29, 30, 31, 45, 90]))
            rows.append((h, t, rnd.choice(["x", "y", "z", None])))
    rows.sort(key=lambda r: r[1])
    rnd.shuffle(rows)  # delivered in six files, in any order
    schema = "householdId string, event_time timestamp, contentId string"
    src = str(tmp_path / "src")
    size = len(rows) // 6 + 1
    for k in range(6):
        spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = str(tmp_path / "out")
    streams.run_session_stream(stream, out).awaitTermination()
    got = sorted(tuple(r) for r in streams.sessions_so_far(spark, out).collect())
    want = sorted(tuple(r) for r in sessionize(spark.createDataFrame(rows, schema)).collect())
    assert got == want


def test_long_chain_is_one_component(spark):
    names = [f"n{i:03d}" for i in range(250)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    got = connected_components(edges, spark.createDataFrame([(n,) for n in names], "node string")).collect()
    assert len(got) == 250 and {r.component for r in got} == {"n000"}


def test_streams_do_not_depend_on_how_messages_arrive(spark, folder, tmp_path):
    """Topic partitions that advance one after the other give the batch results, in either order."""
    from vodflow.plans import streams
    from vodflow.sources.tables import read_table, stream_parquet
    table = read_table(spark, folder, "playback_messages")
    results = []
    for order in ((0, 1), (1, 0)):
        src, out = str(tmp_path / f"in{order[0]}"), str(tmp_path / f"out{order[0]}")
        for k in order:
            table.where(F.col("partition") % 2 == k).coalesce(1).write.mode("append").parquet(src)
        stream = stream_parquet(spark, src, table.schema, max_files_per_trigger=1)
        actions = streams.timed_actions_stream(stream, inputs.catalog(spark, folder), inputs.DEFAULT_PROVIDER)
        streams.run_title_windows(actions, out).awaitTermination()
        results.append(sorted(map(tuple, streams.window_counts(spark, f"{out}/data").collect()), key=repr))
    assert results[0] == results[1] == sorted(map(tuple, streams.stream_title_windows(spark, folder).select(
        "window_start", "window_end", "videoId", "plays").collect()), key=repr)


def test_only_one_valid_object_decodes_and_the_rest_is_quarantined(spark):
    """The payloads are made up, and most are damaged on purpose."""
    from vodflow.operators.decode import decode_events, quarantine
    good = ['{"provider":"V"}', ' {"provider":"V","x":[1,{"a":2}]} ']
    bad = ['{"provider":"V"} trailing', '{"provider":"V"}{"provider":"V"}', '{"provider":"V"},{"provider":"V"}', '{"provider":"V"}]',
           '{"provider":"V"},{"__end":"1"}] junk', '{"provider":"V"}}', "{'provider':'V'}", '{"provider":NaN}', '{"provider":"a\tb"}', '[{"provider":"V"}]', "1", "null", '{"provider":"V"', ""]
    rows = [(0, k, v.encode()) for k, v in enumerate(good + bad)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    assert {r.offset for r in decode_events(messages).where("provider IS NOT NULL").collect()} == {0, 1}
    assert {r.offset for r in quarantine(messages).collect()} == set(range(2, len(rows)))


def test_lone_carriage_return_stays_in_its_line(spark, tmp_path):
    from vodflow.sources.text import read_lines
    (tmp_path / "a.txt").write_bytes(b"one\rtwo\nthree\r\n")
    assert sorted(r.value for r in read_lines(spark, str(tmp_path)).collect()) == ["one\rtwo", "three\r"]
