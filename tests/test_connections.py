"""Settings that reach the session, the message bus and the Avro stream. No bus or metastore is contacted."""

from unittest.mock import MagicMock

from vodflow.plans import exports, inputs, streams
from vodflow.session import session_settings
from vodflow.sources.messages import kafka_topic_stream
from vodflow.streaming import runner


def test_metastore_is_off_unless_asked_for():
    assert "spark.sql.catalogImplementation" not in session_settings()
    settings = session_settings({"spark.sql.session.timeZone": "CET"}, metastore=True)
    assert settings["spark.sql.catalogImplementation"] == "hive"
    assert settings["spark.sql.session.timeZone"] == "CET"


def test_topic_source_gets_its_connection_settings():
    session, reader = MagicMock(), MagicMock()
    session.readStream.format.return_value = reader
    reader.option.return_value = reader
    kafka_topic_stream(session, "broker:9092", "plays", options={"kafka.security.protocol": "SSL"})
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(call.args for call in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "plays", "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL"}


def test_topic_sink_gets_its_connection_settings(monkeypatch):
    started = MagicMock()
    monkeypatch.setattr(runner, "start", started)
    runner.publish_to_topic(MagicMock(), "checkpoint", "actions", bootstrap_servers="broker:9092",
                            connection={"kafka.security.protocol": "SSL"})
    assert started.call_args.kwargs["fmt"] == "kafka"
    assert started.call_args.kwargs["options"] == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "actions", "kafka.security.protocol": "SSL"}


def test_avro_stream_publishes_the_values_of_the_batch(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    streams.run_actions_stream(spark, f"{folder}/playback_messages.parquet", f"{folder}/content_catalog.parquet", out,
                               avro=True).awaitTermination()
    got = spark.read.parquet(f"{out}/topic").select("key", "value")
    want = exports.playback_actions_avro_messages(spark, folder)
    assert got.count() + spark.read.text(f"{out}/rejects").count() == inputs.actions(spark, folder).count()
    assert sorted(bytes(r.value) for r in got.collect()) == sorted(bytes(r.value) for r in want.collect())
    assert got.where("key IS NOT NULL").isEmpty()
