"""Start, bound and sink streaming queries.

Every query records its progress in its own checkpoint folder, so a restart continues
where the last run stopped. ``available_now`` runs process what is there and stop, which
is how scheduled jobs and the tests drive them; without it a query runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, *, fmt: str = "parquet", path: str | None = None,
          table: str | None = None, output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, query_name: str | None = None,
          options: dict[str, str] | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a query writing to a folder, a named table, a topic or a per-batch function."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    w = w.format(fmt)
    if table is not None:
        if path is not None:
            w = w.option("path", path)
        return w.toTable(table)
    return w.start(path) if path is not None else w.start()


def run_to_end(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run a bounded query (available-now trigger) and wait until it has finished."""
    q = start(stream, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def publish_to_topic(stream: DataFrame, checkpoint: str, topic: str, *, bootstrap_servers: str | None = None,
                     folder: str | None = None, available_now: bool = True,
                     connection: dict[str, str] | None = None) -> StreamingQuery:
    """Publish (key, value) rows to a topic.

    With ``bootstrap_servers`` the rows go to the message bus (delivery at least once);
    with ``folder`` they are captured as parquet with their topic, which is exactly once
    because the file sink commits output and progress together. ``connection`` holds further
    ``kafka.`` settings, such as security.
    """
    rows = stream.select("key", "value")
    if bootstrap_servers:
        return start(rows, checkpoint, fmt="kafka", available_now=available_now,
                     options={**(connection or {}), "kafka.bootstrap.servers": bootstrap_servers, "topic": topic})
    captured = rows.withColumn("topic", F.lit(topic))
    return start(captured, checkpoint, fmt="parquet", path=folder, available_now=available_now)


def publish_rows(rows: DataFrame, topic: str, *, bootstrap_servers: str | None = None, folder: str | None = None,
                 connection: dict[str, str] | None = None) -> None:
    """Publish the (key, value) rows of a finished table, to the message bus or captured in ``folder``.

    Delivery is at least once: a task that is repeated sends its rows again.
    """
    rows = rows.select("key", "value")
    if bootstrap_servers:
        (rows.write.format("kafka").options(**(connection or {})).option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        rows.withColumn("topic", F.lit(topic)).write.mode("append").parquet(folder)


def sql_over_stream(stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a stream as a temporary view and query it with SQL; the result is a stream.

    ``sql`` refers to the view as ``{table}``.
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(sql.format(table=view))
