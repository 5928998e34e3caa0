"""Landing decoded messages into a table keyed by message identity."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.functions.timeutil import utc_date
from vodflow.operators.decode import decode_events
from vodflow.session import work_folder

IDENTITY = ["topic", "partition", "offset"]
OFFSET_BLOCK = 100_000  # offsets of a topic partition that are landed together


def decoded_landing_rows(messages: DataFrame) -> DataFrame:
    """Messages decoded for landing: identity, arrival, arrival_day and the 22 fields,
    one row per identity (rows repeated whole carry equal values).

    Rows move once, in blocks of neighbouring offsets. These hold all copies of a message, a limited
    number of messages and few days, so they are also written as they are.
    """
    ev = decode_events(messages.withColumnRenamed("timestamp", "arrival"),
                       keep=["topic", "partition", "offset", "arrival"])
    ev = ev.withColumn("arrival_day", utc_date("arrival"))
    cols = IDENTITY + ["arrival", "arrival_day"] + [c for c in ev.columns if c not in IDENTITY + ["arrival", "arrival_day"]]
    blocks = ev.select(*cols, F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")).repartition("topic", "partition", "block")
    return blocks.dropDuplicates([*IDENTITY, "block"]).drop("block")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there are files at ``path``. Any error but a missing path is raised."""
    try:
        return bool(spark.read.format("binaryFile").load(path).limit(1).select("path").collect())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def new_messages(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Messages whose identity the table at ``path`` does not hold yet.

    The anti-join also matches on arrival_day, the table's partition column (equal
    identities have equal arrivals), so dynamic partition pruning reads only the days
    the messages fall in. It compares identities only and keeps the new ones in the work folder, where
    Spark sees their size: the messages themselves don't move unless many of them are new. A later
    append never changes what is new.
    """
    if not table_exists(spark, path):
        return messages
    key = [*IDENTITY, "arrival_day"]
    existing = spark.read.parquet(path).select(*key)
    dated = messages.withColumn("arrival_day", utc_date("timestamp"))
    found = work_folder(spark, "new_identities")
    dated.select(*key).join(existing, key, "left_anti").distinct().write.parquet(found)
    new = spark.read.parquet(found).select(*[F.col(c).alias(f"new_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in key]
    return dated.join(new, same, "left_semi").select(messages.columns)


def land(rows: DataFrame, path: str) -> None:
    """Append decoded rows by day; the job commit makes all new files visible at once."""
    rows.write.mode("append").partitionBy("arrival_day").parquet(path)
