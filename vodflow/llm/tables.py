"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vodflow.session import work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared work folder and read it back.

    Everything built on the result restarts from these files when an executor is lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def saved_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """As ``saved``, in buckets of ``key``: tables saved so meet by these keys without another shuffle.

    Spark knows the buckets of tables only, so the files are a table until they have been looked up.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    table, buckets = "saved_" + path.rsplit("-", 1)[-1], int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, as the table has a path of its own
    return out


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


# Texts can be long, so that Spark's default of 10,000 rows a batch may take too much memory.
ROWS_PER_BATCH = 1_000


def in_tasks(df: DataFrame, scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(scan, schema)``, with the session's batches limited to ROWS_PER_BATCH rows.

    Worker processes wait for later tasks, so what a task has used of Arrow's memory is given back at its end.
    """
    def scan_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scan(batches)
        pa.default_memory_pool().release_unused()

    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ROWS_PER_BATCH:
        conf.set(name, str(ROWS_PER_BATCH))
    return df.mapInArrow(scan_and_release, schema)


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: str = "left_anti") -> DataFrame:
    """Rows of ``docs`` whose id and text hash are not among those of ``dropped`` (id, text_hash); NULL ids match too.

    With ``how`` "left_semi", the rows that are among them.
    """
    gone = dropped.select(F.col(id_col).alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    same = docs[id_col].eqNullSafe(gone["gone_id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == gone["gone_hash"])
    return docs.join(gone, same, how)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def add_in_tasks(docs: DataFrame, source_col: str, added: dict[str, DataType],
                 start: Callable[[], Callable[[pa.Array], list[pa.Array]]], rows: int = 500) -> DataFrame:
    """``docs`` plus columns that Python tasks compute from ``source_col``.

    ``start`` is called once in each task and returns the function that maps up to ``rows`` values
    to one array for each name in ``added``. Names taken in ``docs`` get underscores in front. Inside
    the tasks columns are named by position, as those of ``docs`` may have any names.
    """
    fields = [StructField(str(k), f.dataType) for k, f in enumerate(docs.schema.fields)]
    new = [StructField(str(len(fields) + k), kind) for k, kind in enumerate(added.values())]
    names, at = [str(k) for k in range(len(fields) + len(new))], docs.columns.index(source_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.record_batch([*part.columns, *compute(part.column(at))], names)

    out = docs.toDF(*names[:len(fields)]).transform(in_tasks, scan, StructType([*fields, *new]))
    return out.toDF(*docs.columns, *(free_name(docs, name) for name in added))
