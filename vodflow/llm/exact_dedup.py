"""Exact duplicate groups by Grace hashing: partition, spill, and compare whole contents in a table."""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.llm.tables import in_tasks, text_or_empty
from vodflow.sources.tables import read_table

FANOUT = 16
SMALLEST_ID = -(1 << 63)

# digest, content, largest id, rows
Entry = tuple[bytes, bytes, int, int]


class ContentTable:
    """Open-addressing table of distinct contents, with linear probing.

    A slot holds the number of an entry. Two records are the same only if their whole contents are.
    """

    def __init__(self) -> None:
        self.slots = array("i", [-1]) * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def add(self, digest: bytes, content: bytes, top: int, rows: int) -> None:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "little") & mask
        while (i := self.slots[at]) >= 0:
            entry = self.entries[i]
            if entry[0] == digest and entry[1] == content:
                entry[2] = max(entry[2], top)
                entry[3] += rows
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append([digest, content, top, rows])
        self.bytes += len(content) + 300
        if 2 * len(self.entries) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = array("i", [-1]) * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for i, entry in enumerate(self.entries):
            at = int.from_bytes(entry[0][:8], "little") & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def grace_groups(records: Iterable[Entry], memory: int, level: int = 0) -> Iterator[Entry]:
    """Merge records of equal content within ``memory`` bytes.

    Copies merge in the table as they come, so a group of any size takes the room of one record.
    When distinct contents outgrow the memory, the table is emptied into spill files by the next
    digest byte, and each file is handled in the same way afterwards. The files are unnamed
    temporary files of the task and vanish with it; a retried task starts afresh.
    """
    table, files = ContentTable(), None
    for record in records:
        table.add(*record)
        if table.bytes > memory and level < 16:
            files = files or [tempfile.TemporaryFile() for _ in range(FANOUT)]
            _spill(table, files, level)
            table = ContentTable()
    if files is None:
        yield from map(tuple, table.entries)
        return
    _spill(table, files, level)
    del table
    for file in files:
        file.seek(0)
        yield from grace_groups(_read(file), memory, level + 1)
        file.close()


def _spill(table: ContentTable, files: list, level: int) -> None:
    for entry in table.entries:
        marshal.dump(tuple(entry), files[entry[0][16 + level] % FANOUT])


def _read(file) -> Iterator[Entry]:
    while True:
        try:
            yield marshal.load(file)
        except EOFError:
            return


def _batches(entries: Iterable[Entry], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for entry in entries:
        rows.append(entry)
        held += len(entry[1]) + 60
        if held > size:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[Entry]) -> pa.RecordBatch:
    digest, content, top, n = zip(*rows)
    return pa.record_batch([pa.array([int.from_bytes(d[24:], "little", signed=True) for d in digest], pa.int64()),
                            pa.array(digest, pa.binary()), pa.array(content, pa.binary()),
                            pa.array(top, pa.int64()), pa.array(n, pa.int64())],
                           ["bucket", "digest", "content", "top", "n"])


_ENTRY = "bucket long, digest binary, content binary, top long, n long"


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     memory: int = 48 << 20) -> DataFrame:
    """Texts that more than one row has: text_sha256, keep_id (largest id) and group_size (rows).

    Texts are equal only when identical; a NULL text counts as empty. Each task first merges the
    copies it reads, so a text held by any share of the rows reaches its bucket once per task.
    """
    def merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(grace_groups(_documents(batches), memory))

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (e for b in batches for e in zip(*(b.column(k).to_pylist() for k in ("digest", "content", "top", "n"))))
        groups = ((d, b"", top, n) for d, _, top, n in grace_groups(stored, memory) if n > 1)
        yield from _batches(groups)

    contents = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).cast("binary").alias("content"))
    merged = contents.transform(in_tasks, merge_local, _ENTRY).repartition("bucket").transform(in_tasks, merge_bucket, _ENTRY)
    return merged.select(F.lower(F.hex("digest")).alias("text_sha256"),
                         F.when(F.col("top") > SMALLEST_ID, F.col("top")).alias("keep_id"),
                         F.col("n").alias("group_size"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        ids = batch.column("id").to_pylist()
        for start in range(0, len(ids), 500):
            contents = batch.column("content").slice(start, 500).to_pylist()
            for i, content in zip(ids[start:start + 500], contents):
                yield hashlib.sha256(content).digest(), content, SMALLEST_ID if i is None else i, 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id is kept; NULL ids rank lowest, and a group with no
    other id keeps its NULL id. Rows that repeat both id and text are one document and share its
    decision. An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.sha2(text_or_empty(text_col), 256).alias("text_sha256"))
    groups = duplicate_groups(docs, id_col, text_col)
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        id_col, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
