"""Removal of lines that many documents repeat, with line hashes kept in levelled sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vodflow.llm.tables import free_name, in_tasks, saved, text_or_empty
from vodflow.sources.tables import read_table

BLANKS = b" \t\n\x0b\x0c\r"
SMALLEST_ID = -(1 << 63)


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without surrounding blanks, A-Z in lower case; None if it is shorter than ``min_chars``."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """What is known of each line, in runs sorted by line hash: in how many documents, and the largest id.

    A new run goes to level 0. When a level holds ``fanout`` runs they are merged into one run of the
    next level, so a lookup meets few runs however many batches have come. Batches must not share documents.
    """

    def __init__(self, min_docs: int, fanout: int = 2) -> None:
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, id) rows.

        Lines that the runs already show as repeated, with an id above all of the batch, can't change
        any more: the batch is merge-anti-joined with them and only the rest becomes its run.
        """
        batch = lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("top"))
        if self.levels:
            settled = self.totals().where(F.col("docs") >= self.min_docs).select("line", F.col("top").alias("known_top"))
            batch = batch.join(settled, (batch["line"] == settled["line"]) & (F.col("known_top") >= F.col("top")), "left_anti")
        self._put(0, batch)

    def totals(self) -> DataFrame:
        return self._merged([run for level in self.levels for run in level])

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("top").alias("top"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.repartition("line").sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(level + 1, merged)


def _lines_of(min_chars: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lines, ids, texts = [], [], []
                for i, text_hash, text in zip(*(part.column(k).to_pylist() for k in range(3))):
                    found = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                    lines += found
                    ids += [i] * len(found)
                    texts += [text_hash] * len(found)
                yield pa.record_batch([pa.array(lines, pa.binary()), pa.array(ids, pa.int64()), pa.array(texts, pa.int64())],
                                      ["line", "id", "text_hash"])
    return scan


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents repeat, plus n_lines and n_dropped.

    Lines are compared without surrounding blanks and with A-Z in lower case; shorter ones than
    ``min_chars`` code points always stay. A repeated line stays, wherever it occurs, in the document
    with the largest id that has it. A NULL text counts as one empty line and becomes empty text.
    Rows with equal ids are one document, as are all rows with a NULL id, which ranks lowest. All
    other columns pass unchanged, whatever their names; n_lines and n_dropped get underscores in
    front if ``docs`` has such columns. An empty table gives no rows.

    Documents enter the runs in ``batches`` parts dealt by id. Only hashes are shuffled for that; the
    texts are shuffled once, to meet the hashes of the lines they lose.
    """
    i, text, bare = F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST_ID)), text_or_empty(text_col), F.col
    scanned = docs.select(i.alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    lines = saved(scanned.select("id", "text_hash", "text").transform(in_tasks, 
        _lines_of(min_chars), "line binary, id long, text_hash long"), "lines")
    runs = LineRuns(min_docs)
    for k in range(batches):
        runs.add(lines.where(F.pmod(F.hash("id"), F.lit(batches)) == k).select("line", "id"))
    repeated = runs.totals().where(bare("docs") >= min_docs).select("line", "top")
    lost = (lines.join(repeated, "line").where(bare("id") != bare("top"))
            .groupBy("id", "text_hash").agg(F.collect_set("line").alias("lost")))

    own_id, own_hash, own_lost = (free_name(docs, n) for n in ("line_doc_id", "line_text_hash", "lost_lines"))
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    keyed = docs.withColumns({own_id: i, own_hash: F.xxhash64(text), text_col: text})
    lost = lost.select(bare("id").alias(own_id), bare("text_hash").alias(own_hash), bare("lost").alias(own_lost))
    joined = keyed.join(lost, [own_id, own_hash], "left").select(*[bare(f"`{c}`") for c in docs.columns], own_lost)
    # Columns go through the task by position, as their names may be anything.
    fields = [StructField(str(k), f.dataType) for k, f in enumerate(docs.schema.fields)]
    schema = StructType([*fields, StructField("n", LongType()), StructField("d", LongType())])
    cut = joined.toDF(*map(str, range(len(fields) + 1))).transform(in_tasks, _without_lost(docs.columns.index(text_col), min_chars), schema)
    return cut.toDF(*docs.columns, n_lines, n_dropped)


def _without_lost(at: int, min_chars: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts, n_lines, n_dropped = [], [], []
                for text, lost in zip(part.column(at).to_pylist(), part.column(part.num_columns - 1).to_pylist()):
                    total = kept = text.count("\n") + 1
                    if lost:
                        lost = set(lost)
                        lines = [x for x in text.encode("utf-8").split(b"\n") if line_hash(x, min_chars) not in lost]
                        text, kept = b"\n".join(lines).decode("utf-8"), len(lines)
                    texts.append(text)
                    n_lines.append(total)
                    n_dropped.append(total - kept)
                columns = part.columns[:-1]
                columns[at] = pa.array(texts, pa.string())
                names = [*map(str, range(len(columns))), "n", "d"]
                yield pa.record_batch([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)
    return drop


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    kept = dedup_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
