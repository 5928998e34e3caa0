"""Removal of long byte strings that occur more than once, by bucket-pointer refinement of their positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vodflow.llm.hashing import Substrings
from vodflow.llm.tables import in_tasks, saved, text_or_empty
from vodflow.sources.tables import read_table

ANCHOR = 32  # bytes of the strings that tie equal windows together
CHUNK_BYTES = 1 << 18
ROWS_PER_BUCKET = 4096
_LOW = np.uint64(0xFFFFFFFF)
_RUN = "anchor long, run long, doc long, start int, n int"


def anchored_runs(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Runs of window starts that share an anchor: (anchor, run, text number, start, windows).

    The anchor of a window of ``length`` bytes is its ANCHOR-byte string with the smallest hash, the
    first of them among equals. It depends on the window's bytes only, so equal windows have equal
    anchors in the same place. ``run`` identifies all bytes that the windows of a run cover.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    count, width = len(data) - length + 1, length - ANCHOR + 1
    if count < 1:
        return [np.zeros(0, np.int64)] * 5
    strings = Substrings(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = strings.hashes(at, at + ANCHOR)
    least, span = (hashes & ~_LOW) | at.astype(np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    anchors = (np.minimum(least[:count], least[width - span:][:count]) & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:count]
    whole = at[:count] + length <= np.cumsum(sizes)[text]
    border = ~whole
    border[0] = True
    border[1:] |= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(border & whole)
    borders = np.append(np.flatnonzero(border), count)
    ends = borders[np.searchsorted(borders, starts, side="right")]
    first = (np.cumsum(sizes) - sizes)[text[starts]]
    return [hashes[anchors[starts]].view(np.int64), strings.hashes(starts, ends - 1 + length).view(np.int64),
            text[starts], starts - first, ends - starts]


def repeated_windows(strings: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each string, runs (first, number) of its ``length``-byte windows that another string has too.

    Positions are put into buckets by their first length/8 bytes. Sorting them by their own bucket and
    that of the position one such step further on gives the buckets for twice as many bytes, and those
    serve the next refinement in the same way, until buckets stand for whole windows.
    """
    step = length // 8
    data = np.frombuffer(b"".join(strings), np.uint8)
    at = np.arange(len(data) - step + 1)
    bucket = np.unique(Substrings(data).hashes(at, at + step), return_inverse=True)[1].astype(np.uint64)
    while step < length:
        further = min(step, length - step)
        pointers = (bucket[:-further] << np.uint64(32)) | bucket[further:]
        bucket, step = np.unique(pointers, return_inverse=True)[1].astype(np.uint64), step + further
    sizes = np.array([len(s) for s in strings])
    firsts = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(f, f + n - length + 1) for f, n in zip(firsts, sizes)])
    used = np.bincount(bucket[starts].astype(np.int64))
    twice = used[bucket[starts].astype(np.int64)] > 1
    out, done = [], 0
    for size in sizes:
        own = twice[done:done + size - length + 1]
        done += len(own)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
        out.append([(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])])
    return out


def _scan(length: int, distinct: bool):
    """Runs of the texts of a task; with ``distinct`` each kind once a chunk, with the number of its occurrences."""
    def chunk(docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
        anchor, run, text, start, n = anchored_runs(texts, length)
        doc = np.array(docs, np.int64)[text]
        columns = [anchor, run, doc, start.astype(np.int32), n.astype(np.int32)]
        if distinct:
            _, kept, counts = np.unique(anchor * 3 ^ run, return_index=True, return_counts=True)
            columns = [*(c[kept] for c in columns), counts]
        return pa.record_batch([pa.array(c) for c in columns], ["anchor", "run", "doc", "start", "n", "uses"][:len(columns)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, size = [], [], 0
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                    if len(text) >= length:
                        docs.append(doc)
                        texts.append(text)
                        size += len(text)
                    if size > CHUNK_BYTES:
                        yield chunk(docs, texts)
                        docs, texts, size = [], [], 0
            if texts:
                yield chunk(docs, texts)
    return scan


def _spans_in_bucket(length: int):
    def spans(table: pa.Table) -> pa.Table:
        rows = []
        found = repeated_windows(table.column("bytes").to_pylist(), length)
        for doc, start, uses, runs in zip(*(table.column(c).to_pylist() for c in ("doc", "start", "uses")), found):
            if uses == 1:
                rows += [(doc, start + a, n) for a, n in runs]
        doc, start, n = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(n, pa.int32())], ["doc", "start", "n"])
    return spans


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, doc, start, uses, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "start", "uses", "bytes"))):
                at = np.arange(len(data) - length + 1)
                hashes = Substrings(np.frombuffer(data, np.uint8)).hashes(at, at + length).view(np.int64)
                full = lambda v, kind: pa.array(np.full(len(at), v), kind)
                yield pa.record_batch([full(anchor, pa.int64()), pa.array(hashes), full(doc, pa.int64()),
                                       pa.array((at + start).astype(np.int32)), full(uses, pa.int64())],
                                      ["anchor", "window", "doc", "start", "uses"])
    return windows


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_removed, n_spans and kept (binary).

    Texts are UTF-8 bytes, NULL counts as empty. Every byte inside a string of ``length`` bytes that
    also starts elsewhere, in the same text or another, is removed from all its places; overlapping occurrences count,
    and what is repeated is judged before anything is removed. ``n_spans`` counts the maximal removed
    runs. What is left may start or end inside a character. Rows that repeat id and text are
    copies of each other like any others. Other columns are not read; an empty table gives no rows.

    Windows with a common anchor form short runs, and a run whose bytes all occur again is settled by
    counting. Only where a repeated passage begins or ends are the bytes themselves gathered by
    anchor and their positions refined. An anchor with more than ROWS_PER_BUCKET different surroundings
    is settled by counting its single windows instead, so no task holds a whole frequent passage.
    """
    text = text_or_empty(text_col).cast("binary")
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc"))
    place = F.min(F.struct("doc", "start", "n")).alias("place")
    kinds = (keyed.select("doc", "text").transform(in_tasks, _scan(length, True), f"{_RUN}, uses long")
             .groupBy("anchor", "run").agg(F.sum("uses").alias("uses"), place))
    around = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("uses").alias("most"))
    around = around.where((F.col("kinds") > 1) | (F.col("most") > 1)).drop("most")
    kinds = saved(kinds.join(around, "anchor").select("anchor", "run", "uses", "kinds", "place.*"), "repeated-runs")

    # Runs that occur again as a whole.
    again = kinds.where("uses > 1").select("anchor", "run")
    settled = keyed.select("doc", "text").transform(in_tasks, _scan(length, False), _RUN).join(again, ["anchor", "run"]).select("doc", "start", "n")

    # Runs that differ around a common anchor, with their bytes.
    open_runs = kinds.where("kinds > 1")
    buckets = max(1, -(-open_runs.count() // ROWS_PER_BUCKET))
    surroundings = saved(keyed.join(open_runs, "doc").select(
        "anchor", "doc", "start", "uses", "kinds", F.substring("text", F.col("start") + 1, F.col("n") + (length - 1)).alias("bytes")), "run-bytes")
    few = surroundings.where(F.col("kinds") <= ROWS_PER_BUCKET).withColumn("bucket", F.pmod(F.hash("anchor"), F.lit(buckets)))
    refined = few.groupBy("bucket").applyInArrow(_spans_in_bucket(length), "doc long, start int, n int")
    single = surroundings.where(F.col("kinds") > ROWS_PER_BUCKET).transform(in_tasks, 
        _windows(length), "anchor long, window long, doc long, start int, uses long")
    twice = single.groupBy("anchor", "window").count().where("count > 1").drop("count")
    counted = single.where("uses = 1").join(twice, ["anchor", "window"]).select("doc", "start", F.lit(1).alias("n"))

    spans = settled.unionByName(refined).unionByName(counted).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    cut = keyed.join(spans, "doc", "left").select("id", "text", "spans")
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    return cut.transform(in_tasks, _cut(length), schema).withColumnRenamed("id", id_col)


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    kept, end, n_spans = [], 0, 0
                    for start, stop in sorted((s["start"], s["start"] + s["n"] + length - 1) for s in spans or []):
                        if start > end or not n_spans:
                            n_spans += 1
                            kept.append(text[end:start])
                        end = max(end, stop)
                    kept.append(text[end:])
                    left = b"".join(kept)
                    rows.append((len(text), len(text) - len(left), n_spans, left))
                n_bytes, n_removed, n_spans, left = zip(*rows)
                yield pa.record_batch([part.column("id"), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)),
                                       pa.array(left, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
