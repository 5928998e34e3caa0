"""Even shards of a corpus that keep equal texts together, by minimax contiguous partition."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vodflow.llm.tables import saved, text_or_empty
from vodflow.sources.tables import read_table

# Equal texts share a cell of the text-hash space, and a cell is never cut. The number of cells
# bounds what the driver sees of any corpus; a cell of distinct texts is 1/65536 of the corpus.
CELL_BITS = 16


def _feasible(ends: list[int], start: int, shards: int, capacity: int) -> bool:
    """Whether the groups after position ``start`` fit into ``shards`` runs of ``capacity``."""
    for _ in range(shards):
        if start == len(ends) - 1:
            return True
        start = bisect_right(ends, ends[start] + capacity) - 1
    return start == len(ends) - 1


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Positions that cut ordered atomic ``sizes`` into ``shards`` runs with the smallest possible maximum.

    The smallest feasible capacity is found by binary search with a greedy check. At that
    capacity a run ends where it comes nearest to an even share of what is left, as long as the
    rest still fits; otherwise it takes all that fits. Returns ``shards - 1`` positions in order;
    runs may be empty when there are fewer groups than shards.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _feasible(ends, 0, shards, middle) else (middle + 1, high)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        full = bisect_right(ends, ends[at] + low) - 1
        share = ends[at] + (ends[-1] - ends[at]) / left
        even = min(full, bisect_right(ends, share) - 1)
        if even < full and ends[even + 1] - share < share - ends[even]:
            even += 1
        at = even if _feasible(ends, even, left - 1, low) else full
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard (from 0) and slot (gapless in a shard).

    A row's size is the UTF-8 length of its text plus 8; a NULL text counts as empty. Equal texts
    always share a shard, so a text that fills more than a shard's share makes that shard larger.
    The largest shard is as small as any cut of the corpus in text-hash order allows. Repeated rows
    each get a slot of their own; an empty table gives no rows. Other columns of ``docs`` are not read.

    Texts are read once; what follows uses a saved table of their sizes. Slots count up within the
    input part of each row and start after the rows of earlier parts, so no task sees a whole shard.
    """
    text = text_or_empty(text_col)
    rows = saved(docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shards")
    cells = sorted(rows.groupBy("cell").agg(F.sum("size")).collect())  # at most 2 ** CELL_BITS rows
    cuts = minimax_cuts([size for _, size in cells], shards)
    firsts = [cells[i][0] if i < len(cells) else 1 << CELL_BITS for i in cuts]
    placed = rows.withColumn("shard", _count_reached(F.col("cell"), firsts))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("within", within).join(starts, ["shard", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def _count_reached(value: Column, bounds: list[int]) -> Column:
    return reduce(lambda total, b: total + (value >= b).cast("int"), bounds, F.lit(0))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
