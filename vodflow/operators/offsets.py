"""Gaps in the offsets of topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Offsets that are sorted together; longer partitions are split into blocks of this many.
BLOCK_OFFSETS = 100_000


def offset_gaps(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Runs of missing offsets between each partition's smallest and largest offset.

    Each offset is compared with the next one in its block of ``block_offsets``, however large the
    partition is. Gaps between blocks are found from the first and last offset of each. An offset
    delivered more than once counts once.
    """
    blocks = messages.where(F.col("offset").isNotNull()).select(
        "partition", "offset", F.floor(F.col("offset") / block_offsets).alias("block"))
    within = blocks.select("partition", "offset", F.lead("offset").over(
        Window.partitionBy("partition", "block").orderBy("offset")).alias("next"))
    edges = blocks.groupBy("partition", "block").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    between = edges.select("partition", F.col("last").alias("offset"), F.lead("first").over(
        Window.partitionBy("partition").orderBy("block")).alias("next"))
    return within.unionByName(between).where(F.col("next") > F.col("offset") + 1).select(
        "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"))
