"""Keeping one copy of redelivered messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def earliest_per_request(events: DataFrame, columns: Sequence[str], arrival: str = "arrival",
                         identity: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per non-NULL requestId: the earliest by (arrival, partition, offset).

    Rows without a requestId are all kept, repeats included. Everything happens in one
    aggregation: rows with a requestId group by it and keep the minimum of a struct
    ordered by (arrival, partition, offset), which combines map-side, so a request
    delivered many times never gathers its copies into one sort; rows without one group
    by their message identity (copies of one message are equal) and are expanded back
    to as many rows as they had.
    """
    order = [arrival, "partition", "offset"]
    rest = [c for c in columns if c not in order and c != "requestId"]
    orphan = F.when(F.col("requestId").isNull(), F.struct(*[F.col(c) for c in identity]))
    g = events.groupBy(F.col("requestId"), orphan.alias("__orphan")).agg(
        F.min(F.struct(*[F.col(c) for c in order + rest])).alias("b"),
        F.count(F.lit(1)).alias("n"))
    copies = F.when(F.col("requestId").isNull(), F.col("n")).otherwise(F.lit(1)).cast("int")
    expanded = g.select("requestId", F.explode(F.array_repeat(F.col("b"), copies)).alias("b"))
    return expanded.select(*[F.col("b").getField(c).alias(c) if c != "requestId" else F.col("requestId")
                             for c in columns])
