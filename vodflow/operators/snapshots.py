"""Differences between two deliveries of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def changed_keys(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], part: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between ``old`` and ``new``, whatever the order of the rows.

    A key's rows are compared as a multiset over ``columns``: texts exactly, NULL equal to NULL only, and repeats
    counted. Returns key, change ('added', 'removed' or 'changed'), old_rows, new_rows, and part_differs: whether
    the rows also differ when only the columns of ``part`` count. Rows with a NULL key are ignored.

    Each step is an aggregate that combines before the shuffle, so a key with many rows isn't gathered in one task.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = old.select(key, *columns, one.alias("o"), none.alias("n")).unionByName(new.select(key, *columns, none.alias("o"), one.alias("n")))
    sums = [F.sum("o").alias("o"), F.sum("n").alias("n")]
    rows = sides.where(F.col(key).isNotNull()).groupBy(key, *columns).agg(*sums)
    parts = rows.groupBy(key, *part).agg(*sums, F.bool_or(F.col("o") != F.col("n")).alias("differs"))
    keys = parts.groupBy(key).agg(*sums, F.bool_or("differs").alias("differs"), F.bool_or(F.col("o") != F.col("n")).alias("part_differs"))
    change = F.when(F.col("o") == 0, "added").when(F.col("n") == 0, "removed").otherwise("changed")
    return keys.where("differs").select(key, change.alias("change"), F.col("o").alias("old_rows"), F.col("n").alias("new_rows"), "part_differs")


def added_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose key ``old`` doesn't have at all; a NULL key is no key."""
    return new.where(F.col(key).isNotNull()).join(old.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti").select(new.columns)
