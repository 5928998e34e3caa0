"""Pairs of items with similar member sets: MinHash and rare members find the candidates, exact counts decide them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

MISSED = 1e-4  # chance that a pair right at the threshold shares no band
MOST_HASHES = 256
SMALL_SET = 16  # up to this size, sets are compared by their rarest members


def banding(threshold: float) -> tuple[int, int] | None:
    """Number of bands and hashes in each, so that a pair at ``threshold`` is missed with a chance of MISSED at most.

    Longer bands give fewer candidates far below the threshold, but need more hashes; the longest
    that need no more than MOST_HASHES are taken. None if the threshold is too low for any.
    """
    fitting = None
    for rows in range(1, 9):
        chance = min(max(threshold ** rows, 1e-12), 1 - 1e-12)
        bands = math.ceil(math.log(MISSED) / math.log1p(-chance))
        if bands * rows <= MOST_HASHES:
            fitting = bands, rows
    return fitting


def signatures(pairs: DataFrame, item: str, member: str, num_hashes: int) -> DataFrame:
    """Per item, the minimum of ``num_hashes`` seeded 64-bit hashes over its members.

    A min aggregate combines map-side, so an item with a huge member set is never
    gathered into one row or one task before its signature is formed.
    """
    hashed = pairs.select(item, *[F.xxhash64(F.lit(i), F.col(member)).alias(f"h{i}") for i in range(num_hashes)])
    sig = hashed.groupBy(item).agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)])
    return sig.select(item, F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def rarest_needed(threshold: float) -> list[tuple[int, int, int, int]]:
    """For each two sizes of small sets that can reach ``threshold``: how many of their rarest members to compare.

    Similar sets of sizes a and b share at least n = threshold / (1 + threshold) * (a + b) members. The rarest
    shared one has n - 1 others after it in both sets, so it is among the first a - n + 1 and b - n + 1.
    """
    out = []
    for b in range(1, SMALL_SET + 1):
        for a in range(max(1, math.ceil(threshold * b - 1e-9)), b + 1):
            n = max(1, math.ceil(threshold / (1 + threshold) * (a + b) - 1e-9))
            out.append((a, b, a - n + 1, b - n + 1))
    return out


def small_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (small, large) of small sets that share one of the rarest members they need to; misses no similar pair.

    A member of very many sets is among the rarest of hardly any, so it doesn't pair all its sets with each other.
    """
    small_sets = members.where(F.col("size") <= SMALL_SET)
    spread = small_sets.groupBy("member").agg(F.count(F.lit(1)).alias("sets"))
    rarest = Window.partitionBy("item").orderBy("sets", "member")
    placed = small_sets.join(spread, "member").select("item", "size", "member", F.row_number().over(rarest).alias("place")).checkpoint()
    needed = F.broadcast(members.sparkSession.createDataFrame(rarest_needed(threshold), "a long, b long, of_a int, of_b int"))
    small, large = (placed.join(needed, (F.col("size") == F.col(k)) & (F.col("place") <= F.col(f"of_{k}")))
                    .select("member", "a", "b", F.struct("size", "item").alias(side)) for k, side in (("a", "small"), ("b", "large")))
    return small.join(large, ["member", "a", "b"]).where(F.col("small") < F.col("large")).select("small", "large")


def candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (small, large) of (size, item) that may reach ``threshold``, from (item, member, size) rows."""
    shape = banding(threshold)
    if shape is None:
        buckets = members.select("item", "size", F.col("member").alias("bucket"))
    else:
        bands, rows = shape
        larger = members.where(F.col("size") >= threshold * SMALL_SET)
        sig = signatures(larger, "item", "member", bands * rows)
        buckets = sig.join(larger.select("item", "size").distinct(), "item").select("item", "size", F.explode(F.array(*[
            F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])).alias("bucket"))
    buckets = buckets.checkpoint()
    small, large = (buckets.select("bucket", F.struct("size", "item").alias(side)) for side in ("small", "large"))
    found = small.join(large, "bucket").where(
        (F.col("small") < F.col("large")) & (F.col("small.size") / F.col("large.size") >= threshold)).select("small", "large")
    if shape is not None:
        found = found.where(F.col("large.size") > SMALL_SET).union(small_candidates(members, threshold))
    return found.distinct()


def similar_pairs(pairs: DataFrame, item: str, member: str, threshold: float = 0.5) -> DataFrame:
    """Item pairs (item_a < item_b) whose member sets have a Jaccard similarity >= threshold, and that similarity.

    ``pairs`` holds distinct (item, member) rows and is read several times. Items with equal sets are each
    paired, at similarity 1, with the smallest of them only, which stands for all of them in the other
    pairs: a thousand equal items give 999 rows, not half a million. Candidates share a band of
    their signatures, if both are small sets one of their rarest members, or any member where the threshold is too
    low for bands. Their shared members are counted by a join, from the smaller set of the two.
    """
    sets = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("size"), *[
        F.bit_xor(F.xxhash64(F.lit(f"set {k}"), F.col(member))).alias(f"x{k}") for k in range(2)]).checkpoint()
    same = ["size", "x0", "x1"]
    distinct = sets.groupBy(*same).agg(F.min(item).alias("first"))
    equal = sets.join(distinct, same).where(F.col(item) > F.col("first")).select(
        F.col("first").alias("item_a"), F.col(item).alias("item_b"), F.lit(1.0).alias("similarity"))
    members = pairs.join(distinct.select(F.col("first").alias(item), "size"), item).select(
        F.col(item).alias("item"), F.col(member).alias("member"), "size").checkpoint()
    candidates = candidate_pairs(members, threshold)
    shared = candidates.join(members.select(F.col("item").alias("of"), "member"), F.col("small.item") == F.col("of")) \
        .join(members.select(F.col("item").alias("in"), F.col("member").alias("found")),
              (F.col("large.item") == F.col("in")) & (F.col("member") == F.col("found"))) \
        .groupBy("small", "large").agg(F.count(F.lit(1)).alias("n"))
    similarity = F.col("n") / (F.col("small.size") + F.col("large.size") - F.col("n"))
    return shared.select(F.least("small.item", "large.item").alias("item_a"), F.greatest("small.item", "large.item").alias("item_b"),
                         similarity.alias("similarity")).where(F.col("similarity") >= threshold).unionByName(equal)
