"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

log = logging.getLogger(__name__)


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
    return (both.where(F.col("lo") > F.col("hi")).join(smallest, "hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = (links.join(smallest, "hi").where(F.col("lo") != F.col("root"))
             .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
    return moved.unionByName(smallest.select("hi", F.col("root").alias("lo"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has (src, dst) columns, ``nodes`` a ``node`` column of the same type; NULL ends
    link nothing. Each round replaces the links by fewer, shorter ones that keep the same
    components (a long chain halves), and the loop runs until a round changes nothing: every
    node then links straight to the smallest of its component. The links of each round are
    checkpointed to the session's checkpoint folder, so the lineage stays short and a lost
    executor repeats one round at most. Minima combine map-side, so a hub node with many
    links is not gathered into one task.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct().checkpoint())
    seen, rounds = None, 0
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen, rounds = mark, rounds + 1
        links = _small_star(_large_star(links)).checkpoint()
        log.info("components round %d: %d links", rounds, mark[0])
    labels = links.select(F.col("hi").alias("node"), "lo")
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("lo", "node").alias("component")))
