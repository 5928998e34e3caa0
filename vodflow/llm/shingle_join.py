"""Texts linked by the Jaccard similarity of their word sequences, found exactly with adaptive prefixes.

If two sets are similar, then in any common order of their members each begins with a part, its prefix, that holds
one member of the other; and a prefix longer by k - 1 holds k of them. Long prefixes meet more sets but ask more of
each, so every text takes the length that makes its candidates cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.llm.near_dedup import shingle_sets
from vodflow.llm.tables import in_tasks, saved, text_or_empty
from vodflow.operators.components import connected_components
from vodflow.sources.tables import read_table

SCREEN = 16  # the first prefixes ask for one match per so many members
BROADCAST_TEXTS = 500_000  # ids of texts, some 30 MB
BLOCK_SETS, BLOCK_MEMBERS = 4000, 2_000_000


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Members that a set of ``size`` shares with every similar set at least."""
    return -(-percent * size // 100)


def cheapest_prefix(size: int, counts: np.ndarray, percent: int) -> tuple[int, int]:
    """(matches to ask for, length of the prefix) for a set with ``size`` members.

    ``counts`` has the number of sets for each member that others have too, rarest first; members that no other
    set has come before them. Reading a list costs one for each of its sets. Of n sets read, up to n / k hold
    k matches, and comparing one of those costs as much as it has members.
    """
    need = int(least_overlap(size, percent))
    first = size - need - (size - len(counts))  # last place of a prefix for no match, among the shared members
    if first < 0:
        return 1, 0
    matches = np.arange(1, need + 1)
    read = np.cumsum(counts - 1)[first:first + need]
    best = int(np.argmin(read * (1 + size / matches[:len(read)])))
    return best + 1, first + best + 1


def new_links(members: list[np.ndarray], sizes: np.ndarray, matches: np.ndarray, prefix: np.ndarray, groups: np.ndarray,
              sides: np.ndarray, skip: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join different ``groups``.

    Pairs of two sets marked by ``skip`` are left out and, if there are two ``sides``, pairs on one side.
    """
    lengths = np.array([len(m) for m in members])
    _, token = np.unique(np.concatenate(members), return_inverse=True)
    owner, place = np.repeat(np.arange(len(members)), lengths), np.concatenate([np.arange(n) for n in lengths])
    starts = np.concatenate([[0], np.cumsum(lengths)])

    def lists(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.flatnonzero(chosen)
        order = order[np.argsort(token[order], kind="stable")]
        return owner[order], np.searchsorted(token[order], np.arange(token.max() + 2))

    def shared(i: int, end: int, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """For each set, how many of the first members of set ``i`` it has in the index."""
        owners, borders = index
        return np.bincount(np.concatenate([owners[borders[t]:borders[t + 1]] for t in token[starts[i]:starts[i] + end]]), minlength=len(members))

    in_prefix, whole = lists(place < prefix[owner]), lists(place >= 0)
    root, links, one_side = groups.copy(), [], len(set(sides.tolist())) < 2
    for i in range(len(members)):
        if not prefix[i]:
            continue
        able = (root != root[i]) & ~(skip & skip[i]) & (np.arange(len(members)) > i) & ((sides != sides[i]) | one_side)
        able &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if able.any():
            able &= shared(i, prefix[i], in_prefix) >= np.minimum(matches, matches[i])
        near = np.flatnonzero(able)
        if not len(near):
            continue
        both = shared(i, lengths[i], whole)[near]
        for j in near[100 * both >= percent * (sizes[near] + sizes[i] - both)]:
            if root[j] != root[i]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    A text's set holds its distinct sequences of ``width`` words (A-Z in lower case, words between blanks), or all
    its words as one if they are fewer. Texts are linked if 100 * intersection >= ``percent`` * union; component_id
    is the smallest id that links reach. A text that is NULL or has no words has an empty set and its own id.
    NULL ids count only where a component has no other. Rows that repeat count each. Other columns aren't read; an
    empty table gives no rows.

    Texts with equal sets are one node. A first pass over prefixes in hash order drops texts that share too little with
    all others together. For the rest, members are ordered by how many sets have them. Of the sets on one member's list,
    all are first compared with the most typical one, which joins large groups of copies without pairing them.
    Only lists with sets that are still apart are then compared in full, in blocks of bounded size.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def node_of(s: np.ndarray) -> int | None:
        return xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            overlaps = [least_overlap(len(s), percent) for s in sets]
            prefixes = [s[:len(s) - n + max(1, min(len(s) // SCREEN, n))].view(np.int64) if len(s) else None for s, n in zip(sets, overlaps)]
            # Similar sets have n members at least; the smallest of them ask for the fewest matches.
            asked = [max(1, min(n // SCREEN, least_overlap(n, percent))) for n in overlaps]
            yield pa.record_batch([batch.column("id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([node_of(s) for s in sets], pa.int64()), pa.array(asked, pa.int64()),
                                   pa.array(prefixes, pa.list_(pa.int64()))], ["id", "text_hash", "n_shingles", "node", "asked", "prefix"])

    sketches = saved(rows.transform(in_tasks, screen, f"id {id_type}, text_hash long, n_shingles long, node long, asked long, prefix array<long>"), "shingle-prefixes")
    found = _linked(rows, sketches, width, percent)
    joined = connected_components(found, found.select(F.explode(F.array("src", "dst")).alias("node")))

    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("least")).join(joined, "node", "left")
    nodes = nodes.select("node", "least", F.coalesce("component", "node").alias("component"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = nodes.join(least, "component").select(F.col("node").alias("of"), "component_id")
    out = sketches.select("id", "n_shingles", "node").join(labels, F.col("node") == F.col("of"), "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _linked(rows: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (src, dst) that join all nodes which pairs of similar sets connect."""
    sets = saved(_ranked(rows, sketches, width, percent), "ranked-shingles")
    lists = saved(sets.where("prefix > 0").select("node", "centre", F.explode(F.slice("members", 1, F.col("prefix"))).alias("member")), "member-lists")

    typical = lists.groupBy("member").agg(F.max(F.struct("centre", "node")).alias("top")).select("member", F.col("top.node").alias("first"))
    paired = lists.join(typical, "member").where("node != first")
    pairs = paired.select("node", "first").distinct()
    a, b = (sets.select(*[F.col(c).alias(c + end) for c in ("node", "size", "matches", "prefix", "members")]) for end in ("_a", "_b"))
    met = pairs.join(a, F.col("node") == F.col("node_a")).join(b, F.col("first") == F.col("node_b"))
    both = F.size(F.array_intersect(F.slice("members_a", 1, F.col("prefix_a")), F.slice("members_b", 1, F.col("prefix_b"))))
    shared = F.size(F.array_intersect("members_a", "members_b"))
    close = met.where(both >= F.least("matches_a", "matches_b")).where(100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared))
    links = saved(close.select(F.col("node").alias("src"), F.col("first").alias("dst")), "typical-links")

    # All pairs with a list's typical set are decided; its other sets matter if they aren't yet in one group.
    groups = saved(connected_components(links, sets.select("node")), "shingle-groups")
    others = paired.select("member", "node").join(groups, "node")
    apart = others.groupBy("member").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("dst")).where("low < high")
    meets = saved(others.join(apart, "member").select(F.col("node").alias("src"), "dst").distinct(), "lists-apart")
    clusters = connected_components(meets, meets.select(F.explode(F.array("src", "dst")).alias("node"))).withColumnRenamed("component", "cluster")
    return links.unionByName(saved(_compared(sets.join(clusters, "node").join(groups, "node"), percent), "further-links"))


def _ranked(rows: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Nodes that may have partners: size, shared members (rarest first), matches asked for, prefix, and how typical they are."""
    listed = sketches.select("node", "asked", F.explode("prefix").alias("member"))
    common = listed.groupBy("member").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("member")
    able = listed.join(common, "member").groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.first("asked").alias("asked")).where("n >= asked")
    texts = sketches.groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("row"))
    chosen = saved(texts.join(able, "node", "left_semi").select(F.col("row.id").alias("of_id"), F.col("row.text_hash").alias("of_hash")), "texts-to-compare")
    if chosen.count() <= BROADCAST_TEXTS:  # more of them meet the texts in a shuffle
        chosen = F.broadcast(chosen)
    texts = rows.join(chosen, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left_semi")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0).to_pylist(), width)
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "size", "members"])

    sets = saved(texts.select("text").transform(in_tasks, members, "node long, size long, members array<long>").dropDuplicates(["node"]), "shingles")
    listed = sets.select("node", "size", F.explode("members").alias("member"))
    counts = listed.groupBy("member").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = listed.join(counts, "member").groupBy("node").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("n", "member"))).alias("ranked"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts = batch.column("size").to_pylist(), batch.column("counts").to_pylist()
            asked = [cheapest_prefix(n, np.array(c), percent) for n, c in zip(sizes, counts)]
            yield pa.record_batch([batch.column("node"), batch.column("size"), batch.column("members"),
                                   pa.array([k for k, _ in asked], pa.int64()), pa.array([p for _, p in asked], pa.int32()),
                                   pa.array([sum(c) / n for n, c in zip(sizes, counts)], pa.float64())],
                                  ["node", "size", "members", "matches", "prefix", "centre"])

    parts = ranked.select("node", "size", F.col("ranked.n").alias("counts"), F.col("ranked.member").alias("members"))
    return parts.transform(in_tasks, choose, "node long, size long, members array<long>, matches long, prefix int, centre double")


def _compared(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one cluster and different components.

    Similar sets have similar sizes, so each is compared within its size class and the next only. Large classes are
    cut in blocks, and each pair of blocks is a group of its own.
    """
    step = float(np.log(100 / percent * 1.001))
    sized = sets.withColumn("class", F.floor(F.log("size") / step)).withColumn("upper", F.explode(F.array(F.lit(0), F.lit(1))))
    sized = sized.withColumn("span", F.col("class") - F.col("upper"))
    blocks = sized.groupBy(F.col("cluster").alias("of"), F.col("span").alias("in")).agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.size("members")) / BLOCK_MEMBERS)).cast("int").alias("blocks"))
    placed = sized.join(blocks, (F.col("cluster") == F.col("of")) & (F.col("span") == F.col("in"))).withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("cluster", "span", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         (F.col("block") > F.col("other")).alias("side"), "node", "component", "size", "matches", "prefix", "upper", "members")

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        nodes = column("node")
        links = new_links([m.values.to_numpy() for m in table.column("members")], column("size"), column("matches"), column("prefix"),
                          np.unique(column("component"), return_inverse=True)[1], column("side"), column("upper") == 1, percent)
        return pa.table([pa.array([nodes[i] for i, _ in links], pa.int64()), pa.array([nodes[j] for _, j in links], pa.int64())], ["src", "dst"])

    return dealt.groupBy("cluster", "span", "low", "high").applyInArrow(compare, "src long, dst long")


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to, on five-word sequences."""
    return similar_texts(read_table(spark, folder, "documents"))
