"""Near-duplicate groups: MinHash bands, sequential Bayesian verification, and an exact check of survivors."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.llm.hashing import Substrings, mixed
from vodflow.llm.tables import in_tasks, saved, text_or_empty
from vodflow.operators.components import connected_components
from vodflow.sources.tables import read_table

# A pair at similarity 0.8 shares no band with probability (1 - 0.8 ** 6) ** 42 < 3e-6.
BANDS, BAND_ROWS = 42, 6
HASHES = BANDS * BAND_ROWS
BATCH = 36  # signature positions that each round of verification adds
CHUNK_BYTES = 1 << 18
BLOCK_NODES, BLOCK_SHINGLES = 1500, 3_000_000
BROADCAST_MEMBERS = 500_000  # some 50 MB
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, HASHES), np.uint32)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width`` words; shorter texts are one shingle."""
    sets: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        if group and size + len(text) > CHUNK_BYTES:
            sets += _sets_of_group(group, width)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    return sets + (_sets_of_group(group, width) if group else [])


def _sets_of_group(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(t.lower() for t in texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data])) + 1  # word starts and ends in turn
    starts, ends = edges[::2], edges[1::2]
    words = Substrings(data).hashes(starts, ends)
    borders = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    rolled = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for k in range(width):
        rolled = mixed(rolled + words[k:k + len(rolled)])
    out = []
    for a, b in zip(borders, borders[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                whole = mixed(whole + word)
            out.append(whole)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each non-empty set, one row of HASHES values."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint32(1)), starts)
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; equal hashes mean an equal band in the same place."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_ROWS):
        out = mixed(out + rows[:, :, k])
    return out


def fewest_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """(positions compared, matches needed) after each batch of a signature.

    With m of n positions equal and every similarity as likely beforehand, the similarity is at
    least t with the probability of at most m successes in n + 1 draws of chance t. Pairs for which
    that is below ``miss`` are given up.
    """
    t, steps = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that join all sets which are connected by pairs of enough similarity.

    ``sides`` is 0 or 1; with both present only pairs across are compared. Candidates share a band
    and are not joined yet. Their signatures are compared batch after batch, and what the posterior does
    not rule out is decided on the full sets.
    """
    signature = signatures(sets)
    bands, sizes, root = band_hashes(signature), np.array([len(s) for s in sets]), np.arange(len(sets))
    steps, across, links = fewest_matches(percent, miss), len(set(sides.tolist())) > 1, []
    for i in range(len(sets) - 1):
        later = np.arange(i + 1, len(sets))
        small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        near = later[(root[later] != root[i]) & (100 * small >= percent * large) & ((sides[later] != sides[i]) | (not across))]
        near = near[(bands[near] == bands[i]).any(axis=1)]
        matches, done = np.zeros(len(near), int), 0
        for n, needed in steps:
            matches = matches + (signature[near, done:n] == signature[i, done:n]).sum(axis=1)
            near, matches, done = near[matches >= needed], matches[matches >= needed], n
        if len(near):
            inside = np.isin(np.concatenate([sets[j] for j in near]), sets[i])
            shared = np.add.reduceat(inside, np.cumsum([0, *sizes[near[:-1]]]), dtype=int)
            for j in near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]:
                if root[j] != root[i]:
                    links.append((i, int(j)))
                    root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """One row per row of ``docs``: id, text_hash, n_shingles, component_id, kept and component.

    Texts are linked if their sets of ``width``-word shingles (A-Z in lower case, words between
    blanks) have 100 * intersection >= ``percent`` * union; a component is what links reach, and its
    id the smallest id in it. The row with that id is kept. A text with fewer words is one shingle. A
    text that is NULL or has no words is linked with nothing and kept. NULL ids count only where a component has
    no other. Rows that repeat id and text share their result.
    ``component`` tells components apart where ids are repeated or NULL, and is NULL for texts without words. Other columns are not read; an empty
    table gives no rows.

    Texts with equal sets are one node from the start. Nodes that share a band, directly or through
    others, form a cluster, and each cluster compares only its own nodes; large clusters are compared in pairs of
    blocks, so a task holds a bounded number of sets. ``miss`` is the chance at which the posterior gives a pair up.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = shingle_sets(part.column("text").to_pylist(), width)
                full = [s for s in sets if len(s)]
                bands = iter(band_hashes(signatures(full)).view(np.int64) if full else [])
                yield pa.record_batch([
                    part.column("id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_shingles", "node", "bands"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketches = saved(rows.transform(in_tasks, sketch, f"id {id_type}, text_hash long, n_shingles long, node long, bands array<long>"), "sketches")

    banded = sketches.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    meets = saved(banded.join(shared, "band").where("node != first").select(F.col("node").alias("src"), F.col("first").alias("dst")).distinct(), "band-links")
    ends = meets.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    clusters = connected_components(meets, ends).withColumnRenamed("component", "cluster")

    nodes = sketches.groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("row"), F.first("n_shingles").alias("n"))
    members = saved(nodes.join(clusters, "node").select("node", "cluster", "n", "row.id", "row.text_hash"), "cluster-members")
    links = saved(_verified(rows, members, width, percent, miss), "near-links")
    joined = connected_components(links, links.select(F.explode(F.array("src", "dst")).alias("node")))

    # Smallest id of each component; a node without links is a component of its own.
    first_ids = nodes.where("node IS NOT NULL").select("node", F.col("row.id").alias("first_id")).join(joined, "node", "left")
    first_ids = first_ids.select("node", F.coalesce("component", "node").alias("component"), "first_id")
    least = sketches.groupBy("node").agg(F.min("id").alias("least")).join(first_ids, "node").groupBy("component").agg(F.min("least").alias("component_id"))
    labels = first_ids.join(least, "component").select(F.col("node").alias("of_node"), "component", "component_id")
    found = sketches.drop("bands").join(labels, F.col("node") == F.col("of_node"), "left")
    least_id = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "text_hash", "n_shingles", least_id.alias("component_id"),
                        F.col("id").eqNullSafe(least_id).alias("kept"), "component")


def _verified(rows: DataFrame, members: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Links (src, dst) between nodes of a cluster."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    placed = placed.withColumnsRenamed({"id": "of_id", "text_hash": "of_hash"})
    if members.count() <= BROADCAST_MEMBERS:  # more of them meet the texts in a shuffle
        placed = F.broadcast(placed)
    texts = rows.join(placed, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
    dealt = texts.select("node", "text", "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("node", "text", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         (F.col("block") > F.col("other")).cast("int").alias("side"))

    def verify(table: pa.Table) -> pa.Table:
        first = dict(zip(table.column("node").to_pylist(), range(table.num_rows)))  # repeated rows count once
        table = table.take(pa.array(sorted(first.values()), pa.int64()))
        nodes, sides = table.column("node").to_pylist(), table.column("side").to_numpy()
        if table.column("low")[0] != table.column("high")[0] and len(set(sides.tolist())) < 2:
            links = []
        else:
            links = linked_pairs(shingle_sets(table.column("text").to_pylist(), width), sides, percent, miss)
        return pa.table([pa.array([nodes[a] for a, _ in links], pa.int64()), pa.array([nodes[b] for _, b in links], pa.int64())], ["src", "dst"])

    return dealt.groupBy("cluster", "low", "high").applyInArrow(verify, "src long, dst long")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, on four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4).drop("text_hash", "component")
