"""Exact duplicates, shards and repeated lines against brute-force versions on made-up rows."""

import hashlib
import os
import sys
import zlib
from collections import Counter, defaultdict
from itertools import combinations

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import SCHEMA, corpus, odd_texts

from vodflow.llm.exact_dedup import exact_duplicates, grace_groups
from vodflow.llm.line_dedup import dedup_lines
from vodflow.llm.sharding import assign_shards, minimax_cuts


def brute_copies(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, top[t or ""], len(groups[t or ""]), i == top[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in rows), key=repr)


def test_exact_duplicates_match_brute_force(spark):
    texts = odd_texts()
    ids = [None if k == 5 else 1000 - k for k in range(len(texts))]
    rows = list(zip(ids, texts)) + [(993, texts[7])]  # one row repeated whole
    got = exact_duplicates(corpus(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    assert sorted(map(tuple, got), key=repr) == brute_copies(rows)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_grace_groups_spills_and_keeps_all_groups():
    contents = [b"%d" % (k % 700) * 50 for k in range(5000)]
    records = [(hashlib.sha256(c).digest(), c, k, 1) for k, c in enumerate(contents)]
    got = {c: (top, n) for _, c, top, n in grace_groups(records, memory=20_000)}
    counts = Counter(contents)
    assert got == {c: (max(k for k, x in enumerate(contents) if x == c), n) for c, n in counts.items()}


def test_contents_with_equal_digests_stay_apart():
    same = b"\0" * 32
    got = sorted((c, n) for _, c, _, n in grace_groups([(same, b"a", 1, 1), (same, b"b", 2, 1), (same, b"a", 3, 1)], 1 << 20))
    assert got == [(b"a", 2), (b"b", 1)]


def test_cuts_have_the_smallest_possible_maximum():
    for sizes in ([5, 1, 1, 9, 2, 2], [1] * 7, [30, 1, 1, 1, 1], [3], [2, 8, 3, 3, 7, 1, 4]):
        for shards in (1, 2, 3, 4):
            def largest(cuts):
                ends = [0, *cuts, len(sizes)]
                return max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))
            best = min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
            assert largest(minimax_cuts(sizes, shards)) == best


def test_shards_keep_equal_texts_together_and_slots_gapless(spark):
    texts = odd_texts() * 3
    got = assign_shards(corpus(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shard_of = defaultdict(set)
    slots = defaultdict(list)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        shard_of[data].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(5))
    even = assign_shards(corpus(spark, [f"text {k:04d}" for k in range(1000)]), shards=5).groupBy("shard").count().collect()
    assert sorted(r.shard for r in even) == list(range(5)) and all(abs(r["count"] - 200) <= 2 for r in even)
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []


def brute_lines(rows, min_chars=20, min_docs=3):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_repeated_lines_match_brute_force(spark):
    texts = odd_texts()
    rows = list(enumerate(texts)) + [(10, texts[10]), (12, "another text of the same document\n" + texts[20])]
    docs = corpus(spark, [t for _, t in rows], [i for i, _ in rows]).withColumnRenamed("lang", "n_lines")
    got = dedup_lines(docs)
    assert got.columns == [*docs.columns, "_n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text, r._n_lines, r.n_dropped) for r in got.collect()) == brute_lines(rows)
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).collect() == []
