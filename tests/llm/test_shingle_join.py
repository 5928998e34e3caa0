"""The similarity join against all pairs, on made-up texts."""

import os
import random
import sys
from collections import defaultdict

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import SCHEMA, corpus, odd_texts

from vodflow.llm import shingle_join as J


def shingles(text, width=5):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set()


def brute_groups(rows, percent=80):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    holders = defaultdict(set)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders[x]}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root]
        for x in s:
            holders[x].add(i)
    least = defaultdict(list)
    for (i, _), r in zip(rows, root):
        if i is not None:
            least[r].append(i)
    return sorted(((i, len(s), min(least[r], default=None) if s else i) for (i, _), s, r in zip(rows, sets, root)), key=repr)


def near_copies(seed, bases=12, copies=14):
    """Texts changed more and more, so that many pairs lie close to the threshold, plus chains and shared passages."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randint(0, 3000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(bases):
        base = [word() for _ in range(rnd.choice([3, 5, 9, 60, 150, 400]))] + (passage if rnd.random() < .5 else [])
        for k in range(copies):
            new = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 25))):
                new[rnd.randrange(len(new))] = word()
            texts.append(" ".join(new))
            if rnd.random() < .3:
                base = new
    return texts + [" ".join(passage), " ".join(passage[:50]), " ".join(passage[5:])]


@pytest.mark.parametrize("block", [4000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(J, "BLOCK_SETS", block)
    texts = near_copies(1) + odd_texts()
    ids = [None if k in (4, 205) else 1000 - k for k in range(len(texts))]
    rows = [*zip(ids, texts), (ids[0], texts[0]), (ids[0], texts[30])]
    got = J.similar_texts(corpus(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    assert sorted(map(tuple, got), key=repr) == brute_groups(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert J.similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_similar_pair_escapes_the_chosen_prefixes():
    rnd = random.Random(4)
    import numpy as np
    for _ in range(300):
        sets = [set(rnd.sample(range(40), rnd.randint(1, 30)))]
        for _ in range(5):
            sets.append({x for x in sets[0] if rnd.random() > .08} | set(rnd.sample(range(60), rnd.randint(0, 3))) or {1})
        counts = {x: sum(x in s for s in sets) for s in sets for x in s}
        shared = [sorted((x for x in s if counts[x] > 1), key=lambda x: (counts[x], x)) for s in sets]
        asked = [J.cheapest_prefix(len(s), np.array([counts[x] for x in m]), 80) for s, m in zip(sets, shared)]
        for i in range(6):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    met = set(shared[i][:asked[i][1]]) & set(shared[j][:asked[j][1]])
                    assert len(met) >= min(asked[i][0], asked[j][0])
