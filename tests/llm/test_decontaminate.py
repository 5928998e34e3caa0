"""Benchmark contamination against a brute-force version on made-up rows."""

import os
import re
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import SCHEMA, corpus, odd_texts

from vodflow.llm.decontaminate import mark_contamination


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items, width):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        for window in {tuple(v[i:i + width]) for i in range(max(1, len(v) - width + 1))} - {()}:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("windows_per_pass", [1000, 7])
def test_contamination_matches_brute_force(spark, windows_per_pass):
    texts = odd_texts()
    texts.append(texts[20])
    items = [(1, texts[12]), (2, texts[13][:80]), (10, texts[12]), (3, None), (4, "..."), (5, "naïve"), (6, "the the"), (7, "É x1"), (7, "é x1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus(spark, texts, [*range(len(texts) - 1), 20])
    got = mark_contamination(docs, benchmark, width=5, windows_per_pass=windows_per_pass).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == \
        sorted((i, *brute(t, items, 5)) for i, t in zip([*range(len(texts) - 1), 20], texts))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_contamination(spark.createDataFrame([], SCHEMA), none).collect() == []
    assert [r.n_hit for r in mark_contamination(corpus(spark, ["some text", None]), none).collect()] == [0, 0]
