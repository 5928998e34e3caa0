"""Near copies, repeated byte strings, pieces and models against brute force, the library and held-out rows."""

import math
import os
import random
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import SCHEMA, corpus, odd_texts

from vodflow.llm import language, near_dedup, pieces, quality, substrings, word_model


def edited_copies():
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(300)}" for _ in range(120)]
    texts = []
    for k in range(60):
        words = list(base)
        for _ in range(k // 8):
            words[rnd.randrange(len(words))] = f"x{rnd.randrange(1000)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [1500, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block)
    texts = odd_texts() + edited_copies()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} - {()})
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_dedup.near_duplicates(corpus(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == \
        [(i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)]
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_row_of_each_near_copy_group_stays(spark):
    """Made-up texts whose near copies share an id, are repeated whole, or have no id."""
    import corpus_pipeline
    text = lambda k: " ".join(f"{k}w{n}" for n in range(100))
    texts = [text("a"), text("a") + " x", text("b"), text("b"), text("c"), text("c") + " y", text("d"), text("d"), "", "", None]
    docs = corpus(spark, texts, [1, 1, 2, 2, None, None, None, 3, 4, 4, None]).select("doc_id", "text", "lang", "source", "n_chars")
    got = corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()
    assert Counter((r.text or "")[:1] for r in got) == {"a": 1, "b": 1, "c": 1, "d": 1, "": 3}
    assert {r.text[0]: r.doc_id for r in got if r.text} == {"a": 1, "b": 2, "c": None, "d": 3}


@pytest.mark.parametrize("bucket", [4096, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "ROWS_PER_BUCKET", bucket)
    texts = odd_texts() + [t + " tail" for t in edited_copies()[::7]]
    seen = Counter(d[i:i + 200] for d in ((t or "").encode() for t in texts) for i in range(len(d) - 199))
    want = []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 199):
            if seen[data[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    got = substrings.remove_repeats(corpus(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts() + ["▁x ▁", "a\x00b", "<s>x</s>", "🙂 ①", " " * 40 + "x", "a" * 300, "梦 é"]
    docs = corpus(spark, texts).withColumnRenamed("lang", "ids")
    got = pieces.decode_pieces(pieces.encode_pieces(docs, path), path, "_ids").collect()
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r._ids, r.decoded) == (ids, library.decode(ids))
    assert len(got) == len(texts)


def plain_word_model(texts, held_out):
    """Log10 probability of each text, with all word pairs in dictionaries; draws use the model's random numbers."""
    np, m = word_model.np, word_model
    tokens = [m.words_of((t or "").encode()) for t in texts]
    pairs = [list(zip([m.END, *t], t)) for t in tokens]
    uses = Counter(p for i, t in enumerate(pairs) if not held_out(i) for p in t)
    seen = Counter(w for i, t in enumerate(tokens) if not held_out(i) for w in t)
    ones = lambda values: (sum(v == 1 for v in values), sum(v == 2 for v in values))
    share = lambda once, twice: min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    word_hash = lambda w: m.xxhash.xxh3_64_intdigest(w)
    chance = lambda key, salt: m._chance(np.array([key], np.uint64), salt)[0]

    def pair_key(u, w):
        return m.pair_hashes(np.array([word_hash(u), word_hash(w)], np.uint64), np.array([0]), np.array([1]))[0]

    def draw(n, opening, discount, key, salt):
        assert n <= m.SEATED_EXACTLY
        ways = {0: 1.0}  # tables: weight of all seatings so far
        for seated in range(n):
            after = Counter()
            for t, weight in ways.items():
                after[t + 1] += weight * opening(t)
                after[t] += weight * (seated - discount * t)
            ways = after
        left = chance(key, 2 * salt) * sum(ways.values())
        for t in sorted(ways):
            left -= ways[t]
            if left <= 0 and t:
                return t

    d, tables, above, samples = share(*ones(uses.values())), {p: 1 for p in uses}, None, []
    base = lambda w: 0.5 / len(seen) if seen[w] else 0.5
    for number in range(m.BURN_IN + m.SAMPLES + 1):
        served, opened = Counter(), Counter()
        for (u, w), t in tables.items():
            served[w] += t
            opened[u] += t
        if above is None:
            above, e = Counter(dict.fromkeys(served, 1)), share(*ones(served.values()))
        else:
            total = sum(above.values())
            above = Counter({w: draw(n, lambda j: (1 + e * (total - above[w] + j)) * base(w), e, word_hash(w), 1000 + number) for w, n in served.items()})

        def parent(w, own=0, more=0, served=served, above=above):
            n = served[w] - own
            a = min(above[w], n + min(more, 1))
            return (n + more - e * a + (1 + e * (sum(above.values()) - above[w] + a)) * base(w)) / (1 + sum(served.values()) - own + more)

        samples.append((dict(tables), opened, parent))
        tables = {(u, w): 1 if uses[u, w] == 1 else draw(
            uses[u, w], lambda j: (1 + d * (opened[u] - t + j)) * parent(w, t, j), d, pair_key(u, w), number) for (u, w), t in tables.items()}

    def probability(u, w):
        return sum((uses[u, w] - d * t.get((u, w), 0) + (1 + d * o[u]) * parent(w)) / (1 + seen[u]) for t, o, parent in samples[-m.SAMPLES:]) / m.SAMPLES

    for u in [*seen, b"never seen"]:
        assert abs(sum(probability(u, w) for w in [*seen, b"never seen"]) - 1) < 1e-9
    return [sum(math.log10(probability(u, w)) for u, w in t) for t in pairs]


@pytest.mark.parametrize("bucket", [2_000_000, 60])
def test_word_model_equals_a_plain_one(spark, monkeypatch, bucket):
    """Made-up texts in which no word has more than 32 customers in a restaurant, so that all tables are drawn exactly."""
    monkeypatch.setattr(word_model, "TOKENS_PER_BUCKET", bucket)
    rnd = random.Random(4)
    texts = [None, "", "A a", *(" ".join(f"w{int(rnd.paretovariate(0.9))}" for _ in range(rnd.randrange(12))) for _ in range(30))]
    held_out = lambda i: i % 4 == 3
    got = {r.doc_id: r.score for r in word_model.score_texts(corpus(spark, texts), word_model.F.col("doc_id") % 4 == 3).collect()}
    for i, score in enumerate(plain_word_model(texts, held_out)):
        assert abs(got[i] - score) < 1e-9 * abs(score) + 1e-9


def test_word_model_moves_only_new_sums_in_each_round(spark, monkeypatch):
    """What belongs to a row or a bucket of words stays where it is. Made-up texts, of which some share an id or have none."""
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    moved = []

    def saved_by(df, key, name, save=word_model.saved_by):
        moved.extend([exchanges(df)] if name == "seats" else [])
        return save(df, key, name)

    monkeypatch.setattr(word_model, "saved_by", saved_by)
    monkeypatch.setattr(word_model, "TOKENS_PER_BUCKET", 60)
    ids, texts = [1, 1, 2, None, None, 3], ["a b a b", "a b a b", None, "b a", "b a", "a c " * 60]
    tables = spark.catalog.listTables()
    scores = word_model.score_texts(corpus(spark, texts, ids), word_model.F.lit(False))
    assert Counter((r.doc_id, r.n_tokens) for r in scores.collect()) == {(1, 5): 2, (2, 1): 1, (None, 3): 2, (3, 121): 1}
    assert moved[1:] == [1] * (word_model.BURN_IN + word_model.SAMPLES) and exchanges(scores) == 0
    assert spark.catalog.listTables() == tables


def test_weights_of_seatings_sum_to_those_of_all_customers():
    ways = word_model.seating_counts(0.7)
    for n in (1, 2, 9, 32):
        opened = [math.prod(1.5 + 0.7 * j for j in range(t)) for t in range(33)]
        assert math.isclose(sum(ways[n] * opened), math.prod(1.5 + k for k in range(n)), rel_tol=1e-9)


def test_tables_are_drawn_in_small_blocks(monkeypatch):
    np, sizes = word_model.np, []
    customers, keys = np.arange(4000) % 40, np.arange(4000, dtype=np.uint64)

    def opening(i, j):
        sizes.append(np.broadcast(i, j).size)
        return 1.5 + 0.7 * j + i % 7

    whole = word_model.draw_tables(customers, opening, 0.7, keys, 3)
    sizes.clear()
    monkeypatch.setattr(word_model, "DRAWN_AT_ONCE", 64)
    more = (customers > word_model.SEATED_EXACTLY).sum()  # their expected tables need one weight each
    assert (word_model.draw_tables(customers, opening, 0.7, keys, 3) == whole).all() and max(s for s in sizes if s != more) <= 96


def test_word_model_counts_exactly(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in word_model.score_texts(corpus(spark, texts), word_model.F.col("doc_id") % 5 == 0).collect()}
    tokens = [word_model.words_of((t or "").encode()) for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (i % 5 == 0, len(t), sum(counts[w] > 0 for w in t), total)
        assert abs(got[i].base_score - base) < 1e-6 * abs(base) and got[i].score < 0
    assert word_model.score_texts(spark.createDataFrame([], SCHEMA), word_model.F.col("doc_id") == 0).collect() == []


def test_word_model_knows_the_word_before(spark):
    """Made-up texts of 200 word pairs, each as common as the others; held-out texts keep or swap them."""
    texts = [f"a{k} b{k}" for k in range(200)] * 5 + [f"a{k} b{(k + d) % 200}" for d in (0, 1) for k in range(200)]
    got = {r.doc_id: r.score for r in word_model.score_texts(corpus(spark, texts), word_model.F.col("doc_id") >= 1000).collect()}
    assert all(got[1000 + k] > got[1200 + k] + 1 for k in range(200))


def test_word_model_learns_rare_languages_whole(spark):
    """Made-up texts: 20,000 of one language and 100 of another, whose held-out texts keep or swap the order of words."""
    common = [f"c{k % 90} d{k % 90} c{k % 90} d{k % 90}" for k in range(20_000)]
    texts = common + [f"r{k} s{k}" for k in range(20)] * 5 + [f"r{k} s{(k + d) % 20}" for d in (0, 1) for k in range(20)]
    got = {r.doc_id: r.score for r in word_model.score_texts(corpus(spark, texts), word_model.F.col("doc_id") >= 20_100).collect()}
    assert all(got[20_100 + k] > got[20_120 + k] + 1 for k in range(20))


def test_language_and_quality_on_held_out_documents(spark, folder):
    from vodflow.sources.tables import read_table
    found = language.document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = quality.document_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    assert scored.where("quality = predicted").count() >= 0.95 * scored.count()


def test_models_give_every_odd_row_a_result(spark):
    texts = odd_texts()
    docs = corpus(spark, texts).withColumnRenamed("lang", "score")
    models = language.fit_languages(corpus(spark, texts).withColumn("lang", language.F.lit("xx")))
    got = {r.doc_id: r for r in language.predict_languages(docs, models).collect()}
    assert all(got[i].lang_pred == ("xx" if any(c.isalpha() for c in t or "") else "und") for i, t in enumerate(texts))
    assert {r.lang_pred for r in language.predict_languages(docs, language.fit_languages(spark.createDataFrame([], SCHEMA))).collect()} == {"und"}
    labelled = corpus(spark, texts).withColumn("quality", language.F.col("doc_id") % 2)
    scored = quality.score_quality(docs, quality.fit_rules(labelled)).collect()
    assert len(scored) == len(texts) and all(0 <= r._score <= 1 for r in scored)
    assert quality.fit_rules(spark.createDataFrame([], SCHEMA + ", quality int")).rules == []
