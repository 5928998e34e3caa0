"""Small corpora the operator tests build. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Line string, `a.b` int"


def corpus(spark, texts, ids=None):
    """Documents with columns whose names clash with common internal ones."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None, "s", None if t is None else len(t), "x", 1) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts(seed=1):
    rnd = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "délta", "É", "x1", "of", "the", "omega", "Zeta", "naïve", "tau"]
    line = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = [line(14) for _ in range(4)]
    texts = [None, "", " ", "\n\n", "one", "a\tb\x0bc\r\nd", line(4000), "the " * 500]
    for _ in range(40):
        parts = [line(rnd.randint(1, 30)) for _ in range(rnd.randint(0, 3))] + rnd.sample(shared, rnd.randint(0, 3))
        rnd.shuffle(parts)
        texts.append("\n".join(parts))
    texts += [texts[10], texts[10], texts[11].upper(), "  " + shared[0].upper() + " ", shared[0], ""]
    return texts
