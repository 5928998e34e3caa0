"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from vodflow.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, fault int, `a.b` int"


def brute_repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired text) of one conversation's turns."""
    space = lambda x: " " if x is None else x
    rows = sorted(((t, space(r), space(x)) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        text_end = text.rstrip(C.BLANKS)
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen else "truncated" if text_end[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    best = None
    # All edits of every turn, with up to two insertions in each place.
    paths = {("", (), 0)}
    for (_, role, text), fault in [*zip(rows, faults), ((None, None, None), "end")]:
        nxt = set()
        for audit, out, cost in paths:
            for added in itertools.chain(*(itertools.product("ua", repeat=n) for n in range(3))):
                base = (audit + "I" * len(added), out + tuple((r, "") for r in added), cost + 5 * len(added))
                if fault == "end":
                    nxt.add(base)
                    continue
                nxt.add((base[0] + "D", base[1], base[2] + 2))
                if fault not in ("blank", "duplicate"):
                    more = 5 if fault == "truncated" else 0
                    nxt.add((base[0] + "K", base[1] + ((role, text),), base[2] + more))
                    for r in "ua":
                        nxt.add((base[0] + "R", base[1] + ((r, text),), base[2] + 1 + more))
        paths = {p for p in nxt if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "-" for r, _ in p[1]))}
    for audit, out, cost in paths:
        if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, "\n".join({"u": "user", "a": "assistant"}.get(r, r) + ":" + x for r, x in out))
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, *best


def made_up(seed, n):
    rnd = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Ünd so. \n", "ok"]
    return [[(rnd.choice([None, 0, 1, 2, 3, 5]), rnd.choice(roles), rnd.choice(texts)) for _ in range(rnd.randint(1, 4))] for _ in range(n)]


def table(spark, groups):
    rows = [(None if c == 3 else c, t, r, x, 7, 1) for c, g in enumerate(groups) for t, r, x in g]
    return spark.createDataFrame(rows, TURNS).repartition(5)


def test_repairs_match_a_search_over_all_edits(spark):
    groups = made_up(5, 150)
    turns = table(spark, groups)
    every = turns.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))
    got = {r[0]: tuple(r[1:]) for r in C.repair_digests(turns, every).collect()}
    want = {None if c == 3 else c: brute_repair(g) for c, g in enumerate(groups)}
    want = {c: (*w[:7], hashlib.sha256(w[7].encode()).hexdigest()) for c, w in want.items()}
    want[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_long_conversations_are_cut_in_pieces_without_changing_the_result(spark, monkeypatch):
    rnd = random.Random(2)
    groups = [[(k, rnd.choice(["user", "assistant", "assistant", "system"]), f"{rnd.randint(0, 40)}{rnd.choice('..!x')}") for k in range(n)] for n in (1, 97, 400)]
    turns = table(spark, groups)
    whole = sorted(C.cheapest_edits(turns).collect())
    monkeypatch.setattr(C, "PIECE_TURNS", 16)
    assert sorted(C.cheapest_edits(turns).collect()) == whole
    left = C.repaired_turns(turns, C.cheapest_edits(turns)).orderBy("conv_id", "position").collect()
    for conv, rows in itertools.groupby(left, key=lambda r: r.conv_id):
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in rows))


def test_an_empty_table_gives_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert C.cheapest_edits(none).collect() == []
    assert C.repair_digests(none, none).collect() == []
