"""Conversations repaired with the fewest, cheapest edits, found once per repeated pattern of turns.

Each turn becomes a symbol: its role and whether it is whole, cut off or has to go. Pairs of symbols
that are frequent in all conversations become rules, pairs of those become longer rules, and so on
(Re-Pair). For every rule one small table says what it costs, and by which edits, to get from one
state of the dialogue to another. Long conversations are then a few table products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from vodflow.llm.tables import in_tasks, saved

BLANKS = " \t\n\x0b\x0c\r"
# Turns: role s(ystem), u(ser), a(ssistant) or o(ther), in capitals if cut off; x has to be deleted.
SYMBOLS = "xsuaoSUAO"
PIECE_TURNS = 4096  # longer conversations are cut in pieces
RULES_A_ROUND = 256
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# States of a repaired dialogue: empty, after a system, a user and an assistant turn. A repaired one ends empty or
# after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

# The edits of a path, as text or, if long, as a pair of shared parts.
Rope = str | tuple
Table = dict[tuple[int, int], tuple[int, Rope]]


def joined(left: Rope, right: Rope) -> Rope:
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= 64:
        return left + right
    return (left, right) if left and right else left or right


def spelled(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += [part[1], part[0]]
    return "".join(parts)


def better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether path ``a`` is cheaper than ``b`` or, at equal cost, comes first in ASCII order.

    Equal costs for the same turns rule out that one text begins with the other, so the order of two paths
    stays the same whatever is added to both.
    """
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return a[1] is not b[1] and spelled(a[1]) < spelled(b[1])


def product(first: Table, second: Table) -> Table:
    """The best way through ``first`` and then ``second``, for each pair of states."""
    out: Table = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                path = (cost + second[b, c][0], joined(edits, second[b, c][1]))
                if better(path, out.get((a, c))):
                    out[a, c] = path
    return out


def _insertions() -> Table:
    """Any number of inserted turns, none included."""
    one = {(s, t): (INSERT, "I") for (s, role), t in NEXT.items() if role != "s"}
    none = {(s, s): (0, "") for s in range(4)}
    return product(one | none, one | none)


def symbol_table(symbol: str) -> Table:
    """What one turn can become, with insertions before it."""
    edits: Table = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for (s, role), t in NEXT.items():
            if role == symbol.lower():
                edits[s, t] = (KEEP + extra, "K")
            elif role != "s":
                edits[s, t] = (REROLE + extra, "R")
    return product(_insertions(), edits)


def rule_tables(rounds: list[dict[tuple[int, int], int]]) -> list[Table]:
    """The table of every symbol and rule; each rule needs only the tables of its two parts."""
    tables = [symbol_table(s) for s in SYMBOLS]
    for rules in rounds:
        tables += [product(tables[a], tables[b]) for a, b in rules]
    return tables


def compressed(symbols: str, rounds: list[dict[tuple[int, int], int]]) -> list[int]:
    """The turns of a piece as numbers of symbols and rules."""
    row = [SYMBOLS.index(s) for s in symbols]
    for rules in rounds:
        out, k = [], 0
        while k < len(row):
            rule = rules.get((row[k], row[k + 1])) if k + 1 < len(row) else None
            out.append(row[k] if rule is None else rule)
            k += 1 if rule is None else 2
        row = out
    return row


def pair_rules(patterns: DataFrame) -> list[dict[tuple[int, int], int]]:
    """Rules for the commonest pairs of neighbours in ``patterns`` (symbols, n), round after round.

    Each round replaces up to RULES_A_ROUND pairs that occur at least twice. As a round can halve a piece,
    there are at most log2(PIECE_TURNS) of them, so the rules are few however many conversations there are.
    """
    rounds: list[dict[tuple[int, int], int]] = []
    known = len(SYMBOLS)
    while 1 << len(rounds) < PIECE_TURNS:
        def pairs(rows: Iterator[tuple], rounds=tuple(rounds)) -> Iterator[tuple]:
            seen: Counter[tuple[int, int]] = Counter()
            for symbols, n in rows:
                row = compressed(symbols, rounds)
                for pair in zip(row, row[1:]):
                    seen[pair] += n
            return ((*pair, n) for pair, n in seen.items())

        counts = _row_by_row(patterns, pairs, StructType.fromDDL("a int, b int, n long")).groupBy("a", "b").agg(F.sum("n").alias("n"))
        top = counts.where("n > 1").orderBy(F.desc("n"), "a", "b").limit(RULES_A_ROUND).collect()
        if not top:
            break
        rounds.append({(r.a, r.b): known + k for k, r in enumerate(top)})
        known += len(top)
    return rounds


def _marked(turns: DataFrame) -> DataFrame:
    """The turns in order within each conversation, with the symbol and the fault of each."""
    text, role = F.rtrim(F.col("text"), F.lit(BLANKS)), F.substring("role", 1, 1)
    placed = turns.repartition("conv")
    earlier = F.expr("row_number() OVER (PARTITION BY conv, role, text ORDER BY turn)") > 1
    fault = (F.when(text == "", "blank").when(earlier, "duplicate")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))
    kind = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(kind)).otherwise(kind)
    return (placed.withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text")
            .select("conv", "turn", role.alias("initial"), "fault", symbol.alias("symbol")))


def _row_by_row(df: DataFrame, scan: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """``scan`` maps the rows of each partition, in order and as a stream, to rows of ``schema``."""
    types = to_arrow_schema(schema)

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = scan(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while part := list(islice(rows, 500)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), types)], types)

    return in_tasks(df, in_batches, schema)


def _schema(turns: DataFrame, id_col: str, rest: str) -> StructType:
    return StructType([StructField("conv", turns.schema[id_col].dataType), *StructType.fromDDL(rest).fields])


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Up to PIECE_TURNS turns of a conversation in one row: its number, the symbols, and counts of faults."""
    for conv, group in groupby(rows, key=lambda r: r[0]):
        last = before = None
        for piece in count():
            part = list(islice(group, PIECE_TURNS))
            if not part:
                break
            illegal, numbers = 0, []
            for _, turn, initial, _, _ in part:
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                if turn is not None and turn != last:
                    numbers.append(turn)
                before, last = initial, turn
            faults = Counter(r[3] for r in part)
            yield (conv, piece, "".join(r[4] for r in part), faults["blank"], faults["duplicate"], faults["truncated"],
                   illegal, min(numbers, default=None), max(numbers, default=None), len(numbers))


def cheapest_edits(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, faults and the cheapest edits that repair it.

    Turns are taken by number (NULLs first), then role and text; a NULL role or text counts as one space.
    The first fault of a turn counts: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (doesn't end in . ! or ?). ``illegal`` counts neighbours whose roles can't follow each
    other, ``gaps`` the missing turn numbers.

    ``audit`` has a letter per edit, in order: K keeps a turn (0), R makes it a user's or an assistant's (1),
    D deletes it (2), I inserts an empty turn (5). Blank and duplicate turns have to go, truncated ones cost 5
    if they stay. What remains is nothing, or pairs of user and assistant turns, after one system turn at most.
    Among equally cheap edits the first in ASCII order are taken. Other columns aren't read; an empty table gives no rows.
    """
    pieces = saved(_row_by_row(_marked(_named(turns, id_col, turn_col, role_col, text_col)), _pieces, _schema(
        turns, id_col, "piece long, symbols string, blank long, duplicate long, truncated long, illegal long, low long, "
                       "high long, turns long")), "conversation-pieces")
    rounds = pair_rules(pieces.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")))
    tables, ending = rule_tables(rounds), _insertions()

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=lambda r: r[0]):
            paths: Table = {(EMPTY, EMPTY): (0, "")}
            for _, _, symbols in group:
                for k in compressed(symbols, rounds):
                    paths = product(paths, tables[k])
            paths = product(paths, ending)
            best = paths[EMPTY, EMPTY]
            if (EMPTY, ASSISTANT) in paths and better(paths[EMPTY, ASSISTANT], best):
                best = paths[EMPTY, ASSISTANT]
            yield conv, best[0], spelled(best[1])

    placed = pieces.select("conv", "piece", "symbols").repartition("conv").sortWithinPartitions("conv", "piece")
    edits = _row_by_row(placed, repair, _schema(turns, id_col, "cost long, audit string"))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    faults = pieces.groupBy(F.col("conv").alias("of")).agg(gaps, *sums)
    found = edits.join(faults, F.col("conv").eqNullSafe(F.col("of")))
    return found.select(F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _named(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        space(role_col).alias("role"), space(text_col).alias("text"))


def repaired_turns(turns: DataFrame, edits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns (id, position from 0, role, text) that the ``audit`` of ``cheapest_edits`` leaves.

    Each conversation's rows lie together and in order, so that following steps can stream them. No task holds
    more of one than its audit and a batch of turns.
    """
    rows = _named(turns, id_col, turn_col, role_col, text_col).withColumn("after", F.lit(1))
    audits = edits.select(F.col(id_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(0).alias("after"))
    placed = rows.unionByName(audits).repartition("conv").sortWithinPartitions("conv", "after", "turn", "role", "text")

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, _, role, text, after in rows:
            if not after:
                audit, at, place, state = text, 0, 0, EMPTY
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    role = role if edit == "K" else "assistant" if state == USER else "user"
                    yield conv, place, role, text
                    place, state = place + 1, NEXT[state, role[0]]
            while audit[at:at + 1] == "I":
                role = "assistant" if state == USER else "user"
                yield conv, place, role, ""
                at, place, state = at + 1, place + 1, NEXT[state, role[0]]

    out = _row_by_row(placed, apply, _schema(turns, id_col, "position long, role string, text string"))
    return out.withColumnRenamed("conv", id_col)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the SHA-256 of the repaired text for every conv_id of ``conversations``.

    The text is one line ``role:text`` per repaired turn. A conversation without turns has zeros, no
    edits and the hash of the empty text.
    """
    edits = saved(cheapest_edits(turns), "conversation-edits")

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=lambda r: r[0]):
            text = sha256()
            for _, position, line in group:
                text.update(("\n" * (position > 0) + line).encode())
            yield conv, text.hexdigest()

    lines = repaired_turns(turns, edits).select("conv_id", "position", F.concat("role", F.lit(":"), "text"))
    hashes = _row_by_row(lines, digest, _schema(turns, "conv_id", "hash string")).withColumnRenamed("conv", "of")
    every = conversations.select(F.col("conv_id").alias("every")).distinct()
    found = every.join(edits, F.col("every").eqNullSafe(edits["conv_id"]), "left").join(hashes, F.col("every").eqNullSafe(F.col("of")), "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("every").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("hash", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256"))
