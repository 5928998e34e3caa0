"""Log probabilities of texts under a hierarchical Pitman-Yor word model, trained on the corpus itself.

Each word is a restaurant for the words that follow it, and the tables of all restaurants are the
customers of one parent restaurant. Texts stay in large rows. Their distinct word pairs travel once, as
sorted hashes, to be counted; in each round of sampling only sums for each word travel. What belongs to a
row or to a bucket of words is saved by its key, and doesn't travel again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vodflow.llm.hashing import mixed
from vodflow.llm.tables import fold_of, in_tasks, saved_by, text_or_empty
from vodflow.sources.tables import read_table

TOKENS_PER_ROW = 2_000_000
TOKENS_PER_BUCKET = 2_000_000
SEATED_EXACTLY = 32  # customers of one word whose number of tables is drawn from its exact distribution
DRAWN_AT_ONCE = 1 << 15  # weights of numbers of tables that are in memory together; few enough for a processor's cache
STRENGTH = 1.0
UNKNOWN_SHARE = 0.5  # of what is left for words that no restaurant serves
BURN_IN, SAMPLES = 1, 3
END = b""  # the token after the last word, and what comes before the first; no word is empty
MESSAGE = "row long, bucket int, data binary"


def words_of(text: bytes) -> list[bytes]:
    """Words between blanks with A-Z in lower case, then the end token."""
    return [*text.lower().split(), END]


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one value; bytes of equal weight stand together, which compresses well."""
    values = np.concatenate([np.array([len(arrays), *map(len, arrays)]), *(a.astype(np.int64) for a in arrays)])
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]
    return np.split(values[1 + values[0]:], np.cumsum(values[1:values[0]]))


def _gaps(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes as differences, which need fewer bytes; np.cumsum gives the hashes back."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.int64)


def _hashes(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(gaps.view(np.uint64), dtype=np.uint64)


def _messages(row: int, hashes: np.ndarray, buckets: int, *columns: np.ndarray, known: bool = False) -> pa.Table:
    """Sorted hashes and what belongs to them, one message for each bucket; a bucket is a range of hashes.

    Where the bucket has the hashes from before (``known``), only what belongs to them is sent.
    """
    numbers, starts = np.unique(((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), return_index=True)
    sent = lambda a, b: [c[a:b] for c in columns] if known else [_gaps(hashes[a:b]), *(c[a:b] for c in columns)]
    data = [packed(*sent(a, b)) for a, b in zip(starts, [*starts[1:], len(hashes)])]
    return pa.table([pa.array([row] * len(data), pa.int64()), pa.array(numbers.astype(np.int32)), pa.array(data, pa.binary())], ["row", "bucket", "data"])


def _received(table: pa.Table, order: str) -> tuple[list[int], list[list[np.ndarray]]]:
    """The values of column ``order``, sorted, and the arrays that came with each."""
    table = table.sort_by(order)
    return table.column(order).to_pylist(), [unpacked(d) for d in table.column("data").to_pylist()]


def _numbers() -> dict[bytes, int]:
    """Gives each new word the next number."""
    return defaultdict(count().__next__)


def _token_row(ids: dict[bytes, int], docs: list[tuple], tokens: list[np.ndarray]) -> pa.RecordBatch:
    """One row of many texts: their tokens as places in the row's sorted word hashes."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, ids), np.uint64, len(ids))
    order = np.argsort(hashes)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    lengths, held = np.array([len(t) for t in tokens]), np.array([h for _, h in docs])
    return pa.record_batch([
        pa.array([[d for d, _ in docs]], pa.list_(pa.int64())), pa.array([lengths.sum()], pa.int64()),
        pa.array([packed(_gaps(hashes[order]), held, lengths, place[np.concatenate(tokens)])], pa.binary())], ["doc_ids", "size", "texts"])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, docs, tokens, size = _numbers(), [], [], 0
    for batch in batches:
        for doc, held, text in zip(*(batch.column(c).to_pylist() for c in ("id", "held_out", "text"))):
            words = words_of(text)
            docs.append((doc, held))
            tokens.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size > TOKENS_PER_ROW:
                yield _token_row(ids, docs, tokens)
                ids, docs, tokens, size = _numbers(), [], [], 0
    if docs:
        yield _token_row(ids, docs, tokens)


def pair_hashes(words: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mixed(mixed(words[before]) + words[after])


class Texts:
    """The texts of a row, with their distinct word pairs in the order of the pairs' hashes."""

    def __init__(self, data: bytes) -> None:
        gaps, self.held_out, self.lengths, self.tokens = unpacked(data)
        self.words, self.training = _hashes(gaps), np.repeat(self.held_out == 0, self.lengths)
        before = np.roll(self.tokens, 1)  # each text ends with the end token, which also comes before its first word
        self.hashes, self.pair = np.unique(pair_hashes(self.words, before, self.tokens), return_inverse=True)
        self.before, self.after = np.empty((2, len(self.hashes)), np.int64)
        self.before[self.pair], self.after[self.pair] = before, self.tokens

    def uses(self, of: np.ndarray, size: int) -> np.ndarray:
        """How often each of ``size`` numbers stands in ``of`` at a token of the training texts."""
        return np.bincount(of[self.training], minlength=size)


def _chance(keys: np.ndarray, salt: int) -> np.ndarray:
    """Uniform numbers that depend on the key and the salt only, so every task that has a pair draws the same for it."""
    return (mixed(keys + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) / float(1 << 53)


def seating_counts(discount: float) -> np.ndarray:
    """Row n, column t: the weight of all ways to seat n customers at t tables, without that of opening tables."""
    ways = np.zeros((SEATED_EXACTLY + 1, SEATED_EXACTLY + 1))
    ways[0, 0] = 1
    for n in range(SEATED_EXACTLY):
        ways[n + 1, 1:] = ways[n, :-1] + np.maximum(n - discount * np.arange(1, SEATED_EXACTLY + 1), 0) * ways[n, 1:]
    return ways


def draw_tables(customers: np.ndarray, opening: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float,
                keys: np.ndarray, salt: int) -> np.ndarray:
    """Gibbs sampling of the number of tables of each word, given all other words' seats.

    ``opening(i, j)`` is the weight at which word ``i`` opens a table when it has ``j``. For words with more than
    SEATED_EXACTLY customers, the expected number of tables that the further ones open is added, rounded at random.
    """
    tables, ways, chance = np.zeros(len(customers)), seating_counts(discount), _chance(keys, 2 * salt)
    exact = np.minimum(customers, SEATED_EXACTLY)
    for n in np.unique(exact[exact > 0]):
        alike = np.flatnonzero(exact == n)
        for i in np.array_split(alike, len(alike) * n // DRAWN_AT_ONCE + 1):
            weights = np.log(ways[n, 1:n + 1]) + np.cumsum(np.log(opening(i[:, None], np.arange(n)[None, :])), axis=1)
            below = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            tables[i] = 1 + (below[:, :-1] < chance[i, None] * below[:, -1:]).sum(axis=1)
    i = np.flatnonzero(customers > SEATED_EXACTLY)
    a, held, more = opening(i, tables[i]), discount * tables[i], customers[i] - SEATED_EXACTLY
    expected = a * np.log((customers[i] - held + a) / (SEATED_EXACTLY - held + a))
    tables[i] += np.minimum(np.floor(expected + _chance(keys[i], 2 * salt + 1)), more)
    return tables


@dataclass
class Totals:
    """What holds for a whole round: training tokens and words, and the parent's customers and tables."""

    trained: int
    known: int
    customers: int
    tables: int
    discount: float
    parent_discount: float

    def base(self, seen: np.ndarray) -> np.ndarray:
        """Probability of each word where no restaurant serves it; all unknown words are one."""
        return np.where(seen > 0, (1 - UNKNOWN_SHARE) / max(self.known, 1), UNKNOWN_SHARE)


@dataclass
class Round:
    """For each word: uses in training, tables in its restaurant, customers and tables it has in the parent."""

    seen: np.ndarray
    opened: np.ndarray
    served: np.ndarray
    above: np.ndarray
    totals: Totals

    def parent(self, words: np.ndarray, own: np.ndarray | int = 0, more: np.ndarray | int = 0) -> np.ndarray:
        """The parent's probability of words, with ``own`` of their customers taken out and ``more`` added."""
        t, served = self.totals, self.served[words] - own
        above = np.minimum(self.above[words], served + np.minimum(more, 1))
        new = STRENGTH + t.parent_discount * (t.tables - self.above[words] + above)
        return (served + more - t.parent_discount * above + new * t.base(self.seen[words])) / (STRENGTH + t.customers - own + more)


def seatings(hashes: np.ndarray, before: np.ndarray, after: np.ndarray, total: np.ndarray, rounds: list[Round]) -> list[np.ndarray]:
    """Tables of each pair (used ``total`` times in training) at the start, and as drawn after each round.

    A pair starts with one table. Its own tables are taken out of the totals before it is seated again. What other tasks
    seat in the same round counts from the next round on.
    """
    tables, drawn = (total > 0).astype(np.float64), np.flatnonzero(total > 1)
    out, b, a = [tables], before[drawn], after[drawn]
    for number, r in enumerate(rounds):
        own = tables[drawn]
        left, d = STRENGTH + r.totals.discount * (r.opened[b] - own), r.totals.discount
        weight = lambda i, j: (left[i] + d * j) * r.parent(a[i], own[i], j)
        tables = tables.copy()
        tables[drawn] = draw_tables(total[drawn], weight, d, hashes[drawn], number)
        out.append(tables)
    return out


def probabilities(before: np.ndarray, after: np.ndarray, total: np.ndarray, tables: list[np.ndarray], rounds: list[Round]) -> np.ndarray:
    """Probability of each pair's second word after the first, averaged over the samples."""
    out = np.zeros(len(before))
    for t, r in list(zip(tables, rounds))[-SAMPLES:]:
        left = STRENGTH + r.totals.discount * r.opened[before]
        out += (total - r.totals.discount * t + left * r.parent(after)) / (STRENGTH + r.seen[before])
    return out / SAMPLES


def _count_pairs(table: pa.Table) -> pa.Table:
    """For each pair of a bucket its uses in all rows, twice, plus 1 in the first row that trains on it."""
    rows, parts = _received(table, "row")
    hashes, uses = np.concatenate([_hashes(p[0]) for p in parts]), np.concatenate([p[1] for p in parts])
    keys, key = np.unique(hashes, return_inverse=True)
    total, training = np.bincount(key, uses).astype(np.int64), np.flatnonzero(uses)
    first = np.full(len(keys), -1)
    first[key[training][::-1]] = training[::-1]  # of several places the one set last stays
    marked = 2 * total[key]
    marked[first[first >= 0]] += 1
    data = [packed(part) for part in np.split(marked, np.cumsum([len(p[0]) for p in parts])[:-1])]
    sums = [[int((total == 1).sum()), int((total == 2).sum())]] + [None] * (len(rows) - 1)
    return pa.table([pa.array(rows, pa.int64()), table.column("bucket"), pa.array(data, pa.binary()), pa.array(sums, pa.list_(pa.int64()))],
                    ["row", "bucket", "data", "sums"])


def _sums(df: DataFrame, size: int) -> list[int]:
    return [x or 0 for x in df.agg(*[F.sum(F.get("sums", F.lit(k))) for k in range(size)]).first()]


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


def _parent_round(number: int, totals: Totals | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Seat the parent's customers of one bucket of words, and tell each row what became of its words."""
    def seat(table: pa.Table, of_rows: pa.Table) -> pa.Table:
        rows, parts = _received(table, "row")
        gaps, uses = zip(*_received(of_rows, "row")[1])
        words, word = np.unique(np.concatenate([_hashes(g) for g in gaps]), return_inverse=True)
        summed = lambda values: np.bincount(word, np.concatenate(values)).astype(np.int64)
        seen, opened, served = summed(uses), summed([p[0] for p in parts]), summed([p[1] for p in parts])
        above = np.zeros(len(words), np.int64)
        above[word] = np.concatenate([p[2] for p in parts])  # all rows have the same number for a word
        if totals is None:
            above = (served > 0).astype(np.int64)
        else:
            left, base, d = STRENGTH + totals.parent_discount * (totals.tables - above), totals.base(seen), totals.parent_discount
            above = draw_tables(served, lambda i, j: (left[i] + d * j) * base[i], d, words, 1000 + number).astype(np.int64)
        ends = np.cumsum([len(g) for g in gaps])[:-1]
        data = [packed(seen[w], opened[w], served[w], above[w]) for w in np.split(word, ends)]
        sums = [seen.sum(), (seen > 0).sum(), served.sum(), above.sum(), (served == 1).sum(), (served == 2).sum()]
        return pa.table([pa.array(rows, pa.int64()), table.column("bucket"), pa.array(data, pa.binary()),
                         pa.array([list(map(int, sums))] + [None] * (len(rows) - 1), pa.list_(pa.int64()))], ["row", "bucket", "data", "sums"])
    return seat


def _rounds(news: pa.Table, totals: list[Totals]) -> list[Round]:
    """The rounds so far, from the messages of all buckets."""
    out = []
    for number, total in enumerate(totals):
        parts = _received(news.filter(pc.equal(news.column("round"), number)), "bucket")[1]
        out.append(Round(*(np.concatenate(c) for c in zip(*parts)), total))
    return out


def _own_pairs(texts: pa.Table, counted: pa.Table) -> pa.Table:
    """The row's words with their uses, and the pairs that this row seats for all; pairs used once only as sums."""
    t = Texts(texts.column("texts")[0].as_py())
    marked = np.concatenate([p[0] for p in _received(counted, "bucket")[1]])
    own, total, size = marked % 2 == 1, marked // 2, len(t.words)
    once, more = own & (total == 1), own & (total > 1)
    data = packed(_gaps(t.words), t.uses(t.tokens, size), np.bincount(t.before[once], minlength=size), np.bincount(t.after[once], minlength=size),
                  t.before[more], t.after[more], total[more])
    return pa.table([texts.column("row"), pa.array([data], pa.binary())], ["row", "pairs"])


def _report(buckets: int, totals: list[Totals]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Seat a row's own pairs given all rounds so far, and send the sums for each word to the word's bucket."""
    def report(pairs: pa.Table, news: pa.Table) -> pa.Table:
        gaps, _, opened, served, before, after, total = unpacked(pairs.column("pairs")[0].as_py())
        words, rounds, size = _hashes(gaps), _rounds(news, totals), len(gaps)
        tables = seatings(pair_hashes(words, before, after), before, after, total, rounds)[-1]
        opened, served = opened + np.bincount(before, tables, size), served + np.bincount(after, tables, size)
        above = rounds[-1].above if rounds else np.zeros(size)
        return _messages(pairs.column("row")[0].as_py(), words, buckets, opened, served, above, known=True)
    return report


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from all rows that are not ``held_out``, and scores all. Tokens are the words and
    one end; a NULL text is empty and has the end only. The context of a token is the word before
    it. ``score`` is the log10 probability of the tokens, ``base_score`` that
    under add-one counts; for both, all words that training lacks are one and the same word. ``n_known``
    counts tokens that training has. Repeated rows are scored alike and count as often as they
    occur. Other columns are not read; an empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held_out"), text.cast("binary").alias("text"))
    tokens = rows.transform(in_tasks, _tokens, "doc_ids array<long>, size long, texts binary")
    texts = saved_by(tokens.withColumn("row", F.monotonically_increasing_id()), "row", "texts")
    buckets = (texts.agg(F.sum("size")).first()[0] or 0) // TOKENS_PER_BUCKET + 1

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in zip(batch.column("row").to_pylist(), batch.column("texts").to_pylist()):
                t = Texts(data)
                yield from _messages(row, t.hashes, buckets, t.uses(t.pair, len(t.hashes))).to_batches()

    answer = MESSAGE + ", sums array<long>"
    counted = saved_by(texts.select("row", "texts").mapInArrow(send_pairs, MESSAGE).groupBy("bucket").applyInArrow(_count_pairs, answer), "row", "pair-counts")
    discount = _discount(*_sums(counted, 2))
    to_row = lambda df, number: df.select(F.col("row").alias("of_row"), "bucket", "data", F.lit(number).alias("round"))
    counts = to_row(counted, -1)
    own = texts.select("row", "texts").groupBy("row").cogroup(counts.groupBy("of_row")).applyInArrow(_own_pairs, "row long, pairs binary")
    pairs = saved_by(own, "row", "own-pairs")

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in zip(batch.column("row").to_pylist(), batch.column("pairs").to_pylist()):
                gaps, uses = unpacked(data)[:2]
                yield from _messages(row, _hashes(gaps), buckets, uses).to_batches()

    words = saved_by(pairs.mapInArrow(send_words, MESSAGE), "bucket", "words")
    news, totals = counts.limit(0), []
    for number in range(BURN_IN + SAMPLES + 1):
        sent = pairs.groupBy("row").cogroup(news.groupBy("of_row")).applyInArrow(_report(buckets, list(totals)), MESSAGE)
        seat = _parent_round(number, totals[-1] if totals else None)
        seated = saved_by(sent.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(seat, answer), "row", "seats")
        *sums, once, twice = _sums(seated, 6)
        totals.append(Totals(*sums, discount, totals[0].parent_discount if totals else _discount(once, twice)))
        news = news.unionByName(to_row(seated, number))

    def score(texts: pa.Table, news: pa.Table) -> pa.Table:
        t, rounds = Texts(texts.column("texts")[0].as_py()), _rounds(news, totals)
        counts = news.filter(pc.equal(news.column("round"), -1))
        total = np.concatenate([p[0] for p in _received(counts, "bucket")[1]]) // 2
        tables = seatings(t.hashes, t.before, t.after, total, rounds[:-1])
        logs = np.log10(probabilities(t.before, t.after, total, tables, rounds))
        seen, last = rounds[-1].seen, totals[-1]
        base = np.log10((seen + 1) / (last.trained + last.known + 1))
        starts = np.cumsum(t.lengths) - t.lengths
        known, base_score, score = (np.add.reduceat(v, starts) for v in ((seen > 0).astype(np.int64)[t.tokens], base[t.tokens], logs[t.pair]))
        return pa.table([texts.column("doc_ids").combine_chunks().flatten(), t.held_out == 1, t.lengths, known, np.full(len(starts), last.trained), base_score, score],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = texts.drop("size").groupBy("row").cogroup(news.unionByName(counts).groupBy("of_row")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a word model trained on six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), fold_of("doc_id", 7) == 2)
