"""Benchmark passages in a corpus, by a prefix-filtered set join with exact verification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vodflow.llm.tables import saved, text_or_empty
from vodflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows broadcast at once. Each holds a few dozen words, so this bounds the broadcast to some 100 MB
# however long the benchmark is; more windows are joined in further passes.
WINDOWS_PER_PASS = 200_000


def words_of(text_col: str) -> Column:
    """Words of digits, letters and any non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text_or_empty(text_col), UPPER, LOWER), SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (wid, words, length, token, place) and their items (wid, item).

    A window is ``width`` consecutive words of an item, or all words of a shorter one. Its words are
    ordered by rarity over the benchmark, longer words first among equals. A text that has a window has all of its
    words, so the first in that order (``token``, at ``place`` in the window) is all the prefix a join needs.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(text_col).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (width - 1), F.lit(1)))
    cut = (items.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
           .select("item", F.slice("all", F.col("start"), F.lit(width)).alias("words")))
    cut = saved(cut.distinct(), "benchmark-windows")
    windows = saved(cut.select("words").distinct().withColumn("wid", F.monotonically_increasing_id()), "distinct-windows")
    places = windows.select("wid", F.posexplode("words").alias("place", "token"))
    rarity = places.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    first = places.join(rarity, "token").groupBy("wid").agg(
        F.min(F.struct("uses", (-F.length("token")).alias("shorter"), "token", "place")).alias("first"))
    windows = windows.join(first, "wid").select(
        "wid", "words", F.size("words").alias("length"), "first.token", "first.place")
    return saved(windows, "window-prefixes"), windows.join(cut, "words").select("wid", "item")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10,
                       windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """One row per row of ``docs``: id, text_hash, n_words, n_hit (words inside a benchmark window) and items.

    ``items`` lists, in order, the ids of benchmark items with a window in the text. A NULL or empty
    text has no words and no hits; items without words match nothing; equal windows of several
    items count for each. Rows that repeat id and text get equal results. Other columns are not read.

    Each word of a text is a candidate only where it is the rarest word of a window; the window
    must then fit between the text's ends at that position and equal the words there.
    """
    windows, of_items = benchmark_windows(benchmark, item_id_col, item_text_col, width)
    passes = max(1, -(-windows.count() // windows_per_pass))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
                        words_of(text_col).alias("text_words"))
    # The first element stands for the row itself; no window starts with an empty word.
    spread = texts.select("id", "text_hash", "text_words",
                          F.posexplode(F.concat(F.array(F.lit("")), F.col("text_words"))).alias("at", "word"))

    def hits(k: int) -> DataFrame:
        some = F.broadcast(windows.where(F.pmod(F.col("wid"), F.lit(passes)) == k))
        start = F.col("at") - F.col("place")
        same = ((F.col("word") == F.col("token")) & (start >= 1) & (start + F.col("length") - 1 <= F.size("text_words"))
                & (F.slice("text_words", F.greatest(start, F.lit(1)), F.col("length")) == F.col("words")))
        own = (F.col("at") == 0) & F.lit(k == 0)
        return (spread.join(some, same, "left").where(F.col("wid").isNotNull() | own)
                .select("id", "text_hash", F.size("text_words").alias("n_words"), own.alias("own"), "wid",
                        F.when(F.col("wid").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("span")))

    found = reduce(DataFrame.unionByName, [hits(k) for k in range(passes)])
    per_text = found.groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if("own").alias("copies"),
        F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("wid").alias("wids"))
    per_text = saved(per_text, "window-hits")
    items = (per_text.select("id", "text_hash", F.explode("wids").alias("wid")).join(of_items, "wid")
             .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
             .select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "items"))
    joined = per_text.join(items, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select(F.col("id").alias(id_col), "text_hash", "n_words", _covered("spans").alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def _covered(spans: str) -> Column:
    """Positions inside any of the sorted [start, end) spans."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, state, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("n")), lambda s: s["n"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages, and the items they come from."""
    marked = mark_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
