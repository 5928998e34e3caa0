"""Text quality by a sparse rule ensemble: tree paths over statistics, weighted by lasso logistic regression."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from vodflow.llm.tables import add_in_tasks, fold_of, free_name
from vodflow.sources.tables import read_table

STATISTICS = ["log_words", "word_length", "symbols", "capitals", "digits", "marks", "repeats", "distinct", "top_word", "lone_symbols"]
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b".,;:!?'\"()-"
# ASCII that running prose hardly has
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"

Condition = tuple[str, bool, float]  # statistic, whether it must be above, threshold


def statistics_of(text: str) -> list[float]:
    """Shares and means that tell prose from junk; all are 0 for a text without words."""
    data, words = text.encode("utf-8"), text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, n = len(data), len(words)
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    counts = Counter(words)
    return [float(n.bit_length()), len(text) / n, share(SYMBOLS), share(CAPITALS), share(DIGITS), share(MARKS),
            sum(map(eq, words, words[1:])) / n, len(counts) / n, max(counts.values()) / n,
            sum(counts[chr(c)] for c in SYMBOLS) / n]


def add_statistics(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` plus its text statistics, and the names these got. A NULL text counts as empty."""
    def start():
        def measure(texts: pa.Array) -> list[pa.Array]:
            rows = [statistics_of(text or "") for text in texts.to_pylist()]
            return [pa.array(column, pa.float64()) for column in zip(*rows)]
        return measure

    names = [free_name(docs, name) for name in STATISTICS]
    return add_in_tasks(docs, text_col, dict.fromkeys(STATISTICS, DoubleType()), start), names


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """All paths from a root to a later node, from Spark's description of a tree ensemble."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[Condition] = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1]) - 4
            path[depth:] = [(STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
            tightest = {}
            for name, above, threshold in path:
                best = max if above else min
                tightest[name, above] = best(threshold, tightest.get((name, above), threshold))
            rules[tuple(sorted((name, above, t) for (name, above), t in tightest.items()))] = None
    return list(rules)


@dataclass
class RuleModel:
    """Weighted conjunctive rules; ``score`` is a plain column expression over the statistics."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self, names: dict[str, str]) -> Column:
        total = reduce(lambda s, rule: s + F.when(holds(rule[1], names), rule[0]).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], names: dict[str, str]) -> Column:
    return reduce(and_, [F.col(names[n]) > t if above else F.col(names[n]) <= t for n, above, t in rule])


def fit_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample_rows: int = 20_000,
              trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn which texts have label 1 rather than 0; rows with a NULL label are left out.

    At most about ``sample_rows`` rows, chosen by a hash of their text, are used. The paths of a small random forest
    become rules; lasso logistic regression gives most of them weight 0, and these are dropped. With
    labels of one kind only, the model is a constant near that label (0.05 or 0.95); with none, it is 0.5.
    """
    known = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("double").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0.0: -3.0, 1.0: 3.0}.get(next(iter(counts), None), 0.0), [])
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample, _ = add_statistics(known.where(share * sum(counts.values()) < sample_rows))
    sample = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(sample.drop("text")).checkpoint()
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, seed=7).fit(sample)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(0.0, [])
    same = {name: name for name in STATISTICS}
    held = sample.select("label", array_to_vector(F.array(*[holds(r, same).cast("double") for r in rules])).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    return RuleModel(lasso.intercept, [(w, r) for w, r in zip(lasso.coefficients.toArray().tolist(), rules) if w])


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (underscores in front if taken): the probability of label 1, from 0 to 1.

    Only the text counts. NULL and empty texts get the score of a text without words. Other columns pass
    unchanged; an empty table gives no rows.
    """
    measured, names = add_statistics(docs, text_col)
    return measured.select(*[F.col(f"`{c}`") for c in docs.columns],
                           model.score(dict(zip(STATISTICS, names))).alias(free_name(docs, "score")))


def fit_on_documents(spark: SparkSession, folder: str, docs: DataFrame) -> RuleModel:
    """The quality model of a data folder: its labels on ``docs``, without the fold held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    return fit_rules(docs.where(fold_of("doc_id", 5) != 0).select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text"), fit_on_documents(spark, folder, docs))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
