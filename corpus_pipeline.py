"""A training corpus from raw documents: filtered, deduplicated, free of benchmark passages, and encoded.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``docs`` is what the stage before has
kept; ``folder`` holds the tables that go with the documents (labels, benchmark). All stages but the
last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.llm.decontaminate import mark_contamination
from vodflow.llm.line_dedup import dedup_lines
from vodflow.llm.near_dedup import near_duplicates
from vodflow.llm.pieces import MODEL_FILE, decode_pieces, encode_pieces
from vodflow.llm.quality import fit_on_documents, score_quality
from vodflow.llm.tables import saved, without
from vodflow.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least LEAST_QUALITY, by a model of the folder's labels."""
    scored = score_quality(docs, fit_on_documents(spark, folder, docs))
    return scored.where(F.col(scored.columns[-1]) >= LEAST_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that three or more of them share, except in the one with the largest id."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % the same; all documents without words.

    The one with the smallest id stays, then that with the smallest text hash; NULL ids come last. Of rows
    that repeat both, the one whose other columns are smallest stays.
    """
    near = near_duplicates(docs, width=5, percent=80).where("component IS NOT NULL")
    copies = near.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    copies = saved(copies.withColumn("place", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")), "near-copies")
    first = copies.groupBy("component").agg(F.min("place").alias("first"))
    stays = F.col("place").eqNullSafe(F.col("first"))
    marked = copies.join(first, "component").withColumn("stays", stays)
    repeated = without(docs, marked.where("stays AND n > 1"), how="left_semi")
    one = repeated.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return without(docs, marked.where("NOT stays OR n > 1")).unionByName(one.select("row.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return without(docs, marked.where(F.col("n_hit") > 0))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their piece ids, and the text that these decode to in place of the original."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    return decoded.select("doc_id", F.col("decoded").alias("text"), "lang", "source", "n_chars", "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
