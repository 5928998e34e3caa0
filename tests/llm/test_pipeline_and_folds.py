"""Every pipeline stage on odd rows, the held-out folds, and the memory of the piece cache. Texts are made up."""

import os
import random
import sys
import zlib

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import SCHEMA, odd_texts

import corpus_pipeline
from vodflow.llm import pieces
from vodflow.llm.tables import fold_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents (NULLs, repeated rows), labels and a benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rnd = random.Random(8)
    item = " ".join(f"q{rnd.randint(0, 500)}" for _ in range(14))
    good = [" ".join(f"word{rnd.randint(0, 900)}" for _ in range(rnd.randint(30, 90))) + "." for _ in range(60)]
    texts = odd_texts() + good + [good[3] + " more", "before " + item.upper() + " after", good[5]]
    docs = [(k, t, "en", "s", None if t is None else len(t)) for k, t in enumerate(texts)] + [(None, None, None, None, None), (5, texts[5], "en", "s", len(texts[5]))]
    labels = [(k, int(t in good), 0) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, item


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_and_no_rows(spark, tables, name, stage):
    if not os.environ.get("TOKENIZER_DIR") and stage is corpus_pipeline.encode_documents:
        pytest.skip("TOKENIZER_DIR is not set")
    folder, rows, item = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs, folder)
    texts = {r.doc_id: r.text for r in got.collect()}
    count = len(rows)
    if stage is corpus_pipeline.keep_good_documents:
        assert all(i in texts for i, t, *_ in rows if t and t.endswith(".") and len(t) > 200)
    elif stage is corpus_pipeline.drop_repeated_lines:
        assert got.count() == count
    elif stage is corpus_pipeline.keep_one_near_copy:
        words = [t for t in texts.values() if t and len(t.split()) > 20]
        assert len(words) == len(set(words)) and None in texts.values()
    elif stage is corpus_pipeline.drop_benchmark_passages:
        assert got.count() == count - 1 and not any(item in (t or "").lower() for t in texts.values())
    else:
        assert got.count() == count and {"ids", "text"} <= set(got.columns)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_folds_are_a_crc32_of_the_id(spark):
    rows = spark.range(-3, 300).select("id", *[fold_of("id", n).alias(str(n)) for n in (4, 5, 7)]).collect()
    assert all(r[str(n)] == zlib.crc32(str(r.id).encode()) % n for r in rows for n in (4, 5, 7))


def test_long_words_do_not_stay_in_memory():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    file = os.path.join(folder, pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    with open(file, "rb") as f:
        model = pieces.PieceModel(f.read())
    rnd = random.Random(6)
    for _ in range(300):
        text = "".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(500))
        assert model.encode(text).tolist() == library.encode(text) + [library.eos_id()]
    assert sum(len(word) + len(ids) for word, ids in model.known.items()) < 10_000
