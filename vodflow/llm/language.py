"""Language of a text, by interpolated Kneser-Ney character models in sorted hash arrays."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from vodflow.llm.tables import add_in_tasks, fold_of, in_tasks
from vodflow.sources.tables import read_table

ORDER, DISCOUNT = 4, 0.75
SPACE = ord(" ")
UNKNOWN = "und"
# Characters handled at once, so that the arrays stay in the processor's cache.
PIECE = 1 << 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, and else a space."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(sys.maxunicode + 1)], np.uint32)


def _strings(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ORDER characters up to each letter and each end of a word, and how many of these each text has.

    A string is a column of the array. All that stands before the word is replaced by spaces. Texts come
    in pieces of PIECE characters, so a text can have strings in several pieces.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = _letters()[np.frombuffer(f"{' ' * (ORDER - 1)}{' '.join(lowered)} ".encode("utf-32-le"), "<u4")]
    ends = np.cumsum([len(text) + 1 for text in lowered]) + ORDER - 1
    for first in range(ORDER - 1, len(codes), PIECE):
        last = min(first + PIECE, len(codes))
        chars = [codes[first:last], codes[first - 1:last - 1]]
        for back in range(2, ORDER):
            chars.append(np.where(chars[-1] == SPACE, np.uint32(SPACE), codes[first - back:last - back]))
        counted = np.flatnonzero((chars[0] != SPACE) | (chars[1] != SPACE))
        yield np.stack([c[counted] for c in reversed(chars)]), np.diff(np.searchsorted(counted + first, ends), prepend=0)


def _hashes(strings: np.ndarray) -> np.ndarray:
    out = np.full(strings.shape[1], len(strings), np.uint64)
    for chars in strings:
        out += chars
        out *= MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


class HashedRows:
    """Rows of numbers in the order of their strings' hashes, with the first place of each run of leading bits."""

    def __init__(self, strings: np.ndarray, rows: np.ndarray) -> None:
        hashes = _hashes(strings)
        order, bits = np.argsort(hashes), len(hashes).bit_length() + 2
        self.hashes = np.append(hashes[order], np.uint64(2 ** 64 - 1))
        self.rows = np.concatenate([rows[order], np.zeros((1, rows.shape[1]))]).astype(np.float32)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each string is there, and its place."""
        wanted = _hashes(strings)
        at = self.starts[wanted >> self.shift]
        before = np.flatnonzero(self.hashes[at] < wanted)
        while len(before):
            at[before] += 1
            before = before[self.hashes[at[before]] < wanted[before]]
        return self.hashes[at] == wanted, at


@dataclass
class CharModels:
    """Character models of several languages over shared sorted arrays of hashes.

    ``grams[k]`` holds, for each language, the bits that the last of k+1 characters takes after the
    others; ``contexts[k]`` the bits it takes to leave k characters for the shorter context. Strings
    that training lacks in all languages are not stored, as their bits follow from shorter ones.
    """

    languages: list[str]
    alphabet: int
    grams: list[HashedRows] = field(default_factory=list)
    contexts: list[HashedRows] = field(default_factory=list)
    sharpness: float = 50.0
    highest_entropy: float = float("inf")

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> CharModels:
        """``counts``: for each language, how often each string of ORDER characters occurs."""
        languages = sorted(counts)
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(ORDER)]
        contexts: list[dict[str, np.ndarray]] = [{} for _ in range(ORDER)]
        for column, language in enumerate(languages):
            level = counts[language]
            for k in range(ORDER - 1, -1, -1):
                total, kinds = Counter(), Counter()
                for gram, n in level.items():
                    total[gram[:-1]] += n
                    kinds[gram[:-1]] += 1
                for gram, n in level.items():
                    row = grams[k].setdefault(gram, np.zeros(len(languages)))
                    row[column] = max(n - DISCOUNT, 0) / total[gram[:-1]]
                for context, n in total.items():
                    row = contexts[k].setdefault(context, np.ones(len(languages)))
                    row[column] = DISCOUNT * kinds[context] / n
                level = Counter(gram[1:] for gram in level)  # in how many contexts the shorter string occurs
        models = cls(languages, len(grams[0]) + 1)
        for k in range(ORDER if languages else 0):
            models.contexts.append(HashedRows(_columns(contexts[k], k), -np.log2(list(contexts[k].values()))))
            strings = _columns(grams[k], k + 1)
            models.grams.append(HashedRows(strings, -np.log2(list(grams[k].values()) + 2.0 ** -models._shorter(strings))))
        return models

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """For each string, the bits its last character takes in each language."""
        if not len(strings):
            return np.full((strings.shape[1], len(self.languages)), np.log2(self.alphabet), np.float32)
        table = self.grams[len(strings) - 1]
        known, at = table.find(strings)
        out, unknown = table.rows[at], np.flatnonzero(~known)
        if len(unknown):
            out[unknown] = self._shorter(strings[:, unknown])
        return out

    def _shorter(self, strings: np.ndarray) -> np.ndarray:
        """The bits by way of the shorter context."""
        table = self.contexts[len(strings) - 1]
        known, at = table.find(strings[:-1])
        return np.where(known[:, None], table.rows[at], 0) + self.bits(strings[1:])

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character of each text in each language, and which texts have letters; the others take 0."""
        bits, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for strings, counts in _strings(texts):
            some = np.flatnonzero(counts)
            if len(some):
                starts = (np.cumsum(counts) - counts)[some]
                bits[some] += np.add.reduceat(self.bits(strings), starts, axis=0, dtype=np.float64)
                sizes += counts
        return bits / np.maximum(sizes, 1)[:, None], sizes > 0


def _columns(strings: dict[str, np.ndarray], width: int) -> np.ndarray:
    return np.array([[ord(c) for c in s] for s in strings], np.uint32).reshape(len(strings), width).T


def _sample(docs: DataFrame, lang_col: str, text_col: str, per_language: int, salt: int) -> DataFrame:
    """About ``per_language`` rows of each language at most, chosen by a hash of their text."""
    sizes = docs.groupBy(lang_col).count().withColumnRenamed("count", "rows_of_language")
    share = F.pmod(F.xxhash64(F.lit(salt), F.col(text_col)), F.lit(1 << 20)) / float(1 << 20)
    # one row for each language, of which the models hold whole columns in every task
    return docs.join(F.broadcast(sizes), lang_col).where(share * F.col("rows_of_language") < per_language)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = 2_000) -> CharModels:
    """Train from rows with a language; rows without one, or without letters, are left out.

    ``rows_per_language`` bounds the training sample, and with it the size of the models, which are
    sent to every task. A second sample of a tenth of that sets the sharpness that turns entropies
    into probabilities, and the entropy above which a text is in none of the languages.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for strings, _ in _strings(own):
                    _, at, n = np.unique(_hashes(strings), return_index=True, return_counts=True)
                    grams = np.ascontiguousarray(strings[:, at].T).view(f"<U{ORDER}").ravel()
                    yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(grams.tolist(), pa.string()),
                                           pa.array(n, pa.int64())], ["lang", "gram", "n"])

    sample = _sample(known, lang_col, text_col, rows_per_language, 1).select(lang_col, text_col)
    counts: dict[str, dict[str, int]] = {}
    counted = sample.transform(in_tasks, count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n"))
    for lang, gram, n in counted.collect():  # strings of ORDER characters in the bounded sample
        counts.setdefault(lang, {})[gram] = n
    models = CharModels.fit(counts)
    if counts:
        _calibrate(models, _sample(known, lang_col, text_col, max(20, rows_per_language // 10), 2), text_col, lang_col)
    return models


def _calibrate(models: CharModels, sample: DataFrame, text_col: str, lang_col: str) -> None:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, lettered = models.entropies(batch.column(1).to_pylist())
            pairs = [(lang, e) for lang, e, some in zip(batch.column(0).to_pylist(), entropies.tolist(), lettered) if some]
            yield pa.record_batch([pa.array([p[0] for p in pairs], pa.string()),
                                   pa.array([p[1] for p in pairs], pa.list_(pa.float64()))], ["lang", "entropies"])

    rows = [r for r in sample.select(lang_col, text_col).transform(in_tasks, read, "lang string, entropies array<double>").collect()
            if r.lang in models.languages]
    if rows:
        entropies, right = np.array([r.entropies for r in rows]), [models.languages.index(r.lang) for r in rows]
        of_right = entropies[np.arange(len(rows)), right]

        def loss(sharpness: float) -> float:
            return float(np.mean(np.log(np.exp(-sharpness * (entropies - of_right[:, None])).sum(axis=1).clip(max=1e300))))

        models.sharpness = min((2.0 ** k for k in range(-1, 8)), key=loss)
        models.highest_entropy = float(np.quantile(of_right, 0.999) * 1.25)


def predict_languages(docs: DataFrame, models: CharModels, text_col: str = "text") -> DataFrame:
    """``docs`` plus lang_pred, score and rejected (underscores in front if taken).

    The prediction is the language in which the text takes the fewest bits a character, the first in
    alphabetical order among equals. ``score`` is its calibrated probability among the languages.
    ``rejected`` marks texts that take more bits than texts of the languages do, which are probably in
    another one. A text that is NULL or has no letter gives ``und`` with score 0 and is rejected.
    All other columns pass unchanged; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        models = shared.value

        def predict(texts: pa.Array) -> list[pa.Array]:
            if not models.languages:
                return [pa.array([value] * len(texts), kind) for value, kind in
                        ((UNKNOWN, pa.string()), (0.0, pa.float64()), (True, pa.bool_()))]
            entropies, lettered = models.entropies(texts.to_pylist())
            best, least = entropies.argmin(axis=1), entropies.min(axis=1)
            score = 1 / np.exp(-models.sharpness * (entropies - least[:, None])).sum(axis=1)
            names = [models.languages[k] if some else UNKNOWN for k, some in zip(best, lettered)]
            return [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0)),
                    pa.array(~lettered | (least > models.highest_entropy))]
        return predict

    return add_in_tasks(docs, text_col, {"lang_pred": StringType(), "score": DoubleType(), "rejected": BooleanType()}, start)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    models = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), models).drop("text")
