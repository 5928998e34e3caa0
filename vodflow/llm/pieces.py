"""Encoding and decoding with merge-type subword models, by a table of each prefix's last token."""

from __future__ import annotations

import os
import re
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from vodflow.llm.tables import add_in_tasks, text_or_empty
from vodflow.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS, CACHED_PAIRS = 250_000, 500_000
CACHED_LENGTH = 64  # characters; so the cached words take some 100 MB at most


class PieceModel:
    """Encoder and decoder of one merge-type model: pieces with scores, and a byte piece for each byte.

    Merging always joins the adjacent pieces whose union has the highest score, the leftmost first.
    The result ends, for every prefix of a text, in one certain piece: of the pieces that match at the
    end of the prefix it is the only one that is compatible with the last piece of the prefix before
    it. Two pieces are compatible if merging their joined text gives back just these two. So one
    pass over the matches of an automaton fills a table of last pieces, and the pieces of the whole
    text are read from the table backwards.
    """

    def __init__(self, content: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.end_id = model.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode("utf-8"))
        # No merge crosses a place where a space follows another character, if no piece does.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.split: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all pieces in a word; decoding does without it."""
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def _merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Pieces of a short text by merging pair after pair, and the two pieces merged last."""
        parts, last = list(text), None
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            last = parts[-at], parts[1 - at]
            parts[-at:2 - at] = ["".join(last)]
        return parts, last

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """What ``piece`` is merged from in the end; None if it is one character or merging never gives it."""
        if piece not in self.split:
            parts, last = self._merged(piece)
            self.split[piece] = last if parts == [piece] else None
        return self.split[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives back just these two.

        Merges are undone from the last to the first, which shows every pair of pieces that met at the
        border. The two pieces are compatible if none of those would have merged before its part grew.
        """
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        if any(len(p) > 1 and not self._halves(p) for p in (left, right)):
            fits = False
        elif 2 * SPACE in left + right:  # runs of spaces share one score, so only merging tells
            fits = self._merged(left + right)[0] == [p for p in (left, right) if p]
        else:
            fits = not left or self._border_holds(left, right)
        self.pairs[left, right] = fits
        return fits

    def _border_holds(self, left: str, right: str) -> bool:
        scores, least, even = self.scores, -np.inf, True
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > least or even and joined == least):
                return False
            of_left = scores[left] if len(left) > 1 else np.inf
            of_right = scores[right] if len(right) > 1 else np.inf
            if of_left == of_right == np.inf:
                return True
            if of_left < of_right:
                least, even, left = of_left, False, self._halves(left)[1]
            else:  # of equal merges the left one comes first
                least, even, right = of_right, True, self._halves(right)[0]

    def _word(self, word: str) -> bytes:
        """Ids of one word as 32-bit integers."""
        last: list[str | None] = [""] + [None] * len(word)
        known = self.pairs.get
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - len(piece)] or ""  # none after a character without a piece: nothing merges with it
                fits = known((before, piece))
                if self._compatible(before, piece) if fits is None else fits:
                    last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8"))]
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, then the end id. An empty text has the end id only."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known, own = self.known, set(words)
        new = own.difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known = self.known = {word: known[word] for word in own.intersection(known)}
        for word in new:
            known[word] = self._word(word)
        ids = np.frombuffer(b"".join([*map(known.__getitem__, words), np.array([self.end_id], "<i4").tobytes()]), "<i4")
        for word in new:
            if len(word) > CACHED_LENGTH:  # rarely comes again, and may be a whole text without blanks
                del known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids. Control ids have none; a byte that is no valid UTF-8 becomes U+FFFD."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).removeprefix(b" ")
        return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    """The model of a worker process, which its tasks share."""
    return PieceModel(content)


def _broadcast_model(docs: DataFrame, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``ids`` (underscores in front if taken): the text's piece ids and the end id.

    A NULL text counts as empty and has the end id only. Characters without a piece become one id for
    each UTF-8 byte. Other columns pass unchanged; an empty table gives no rows. The model file
    (below 1 MB) is read on the driver and sent along with the tasks.
    """
    shared = _broadcast_model(docs, model_file)

    def start():
        model = _model(shared.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            encoded = [model.encode(text or "") for text in texts.to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype("i4")
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded)))]
        return encode

    return add_in_tasks(docs, text_col, {"ids": ArrayType(IntegerType())}, start)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded`` (underscores in front if taken): the text of its ids.

    NULL or no ids give empty text. Other columns pass unchanged.
    """
    shared = _broadcast_model(encoded, model_file)

    def start():
        model = _model(shared.value)
        return lambda lists: [pa.array([model.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else ""
                                        for ids in lists], pa.string())]

    return add_in_tasks(encoded, ids_col, {"decoded": StringType()}, start)


def document_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    The model lies in ``tokenizer_folder``, or in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, folder, "documents").select("doc_id", text_or_empty("text").alias("text"))
    decoded = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
