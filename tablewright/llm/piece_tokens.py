"""SentencePiece BPE tokens from a table of each prefix's last token, and text back from tokens.

The encoding of a prefix ends in exactly one token, and what stands before that token is the
encoding of a shorter prefix. So one pass over a word fills a table with the last token of every
prefix: an automaton lists the vocabulary entries that end at a character, and the entry that may
follow the last token before it is the right one. Walking back through the table gives the ids.

Whether one token may follow another is decided by replaying both tokens' merges side by side: they
stay apart unless a merge across their border comes first. Results are remembered per pair.

Vocabulary entries hold a space mark only at their start, so words are encoded one by one, and
frequent words once per Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.text_batches import text_ranges
from tablewright.sources.tables import read_table

SPACE = "▁"
REMEMBERED_WORDS = 400_000  # per Python worker, at about 250 bytes each
REMEMBERED_PAIRS = 2_000_000
_SPACED = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceEncoder(dict):
    """Maps a word (without its first space mark) to its ids as little-endian 32-bit integers."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte,
                   self.processor.is_unused)
        self._piece, self._score = {}, {}
        self._ends = ahocorasick.Automaton()
        for token in range(self.processor.vocab_size()):
            if not any(kind(token) for kind in special):
                piece = self.processor.id_to_piece(token)
                self._piece[token] = piece
                self._score[piece] = self.processor.get_score(token)
                self._ends.add_word(piece, (len(piece), token))
        self._ends.make_automaton()
        self._bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._merged: dict[int, tuple | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}

    def _merges(self, token: int) -> tuple[list, list] | None:
        """The merges that build a token from characters, in order: (score, symbol at the edge) for
        its last and for its first symbol. None if merging its text gives something else."""
        if token not in self._merged:
            symbols = list(self._piece[token])
            last, first = [(None, symbols[-1])], [(None, symbols[0])]
            while len(symbols) > 1:
                options = [(-self._score[a + b], i) for i, (a, b)
                           in enumerate(zip(symbols, symbols[1:])) if a + b in self._score]
                if not options:
                    break
                cost, i = min(options)
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
                last.append((-cost, symbols[-1]))
                first.append((-cost, symbols[0]))
            self._merged[token] = (last, first) if len(symbols) == 1 else None
        return self._merged[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joint text gives just these two tokens."""
        before, after = self._merges(left), self._merges(right)
        if before is None or after is None:
            return False
        before, after, i, j = before[0], after[1], 0, 0
        never = float("-inf")
        while True:
            across = self._score.get(before[i][1] + after[j][1], never)
            next_left = before[i + 1][0] if i + 1 < len(before) else never
            next_right = after[j + 1][0] if j + 1 < len(after) else never
            best = max(across, next_left, next_right)
            if best == never:
                return True
            if next_left == best:  # of equal scores, the leftmost merge comes first
                i += 1
            elif across == best:
                return False
            else:
                j += 1

    def _follows(self, left: int | None, right: int) -> bool:
        if left is None:  # a character outside the vocabulary merges with nothing
            return self._merges(right) is not None
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= REMEMBERED_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = self._stay_apart(left, right)
        return known

    def ids(self, text: str) -> list[int]:
        """Ids of normalised text: white space as space marks, one mark in front."""
        last: list[int | None] = [None] * (len(text) + 1)
        follows = self._follows
        for end, (length, token) in self._ends.iter(text):
            if last[end + 1] is None and follows(last[end + 1 - length], token):
                last[end + 1] = token
        out: list[int] = []
        end = len(text)
        while end:
            token = last[end]
            if token is None:
                out += [self._bytes[b] for b in reversed(text[end - 1].encode())]
                end -= 1
            else:
                out.append(token)
                end -= len(self._piece[token])
        out.reverse()
        return out

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.ids(SPACE + word), "<i4").tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) < 40:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or SPACE in text:
            words = [w[1:] for w in _SPACED.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the text's tokens and the end id, and ``decoded``, the text that they
    give back.

    The ids are those of the sentencepiece library for a BPE model without text normalisation. A
    null or empty text has the end id only and decodes to an empty text. Columns of ``docs`` named
    ``ids`` or ``decoded`` are replaced. The driver reads the model file and sends its content.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("ids", "decoded")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        end = np.array([encoder.processor.eos_id()], "<i4").tobytes()
        for batch in batches:
            for start, stop in text_ranges(batch, text_col):
                part = batch.slice(start, stop - start)
                packed = [encoder.encode(t or "") + end for t in part.column(text_col).to_pylist()]
                borders = np.cumsum([0, *map(len, packed)]) // 4
                ids = np.frombuffer(b"".join(packed), "<i4")
                decoded = encoder.processor.decode(
                    [ids[a:b].tolist() for a, b in zip(borders, borders[1:])], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(borders.astype(np.int32), ids),
                     pa.array(decoded, pa.string())], [*part.schema.names, "ids", "decoded"])

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())),
             T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(convert, T.StructType([*docs.schema.fields, *added]))


def piece_token_digests(spark: SparkSession, folder: str, model_path: str | None = None
                        ) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
