"""Token files: documents as ids of a byte-level BPE tokenizer, Huffman-coded in blocks.

A token file is a folder of Parquet files with two tables. ``code_lengths`` has the code length of
every id, from counts over all documents. ``blocks`` has the documents in ascending order of their
ids; a block holds whole documents, their packed codes and a bit offset for every 256 ids, and is
decoded on its own. Parquet carries the blocks so that Spark writes and reads them on any file
system, commits them whole, and retries them after a failure.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.huffman import LANE, Codebook, code_lengths
from tablewright.llm.storage import stored
from tablewright.llm.text_batches import text_ranges
from tablewright.session import scratch_path
from tablewright.sources.tables import read_table

REMEMBERED_WORDS = 700_000  # per Python worker, at about 250 bytes each
REMEMBERED_PARTS = 100_000  # of words, without a space before them
BLOCK_BYTES = 1 << 20
_WORD_START = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")
# Text on which this module's split equals the tokenizer's: Latin letters, digits, ASCII marks and
# line breaks.
_PLAIN = re.compile(r"(?! \n) ?[!-~À-ÖØ-öø-ʯ\n]+")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ʯ]+| ?[0-9]+| ?[^ \nA-Za-zÀ-ʯ0-9]+"
                    r"|\n+(?!\S)|\n+")
BLOCK_SCHEMA = ("part int, block int, first long, doc_ids array<long>, n_tokens array<long>, "
                "payload binary, checkpoints array<long>")


class WordTokens(dict):
    """Maps a word that follows a space to the packed ids of the space and the word.

    The tokenizer's split pattern never joins a single space and the word after it to what stands
    before, so a text may be cut at those spaces and frequent words encoded once. A new word of
    Latin letters, digits, marks and line breaks is split here and merged by the tokenizer's model;
    all else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._parts: dict[str, bytes] = {}
        # The model's vocabulary writes every byte as a printable character.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self._letters = "".join([chr(b if b in visible else next(others)) for b in range(256)])

    def _part(self, part: str) -> bytes:
        # A part after a space is a word by itself.
        known, key, limit = ((self, part[1:], REMEMBERED_WORDS) if part[0] == " " else
                             (self._parts, part, REMEMBERED_PARTS))
        packed = known.get(key)
        if packed is None:
            written = codecs.charmap_decode(part.encode(), "strict", self._letters)[0]
            packed = np.array([t.id for t in self._tokenizer.model.tokenize(written)],
                              "<i4").tobytes()
            if len(known) < limit and len(key) < 40:
                known[key] = packed
        return packed

    def piece(self, text: str) -> bytes:
        """Packed ids of a piece of text that was cut at such spaces."""
        if _PLAIN.fullmatch(text) and not self._special.search(text):
            return b"".join([self._part(p) for p in _PARTS.findall(text)])
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<i4").tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self.piece(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) < 40:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if _LOOSE_SPACE.search(text):
            cuts = [0, *[m.start() for m in _WORD_START.finditer(text)], len(text)]
            return b"".join([self.piece(text[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a])
        first, *others = text.split(" ")
        return (self.piece(first) if first else b"") + b"".join(map(self.__getitem__, others))


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


@lru_cache(maxsize=1)
def _codebook(lengths: bytes) -> Codebook:
    return Codebook(np.frombuffer(lengths, np.uint8))


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, vocabulary: int) -> DataFrame:
    """``id`` and ``ids`` (packed integers, the end id last) per document.

    Every task adds one row without ids whose ``counts`` has the occurrences of each id.
    """
    width = _id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(tokenizer), np.array([end_id], "<i4").tobytes()
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for start, stop in text_ranges(batch, "text"):
                part = batch.slice(start, stop - start)
                packed = [words.encode(t or "") + end for t in part.column("text").to_pylist()]
                ids = np.frombuffer(b"".join(packed), "<i4")
                total += np.bincount(ids, minlength=vocabulary)
                borders = np.cumsum([0, *map(len, packed)]) // 4 * width.itemsize
                values = pa.Array.from_buffers(pa.binary(), len(packed), [
                    None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(ids.astype(width))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), values, pa.nulls(len(packed), pa.binary())],
                    ["id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])],
            ["id", "ids", "counts"])

    return docs.mapInArrow(encode, "id long, ids binary, counts binary")


def _id_type(vocabulary: int) -> np.dtype:
    """The narrowest type that holds all ids."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<i4")


def _count_ids(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """Occurrences of every id, summed by Spark from the tasks' counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = np.zeros(vocabulary, np.int64)
    rows = (encoded.where("counts is not null").select("counts")
            .mapInArrow(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).toPandas())  # at most one row per id
    counts[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _packed(encoded: DataFrame, lengths: bytes, cuts: list[float]) -> DataFrame:
    """Huffman-coded documents with the number of the partition that their id falls in."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook, width = _codebook(lengths), _id_type(len(lengths))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                packed = part.column("ids").to_pylist()
                borders = np.cumsum([0, *map(len, packed)]) // width.itemsize
                data, edges, checkpoints = codebook.pack(np.frombuffer(b"".join(packed), width),
                                                         borders)
                keys = part.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(cuts, keys, "right").astype(np.int32)),
                     part.column("id"), pa.array(np.diff(borders)),
                     pa.array([data[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                     pa.array(checkpoints, pa.list_(pa.int64()))],
                    ["part", "id", "n_tokens", "payload", "checkpoints"])

    return encoded.mapInArrow(pack, "part int, id long, n_tokens long, payload binary, "
                                    "checkpoints array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join consecutive documents of a partition into blocks of about BLOCK_BYTES."""
    state = {"part": None, "block": 0, "first": 0}
    rows: list[dict] = []

    def close() -> pa.RecordBatch:
        sizes = np.cumsum([0, *[len(r["payload"]) for r in rows]])
        checkpoints = np.concatenate([r["checkpoints"] + 8 * start
                                      for r, start in zip(rows, sizes)])
        counts = [r["n_tokens"] for r in rows]
        values = [state["part"], state["block"], state["first"], [r["id"] for r in rows], counts,
                  b"".join([r["payload"] for r in rows]), checkpoints]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.list_(pa.int64())]
        state["block"] += 1
        state["first"] += sum(counts)
        rows.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(values, types)],
            ["part", "block", "first", "doc_ids", "n_tokens", "payload", "checkpoints"])

    size = 0
    for batch in batches:
        lanes = batch.column("checkpoints")
        borders, offsets = lanes.offsets.to_numpy(), lanes.values.to_numpy()
        columns = [batch.column(name).to_pylist() for name in ("part", "id", "n_tokens", "payload")]
        for part, key, count, payload, a, b in zip(*columns, borders, borders[1:]):
            if rows and (part != state["part"] or size + len(payload) > BLOCK_BYTES):
                yield close()
                size = 0
            if part != state["part"]:
                state.update(part=part, block=0, first=0)
            rows.append({"id": key, "n_tokens": count, "payload": payload,
                         "checkpoints": offsets[a:b]})
            size += len(payload)
    if rows:
        yield close()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write a token file of all documents to ``path``.

    Null texts are empty and have the end id only. Documents come in ascending order of their
    integer id, null ids first; rows repeated with their id follow each other. Other columns are
    not stored. An empty table writes a token file without blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    vocabulary = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = stored(_encoded(source, tokenizer, end_id, vocabulary), "token-ids")
    lengths = code_lengths(_count_ids(encoded, vocabulary))
    encoded = encoded.where("ids is not null").select("id", "ids")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = encoded.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)
    packed = _packed(encoded, lengths.tobytes(), sorted(set(cuts)))
    (packed.repartitionById(parts, "part").sortWithinPartitions("part", "id", "payload")
     .mapInArrow(_blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(
        f"{path}/code_lengths")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed
    little-endian 32-bit integers) of every document in a token file."""
    lengths = bytes(spark.read.parquet(f"{path}/code_lengths").first()[0])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = dict(blocks.groupBy("part").agg(F.sum(size)).collect())  # one row per partition
    starts = {part: sum(n for other, n in sizes.items() if other < part) for part in sizes}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = _codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                lanes = -(-counts // LANE)
                lane_ids = np.full(int(lanes.sum()), LANE, np.int64)
                lane_ids[np.cumsum(lanes) - 1] = counts - (lanes - 1) * LANE
                ids = codebook.unpack(np.frombuffer(row["payload"], np.uint8),
                                      np.array(row["checkpoints"], np.int64), lane_ids)
                borders = np.concatenate(([0], np.cumsum(counts)))
                packed = [ids[a:b].astype("<i4").tobytes() for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(borders[:-1] + starts[row["part"]] + row["first"]),
                     pa.array(counts), pa.array(packed, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                       end_id: int = 2) -> DataFrame:
    """Write all documents as a token file and list what it gives back per document."""
    source = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, source, end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))
