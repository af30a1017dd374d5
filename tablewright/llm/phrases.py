"""Phrases whose words stand together more often than apart, found by dynamic itemset counting.

Texts are dealt into shards that are scanned in turn, over and over. Words are counted from the first
shard on. A pair of words joins as soon as both have reached the threshold, and three words as soon as
both of their pairs have; each then takes part in one full cycle of shards, so that its count is exact
whenever it joined. Lengths are thus counted side by side in the same scans.

Scans write 64-bit keys and counts. Which phrases have reached the threshold is told to the next scan as
bitmaps of a fixed size. A phrase that shares its bit with others may join too early and is sorted out
in the end. Bits are never unset: a phrase that could join in the visit to a shard one cycle ago has
been counted there. A last scan spells out the phrases that are frequent.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.text_batches import LOWER, WordHasher, mix, text_slices, word_bounds
from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

SHARDS = 3
SLOTS = 1 << 25  # of the bitmaps
NO_LANGUAGE = "und"
_PIECE = 1 << 15  # slots that travel together
_HELD = 1 << 20  # keys that a task merges before it writes them
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of phrases: a hash whose last two bits hold the number of words."""
    return hashes & np.uint64(2**64 - 4) | np.uint64(size)


def _joint(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    return _keys(mix(first * np.uint64(0x9E3779B97F4A7C15) + second), size)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(2) & np.uint64(SLOTS - 1)).astype(np.int64)


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = _slots(keys)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _packed(bitmaps: dict[int, np.ndarray]) -> dict[int, bytes]:
    return {size: zlib.compress(bits.tobytes(), 1) for size, bits in bitmaps.items()}


def _unpacked(bitmaps: dict[int, bytes]) -> dict[int, np.ndarray]:
    return {size: np.frombuffer(zlib.decompress(bits), np.uint8) for size, bits in bitmaps.items()}


@dataclass
class _Words:
    """The words of some texts: keys (of the language and the word), rows, and bytes in ``data``."""

    keys: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray  # whether the next word follows in the same piece of text

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of all pairs."""
        at = np.flatnonzero(self.joined)
        return at, _joint(self.keys[at], self.keys[at + 1], 2)

    def triples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First words and keys of all runs of three words, and the keys of both pairs inside."""
        at = np.flatnonzero(self.joined[:-1] & self.joined[1:])
        first = _joint(self.keys[at], self.keys[at + 1], 2)
        second = _joint(self.keys[at + 1], self.keys[at + 2], 2)
        return at, _joint(first, self.keys[at + 2], 3), first, second

    def spellings(self, first: np.ndarray, size: int) -> pa.Array:
        """The text of runs of ``size`` words as it stands, with all blanks between them."""
        starts, lengths = self.starts[first], self.ends[first + size - 1] - self.starts[first]
        borders = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat(starts - borders[:-1], lengths) + np.arange(borders[-1])
        return pa.Array.from_buffers(pa.string(), len(first), [
            None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(self.data[places])])


def _read_words(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[list[str], _Words]]:
    """The languages and words of runs of texts."""
    for start, data, offsets in text_slices(batch, "text"):
        langs = batch.column("lang").slice(start, len(offsets) - 1).to_pylist()
        lowered = LOWER[data]
        starts, ends, first = word_bounds(~_GAP[lowered], offsets)
        salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())
                 for lang in set(langs)}
        rows = np.repeat(np.arange(len(langs)), np.diff(first))
        salt = np.array([salts[lang] for lang in langs], np.uint64)[rows]
        piece = np.concatenate(([0], np.cumsum(_BREAK[lowered])))[starts]
        joined = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
        yield langs, _Words(_keys(mix(hasher.ranges(lowered, starts, ends) ^ salt), 1), rows, lowered,
                            starts, ends, np.append(joined, False)[:len(rows)])


def _merged(counts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Occurrences of keys, added up over a task as far as memory allows."""
    keys, sums, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def merge() -> tuple[np.ndarray, np.ndarray]:
        every, place = np.unique(np.concatenate([keys, *waiting]), return_inverse=True)
        ones = np.ones(len(place) - len(keys), np.int64)
        return every, np.bincount(place, np.concatenate((sums, ones)), len(every)).astype(np.int64)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)],
                                          ["key", "n"])

    for found in counts:
        waiting.append(found)
        if sum(map(len, waiting)) > _HELD:
            keys, sums = merge()
            waiting = []
            if len(keys) > _HELD:
                yield batch()
                keys, sums = keys[:0], sums[:0]
    keys, sums = merge()
    yield batch()


def _scan(texts: DataFrame, first_cycle: bool, now: dict[int, np.ndarray],
          before: dict[int, np.ndarray]) -> DataFrame:
    """``key`` and ``n`` of all phrases that a visit to a shard counts.

    ``now`` and ``before`` have the bitmaps of frequent words (1) and pairs (2) at the time of this
    visit and of the one a cycle ago.
    """
    shared = texts.sparkSession.sparkContext.broadcast((_packed(now), _packed(before)))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        hasher, times = WordHasher(), [_unpacked(bitmaps) for bitmaps in shared.value]

        def joins(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
            """Whether both parts are frequent now and weren't one cycle ago."""
            inside, earlier = (
                _has(bitmaps[size], first) & _has(bitmaps[size], second) if bitmaps
                else np.zeros(len(first), bool) for bitmaps in times)
            return inside & ~earlier

        for batch in batches:
            for _, words in _read_words(batch, hasher):
                if first_cycle:
                    yield words.keys
                at, pairs = words.pairs()
                yield pairs[joins(1, words.keys[at], words.keys[at + 1])]
                _, triples, first, second = words.triples()
                yield triples[joins(2, first, second)]

    piece = F.shiftrightunsigned("key", 2).bitwiseAND(F.lit(SLOTS - 1)) / _PIECE
    counts = texts.select("lang", "text").mapInArrow(
        lambda batches: _merged(occurrences(batches)), "key long, n long")
    # Keys of neighbouring slots stay together, for _add_counts.
    counts = counts.withColumn("piece", piece.cast("int")).repartition("piece").groupBy(
        "piece", "key").agg(F.sum("n").alias("n"))
    counts = stored(counts.drop("piece"), "phrase-counts")
    shared.destroy()
    return counts


def _add_counts(totals: dict[int, np.ndarray], visit: DataFrame) -> None:
    """Add counts to the totals per slot, which end at 255, for the given numbers of words."""
    sizes = tuple(totals)

    def add(total: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> None:
        slots, place = np.unique(slots, return_inverse=True)
        total[slots] = np.minimum(total[slots] + np.bincount(place, counts), 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {size: np.zeros(SLOTS, np.uint8) for size in sizes}
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            counts = batch.column("n").to_numpy()
            for size, total in sums.items():
                here = (keys & np.uint64(3)) == size
                add(total, _slots(keys[here]), counts[here])
        for size, total in sums.items():
            pieces = total.reshape(-1, _PIECE)
            used = np.flatnonzero(pieces.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), size, np.int32)), pa.array(used),
                 pa.array([zlib.compress(pieces[i].tobytes(), 1) for i in used], pa.binary())],
                ["size", "piece", "counts"])

    for row in visit.mapInArrow(count, "size int, piece long, counts binary").toLocalIterator():
        part = totals[row["size"]][row["piece"] * _PIECE:(row["piece"] + 1) * _PIECE]
        more = np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
        part[:] = np.minimum(part.astype(np.int64) + more, 255)


def _spelt(texts: DataFrame, frequent: dict[int, np.ndarray]) -> DataFrame:
    """``lang``, ``phrase`` and ``key`` of all phrases with a bit in ``frequent``, with the keys of
    their parts: ``head`` and ``rest`` around the first cut, ``body`` and ``last`` around the last.

    Rows without a key have the number ``n`` of a language's words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_packed(frequent))
    names = ["lang", "phrase", "key", "head", "rest", "body", "last", "n"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, bitmaps = WordHasher(), np.zeros(0, np.uint64), _unpacked(shared.value)
        for batch in batches:
            for langs, words in _read_words(batch, hasher):
                langs, nothing = pa.array(langs, pa.string()), pa.nulls(len(langs), pa.int64())
                counts = pa.array(np.bincount(words.rows, minlength=len(langs)))
                yield pa.RecordBatch.from_arrays(
                    [langs, nothing.cast(pa.string()), *[nothing] * 5, counts], names)
                at, pairs = words.pairs()
                sides = words.keys[at], words.keys[at + 1]
                found = [(2, at, pairs, *sides, *sides)]
                at, triples, first, second = words.triples()
                found.append((3, at, triples, words.keys[at], second, first, words.keys[at + 2]))
                for size, at, keys, *parts in found:
                    fresh = np.flatnonzero(_has(bitmaps[size], keys))
                    fresh = fresh[np.unique(keys[fresh], return_index=True)[1]]
                    fresh = fresh[~np.isin(keys[fresh], seen)]
                    seen = np.append(seen if len(seen) < 2 * _HELD else seen[:0], keys[fresh])
                    numbers = [pa.array(c[fresh].view(np.int64)) for c in (keys, *parts)]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(words.rows[at[fresh]])),
                         words.spellings(at[fresh], size), *numbers,
                         pa.nulls(len(fresh), pa.int64())], names)

    spelt = stored(texts.select("lang", "text").mapInArrow(
        spell, "lang string, phrase string, " + ", ".join(f"{name} long" for name in names[2:]))
        .withColumn("phrase", F.regexp_replace("phrase", "[ \t]+", " ")), "spelt-phrases")
    shared.destroy()
    return spelt


def _reached(totals: dict[int, np.ndarray], min_count: int) -> dict[int, np.ndarray]:
    """Bitmaps of the slots whose totals reach ``min_count``."""
    return {size: np.packbits(total >= min(min_count, 255), bitorder="little")
            for size, total in totals.items()}


def count_phrases(docs: DataFrame, text_col: str, lang_col: str, min_count: int, shards: int = SHARDS
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts (``key``, ``n``) of all phrases of one to three words that occur ``min_count`` times or
    more, the spelling and parts of those of two and three words, and every language's words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).alias("text")).where("text != ''")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    totals = {size: np.zeros(SLOTS, np.uint8) for size in (1, 2)}
    visits: list[DataFrame] = []
    known: list[dict[int, np.ndarray]] = []  # bitmaps at the start of every visit
    for step in range(3 * shards):
        if 0 < step <= 2 * shards:
            _add_counts(totals, visits[-1])
        known.append(known[-1] if step > 2 * shards else _reached(totals, min_count) if step else {})
        visits.append(_scan(texts.where(shard == step % shards), step < shards, known[step],
                            known[step - shards] if step >= shards else {}))

    counts = reduce(DataFrame.unionByName, visits).groupBy("key").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "frequent-phrases")
    # Each shard spells out only what those before it haven't.
    parts, left = [], counts.where(F.col("key").bitwiseAND(F.lit(3)) > 1)
    for number in range(shards):
        longer = {size: np.zeros(SLOTS, np.uint8) for size in (2, 3)}
        _add_counts(longer, left)
        parts.append(_spelt(texts.where(shard == number), _reached(longer, min_count)))
        left = stored(left.join(parts[-1].select("key"), "key", "left_anti"), "phrases-left")
    spelt = reduce(DataFrame.unionByName, parts)
    words = spelt.where("key is null").groupBy("lang").agg(F.sum("n").alias("total"))
    return counts, spelt.where("key is not null").drop("n").distinct(), words


def _score(whole: Column, first: Column, rest: Column) -> Column:
    """A million times whole^2 / (first * rest), rounded down; exact up to 10^14 occurrences."""
    a, left, right = (c.cast("decimal(14,0)") for c in (whole, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _best_per_language(phrases: DataFrame, order: list[Column], top: int) -> DataFrame:
    """``rank`` of each language's first ``top`` phrases. A language's phrases are first reduced in
    many groups, so that no task sorts them all."""
    group = [F.col("lang"), F.pmod(F.xxhash64("phrase"), F.lit(64))]
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (some.where(F.col("rank") <= top).withColumn("rank", place.cast("long"))
            .where(F.col("rank") <= top))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: ``lang``, ``rank``, ``phrase``, its
    occurrences ``a``, those of the parts it is cut into (``l``, ``r``), all words ``n`` and ``score``.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; words are separated by blanks
    and tabs, and phrases don't reach over a split. A phrase that occurs ``min_count`` times or more is
    scored by a million times a^2 / (l * r), rounded down, at the cut that gives the lowest score. A
    pair is left out if a phrase of three words has at least ``covered_percent`` of its occurrences.

    Null and empty texts have no words, and documents without a language form the language ``und``.
    Repeated rows all count. Other columns are not used. An empty table gives no phrases.
    """
    counts, spelt, totals = count_phrases(docs, text_col, lang_col, min_count)
    counts = small_side(counts)
    phrases = spelt.join(counts, "key").withColumnRenamed("n", "a")
    for part in ("head", "rest", "body", "last"):
        phrases = phrases.join(counts.select(F.col("key").alias(part), F.col("n").alias(f"n_{part}")),
                               part)
    phrases = stored(phrases, "counted-phrases")
    is_pair = F.col("key").bitwiseAND(F.lit(3)) == 2
    covers = phrases.where(~is_pair).select(F.explode(F.array("body", "rest")).alias("key"), "a")
    covers = covers.groupBy("key").agg(F.max("a").alias("longest"))
    kept = F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True))
    cuts = [F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"),
                     left.alias("l"), right.alias("r"))
            for k, left, right in ((1, F.col("n_head"), F.col("n_rest")),
                                   (2, F.col("n_body"), F.col("n_last")))]
    scored = (phrases.join(covers, "key", "left").where(kept)
              .select("lang", "phrase", "a", F.least(*cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = _best_per_language(scored, order, top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of every language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
