"""Passages that repeat an earlier text word for word, found by the hashes of their lines.

Lines are cut at punctuation marks and normalised: words in lower case, without marks. The digests of
these pieces are grouped over all documents, and the earliest occurrence stays. Whole pieces alone
would miss the ends of passages that begin or end inside a line, so each piece is taken together with
its neighbouring words. Every run of ``min_words`` words belongs to the longest whole piece inside it,
and neighbouring runs of one piece form a block:

1. where all blocks of a piece are equal, which is so inside long copies, blocks are compared whole;
2. where they differ, as at the ends of a passage or around a changed word, their runs are compared.

Only runs inside long lines without marks contain no whole piece; they belong to the sequence of a few
words with the smallest hash. Repeated runs that overlap or touch are joined to one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import free_name, stored
from tablewright.llm.text_batches import LOWER, WordHasher, mix, powers, text_slices, word_bounds
from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

MIN_WORDS = 25
UNMARKED_WORDS = 8  # of the sequences that stand in for pieces in lines without marks
_BASE = 0xA0761D6478BD642F
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".,;:!?)]}\"'")] = True


def _sequence_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``words[first:end]`` for every pair."""
    up = powers(_BASE, len(words) + 1)
    down = powers(pow(_BASE, -1, 1 << 64), len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])))
    return mix((sums[end] - sums[first]) * down[first])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among ``width`` values, from every place on."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def _longest_pieces(opens: np.ndarray, words: np.ndarray, width: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pieces, and for each run of ``width`` words whether it has a whole piece with a
    word on both sides, and the first longest of these.

    ``opens`` marks the words that a piece begins with. Words outside a run have no say in its piece.
    """
    first = np.flatnonzero(opens)
    end = np.append(first[1:], len(words))
    hashes = _sequence_hashes(words, first, end)
    order = (np.uint64(255) - np.minimum(end - first, 255).astype(np.uint64) << np.uint64(56)
             ) + (hashes >> np.uint64(8))
    before = np.concatenate(([0], np.cumsum(opens)))
    low, high = before[1:len(words) - width + 2], before[width:] - 1
    count = high - low
    best = np.zeros(len(low), np.int64)
    reach, smallest = 1, np.arange(len(first))
    while reach <= count.max(initial=0):
        fits = np.flatnonzero((count >= reach) & (count < 2 * reach))
        left, right = smallest[low[fits]], smallest[high[fits] - reach]
        best[fits] = np.where(order[right] < order[left], right, left)
        left, right = smallest[:-reach], smallest[reach:]
        smallest = np.where(order[right] < order[left], right, left)
        reach *= 2
    return hashes, count > 0, best


def _blocks(docs: DataFrame, id_col: str, text_col: str, min_words: int, with_runs: bool
            ) -> DataFrame:
    """``id``, ``piece`` (its digest) and ``at`` (first word) of every block of runs.

    With ``with_runs`` also lists of the runs' digests, ``start`` and ``stop`` (characters);
    otherwise the block's number of words, digest, ``start`` and ``stop``.
    """
    unmarked = min(UNMARKED_WORDS, min_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, data, offsets in text_slices(batch, "text"):
                lowered = LOWER[data]
                starts, ends, first = word_bounds(_WORD[lowered], offsets)
                if len(starts) < min_words:
                    continue
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                words = hasher.ranges(lowered, starts, ends)
                marks = np.concatenate(([0], np.cumsum(_MARK[data])))
                opens = np.append(True, marks[starts[1:]] > marks[ends[:-1]])
                hashes, marked, pieces = _longest_pieces(opens, words, min_words)
                places = np.arange(len(words) - unmarked + 1)
                sequences = _sequence_hashes(words, places, places + unmarked)
                pieces = np.where(marked, pieces,
                                  len(hashes) + _smallest(sequences, min_words - unmarked + 1))
                hashes = np.concatenate((hashes, sequences))
                runs = np.flatnonzero(rows[:len(pieces)] == rows[min_words - 1:])
                if not len(runs):
                    continue
                pieces, owner = pieces[runs], rows[runs]
                heads = np.flatnonzero(np.concatenate(
                    ([True], (pieces[1:] != pieces[:-1]) | (owner[1:] != owner[:-1]))))
                tails = np.concatenate((heads[1:], [len(runs)]))
                # Punctuation that closes the last word belongs to the span.
                others = np.concatenate((np.flatnonzero(~_CLOSING[data]), [len(data)]))
                closed = np.minimum(others[np.searchsorted(others, ends)], offsets[rows + 1])
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                origin = characters[offsets[rows]]
                starts, stops = characters[starts] - origin, characters[closed] - origin
                begin, last = runs[heads], runs[tails - 1] + min_words
                columns = [batch.column("id").slice(row).take(pa.array(owner[heads])),
                           pa.array(hashes[pieces[heads]].view(np.int64)),
                           pa.array(begin - first[owner[heads]])]
                if with_runs:
                    borders = np.append(heads, len(runs)).astype(np.int32)
                    digests = _sequence_hashes(words, runs, runs + min_words)
                    columns += [pa.ListArray.from_arrays(borders, pa.array(x)) for x in (
                        digests.view(np.int64), starts[runs], stops[runs + min_words - 1])]
                else:
                    digests = _sequence_hashes(words, begin, last)
                    columns += [pa.array(x) for x in (digests.view(np.int64), starts[begin],
                                                      stops[last - 1], last - begin)]
                yield pa.RecordBatch.from_arrays(columns, names)

    source = (docs.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kind = "array<long>" if with_runs else "long"
    names = ["id", "piece", "at", "digest", "start", "stop"] + ["n_words"] * (not with_runs)
    types = [source.schema["id"].dataType.simpleString(), "long", "long", kind, kind, kind, "long"]
    return source.mapInArrow(cut, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def _again(places: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """The places whose ``key`` has an earlier one, with the document of the first."""
    later = (F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at"))
    return places.join(small_side(firsts.select(key, "first")), key).where(later).select(
        "id", "at", (F.col("at") + F.col("n_words")).alias("end"), "start", "stop",
        F.col("first.id").alias("first_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Spans to remove: ``id_col``, ``start`` and ``stop`` (0-based characters of the original
    text, end excluded), ``n_words``, and ``first_id``, where the span's beginning occurs first.

    A span consists of all overlapping or touching runs of ``min_words`` words that occurred before,
    in an earlier document or further up in the same one. Of words repeated in a loop, the first
    round stays. Null, empty and wordless texts have no spans. Rows repeated with their id count as
    one document. A copy whose punctuation marks were changed may be missed around the changes.
    """
    first = F.min(F.struct("id", "at")).alias("first")
    blocks = stored(_blocks(docs, id_col, text_col, min_words, False), "blocks")
    pieces = stored(
        blocks.groupBy("piece").agg(first, F.count(F.lit(1)).alias("n"),
                                     (F.min("digest") != F.max("digest")).alias("differ"))
        .where("n > 1").drop("n"), "repeated-pieces")
    # Stored first, so that the driver never builds two tables of first places at a time.
    whole = stored(_again(blocks, pieces.where("not differ"), "piece"), "repeated-blocks")

    runs = stored(
        _blocks(docs, id_col, text_col, min_words, True)
        .join(small_side(pieces.where("differ").select("piece")), "piece", "left_semi")
        .select("id", "at", F.posexplode(F.arrays_zip("digest", "start", "stop")))
        .select("id", (F.col("at") + F.col("pos")).alias("at"), "col.*",
                F.lit(min_words).alias("n_words")), "runs")
    earliest = stored(runs.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-runs")
    repeats = whole.unionByName(_again(runs, earliest, "digest"))

    before = Window.partitionBy("id").orderBy("at", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("at") > reached, F.lit(True)).cast("long")
    return (repeats.withColumn("opens", opens)
            .withColumn("span", F.sum("opens").over(before.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy("id", "span")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                 (F.max("end") - F.min("at")).alias("n_words"),
                 F.min_by("first_id", F.struct("at", "first_id")).alias("first_id"))
            .select(F.col("id").alias(id_col), "start", "stop", "n_words", "first_id"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with the given spans cut out of their texts."""
    key, found = free_name(docs, "span_id"), free_name(docs, "spans")
    spans = passages.groupBy(F.col(id_col).alias(key)).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias(found))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    text = F.col(text_col)
    cut = F.aggregate(found, begin, lambda done, span: F.struct(
        span["stop"].alias("at"),
        F.concat(done["text"], text.substr((done["at"] + 1).cast("int"),
                                           (span["start"] - done["at"]).cast("int"))
                 ).alias("text")),
        lambda done: F.concat(done["text"], text.substr((done["at"] + 1).cast("int"),
                                                        F.length(text))))
    return (docs.join(spans, F.col(id_col) == F.col(key), "left")
            .withColumn(text_col, F.when(F.col(found).isNull(), text).otherwise(cut))
            .drop(key, found))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages that repeat an earlier one, over all documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
