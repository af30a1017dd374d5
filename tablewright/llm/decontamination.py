"""Passages of benchmark items inside documents, found by winnowed fingerprints.

Every run of ``gram`` consecutive words is hashed, and each window of words keeps only its smallest
hash. Two texts that share a whole window keep the same hash for it, so joining the kept
fingerprints of documents and items misses no shared window, with about two fingerprints per
window length. Each hit is then extended to the full windows around it, which are compared word by
word. Everything runs as DataFrame expressions; texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

# A word is a run of ASCII letters or digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10  # words that a document and an item share at least
_POSITION_BITS = 30  # of a packed fingerprint; the other bits hold the hash


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to an array that is computed once per row; ``body`` gives an array."""
    return F.flatten(F.transform(F.array(value), body))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order, A-Z lower-cased; empty for null."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({WORD_PATTERN})"),
                                 F.lit(1))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)),
                      F.array().cast("array<bigint>"))


def _positions(words: Column, length: int) -> Column:
    """0-based starts of all runs of ``length`` words."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))


def _fingerprints(words: Column, window: int, gram: int) -> Column:
    """Distinct smallest gram hashes of all windows, packed with their positions."""
    def grams(h: Column) -> Column:
        return F.transform(_positions(h, gram), lambda i: F.shiftleft(
            F.xxhash64(*[h[i + step] for step in range(gram)]), _POSITION_BITS).bitwiseOR(
                i.cast("long")))

    return _let(grams(words), lambda g: F.array_distinct(F.transform(
        _positions(g, window - gram + 1),
        lambda s: F.least(*[g[s + step] for step in range(window - gram + 1)]))))


def _candidates(words: Column, window: int, gram: int) -> Column:
    """Per fingerprint: its hash, and the words of all windows that hold it with their start."""
    reach = window - gram

    def around(packed: Column) -> Column:
        position = packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
        start = F.greatest(position - reach, F.lit(0))
        return F.struct(F.shiftright(packed, _POSITION_BITS).alias("fingerprint"),
                        start.alias("start"),
                        F.slice(words, start + 1, position + window - start).alias("context"))

    return F.transform(_fingerprints(words, window, gram), around)


def _all_runs(words: Column, length: int) -> Column:
    """Start and words of every run of ``length`` words."""
    return _let(words, lambda h: F.transform(_positions(h, length), lambda i: F.struct(
        i.alias("start"), F.slice(h, i + 1, length).alias("window"))))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """``item``, ``window`` (word hashes): all windows of an item, or its words if they are fewer."""
    starts = F.when(F.size("words") >= window, _positions(F.col("words"), window)).otherwise(
        F.array(F.lit(0)))
    return (items.where(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start") + 1, window).alias("window"))
            .distinct())


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, gram: int = 5) -> DataFrame:
    """``id_col``, ``n_words``, ``hits`` and ``items`` for every row of ``docs``.

    ``hits`` lists (start, length) of each run of words that equals a window of an item: ``window``
    consecutive words, or all words of a shorter item. ``items`` has the ids of those items, as
    strings in order. Both are empty arrays where nothing matches. A null text has no words, and a
    null or wordless item matches nothing. Rows repeated with their id get the same result; equal
    ids with different texts are judged apart. Other columns are not used.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    words = keyed.select("id", "version", word_hashes(F.col("text")).alias("words"))
    known = (items.select(F.col(item_col).cast("string").alias("item"),
                          word_hashes(F.col(item_text_col)).alias("words"))
             .where("item is not null"))
    windows = _windows(known, window).persist()

    prints = small_side(known.select(F.explode(_let(
        F.col("words"), lambda h: F.transform(_fingerprints(h, window, gram),
                                              lambda p: F.shiftright(p, _POSITION_BITS))))
        .alias("fingerprint")).distinct())
    around = (words.select("id", "version", F.explode(_let(
        F.col("words"), lambda h: _candidates(h, window, gram))).alias("c"))
        .select("id", "version", "c.*").join(prints, "fingerprint", "left_semi"))
    runs = [around.select("id", "version", "start", "context",
                          F.explode(_positions(F.col("context"), window)).alias("step"))
            .select("id", "version", (F.col("start") + F.col("step")).alias("start"),
                    F.slice("context", F.col("step") + 1, window).alias("window"))]
    # Items shorter than a window have no fingerprint; their few lengths are looked up directly.
    short = [r[0] for r in windows.select(F.size("window").alias("n")).where(F.col("n") < window)
             .distinct().collect()]
    for length in sorted(short):
        runs.append(words.select("id", "version", F.explode(_all_runs(F.col("words"), length))
                                 .alias("c")).select("id", "version", "c.*"))
    hits = None
    for run in runs:
        found = run.join(small_side(windows), "window").select(
            "id", "version", F.struct("start", F.size("window").alias("length")).alias("hit"),
            "item")
        hits = found if hits is None else hits.unionByName(found)
    marked = hits.groupBy("id", "version").agg(F.collect_set("hit").alias("hits"),
                                               F.collect_set("item").alias("items"))
    counted = keyed.select("id", "version", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)),
                                                       F.lit(0)).cast("long").alias("n_words"))
    same = (counted["id"].eqNullSafe(marked["id"])) & (counted["version"] == marked["version"])
    return counted.join(marked, same, "left").select(
        counted["id"].alias(id_col), "n_words",
        F.coalesce(F.array_sort("hits"), F.array().cast("array<struct<start:int,length:int>>"))
        .alias("hits"),
        F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items"))


def hit_words(hits: Column) -> Column:
    """Number of words covered by at least one hit."""
    covered = F.flatten(F.transform(hits, lambda h: F.sequence(
        h["start"], h["start"] + h["length"] - 1)))
    return F.size(F.array_distinct(covered)).cast("long")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of the items found."""
    found = benchmark_overlaps(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
