"""Language of a text, from the rank order of its most frequent character n-grams.

A language's profile lists its most frequent runs of 1 to 3 characters in order. A text is ranked in
the same way, and its distance to a language is the sum of how far each of its n-grams stands out of
place in that profile. The nearest language is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labels import fold
from tablewright.llm.storage import stored
from tablewright.llm.text_batches import text_ranges
from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

PROFILE_GRAMS = 400  # of a language; also the distance of an n-gram that its profile lacks
TEXT_GRAMS = 300
SAMPLE_DOCS = 2_000  # about as many documents per language are learnt from
UNKNOWN = "und"
_GRAM_BITS = np.uint64(40)
_GRAM_MASK = np.uint64((1 << 40) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, occurrences) for every distinct n-gram of every text, in this order.

    N-grams are runs of 1 to 3 characters of lower-cased words with a blank on both sides, hashed
    to 40 bits. A text without letters has none.
    """
    padded = [f" {text.lower()} " if text else "  " for text in texts]
    line = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64) << _GRAM_BITS, list(map(len, padded)))
    letter = _letters()[line]
    line = np.where(letter, line, 1).astype(np.uint64)
    pairs = line[:-1] << np.uint64(21) | line[1:]
    # Blanks at both ends of every text keep n-grams with a letter from reaching over two texts.
    keys = np.concatenate([
        rows[:len(grams)][inside] | (
            grams[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64) - _GRAM_BITS)
        for grams, inside in ((line, letter), (pairs, letter[:-1] | letter[1:]),
                              (pairs[:-1] << np.uint64(21) | line[2:], letter[1:-1]))])
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _GRAM_BITS).astype(np.int64), (keys & _GRAM_MASK).astype(np.int64), counts


@dataclass
class LanguageProfiles:
    """Places of n-grams in the languages' profiles: one row per n-gram, one column per language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of every text.

        The score is 1 where a text's order equals the profile's and 0 where they share nothing.
        """
        rows, grams, counts = gram_counts(texts)
        order = np.argsort((rows << 32) - counts, kind="stable")  # ties by n-gram
        first = np.searchsorted(rows, np.arange(len(texts) + 1))
        place = np.arange(len(rows)) - first[rows]
        top = place < TEXT_GRAMS
        rows, grams, place = rows[top], grams[order][top], place[top]
        used = np.minimum(np.diff(first), TEXT_GRAMS)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))

        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        rows, at, place = rows[known], at[known], place[known]
        near = np.stack([np.bincount(rows, PROFILE_GRAMS - np.where(
            column[at] < PROFILE_GRAMS, np.abs(column[at] - place), PROFILE_GRAMS), len(texts))
            for column in self.places.T], axis=1)
        best = near.argmax(axis=1)
        scores = near[np.arange(len(texts)), best] / np.maximum(used * PROFILE_GRAMS, 1)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, used)], scores


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageProfiles:
    """Profiles of all languages in ``lang_col``, from about ``sample_docs`` documents of each.

    Documents are chosen by a hash of their id; those of rarer languages are all used. Every chosen
    document weighs the same, however long it is. Rows with a null id, text or language are left
    out. The result has at most ``PROFILE_GRAMS`` n-grams per language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).alias("text")).dropna()
    share = (F.lit(float(sample_docs)) / F.count(F.lit(1))).alias("share")
    shares = small_side(stored(known.groupBy("lang").agg(share), "language-shares"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(shares, "lang").where(chance < F.col("share")).select("lang", "text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_ranges(batch, "text"):
                part = batch.slice(start, stop - start)
                rows, grams, counts = gram_counts(part.column("text").to_pylist())
                total = np.bincount(rows, counts, len(part))
                lang, names = pd.factorize(part.column("lang").to_pandas())
                weights = pd.DataFrame({
                    "lang": lang[rows], "gram": grams,
                    "weight": (1_000_000 * counts / total[rows]).astype(np.int64)})
                summed = weights.groupby(["lang", "gram"], as_index=False)["weight"].sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[summed["lang"]], pa.string()), pa.array(summed["gram"]),
                     pa.array(summed["weight"])], ["lang", "gram", "weight"])

    summed = chosen.mapInArrow(weigh, "lang string, gram long, weight long").groupBy(
        "lang", "gram").agg(F.sum("weight").alias("weight"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "gram"))
    rows = (summed.withColumn("place", place - 1).where(F.col("place") < PROFILE_GRAMS)
            .select("lang", "gram", "place").toPandas())
    languages, grams = sorted(set(rows["lang"])), np.unique(rows["gram"].to_numpy(np.int64))
    places = np.full((len(grams), len(languages)), PROFILE_GRAMS, np.int64)
    places[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["lang"])] = (
        rows["place"])
    return LanguageProfiles(languages, grams, places)


def predict_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text",
                      lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the language of every text and a score from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if nothing was
    learnt. Columns of ``docs`` that have the two new names are replaced; all others stay.
    """
    docs = docs.drop(lang_name, score_name)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_ranges(batch, text_col):
                part = batch.slice(start, stop - start)
                languages, scores = shared.value.nearest(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages, pa.string()), pa.array(scores)],
                    [*part.schema.names, lang_name, score_name])

    return docs.mapInArrow(predict, T.StructType([
        *docs.schema.fields, T.StructField(lang_name, T.StringType()),
        T.StructField(score_name, T.DoubleType())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from four folds in five."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    found = predict_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
