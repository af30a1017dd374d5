"""Text quality from document statistics, by a regularised quadratic discriminant.

Each class of labelled texts is a normal distribution over transformed statistics. Its covariance is
shrunk towards the pooled one and towards a multiple of the identity, so that few labels suffice. A
text's score comes from the difference of its two log densities, which the Cholesky factors of the
covariances give as Mahalanobis distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labels import fold, labelled_sample
from tablewright.llm.text_batches import WHITESPACE, WordHasher, text_slices, word_bounds
from tablewright.sources.tables import read_table

SAMPLE_ROWS = 20_000  # most labelled texts that a model is fitted on
STATISTICS = ("bytes", "word_length", "upper", "digit", "stop", "other_mark", "bar", "line",
              "repeated_word", "distinct_words")


def _byte_class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_UPPER = _byte_class(bytes(range(65, 91)))
_DIGIT = _byte_class(b"0123456789")
_STOP = _byte_class(b".,;:?'\"-()")
_BAR = _byte_class(b"|")
_LINE = _byte_class(b"\n")
_MARK = _byte_class(bytes(range(0x21, 0x7F))) & ~_UPPER & ~_DIGIT & ~_STOP & ~_BAR
_MARK[97:123] = False


def text_statistics(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of STATISTICS per text. Shares are square roots, sizes logarithms."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.sqrt(np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets]) / size)

    starts, ends, first = word_bounds(~WHITESPACE[data], offsets)
    words = np.diff(first)
    rows = np.repeat(np.arange(n), words)
    hashes = hasher.ranges(data, starts, ends)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    order = np.lexsort((hashes, rows))
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[1:] != rows[:-1])
    repeated = np.bincount(rows[same], minlength=n) / np.maximum(words, 1)
    # Long texts repeat more words; the exponent expected of ordinary text removes the length.
    distinct = np.log1p(np.bincount(rows[new], minlength=n)) / np.log(np.maximum(words, 1) + 2)
    length = np.bincount(rows, ends - starts, minlength=n) / np.maximum(words, 1)
    return np.column_stack([
        np.log1p(np.diff(offsets)), np.log1p(length), share(_UPPER), share(_DIGIT), share(_STOP),
        share(_MARK), share(_BAR), share(_LINE), np.sqrt(repeated), distinct])


@dataclass
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log weights of the two classes."""

    means: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray, to_pooled: float = 0.1,
            to_identity: float = 0.01) -> QuadraticDiscriminant:
        """Fit both classes; a class without rows takes the other's shape around the joint mean."""
        width = values.shape[1]
        scale = np.maximum(values.std(axis=0), 1e-3) if len(values) else np.ones(width)
        centred = [values[labels == k] / scale for k in (0, 1)]
        joint = values.mean(axis=0) / scale if len(values) else np.zeros(width)
        means = np.array([c.mean(axis=0) if len(c) else joint for c in centred])
        scatter = [(c - m).T @ (c - m) for c, m in zip(centred, means)]
        pooled = sum(scatter) / max(len(values), 1)
        whitening, weights = [], []
        for rows, own in zip(centred, scatter):
            # A class with few rows leans more on the pooled covariance.
            lean = max(to_pooled, width / (width + len(rows)))
            shape = (1 - lean) * own / max(len(rows), 1) + lean * pooled
            shape = (1 - to_identity) * shape + to_identity * np.eye(width)
            factor = np.linalg.cholesky(shape)
            whitening.append(np.linalg.inv(factor) / scale)
            weights.append(np.log((len(rows) + 1) / (len(values) + 2))
                           - np.log(np.diag(factor)).sum())
        return cls(means * scale, np.array(whitening), np.array(weights))

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        density = [weight - 0.5 * (((values - mean) @ whitening.T) ** 2).sum(axis=1)
                   for mean, whitening, weight in zip(self.means, self.whitening, self.weights)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -30, 30)))


def _statistics(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, data, offsets in text_slices(batch, "text"):
                values = text_statistics(data, offsets, hasher)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(start, len(values)),
                     pa.array(list(values), pa.list_(pa.float64()))], ["label", "statistics"])

    return docs.select(F.col(label_col).cast("int").alias("label"),
                       F.col(text_col).alias("text")).mapInArrow(
                           compute, "label int, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = SAMPLE_ROWS) -> QuadraticDiscriminant:
    """Fit on at most ``max_rows`` labelled texts, chosen by a hash of their id.

    Rows with a null label or id are left out. Without any labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, max_rows)
    rows = _statistics(sample, text_col, label_col).toPandas()  # a few numbers per sampled row
    values = np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return QuadraticDiscriminant.fit(values, rows["label"].to_numpy(int))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, text_col: str = "text",
                  name: str = "score") -> DataFrame:
    """``docs`` with ``name``, the probability that a text is good; null is an empty text."""
    docs = docs.drop(name)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, data, offsets in text_slices(batch, text_col):
                scores = model.score(text_statistics(data, offsets, hasher))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(scores)).columns, pa.array(scores)],
                    [*batch.schema.names, name])

    return docs.mapInArrow(compute, T.StructType([*docs.schema.fields,
                                                  T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from the labels of three folds in four."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
