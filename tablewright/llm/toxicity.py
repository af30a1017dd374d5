"""Toxicity scores from averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.labels import fold, labelled_sample
from tablewright.llm.storage import stored
from tablewright.llm.subwords import (BUCKETS, MIN_TEXTS, SubwordModel, subword_buckets,
                                      train_subwords)
from tablewright.llm.text_batches import text_slices
from tablewright.sources.tables import read_table

SAMPLE_ROWS = 5_000  # most labelled texts that a model is fitted on, half of them per label


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Fit on at most ``max_rows`` labelled texts, chosen by a hash of their id.

    Rows with a null label or id are left out. Without labels of both kinds every text scores 0.5.
    Only subwords that enough of these texts share are collected; no others get a vector.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch, "text"):
                rows, buckets = subword_buckets(data, offsets)
                order = np.argsort(rows, kind="stable")
                borders = np.searchsorted(rows[order], np.arange(len(offsets)))
                found = [np.unique(buckets[order[a:b]], return_counts=True)
                         for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(start, len(found)),
                     pa.array([b.astype("<i4").tobytes() for b, _ in found], pa.binary()),
                     pa.array([n.astype("<i4").tobytes() for _, n in found], pa.binary())],
                    ["label", "buckets", "counts"])

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                texts[np.frombuffer(buckets.as_buffer(), "<i4")] += 1
        used = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(texts[used])], ["bucket", "n"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.frombuffer(b.as_buffer(), "<i4"), np.frombuffer(n.as_buffer(), "<i4"))
                     for b, n in zip(batch.column("buckets"), batch.column("counts"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"),
                 pa.array([b[shared[b]].tobytes() for b, _ in found], pa.binary()),
                 pa.array([n[shared[b]].tobytes() for b, n in found], pa.binary()),
                 pa.array([int(n.sum()) for _, n in found], pa.int64())],
                ["label", "buckets", "counts", "total"])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, max_rows, per_class=True)
    subwords = stored(
        sample.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
        .mapInArrow(count, "label int, buckets binary, counts binary"), "subwords")
    common = (subwords.select("buckets").mapInArrow(count_texts, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TEXTS)
              .toPandas())  # at most BUCKETS rows
    shared = np.zeros(BUCKETS, bool)
    shared[common["bucket"].to_numpy(np.int64)] = True
    rows = (subwords.sort("label", "buckets", "counts")
            .mapInArrow(keep_shared, "label int, buckets binary, counts binary, total long")
            .toPandas())
    texts = [(np.frombuffer(b, "<i4"), np.frombuffer(n, "<i4"), total)
             for b, n, total in zip(rows["buckets"], rows["counts"], rows["total"])]
    return train_subwords(texts, rows["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: SubwordModel, text_col: str = "text",
                   name: str = "score") -> DataFrame:
    """``docs`` with ``name``, the probability that a text is toxic; null is an empty text."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch, text_col):
                scores = shared.value.score(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(scores)).columns, pa.array(scores)],
                    [*batch.schema.names, name])

    return docs.mapInArrow(compute, T.StructType([*docs.schema.fields,
                                                  T.StructField(name, T.DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, from the labels of four folds in five."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
