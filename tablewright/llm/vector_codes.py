"""Vectors compressed to a few bytes: each part of a vector is replaced by a codebook entry's number.

Codebooks come from rounds of k-means in whole numbers, so results are exact and don't depend on how
the vectors are spread over machines. The nearest entries are found in a trie over the distinct parts
in lexicographic order: parts with the same first dimensions share the distances summed so far. The
trie is walked depth first, a block of neighbouring leaves at a time, so memory stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
LARGEST = 1 << 15  # components from here on are no embeddings and could overflow sums of squares
_BLOCK = 1024


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry to each of the sorted, distinct ``leaves``.

    Ties go to the smaller number.
    """
    widest = leaves.shape[1] * (int(np.abs(leaves).max(initial=0))
                                + int(np.abs(entries).max(initial=0))) ** 2
    exact = np.float32 if widest < 1 << 24 else np.float64 if widest < 1 << 53 else np.int64
    values, columns = leaves.astype(exact), entries.T.astype(exact)
    codes, errors = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for start in range(0, len(leaves), _BLOCK):
        block = values[start:start + _BLOCK]
        node = np.zeros(len(block), np.int64)
        begins = np.arange(len(block)) == 0
        distances = np.zeros((1, len(entries)), exact)
        for dimension, column in enumerate(columns):
            begins[1:] |= block[1:, dimension] != block[:-1, dimension]
            heads = np.flatnonzero(begins)
            step = block[heads, dimension, None] - column
            step *= step
            step += distances[node[heads]]
            distances, node = step, np.cumsum(begins) - 1
        best = distances.argmin(axis=1)[node]
        codes[start:start + _BLOCK] = best
        errors[start:start + _BLOCK] = distances[node, best]
    return codes, errors


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as an array of (part, vector, dimension)."""
    values = batch.column("vector").flatten().to_numpy()
    return values.reshape(len(batch), parts, -1).swapaxes(0, 1)


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, of the usable vectors."""
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & usable)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the count comes last
        for batch in batches:
            for total, codebook, part in zip(totals, codebooks, _parts(batch, parts)):
                leaves, weights = np.unique(part, axis=0, return_counts=True)
                codes, _ = nearest_entries(leaves, codebook)
                weighted = np.column_stack((leaves, np.ones_like(weights))) * weights[:, None]
                np.add.at(total, codes, weighted)
        flat = totals.reshape(-1)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    rows = (vectors.select("vector").mapInArrow(add_up, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toPandas())  # one row per number
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    totals[rows["place"].to_numpy(np.int64)] = rows["total"].to_numpy(np.int64)
    totals = totals.reshape(parts, entries, width + 1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _coded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (one byte per part) and ``error`` of every vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), len(codebooks)), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for number, part in enumerate(_parts(batch, len(codebooks))):
                leaves, leaf = np.unique(part, axis=0, return_inverse=True)
                found, apart = nearest_entries(leaves, codebooks[number])
                codes[:, number] = found[leaf]
                errors += apart[leaf]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)],
                ["id", "label", "code", "error"])

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.mapInArrow(
        encode, f"id {types['id']}, label {types['label']}, code binary, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = PARTS, rounds: int = ROUNDS
                     ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array of (part, entry, dimension).

    The codes have ``id_col``, ``label_col``, ``code`` (bytes, one per part) and ``error``, the
    squared distance between a vector and its entries in units of 1 / ``SCALE``. Components are
    rounded down to these units. Each codebook starts as the parts of the vectors with the
    ``ENTRIES`` smallest ids, or of all vectors if they are fewer.

    Null and empty vectors are left out, and so are those with a component that is null, not finite
    or ``LARGEST`` and more away from 0, and those of another length than the vector with the
    smallest id. Rows repeated with their id all count. Other columns are not used. An empty table
    gives no codes and codebooks without entries.
    """
    usable = _whole_vectors(vectors, id_col, vector_col, label_col)
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(1).first()
    length = len(first["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = stored(usable.where(F.size("vector") == length), "whole-vectors")
    start = whole.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    codebooks = np.array([row["vector"] for row in start], np.int64).reshape(
        len(start), parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if start else 0):
        codebooks = _moved(whole, codebooks)
    codes = _coded(whole, codebooks).withColumnsRenamed({"id": id_col, "label": label_col})
    return codes, codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error summed per label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1))).encode()).hexdigest()
    labels = small_side(codes.groupBy(F.col("label").alias("same")).agg(
        F.sum("error").alias("label_error")))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
