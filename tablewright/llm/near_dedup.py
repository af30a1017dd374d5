"""Near-duplicate documents: one-permutation minhash, banded buckets and star-shaped candidates.

Every document becomes a set of hashed word shingles. Documents with equal sets form one class, and
only one node per class takes part in the search. Nodes that share a band of their signature meet in
a bucket. Comparing all pairs of a bucket would be quadratic, so candidates are stars:

1. every member against one random member of its bucket;
2. every member against the member with most links so far, which is usually the original text;
3. members still outside their bucket's largest component against the members of other
   components, after comparisons of two short summaries that only pairs near the threshold pass.

The third step finds the links that the stars missed; links inside one component change nothing.
All links are confirmed on the full sets. Sets travel only for nodes that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.signatures import band_keys, distinct_per_row, one_permutation_signatures
from tablewright.llm.storage import stored
from tablewright.llm.text_batches import (LOWER, WHITESPACE, WordHasher, mix, shingle_hashes,
                                          text_slices, word_bounds)
from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

BINS = 256
BANDS = 42
BAND_ROWS = 6  # a pair at 0.8 shares no band with a probability of 3 in a million
SKETCH_WORDS = 8  # 512 bits
# Bits that may differ between the sketches of two linked sets: six standard deviations above the
# mean at a similarity of 0.8.
SKETCH_SLACK = 92
SKETCH_LEAST = 50  # shingles; one of a smaller set fills many bins, so more bits may differ
SLICE_BYTES = 500_000  # of text hashed at once; temporary arrays take some 60 times as much
PARITY_WORDS = 32  # 2048 bits, nearly exact for texts of up to some thousand words


def _row_sets(batch: pa.RecordBatch, text: str, shingle: int, hasher: WordHasher):
    """(first row, rows in slice, row of each element, sorted distinct hashes) per text slice."""
    for start, data, offsets in text_slices(batch, text, SLICE_BYTES):
        lowered = LOWER[data]
        starts, ends, first = word_bounds(~WHITESPACE[lowered], offsets)
        rows, hashes = shingle_hashes(hasher.ranges(lowered, starts, ends), first, shingle)
        yield start, len(offsets) - 1, *distinct_per_row(rows, hashes)


def _set_ids(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """A 128-bit digest per set, as ``n_rows`` 16-byte values."""
    out = np.zeros((n_rows, 2), np.uint64)
    borders = np.searchsorted(rows, np.arange(n_rows + 1))
    for side, salt in enumerate((1, 0x5851F42D4C957F2D)):
        sums = np.concatenate(([0], np.cumsum(mix(hashes ^ np.uint64(salt))))).astype(np.uint64)
        out[:, side] = mix(sums[borders[1:]] - sums[borders[:-1]])
    return out


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32),
                                    values.reshape(-1).view(np.int64))


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """One row per document: id, set size, set digest, band keys and a bit sketch."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, n, rows, hashes in _row_sets(batch, "text", shingle, hasher):
                bins = one_permutation_signatures(rows, hashes, n, BINS)
                # Two bits of each bin's remixed minimum make up the sketch.
                bits = mix(bins)[:, :, None] >> np.array([7, 29], np.uint64) & np.uint64(1)
                sketch = np.packbits(bits.astype(bool).reshape(n, -1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, n),
                     pa.array(np.bincount(rows, minlength=n).astype(np.int64)),
                     pa.array([x.tobytes() for x in _set_ids(rows, hashes, n)], pa.binary()),
                     _lists(band_keys(bins[:, :BANDS * BAND_ROWS], BANDS)),
                     _lists(np.ascontiguousarray(sketch).view(np.uint64))],
                    ["id", "n_shingles", "set_id", "bands", "sketch"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(compute, f"id {kind}, n_shingles long, set_id binary, "
                                      "bands array<long>, sketch array<long>")


def _parities(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Per set, whether an even or odd number of its elements falls on each bit.

    Only elements of one of two sets make their bits differ, so no more bits differ than elements.
    """
    out = np.zeros((n_rows, PARITY_WORDS * 8), np.uint8)
    bits = (hashes >> np.uint64(20)).astype(np.int64) % (PARITY_WORDS * 64)
    np.bitwise_xor.at(out, (rows, bits >> 3), (1 << (bits & 7)).astype(np.uint8))
    return out.view(np.uint64)


def _full_sets(docs: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """Set digest, bit parities and full set of hashed shingles per document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, n, rows, hashes in _row_sets(batch, "text", shingle, hasher):
                borders = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in _set_ids(rows, hashes, n)], pa.binary()),
                     _lists(_parities(rows, hashes, n)),
                     pa.ListArray.from_arrays(borders, hashes.view(np.int64))],
                    ["set_id", "parity", "shingles"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(
        compute, "set_id binary, parity array<long>, shingles array<long>")


def _differing_bits(column: str, words: int) -> Column:
    return sum((F.bit_count(F.col(f"{column}_a")[i].bitwiseXOR(F.col(f"{column}_b")[i]))
                for i in range(words)), F.lit(0))


def _could_link(percent: int) -> Column:
    """Conditions that every linked pair meets: close set sizes, bit sketches and parities."""
    # At this similarity, at most this share of both sets' elements is in one set only.
    apart = _differing_bits("parity", PARITY_WORDS) * (100 + percent)
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & ((F.least("n_a", "n_b") < SKETCH_LEAST)
               | (_differing_bits("sketch", SKETCH_WORDS) <= SKETCH_SLACK))
            & (apart <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _side(nodes: DataFrame, side: str, *columns: str) -> DataFrame:
    names = {"set_id": side, "n_shingles": f"n_{side}", "sketch": f"sketch_{side}",
             "parity": f"parity_{side}", "shingles": f"shingles_{side}"}
    return nodes.select(*[F.col(c).alias(names.get(c, c)) for c in ("set_id", *columns)])


def _confirmed(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach ``percent`` similarity."""
    near = (pairs.join(_side(nodes, "a", "n_shingles", "sketch", "parity"), "a")
            .join(_side(nodes, "b", "n_shingles", "sketch", "parity"), "b")
            .where(_could_link(percent)).select("a", "b", "n_a", "n_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (near.join(_side(nodes, "a", "shingles"), "a").join(_side(nodes, "b", "shingles"), "b")
            .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent)
            .select("a", "b"))


def _stars(members: DataFrame, hub: Column) -> DataFrame:
    """Distinct (member, hub) pairs over all buckets, smaller node first."""
    hubs = members.groupBy("bucket").agg(hub.alias("hub"))
    return (members.join(hubs, "bucket").where("set_id != hub")
            .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
            .distinct())


def _missed(members: DataFrame, nodes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Possible links between different components that meet in a bucket."""
    placed = (members.join(nodes.select("set_id", "n_shingles", "sketch", "parity"), "set_id")
              .join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("bucket")
               .agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                    F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    mixed = stored(placed.join(largest, "bucket"), "mixed-buckets")
    outside = mixed.where("component != largest").select(
        "bucket", F.col("component").alias("part_a"), F.col("set_id").alias("a"),
        F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"),
        F.col("parity").alias("parity_a"))
    others = mixed.select(
        "bucket", F.col("component").alias("part_b"), F.col("set_id").alias("b"),
        F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"),
        F.col("parity").alias("parity_b"))
    return (outside.join(others, (outside["bucket"] == others["bucket"])
                         & (F.col("part_a") != F.col("part_b")) & _could_link(percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z lower-cased. Two documents are linked when
    their sets of distinct ``shingle``-word sequences have a Jaccard similarity of at least
    ``percent`` / 100 (80 or more); a text with fewer words has its whole sequence as only element.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the row that has it.

    Null and empty texts, and texts of white space only, have no set and are linked with nothing.
    Rows repeated with their id share its component and flag. An empty table gives no rows.
    """
    if percent < 80:
        raise ValueError("the search is laid out for similarities of 80 percent or more")
    rows = stored(signatures(docs, id_col, text_col, shingle), "signatures")
    filled = rows.where("n_shingles > 0")
    classes = filled.select("set_id", "n_shingles", "sketch", "bands").dropDuplicates(["set_id"])
    banded = classes.select("set_id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = stored(banded.join(small_side(shared), "bucket"), "members")

    wanted = stored(members.select("set_id").distinct(), "bucketed-sets")
    sets = _full_sets(docs, text_col, shingle).join(small_side(wanted), "set_id", "left_semi")
    nodes = stored(
        sets.dropDuplicates(["set_id"]).join(
            filled.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"]), "set_id"),
        "nodes")

    links = stored(_confirmed(
        _stars(members, F.min_by("set_id", F.xxhash64("set_id", "bucket"))), nodes, percent),
        "links")
    degrees = (links.select(F.explode(F.array("a", "b")).alias("set_id"))
               .groupBy("set_id").agg(F.count(F.lit(1)).alias("degree")))
    central = F.max_by("set_id", F.struct(F.coalesce("degree", F.lit(0)), "set_id"))
    links = links.unionByName(_confirmed(
        _stars(members.join(degrees, "set_id", "left"), central), nodes, percent))
    found = connected_components(links)
    missed = _confirmed(_missed(members, nodes, found, percent), nodes, percent)
    found = connected_components(missed.unionByName(
        found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    # Smallest ids are taken per set, then per component, so that no task gets all rows of either.
    sets = (filled.groupBy("set_id").agg(F.min("id").alias("smallest"),
                                         F.count(F.lit(1)).alias("size"))
            .join(small_side(found.withColumnRenamed("node", "set_id")), "set_id", "left"))
    linked = sets.where("component is not null")
    smallest = stored(linked.groupBy("component").agg(F.min("smallest").alias("smallest")),
                      "smallest-ids")
    repeated = stored(
        linked.drop("smallest").join(small_side(smallest), "component").select("set_id", "smallest")
        .unionByName(sets.where("component is null and size > 1").select("set_id", "smallest")),
        "repeated-sets")
    component_id = F.coalesce("smallest", "id")
    return (rows.join(small_side(repeated), "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                    F.col("id").eqNullSafe(component_id).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
