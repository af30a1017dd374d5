"""Shards that are even in bytes, tokens and rows at once, by vector bin packing.

Placing single documents one after another would need the whole table in one place. Instead, groups
of equal texts are gathered into a fixed number of parcels, and the parcels, each a vector of bytes,
tokens and rows, are packed one by one, largest first: a parcel goes where the dot product of its
vector with the shard's remaining room is highest. The number of parcels depends on the number of
shards only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.sources.tables import read_table

PARCELS_PER_SHARD = 200
MEASURES = ("size", "tokens", "rows")


def pack_vectors(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every vector (one row per parcel, one column per measure)."""
    shares = vectors / np.maximum(vectors.sum(axis=0), 1)
    room = np.full((shards, vectors.shape[1]), 1 / shards)
    out = np.zeros(len(vectors), np.int32)
    for parcel in np.argsort(-shares.max(axis=1), kind="stable"):
        out[parcel] = np.argmax(room @ shares[parcel])
        room[out[parcel]] -= shares[parcel]
    return out


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  row_bytes: int = 16) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and ``row_bytes`` more; null counts as empty. Tokens are
    counted as blank-separated words. Equal texts share a shard, unless they would fill more than
    half of one: such a group is split by id into parts below that. ``slot`` numbers a shard's rows
    from 0 without gaps. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        words.cast("long").alias("tokens"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group")), "row-sizes")
    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    parcels = shards * PARCELS_PER_SHARD

    # A group above a parcel's share is a parcel of its own; at most `parcels` groups per measure
    # can be. Its rows are dealt over chunks, so that no later step holds the whole group.
    weights = rows.groupBy("group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                        F.count(F.lit(1)).alias("rows"))
    share = F.greatest(*[F.col(m) / F.lit(max(t or 0, 1)) for m, t in zip(MEASURES, totals)])
    heavy = (weights.select("group", F.ceil(share * parcels).cast("long").alias("chunks"))
             .where("chunks > 1"))
    unit = rows.join(F.broadcast(heavy), "group", "left").select(
        "id", "size", "tokens", "text_crc32",
        F.when(F.col("chunks").isNotNull(), F.col("group"))
        .otherwise(F.pmod("group", F.lit(parcels))).alias("parcel"),
        F.coalesce("chunks", F.lit(0)).alias("chunks"),
        F.coalesce(F.pmod(F.xxhash64("id"), "chunks"), F.lit(0)).alias("chunk"))

    units = (unit.groupBy("parcel", "chunks", "chunk")
             .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                  F.count(F.lit(1)).alias("rows"))
             .orderBy("parcel", "chunks", "chunk").toPandas())
    parts = np.ceil(units["chunks"] / (PARCELS_PER_SHARD / 2)).clip(lower=1)
    units["part"] = units["chunk"] * parts // units["chunks"].clip(lower=1)
    packed = units.groupby(["parcel", "chunks", "part"], as_index=False)[list(MEASURES)].sum()
    packed["shard"] = pack_vectors(packed[list(MEASURES)].to_numpy(float), shards)
    units = units.merge(packed[["parcel", "chunks", "part", "shard"]])
    units["first"] = units.groupby("shard")["rows"].cumsum() - units["rows"]
    placed = docs.sparkSession.createDataFrame(
        units[["parcel", "chunks", "chunk", "shard", "first"]].astype("int64").values.tolist(),
        "parcel long, chunks long, chunk long, shard long, first long")

    order = Window.partitionBy("parcel", "chunks", "chunk").orderBy("id", "text_crc32")
    return (unit.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(placed), ["parcel", "chunks", "chunk"])
            .select(F.col("id").alias(id_col), "size", "text_crc32",
                    F.col("shard").cast("int").alias("shard"),
                    (F.col("first") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    placed = assign_shards(read_table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
