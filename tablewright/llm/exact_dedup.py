"""Documents with equal texts, found by progressively finer keys.

Rows are grouped by text length, then by length and a hash of the first characters; only texts that
still share their key with another row are hashed in full. The keys that occur more than once are
kept as bitmaps of a fixed total size, which every task can hold at any input size. A false match in
a bitmap costs one needless full hash and changes no result. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

PREFIX_CHARACTERS = 128
BITMAP_BITS = 1 << 26  # 8 MB in all, in pieces of 4 KB
RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS)) + 1


def _repeated(slots: DataFrame) -> DataFrame:
    """Bitmaps of the values of column ``slot`` that occur more than once."""
    return (slots.groupBy("slot").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("slot").alias("_piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))


def _with_repeat_flag(rows: DataFrame, slot: Column, bitmaps: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the slot's bit is set. The bitmaps' size is bounded by BITMAP_BITS."""
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("_piece"), "left")
            .withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_piece", "_bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts the row with the
    largest id stays. Rows repeated with their id all count, and all rows that have the largest id
    stay. Columns of ``docs`` that have these three names are replaced. Texts with a unique length
    or beginning are never moved between machines.
    """
    # The caller's columns travel as one, so that their names can't clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in RESULT_COLUMNS])
                       .alias("row"))
    key, text = F.col("row")[id_col], F.coalesce(F.col("row")[text_col], F.lit(""))
    by_length = _slot(F.octet_length(text))
    by_prefix = _slot(F.octet_length(text), F.substring(text, 1, PREFIX_CHARACTERS))

    lengths = _repeated(rows.select(by_length.alias("slot")))
    prefixes = _repeated(_with_repeat_flag(rows, by_length, lengths, "again")
                         .where("again").select(by_prefix.alias("slot")))
    flagged = _with_repeat_flag(rows, by_prefix, prefixes, "again")

    alone = flagged.where("not again").select("row.*", key.alias("keep_id"),
                                              F.lit(1).cast("long").alias("group_size"),
                                              F.lit(True).alias("kept"))
    others = flagged.where("again").select("row", F.sha2(text, 256).alias("digest"))
    groups = others.groupBy("digest").agg(F.max(key).alias("keep_id"),
                                          F.count(F.lit(1)).alias("group_size"))
    return alone.unionByName(others.join(small_side(groups), "digest").select(
        "row.*", "keep_id", "group_size", key.eqNullSafe(F.col("keep_id")).alias("kept")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, its number of copies and the text's digest."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates(docs.select("doc_id", "text", digest.alias("text_sha256"))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
