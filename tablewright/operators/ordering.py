"""Global numbering and ranking without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole input in a single task. Here
rows are range-partitioned on the ordering keys, sorted inside each partition and checkpointed to
the shared folder (so partition contents are fixed even if a task is retried); each partition's row
count then gives its offset, and a row's number is its partition offset plus its position inside
the partition. Only one row per partition reaches the offset step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... (from ``start``) following ``order``.

    ``order`` must be a total order over the rows (append a unique key as the last tie-break),
    otherwise tied rows get an arbitrary but still gap-free numbering.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _as_columns(order)
    ranged = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    pos = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running total over partitions is tiny by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    numbered = (ranged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, F.col("_offset") + pos + F.lit(start)))
    return numbered.drop("_part", "_offset", "_row_tag")


def rank_ties(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a higher ``value``, null where ``value`` is null."""
    numbered = number_rows(df, [F.col(value).desc_nulls_last()], name)
    first = numbered.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(name).alias(name))
    return numbered.drop(name).join(first, value, "left")


def rank_rows(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """Gap-free 1..n rank over the whole frame (a distributed ``row_number``), first column."""
    out = number_rows(df, order, name)
    return out.select(name, *[c for c in df.columns])
