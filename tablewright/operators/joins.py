"""Join helpers: size-checked broadcast, join outcome flags, count-and-join-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Master and lookup tables at or under this many rows are broadcast; anything larger is left to
# the planner (sort-merge, or an adaptive broadcast once the real size is known).
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` only when ``df`` is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when the table turns
    out to be large; a large table comes back unhinted and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_with_indicator(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
                        indicator: str = "merge") -> DataFrame:
    """Join and add ``indicator`` = 'both', 'left_only' or 'right_only' for each output row."""
    lmark, rmark = "_in_left", "_in_right"
    joined = left.withColumn(lmark, F.lit(True)).join(
        right.withColumn(rmark, F.lit(True)), list(on), how)
    flag = (F.when(F.col(lmark).isNotNull() & F.col(rmark).isNotNull(), "both")
            .when(F.col(lmark).isNotNull(), "left_only")
            .otherwise("right_only"))
    return joined.withColumn(indicator, flag).drop(lmark, rmark)


def count_within(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows sharing ``keys`` to every row; null keys form their own group.

    The sizes come from a partial (map-side combined) aggregate joined back on the keys, so a hot
    key is pre-counted on every mapper instead of being sorted in one window task.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    sizes = sizes.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
    cond = [df[k].eqNullSafe(sizes[f"_k_{k}"]) for k in keys]
    return df.join(sizes, cond, "left").drop(*[f"_k_{k}" for k in keys])


def dict_lookup(df: DataFrame, column: str, mapping: dict, name: str) -> DataFrame:
    """Map ``column`` through a literal dictionary; unknown keys give null."""
    if not mapping:
        return df.withColumn(name, F.lit(None))
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return df.withColumn(name, F.try_element_at(F.create_map(*pairs), F.col(column)))
