"""Statistics and profiling: summaries, exact quantiles, box statistics, null profiles, shares.

All statistics are single aggregations (map-side combined). Exact quantiles interpolate linearly
between order statistics (1, 2, 4, 9 give quartiles 1.75, 3 and 5.25) and come from
:mod:`tablewright.operators.quantiles`, which sorts across the cluster when a column has too many
distinct values for an in-memory aggregate; ``percentile_approx`` is the opt-in for sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quantiles import quantiles

SUMMARY_STATS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def describe_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column_name, statistic) with a double ``value``: count, mean, sample std,
    min, exact quartiles and max of each column, ignoring nulls."""
    cols = list(columns)
    qs = quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for c in cols:
        x = F.col(_q(c)).cast("double")
        aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs).select(
        "*", *[F.lit(qs[c][i]).cast("double").alias(f"{c}__{name}")
               for c in cols for i, name in enumerate(("p25", "p50", "p75"))])
    pairs = ", ".join(f"'{c}', '{s}', `{c}__{s}`" for c in cols for s in SUMMARY_STATS)
    n = len(cols) * len(SUMMARY_STATS)
    return wide.select(F.expr(f"stack({n}, {pairs}) as (column_name, statistic, value)"))


def describe_wide(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with count, mean, std, min, p25, p50, p75, max as columns."""
    long = describe_long(df, columns)
    return (long.groupBy("column_name").pivot("statistic", SUMMARY_STATS).agg(F.first("value"))
            .withColumn("count", F.col("count").cast("bigint")))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count and null count, over all rows in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(_q(f.name))).alias(f"__nn_{i}") for i, f in enumerate(df.schema)]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `__nn_{i}`, __rows - `__nn_{i}`"
        for i, f in enumerate(df.schema))
    n = len(df.schema)
    return wide.select(F.expr(
        f"stack({n}, {parts}) as (column_name, spark_type, non_null, nulls)"))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: the number of null rows."""
    prof = null_profile(df)
    return prof.select("column_name", "nulls")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first among rows equal in every column (nulls equal)."""
    groups = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(
        "duplicate_rows"))


def shares(df: DataFrame, column: str, name: str) -> DataFrame:
    """Percentage of the rows holding each non-null value of ``column`` (nulls left out)."""
    present = df.where(F.col(_q(column)).isNotNull())
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = present.count()
    return counts.select(column, (F.col("_n") * 100.0 / F.lit(total)).alias(name))


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Exact quartiles, whiskers (extreme values within ``whisker`` x IQR of the box), outlier
    count, mean and count of one column."""
    q1, median, q3 = quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    x = F.col(_q(column)).cast("double")
    if q1 is None:
        inside = F.lit(False)
    else:
        lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
    present = df.where(x.isNotNull())
    out = present.agg(F.min(F.when(inside, x)).alias("lower_whisker"),
                      F.max(F.when(inside, x)).alias("upper_whisker"),
                      F.count_if(~inside).alias("outliers"), F.avg(x).alias("mean"),
                      F.count(x).alias("count"))
    return out.select(F.lit(q1).cast("double").alias("q1"),
                      F.lit(median).cast("double").alias("median"),
                      F.lit(q3).cast("double").alias("q3"), "lower_whisker", "upper_whisker",
                      "outliers", "mean", "count")


def interval_bins(col: Column, low: float, high: float, width: float) -> tuple[Column, Column]:
    """Left-closed bins ``[low + i*width, low + (i+1)*width)``: (label, lower bound).

    Values outside ``[low, high)`` and nulls get a null bin.
    """
    n = int(round((high - low) / width))
    b = F.width_bucket(col, F.lit(low), F.lit(high), F.lit(n))
    inside = (b >= 1) & (b <= n)
    lo = F.lit(low) + (b - 1) * F.lit(width)
    hi = lo + F.lit(width)

    def fmt(x: Column) -> Column:
        # 60.0 -> '60', 62.5 -> '62.5'
        return F.regexp_replace(F.format_number(x, 6).cast("string"), r"\.?0+$|,", "")

    label = F.concat(F.lit("["), fmt(lo), F.lit(","), fmt(hi), F.lit(")"))
    return F.when(inside, label), F.when(inside, lo.cast("double"))


def centred_bins(col: Column, width: float) -> Column:
    """Bin centre ``width * ceil(x / width - 0.5)``: each bin holds (centre - w/2, centre + w/2]."""
    return (F.lit(width) * F.ceil(col / F.lit(width) - F.lit(0.5))).cast("double")


def correlation(a: str, b: str) -> tuple[Column, Column]:
    """Aggregates over the rows where both columns hold a number (NaN is none): how many there are,
    and their Pearson correlation, null with fewer than two rows or a measure that never varies."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # Rounding can carry a perfect correlation just past one.
    return F.count(x), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
