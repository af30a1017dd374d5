"""Running totals that stay parallel when one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                bucket: Column | None = None) -> DataFrame:
    """``sum(value) OVER (PARTITION BY keys ORDER BY order)`` with the default RANGE frame.

    Rows tied on ``order`` share a total; nulls add nothing and the total is null until the first
    non-null value. ``bucket`` (for example the month of a date; it must not decrease as ``order``
    grows) splits each key into independent window tasks: every row gets the running total within
    its bucket plus the totals of the key's earlier buckets, so a key with a third of the data is
    still processed by many tasks.
    """
    if bucket is None:
        w = (Window.partitionBy(*keys).orderBy(order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(name, F.sum(value).over(w))
    staged = df.withColumn("_bucket", bucket)
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy(order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = staged.withColumn("_within", F.sum(value).over(w_in))
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    w_before = (Window.partitionBy(*keys).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(*keys, "_bucket",
                           F.sum("_bucket_total").over(w_before).alias("_before"))
    joined = within.join(prefix, [*keys, "_bucket"], "left")
    total = F.when(F.col("_within").isNull() & F.col("_before").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
    return joined.withColumn(name, total).drop("_bucket", "_within", "_before")
