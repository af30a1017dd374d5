"""Exact quantiles (linear interpolation between order statistics) that scale with the data.

Values are grouped and counted, and the counts are range-partitioned by column and value. With the
totals of each partition, which are few, it is known which partition holds the order statistics that
the interpolation needs (two per probability); running counts inside those partitions find them. All
columns share one pass, and every size takes the same path.

For probability p over n values the position is (n - 1) * p; the result interpolates between the
values at its floor and ceiling (1, 2, 4, 9 give quartiles 1.75, 3 and 5.25).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_dir


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]
              ) -> dict[str, list[float | None]]:
    """Exact quantiles of each column (nulls ignored): {column: [value per probability]}."""
    columns = list(columns)
    if not columns:
        return {}
    checkpoint_dir(df.sparkSession)
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(_q(c)).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("x")).select("x.*").where("v is not null")
    # The checkpoint fixes which partition holds which values.
    counts = (values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("c", "v").withColumn("part", F.spark_partition_id())
              .checkpoint(eager=True))
    parts: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for c, part, n in counts.groupBy("c", "part").agg(F.sum("n")).collect():
        parts[c].append((part, n))

    spots, wanted = {}, []
    for c, sizes in parts.items():
        total = sum(n for _, n in sizes)
        spots[c] = [(math.floor((total - 1) * p), math.ceil((total - 1) * p), (total - 1) * p)
                    for p in probs]
        before = 0
        for part, n in sorted(sizes):
            wanted += [(c, part, rank, rank - before)
                       for rank in sorted({r for lo, hi, _ in spots[c] for r in (lo, hi)})
                       if before <= rank < before + n]
            before += n
    if not wanted:
        return {c: [None for _ in probs] for c in columns}
    ranks = df.sparkSession.createDataFrame(wanted, "c int, part int, rank long, place long")
    running = F.sum("n").over(Window.partitionBy("c", "part").orderBy("v"))
    found = {(r["c"], r["rank"]): r["v"] for r in (
        counts.join(F.broadcast(ranks.select("c", "part").distinct()), ["c", "part"])
        .withColumn("upto", running).join(F.broadcast(ranks), ["c", "part"])
        .where("place < upto and place >= upto - n").select("c", "rank", "v").collect())}
    return {name: [found[c, lo] + (at - lo) * (found[c, hi] - found[c, lo])
                   for lo, hi, at in spots[c]] if c in spots else [None for _ in probs]
            for c, name in enumerate(columns)}
