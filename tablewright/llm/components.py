"""Connected components of a link table, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable. Each pass gives both ends of a link, and the
    nodes that they are labelled with, the smaller of the two labels, then replaces labels by
    their own labels; the number of passes grows with the logarithm of the longest chain. Labels
    are written to shared storage after each pass. No links give no rows.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"),
                                                                  F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        ends = (both.join(labels.select(F.col("node").alias("a"), F.col("component").alias("la")),
                          "a")
                .join(labels.select(F.col("node").alias("b"), F.col("component").alias("lb")), "b")
                .where("lb < la"))
        lower = ends.select(F.explode(F.array("a", "la")).alias("node"),
                            F.col("lb").alias("component"))
        merged = labels.unionByName(lower).groupBy("node").agg(
            F.min("component").alias("component"))
        parents = merged.select(F.col("node").alias("component"),
                                F.col("component").alias("parent"))
        following = stored(merged.join(parents, "component").select(
            "node", F.col("parent").alias("component")), "labels")
        changed = following.join(labels, ["node", "component"], "left_anti").limit(1).count()
        labels = following
        if not changed:
            return labels
