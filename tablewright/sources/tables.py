"""Stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later projections and predicates reach the
    scan (``ReadSchema`` / ``PushedFilters`` in the plan).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several stored tables from one folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]
