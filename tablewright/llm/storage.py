"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import scratch_path

_parts: ContextVar[list[str] | None] = ContextVar("parts", default=None)


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores behind it as no column of ``df`` has yet."""
    taken = {name.lower() for name in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The written table cuts lineage, is computed once however often it is read, and survives lost
    executors.
    """
    path = scratch_path(df.sparkSession, name)
    parts = _parts.get()
    if parts is not None:
        parts.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``build`` and delete all tables that it stored on the way."""
    parts: list[str] = []
    outer = _parts.set(parts)
    try:
        try:
            result = build()
        finally:
            _parts.reset(outer)
        return stored(result, name)
    finally:
        for part in parts:
            path = spark._jvm.org.apache.hadoop.fs.Path(part)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
