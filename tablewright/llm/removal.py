"""Removing documents by id, or by a key of their own where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import free_name, stored
from tablewright.operators.joins import small_side


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number per row, the same in every read, and that column's name."""
    key = free_name(docs, "row_key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``. Null ids never match and stay."""
    gone = free_name(docs, "gone")
    removed = stored(ids.select(F.col(id_col).alias(gone)).distinct(), "removed-ids")
    return docs.join(small_side(removed), F.col(id_col) == F.col(gone), "left_anti")
