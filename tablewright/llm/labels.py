"""Samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Stable fold of a row: the checksum of its id's digits, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    max_rows: int, per_class: bool = False) -> DataFrame:
    """``text_col`` and ``label_col`` of at most ``max_rows`` labelled documents.

    Rows are chosen by a hash of their id, of each label separately with ``per_class``. Rows with a
    null id or label are left out. The chosen ids are few enough to be sent to every task.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")
                          ).where("_id is not null and _label in (0, 1)")
    order = F.xxhash64("_id")
    if per_class:
        chosen = (known.where("_label = 0").orderBy(order).limit(max_rows // 2)
                  .unionByName(known.where("_label = 1").orderBy(order).limit(max_rows // 2)))
    else:
        chosen = known.orderBy(order).limit(max_rows)
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col))
            .join(F.broadcast(chosen), "_id").select(text_col, F.col("_label").alias(label_col)))
