"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenise.

Each stage takes all documents that the stage before kept and returns those that it keeps, with
unchanged columns; the last one adds tokens. Stage results are written as Parquet in between, and
what a stage stored on its way is deleted then.
Rows are told apart by a key of their own, so missing and repeated document ids do no harm.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import WINDOW, benchmark_overlaps
from tablewright.llm.exact_dedup import exact_duplicates
from tablewright.llm.near_dedup import near_duplicates
from tablewright.llm.piece_tokens import encode_pieces
from tablewright.llm.quality import fit_quality, score_quality
from tablewright.llm.removal import with_row_keys, without_ids
from tablewright.llm.storage import free_name, stored_alone
from tablewright.sources.tables import read_table

MIN_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model, score = fit_quality(docs, read_table(spark, folder, "labels")), free_name(docs, "score")
    return score_quality(docs, model, name=score).where(F.col(score) >= MIN_QUALITY).drop(score)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    keyed, key = with_row_keys(docs)
    place = free_name(keyed, "place")
    found = exact_duplicates(keyed.select("text", F.struct("doc_id", key).alias(place)), place)
    return without_ids(keyed, found.where("not kept").select(f"{place}.{key}"), key).drop(key)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    keyed, key = with_row_keys(docs)
    found = near_duplicates(keyed.select("text", F.struct("doc_id", key).alias("place")), "place")
    return without_ids(keyed, found.where("not kept").select(f"place.{key}"), key).drop(key)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage of ``WINDOW`` words with a benchmark item.

    Shorter items, such as an answer of one word, also occur in texts that have nothing to do with
    the benchmark.
    """
    keyed, key = with_row_keys(docs)
    found = benchmark_overlaps(keyed, read_table(spark, folder, "benchmark"), key)
    passages = found.where(F.exists("hits", lambda hit: hit["length"] >= WINDOW))
    return without_ids(keyed, passages, key).drop(key)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and the text that these give back."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("quality", good_quality), ("exact copies", distinct_texts),
          ("near copies", without_near_copies), ("benchmark text", without_benchmark_text),
          ("tokens", tokenised)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
