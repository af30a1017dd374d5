"""Columns named like those that operators and stages use inside, and empty tables. Texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.exact_dedup import exact_duplicates
from tablewright.llm.passage_dedup import repeated_passages, without_passages

INSIDE = ["_digest", "_bits", "_piece", "_again", "row", "again", "digest", "slot", "_spans", "spans",
          "span_id", "_id", "id", "_place", "place", "_row", "row_key", "_score", "score", "gone",
          "_gone", "set_id", "component", "text_", "bucket"]


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["same text", "same text", long, f"Another start {long} and end", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in INSIDE])


def kept_values(df):
    for row in df.collect():
        assert all(row[name] == f"{name} {row.doc_id}" for name in INSIDE)
        yield row


def test_exact_duplicates_and_passages_keep_all_columns(docs):
    assert {r.doc_id for r in kept_values(exact_duplicates(docs)) if r.kept} == {1, 2, 3, 5}
    cleaned = {r.doc_id: r.text for r in kept_values(without_passages(docs, repeated_passages(docs)))}
    assert cleaned[3] == "Another start  and end" and cleaned[4] is None


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A folder with labels that let every text pass, a benchmark item, and the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    item = " ".join(f"word{i}" for i in range(20, 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_stages_keep_all_columns(spark, docs, folder):
    rows = list(kept_values(corpus_pipeline.run(spark, folder)))
    assert {r.doc_id for r in rows} == {1, 5}  # equal texts and benchmark text are gone


def test_stages_take_empty_tables(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs.limit(0), folder)
        assert left.count() == 0, name
        assert set(docs.columns) <= set(left.columns), name
