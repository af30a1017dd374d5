"""Column helpers for address splitting and lenient numbers."""

from pyspark.sql import functions as F

from tablewright.functions.text import (after_first, before_first, count_from_text,
                                        int_from_text, part_from_right)


def test_split_at_first_comma(spark):
    df = spark.createDataFrame([("1 Elm St, Dover",), ("1 Elm St",), (None,)], "a string")
    out = df.select(before_first("a").alias("b"), after_first("a").alias("c")).collect()
    assert [tuple(r) for r in out] == [("1 Elm St", " Dover"), ("1 Elm St", None), (None, None)]


def test_parts_from_the_right(spark):
    df = spark.createDataFrame([("1 Elm St, Dover, TN",), ("Dover, TN",),
                                ("1 N. Elm St, Dover, TN",), ("a,b,c,d,e",), ("x,,y",)],
                               "a string")
    out = df.select(*[part_from_right("a", n).alias(f"p{n}") for n in (1, 2, 3)]).collect()
    assert [tuple(r) for r in out] == [
        (" TN", " Dover", "1 Elm St"),
        (" TN", "Dover", None),
        (" TN", " Dover", " Elm St"),
        (None, None, None),
        ("y", None, "x"),
    ]


def test_numbers_from_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("12.0",), ("1,234",), (None,), ("x",)],
                               "t string")
    out = df.select(int_from_text("t").alias("i"), count_from_text("t").alias("c")).collect()
    assert [tuple(r) for r in out] == [(12, 12), (None, None), (None, None), (None, 1234),
                                       (None, None), (None, None)]
