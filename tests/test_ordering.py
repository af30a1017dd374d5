"""Distributed numbering and bucketed running totals against plain single-task versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import number_rows, rank_rows, rank_ties
from tablewright.operators.windows import running_sum


def test_number_rows_matches_row_number(spark):
    rows = [(i % 7, f"k{i:03d}", None if i % 5 == 0 else i * 1.5) for i in range(200)]
    df = spark.createDataFrame(rows, "grp int, key string, v double").repartition(5)
    got = number_rows(df, ["grp", "key"], "n", start=11, partitions=6)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("grp", "key")) + 10)
    assert sorted(got.select("key", "n").collect()) == sorted(want.select("key", "n").collect())


def test_rank_rows_puts_rank_first_and_orders_nulls(spark):
    df = spark.createDataFrame([("a", None), ("b", 3), ("c", 5), ("d", 3)], "name string, v int")
    out = rank_rows(df, [F.col("v").desc_nulls_last(), F.col("name")])
    assert out.columns == ["rank", "name", "v"]
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [
        (1, "c", 5), (2, "b", 3), (3, "d", 3), (4, "a", None)]


def test_running_sum_nulls_until_first_value(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 2, 1), ("x", 3, 2), ("x", 4, None)],
                               "loc string, day int, doses int")
    out = running_sum(df, ["loc"], "day", "doses", "rolling", bucket=F.floor(F.col("day") / 2))
    assert [r["rolling"] for r in out.orderBy("day").collect()] == [None, 1, 3, 3]


def test_running_sum_ties_share_a_total(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 2, 1), ("x", 2, 2), ("x", 3, None)],
                               "loc string, day int, doses int")
    out = running_sum(df, ["loc"], "day", "doses", "rolling")
    assert [r["rolling"] for r in out.orderBy("day", "doses").collect()] == [None, 3, 3, 3]


def test_bucketed_running_sum_equals_plain_window(spark):
    rows = [(f"l{i % 3}", d, None if (d * i) % 4 == 0 else d % 9) for i in range(3)
            for d in range(1, 120)]
    df = spark.createDataFrame(rows, "loc string, day int, v int")
    plain = running_sum(df, ["loc"], "day", "v", "r")
    split = running_sum(df, ["loc"], "day", "v", "r", bucket=F.floor(F.col("day") / 10))
    assert sorted(plain.collect()) == sorted(split.select(*plain.columns).collect())


def test_rank_ties_shares_ranks_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), ("b", 3), ("c", 5), ("d", 3), ("e", 1)],
                               "name string, v int")
    assert [tuple(r) for r in rank_ties(df, "v").select("name", "rank").orderBy("name").collect()] == [
        ("a", None), ("b", 2), ("c", 1), ("d", 2), ("e", 4)]
