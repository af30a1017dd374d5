"""Literal lookups."""

from tablewright.operators.joins import dict_lookup


def test_dict_lookup(spark):
    rows = spark.createDataFrame([("BOS",), ("XXX",), (None,)], "team string")
    found = dict_lookup(rows, "team", {"BOS": 21, "NYY": 19}, "elevation")
    assert [r.elevation for r in found.collect()] == [21, None, None]
    assert [r.elevation for r in dict_lookup(rows, "team", {}, "elevation").collect()] == [None] * 3
