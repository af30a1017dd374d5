"""Exact quantiles of one and of several columns."""

import numpy as np
import pytest

from tablewright.operators.quantiles import quantiles


def test_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "v double")
    assert quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"] == [1.75, 3.0, 5.25]


def test_columns_with_repeats_match_numpy(spark):
    rows = [(float((i * 37) % 101) / 7, i % 3) for i in range(997)] + [(3.0, None)] * 50
    df = spark.createDataFrame(rows, "v double, `odd name` int").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = quantiles(df, ["v", "odd name"], probs)
    for i, name in enumerate(df.columns):
        values = [r[i] for r in rows if r[i] is not None]
        assert found[name] == pytest.approx(list(np.quantile(values, probs)))


def test_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0)], "v double, w double")
    assert quantiles(df, ["v", "w"], [0.5]) == {"v": [None], "w": [1.0]}
