"""Least squares against numpy's solver, and inputs without a unique fit."""

import numpy as np
import pytest

from tablewright.operators.regression import linear_fit


def test_matches_numpy(spark):
    random = np.random.default_rng(5)
    x = random.normal([90, 25, 70], [5, 8, 12], (400, 3))
    y = 30 + x @ [3.5, 1.5, 0.2] + random.normal(0, 9, 400)
    rows = np.column_stack([x, y]).tolist() + [[1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0],
                                               [1.0, 2.0, float("inf"), 3.0]]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(7)
    design = np.column_stack([np.ones(400), x])
    want, (squares,), *_ = np.linalg.lstsq(design, y)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * squares / 396)
    got = linear_fit(df, "y", ["a", "b", "c"]).collect()
    assert [r.term for r in got] == ["intercept", "a", "b", "c"]
    assert [r.coefficient for r in got] == pytest.approx(want.tolist())
    assert [r.standard_error for r in got] == pytest.approx(errors.tolist())
    assert {r.observations for r in got} == {400}
    assert got[0].r_squared == pytest.approx(1 - squares / np.sum((y - y.mean()) ** 2))


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, 2.0, 1.0), (2.0, 1.0, 2.0), (3.0, 5.0, 9.0)],  # as many rows as terms
    [(i + 0.1, 0.1, float(i * i)) for i in range(20)],  # a constant feature
    [(i + 0.1, 3 * i + 0.7, float(i * i)) for i in range(20)],  # one feature follows the other
    [(i + 0.1, float(i * i), 0.1) for i in range(20)],  # a constant target
])
def test_no_unique_fit(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, y double").repartition(3)
    for term in linear_fit(df, "y", ["a", "b"]).collect():
        assert tuple(term)[1:] == (None, None, len(rows), None)
