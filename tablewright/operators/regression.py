"""Least squares over tables of any size: one aggregate of means and covariances, solved at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = ("term string, coefficient double, standard_error double, observations bigint, "
         "r_squared double")
# Deviations this far below a measure's size are rounding, not variation.
_ROUNDING = 1e-12


def linear_fit(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit ``target`` = intercept + a linear term per feature; one row per term.

    Rows with a null, NaN or infinite value in any of the columns are left out. ``coefficient``,
    ``standard_error`` and ``r_squared`` are null unless there are more rows than terms, the target
    varies and the coefficients are unique. Only one row of sums reaches the Spark driver.
    """
    names = [*features, target]
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names)])
    for column in values.columns:
        values = values.where(F.abs(column) < float("inf"))
    places = range(len(names))
    row = values.agg(
        F.count(F.lit(1)), F.array(*[F.avg(f"v{i}") for i in places]),
        F.array(*[F.covar_pop(f"v{i}", f"v{j}") for i in places for j in places])).first()
    terms = ["intercept", *features]
    rows = row[0]
    fitted = _solve(rows, np.array(row[1]), np.array(row[2]).reshape(len(names), -1)) if (
        rows > len(terms)) else None
    coefficients, errors, r_squared = fitted or ([None] * len(terms), [None] * len(terms), None)
    return df.sparkSession.createDataFrame(
        [(*term, rows, r_squared) for term in zip(terms, coefficients, errors)], TERMS)


def _solve(rows: int, means: np.ndarray, covariances: np.ndarray
           ) -> tuple[list[float], list[float], float] | None:
    """Coefficients and standard errors (intercept first) and R squared; None if not unique."""
    spread = np.sqrt(np.diag(covariances))
    if (spread <= _ROUNDING * np.abs(means)).any():
        return None
    related = covariances / np.outer(spread, spread)
    among, with_target = related[:-1, :-1], related[:-1, -1]
    if np.linalg.eigvalsh(among)[0] <= _ROUNDING:
        return None
    inverse = np.linalg.inv(among)
    scaled = inverse @ with_target
    unexplained = max(1 - scaled @ with_target, 0.0)
    slopes = scaled * spread[-1] / spread[:-1]
    variance = unexplained * spread[-1] ** 2 / (rows - len(means))
    offsets = means[:-1] / spread[:-1]
    errors = np.sqrt(variance * np.array([1 + offsets @ inverse @ offsets,
                                          *np.diag(inverse) / spread[:-1] ** 2]))
    intercept = means[-1] - slopes @ means[:-1]
    return [float(intercept), *slopes.tolist()], errors.tolist(), float(1 - unexplained)
