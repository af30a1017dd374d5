"""Side-by-side k-means fits: fixed points, shared scans and odd inputs."""

import numpy as np
import pytest

from tablewright.operators import kmeans
from tablewright.plans import clustering
from tablewright.sources.tables import read_table


@pytest.fixture(scope="module")
def vectors(spark, sf001):
    return clustering.usable_vectors(read_table(spark, sf001, "embeddings")).cache()


def table(spark, points):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)],
                                 "vec_id long, features array<double>")


def assert_fixed_point(points, fit):
    """Centres are the means of their vectors, and the score is minus the distance to them."""
    apart = ((points[:, None] - fit.centres) ** 2).sum(axis=2)
    nearest = apart.argmin(axis=1)
    for k in set(nearest):
        assert np.allclose(fit.centres[k], points[nearest == k].mean(axis=0), atol=1e-9)
    assert fit.score == pytest.approx(-apart.min(axis=1).sum())


def test_every_fit_reaches_a_fixed_point_in_shared_scans(vectors, monkeypatch):
    points = np.array([r.features for r in vectors.collect()])
    scans = []
    once = kmeans._moved
    monkeypatch.setattr(kmeans, "_moved", lambda *a: scans.append(len(a[1])) or once(*a))
    starts = [points[i:i + k] for k in (2, 3, 5, 10) for i in (0, 40)]
    fits = kmeans.fit_side_by_side(vectors, starts)
    for fit, start in zip(fits, starts):
        assert fit.centres.shape == start.shape
        assert_fixed_point(points, fit)
    assert scans[0] == len(starts) and len(scans) == max(fit.rounds for fit in fits)


def test_elbow_scores_are_those_of_fixed_points(vectors, monkeypatch):
    points = np.array([r.features for r in vectors.collect()])
    fits = []
    fit = kmeans.fit_side_by_side
    monkeypatch.setattr(clustering, "fit_side_by_side", lambda *a: fits.extend(fit(*a)) or fits)
    rows = clustering.elbow_sweep(vectors).collect()
    assert [r.k for r in rows] == list(range(1, 11))
    assert rows[0].score == pytest.approx(-((points - points.mean(axis=0)) ** 2).sum())
    for row, before, found in zip(rows[1:], rows, fits):
        assert_fixed_point(points, found)
        assert row.score == found.score and len(found.centres) == row.k
        assert row.gain_from_previous == row.score - before.score


def test_seeding_comparison_takes_the_best_random_start(vectors, monkeypatch):
    points = np.array([r.features for r in vectors.collect()])
    fits = []
    fit = kmeans.fit_side_by_side
    monkeypatch.setattr(clustering, "fit_side_by_side", lambda *a: fits.extend(fit(*a)) or fits)
    rows = clustering.seeding_comparison(vectors, range(3, 5), starts=4).collect()
    assert [r.k for r in rows] == [3, 4] and len(fits) == 10
    for found in fits:
        assert_fixed_point(points, found)
    for row, mine in zip(rows, (fits[:5], fits[5:])):
        assert row.random_best_score == max(f.score for f in mine[:4])
        assert row.spread_score == mine[4].score
        assert row.difference == row.spread_score - row.random_best_score


def test_spread_starts_find_separate_groups(spark):
    random = np.random.default_rng(1)
    groups = np.repeat(np.arange(6), [900, 20, 20, 20, 20, 20])
    points = random.normal(0, 0.1, (1000, 2)) + np.column_stack((groups * 50, 1e6 + groups % 2 * 50))
    data = table(spark, points)
    candidates, weights = kmeans.spread_candidates(data, 12, seed=3)
    assert weights.sum() == 1000
    start = kmeans.spread_start(candidates, weights, 6, seed=3)
    assert sorted(np.round(start[:, 0] / 50)) == [0, 1, 2, 3, 4, 5]
    (fit,) = kmeans.fit_side_by_side(data, [start])
    assert_fixed_point(points, fit)


def test_few_equal_and_no_vectors(spark):
    same = table(spark, [[1, 2]] * 3)
    rows = clustering.seeding_comparison(same, range(2, 4), starts=2).collect()
    assert [(r.k, r.random_best_score, r.spread_score) for r in rows] == [(2, 0, 0), (3, 0, 0)]
    none = same.limit(0)
    assert clustering.seeding_comparison(none).count() == 0
    assert {r.score for r in clustering.elbow_sweep(none).collect()} == {0.0}
