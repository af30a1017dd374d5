"""Clustering: standardising, class means, k-means fixed points and cluster alignment."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tablewright.plans import clustering
from tablewright.sources.tables import read_table


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def test_usable_vectors_rule(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, float("nan")], 0), (3, None, 1), (4, [1.0], 1),
            (5, [3.0, 4.0], None), (6, [1.0, None], 1), (7, [2.0], 0)]
    ids = sorted(r.vec_id for r in clustering.usable_vectors(vectors(spark, rows)).collect())
    # Lengths 1 and 2 are equally common among clean vectors: the shorter wins.
    assert ids == [4, 7]


def test_standardise_uses_population_std(spark):
    v = clustering.usable_vectors(vectors(spark, [(i, [x], 0) for i, x in
                                                  enumerate([1.0, 2.0, 4.0, 9.0])]))
    out = {r.vec_id: r.features[0] for r in clustering.standardize(v).collect()}
    assert out[3] == pytest.approx((9 - 4) / math.sqrt(9.5))
    assert clustering.total_sum_of_squares(v) == pytest.approx(38.0)
    const = clustering.usable_vectors(vectors(spark, [(1, [5.0], 0), (2, [5.0], 1)]))
    assert [r.features for r in clustering.standardize(const).collect()] == [[0.0], [0.0]]


def test_class_centroids_and_ties(spark):
    rows = [(1, [0.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [10.0, 0.0], 1), (4, [12.0, 0.0], 1),
            (5, [6.0, 0.0], None)]
    out = {r.vec_id: r for r in clustering.class_centroid_assign(
        clustering.usable_vectors(vectors(spark, rows))).collect()}
    assert out[5].nearest_label == 0 and out[5].sq_distance == 25.0
    assert out[1].score == -(1 + 1 + 1 + 1 + 25)


def test_best_label_map_matches_brute_force():
    rnd = random.Random(7)
    for k in (1, 2, 3, 4, 5):
        for _ in range(20):
            counts = [[rnd.choice([0, 1, 2, 3]) for _ in range(k)] for _ in range(k)]
            best = max(itertools.permutations(range(k)),
                       key=lambda p: (sum(counts[c][p[c]] for c in range(k)),
                                      [-x for x in p]))
            assert clustering.best_label_map(counts) == list(best)


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    v = clustering.usable_vectors(read_table(spark, sf001, "embeddings")).cache()
    assigned = clustering.kmeans_cluster_assign(v)
    k = clustering.class_count(v)
    scaled = clustering.scaled_vectors(v)
    for scaling in clustering.SCALINGS:
        a = assigned.where(F.col("scaling") == scaling).join(scaled[scaling], "vec_id")
        rows = a.select("cluster", "features").collect()
        dims = len(rows[0].features)
        sums = {}
        for r in rows:
            s = sums.setdefault(r.cluster, [0.0] * (dims + 1))
            for i, x in enumerate(r.features):
                s[i] += x
            s[dims] += 1
        assert len(sums) == k
        means = {c: [x / s[dims] for x in s[:dims]] for c, s in sums.items()}
        for r in rows:
            d = {c: sum((x - m) ** 2 for x, m in zip(r.features, mu)) for c, mu in means.items()}
            assert d[r.cluster] <= min(d.values()) + 1e-6


def test_alignment_outputs_add_up(spark, sf001):
    v = clustering.usable_vectors(read_table(spark, sf001, "embeddings")).cache()
    aligned = clustering.aligned_assignments(v, clustering.kmeans_cluster_assign(v)).cache()
    n = v.count()
    cm = clustering.confusion_matrix(aligned).groupBy("scaling").agg(F.sum("vectors")).collect()
    assert all(r[1] == n for r in cm)
    comp = clustering.scaling_comparison(aligned).collect()
    for r in comp:
        assert 0.0 <= r.recall <= 1.0
        assert r.errors == round((1 - r.accuracy) * n)


def test_standardise_and_centroids_match_numpy(spark, sf001):
    import numpy as np

    v = clustering.usable_vectors(read_table(spark, sf001, "embeddings")).cache()
    rows = sorted(v.collect(), key=lambda r: r.vec_id)
    x = np.array([r.features for r in rows])
    mean, std = x.mean(axis=0), x.std(axis=0)
    want = np.where(std == 0, 0.0, (x - mean) / np.where(std == 0, 1.0, std))
    got = {r.vec_id: r.features for r in clustering.standardize(v).collect()}
    assert np.allclose(np.array([got[r.vec_id] for r in rows]), want)
    labels = np.array([r.label if r.label is not None else -1 for r in rows])
    classes = sorted(set(labels) - {-1})
    cents = np.array([x[labels == c].mean(axis=0) for c in classes])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    nearest = {r.vec_id: r for r in clustering.class_centroid_assign(v).collect()}
    for i, r in enumerate(rows):
        assert nearest[r.vec_id].nearest_label == classes[int(np.argmin(d[i]))]
        assert nearest[r.vec_id].sq_distance == pytest.approx(d[i].min())
    assert nearest[rows[0].vec_id].score == pytest.approx(-d.min(axis=1).sum())
