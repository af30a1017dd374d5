"""Many k-means fits side by side: each round scans the vectors once and moves all fits' centres.

A study that compares several numbers of clusters or several starts would otherwise scan the data for
every fit and round. Tasks add up sums per centre, so only centres travel, whatever the data's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLED = 1e-12  # a centre that moves less, relative to the centres' spread, only shows rounding


@dataclass
class KMeansFit:
    centres: np.ndarray
    score: float  # minus the summed squared distance of all vectors to their nearest centre
    rounds: int


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(len(batch), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    origin = centres[0]  # differences of vectors far from 0 keep their digits this way
    points, centres = points - origin, centres - origin
    apart = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(apart, 0)


def _moved(vectors: DataFrame, centres: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """Every fit's new centres, and its cost before they moved. Centres without vectors stay."""
    every = np.concatenate(centres)
    borders = np.cumsum([0, *map(len, centres)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(every), every.shape[1] + 2))  # sums, number of vectors, cost
        for batch in batches:
            points = _points(batch)
            apart, row = _distances(points, every), np.arange(len(points))
            member = np.zeros_like(apart)
            for start, stop in zip(borders, borders[1:]):
                member[row, start + apart[:, start:stop].argmin(axis=1)] = 1
            totals[:, :-2] += member.T @ points
            totals[:, -2] += member.sum(axis=0)
            totals[:, -1] += (member * apart).sum(axis=0)
        flat = totals.reshape(-1)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    rows = (vectors.select("features").mapInArrow(add_up, "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).toPandas())  # one row per number
    totals = np.zeros(len(every) * (every.shape[1] + 2))
    totals[rows["place"].to_numpy(np.int64)] = rows["total"].to_numpy(float)
    totals = totals.reshape(len(every), -1)
    counts = totals[:, -2:-1]
    new = np.where(counts > 0, totals[:, :-2] / np.maximum(counts, 1), every)
    return [(new[a:b], float(totals[a:b, -1].sum())) for a, b in zip(borders, borders[1:])]


def fit_side_by_side(vectors: DataFrame, starts: Sequence[np.ndarray], max_rounds: int = 300
                     ) -> list[KMeansFit]:
    """k-means from each of the given ``starts`` (centres as rows), in the same order.

    ``vectors`` has ``features`` (``array<double>``, all of one length) and is best cached. A fit ends
    when its centres are the means of the vectors nearest to them, or after ``max_rounds`` rounds;
    the others go on.
    """
    fits: list[KMeansFit | None] = [None] * len(starts)
    centres = {number: np.asarray(start, float) for number, start in enumerate(starts)}
    for done in range(1, max_rounds + 1):
        if not centres:
            break
        for number, (new, cost) in zip(list(centres), _moved(vectors, list(centres.values()))):
            old = centres[number]
            spread = np.abs(old - old[0]).max() + np.abs(new - old[0]).max()
            if done == max_rounds or np.abs(new - old).max() <= SETTLED * spread:
                fits[number] = KMeansFit(old, -cost, done)
                del centres[number]
            else:
                centres[number] = new
    return fits


def random_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """``count`` vectors in random order, the same for the same rows; fewer if there are fewer."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(count)
    return np.array([row["features"] for row in rows.select("features").collect()], float)


def spread_candidates(vectors: DataFrame, count: int, seed: int, rounds: int = 5
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Vectors far apart from each other, with the number of vectors nearest to each.

    Each round draws ``count`` vectors, with chances in proportion to their squared distance from the
    candidates so far. The few candidates stand for the whole data when centres are seeded, for any
    number of clusters up to ``count``.
    """
    found = random_vectors(vectors, 1, seed)
    source = vectors.select("vec_id", "features")
    for number in range(rounds if len(found) else 0):
        def measure(batches: Iterator[pa.RecordBatch], known=found) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = _distances(_points(batch), known).min(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart)],
                                                 [*batch.schema.names, "apart"])

        measured = source.mapInArrow(measure, "vec_id long, features array<double>, apart double")
        drawn = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit(seed + 1 + number)), 11)
        # The smallest of these numbers fall on vectors in proportion to their distance.
        race = -F.ln((drawn + 1) / float(1 << 53)) / F.col("apart")
        rows = measured.where("apart > 0").orderBy(race, "vec_id").limit(count).collect()
        if not rows:
            break
        found = np.concatenate((found, np.array([row["features"] for row in rows], float)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.bincount(_distances(_points(batch), found).argmin(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(near))), pa.array(near)],
                                             ["place", "n"])

    weights = np.zeros(len(found))
    near = source.select("features").mapInArrow(weigh, "place long, n long")
    for row in near.groupBy("place").agg(F.sum("n").alias("n")).collect():
        weights[row["place"]] = row["n"]
    return found, weights


def spread_start(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` start centres from weighted candidates, each likely to be far from those before it."""
    random = np.random.default_rng(seed + k)
    chosen = [random.choice(len(candidates), p=weights / weights.sum())]
    while len(chosen) < k:
        apart = weights * _distances(candidates, candidates[chosen]).min(axis=1)
        if not apart.sum():  # fewer different vectors than centres
            chosen.append(chosen[0])
        else:
            chosen.append(random.choice(len(candidates), p=apart / apart.sum()))
    return candidates[chosen]
