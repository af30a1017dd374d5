"""Clustering study: standardise labelled vectors, assign them to class means, fit k-means on raw
and standardised vectors, align clusters with classes and score how well they agree.

Vectors are ``array<double>`` columns; statistics per position come from exploding positions and
aggregating (map-side combined), so the work grows with the data across all executors. Single fits
use MLlib's distributed k-means; studies of many fits run them side by side. Only per-position
statistics (one value per dimension), centres, their few candidates and the k x k cluster/label
contingency counts are ever gathered in one place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.kmeans import (fit_side_by_side, random_vectors, spread_candidates,
                                          spread_start)

SEED = 146
PARALLEL_FITS = 4
MAX_ROUNDS = 300
SCALINGS = ("raw", "standardised")


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is present, has no null or NaN element and has the most common length
    (ties: the shorter); values become doubles. Output: vec_id, label, features."""
    v = F.col(vector).cast("array<double>")
    clean = embeddings.select("vec_id", "label", v.alias("features")).where(
        F.col("features").isNotNull()
        & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    sized = clean.withColumn("_len", F.size("features"))
    lengths = sized.groupBy("_len").agg(F.count(F.lit(1)).alias("_n"))
    best = lengths.agg(F.max_by("_len", F.struct(F.col("_n"), -F.col("_len")))).first()[0]
    return sized.where(F.col("_len") == F.lit(best)).select("vec_id", "label", "features")


def position_stats(vectors: DataFrame) -> tuple[list[float], list[float]]:
    """Per-position means and population standard deviations (one value per dimension)."""
    exploded = vectors.select(F.posexplode("features").alias("pos", "x"))
    per_pos = exploded.groupBy("pos").agg(F.avg("x").alias("mean"),
                                          F.stddev_pop("x").alias("std"))
    rows = sorted(per_pos.collect(), key=lambda r: r["pos"])
    return [r["mean"] for r in rows], [r["std"] for r in rows]


def _double_array(values: list[float]) -> Column:
    return F.array(*[F.lit(v).cast("double") for v in values]) if values else \
        F.array().cast("array<double>")


def standardize(vectors: DataFrame) -> DataFrame:
    """Centre each position and divide by its population std (0 where the std is 0)."""
    means, stds = position_stats(vectors)
    mean_arr, std_arr = _double_array(means), _double_array(stds)

    def scale(x: Column, i: Column) -> Column:
        mean = F.element_at(mean_arr, i + 1)
        std = F.element_at(std_arr, i + 1)
        return F.when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)

    return vectors.select("vec_id", "label", F.transform("features", scale).alias("features"))


def _sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, d: acc + d)


def class_centroid_assign(vectors: DataFrame) -> DataFrame:
    """Each vector's nearest class mean (ties: lower label), its squared distance, and the score
    (minus the total squared distance, the same on every row)."""
    exploded = vectors.where(F.col("label").isNotNull()).select(
        "label", F.posexplode("features").alias("pos", "x"))
    per_pos = exploded.groupBy("label", "pos").agg(F.avg("x").alias("m"))
    means: dict[int, dict[int, float]] = {}
    for r in per_pos.collect():  # one value per class and dimension
        means.setdefault(r["label"], {})[r["pos"]] = r["m"]
    centroids = F.array(*[
        F.struct(F.lit(label).cast("int").alias("l"),
                 _double_array([c[p] for p in sorted(c)]).alias("centroid"))
        for label, c in sorted(means.items())])
    dists = F.transform(centroids, lambda c: F.struct(
        _sq_distance(F.col("features"), c["centroid"]).alias("d"), c["l"].alias("l")))
    nearest = vectors.withColumn("_best", F.array_min(dists)).select(
        "vec_id", "label", F.col("_best.l").alias("nearest_label"),
        F.col("_best.d").alias("sq_distance"))
    score = nearest.agg(F.sum("sq_distance")).first()[0]
    return nearest.withColumn("score", F.lit(-score if score is not None else None)
                              .cast("double"))


def ml_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the features as MLlib's vectors, cached: fits read them many times."""
    return vectors.select("vec_id", array_to_vector("features").alias("fv")).cache()


def fit_kmeans(vectors: DataFrame, k: int, seed: int = SEED, init: str = "k-means||",
               max_rounds: int = MAX_ROUNDS):
    """Fit MLlib k-means until no centre moves (tolerance 0) or ``max_rounds`` rounds.

    ``vectors`` has ``features``, or is what :func:`ml_vectors` made of such rows.
    """
    data = vectors if "fv" in vectors.columns else ml_vectors(vectors)
    km = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=0.0, initMode=init, featuresCol="fv",
                predictionCol="cluster")
    model = km.fit(data)
    return model, model.transform(data).select("vec_id", F.col("cluster").cast("int"))


def class_count(vectors: DataFrame) -> int:
    """k: the number of distinct non-null labels (a single aggregate value)."""
    return vectors.agg(F.count_distinct("label")).first()[0]


def scaled_vectors(vectors: DataFrame) -> dict[str, DataFrame]:
    return {"raw": vectors, "standardised": standardize(vectors)}


def kmeans_cluster_assign(vectors: DataFrame) -> DataFrame:
    """k-means with k = number of classes on raw and on standardised vectors."""
    vectors = vectors.cache()
    k = class_count(vectors)

    def fit(scaling: str, data: DataFrame):
        return lambda: fit_kmeans(data, k)[1].select(
            F.lit(scaling).alias("scaling"), "vec_id", "cluster").checkpoint(eager=True)

    parts = _parallel([fit(s, d) for s, d in scaled_vectors(vectors).items()])
    return parts[0].unionByName(parts[1])


def total_sum_of_squares(vectors: DataFrame) -> float:
    """Sum of squared distances of all vectors from their mean (the k = 1 cost)."""
    exploded = vectors.select(F.posexplode("features").alias("pos", "x"))
    per_pos = exploded.groupBy("pos").agg(
        (F.count("x") * F.var_pop("x")).alias("ss"))
    return float(per_pos.agg(F.sum("ss")).first()[0] or 0.0)


def _parallel(tasks, parallelism: int = PARALLEL_FITS) -> list:
    """Run independent fits, at most ``parallelism`` at a time: each fit is a chain of small
    distributed jobs, so a few can share the cluster."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda task: task(), tasks))


def elbow_sweep(vectors: DataFrame, k_values: range = range(1, 11)) -> DataFrame:
    """Score (minus within-cluster sum of squares) for each k, and the gain over k - 1.

    All fits start from one set of far-apart candidates and share the scans of their rounds.
    """
    vectors, spark = vectors.cache(), vectors.sparkSession
    scores = {1: -total_sum_of_squares(vectors)}
    several = [k for k in k_values if k > 1]
    candidates, weights = spread_candidates(vectors, 2 * max(k_values), SEED)
    if len(candidates):
        starts = [spread_start(candidates, weights, k, SEED) for k in several]
        fits = fit_side_by_side(vectors, starts, MAX_ROUNDS)
        scores |= {k: fit.score for k, fit in zip(several, fits)}
    out = [(k, scores.get(k, 0.0), scores.get(k, 0.0) - scores.get(k - 1, 0.0)
            if k - 1 in k_values else None) for k in k_values]
    return spark.createDataFrame(out, "k int, score double, gain_from_previous double")


def seeding_comparison(vectors: DataFrame, k_values: range = range(2, 11), starts: int = 10
                       ) -> DataFrame:
    """Per k: best score of ``starts`` random-start fits against one spread-out-seeded fit.

    All fits of all k share the scans of their rounds. Without vectors there are no rows.
    """
    vectors, spark = vectors.cache(), vectors.sparkSession
    schema = "k int, random_best_score double, spread_score double, difference double"
    candidates, weights = spread_candidates(vectors, 2 * max(k_values), SEED)
    if not len(candidates):
        return spark.createDataFrame([], schema)
    pool = random_vectors(vectors, starts * max(k_values), SEED)
    centres = []
    for k in k_values:
        places = [(start * max(k_values) + np.arange(k)) % len(pool) for start in range(starts)]
        centres += [pool[place] for place in places] + [spread_start(candidates, weights, k, SEED)]
    scores = [fit.score for fit in fit_side_by_side(vectors, centres, MAX_ROUNDS)]
    rows = []
    for number, k in enumerate(k_values):
        *random, spread = scores[number * (starts + 1):(number + 1) * (starts + 1)]
        rows.append((k, max(random), spread, spread - max(random)))
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------------------------
# Aligning clusters with classes
# ---------------------------------------------------------------------------------------------

def _max_assignment(w: list[list[int]]) -> int:
    """Largest total weight of a one-to-one assignment of rows to columns (Hungarian method)."""
    n = len(w)
    if n == 0:
        return 0
    inf = float("inf")
    u, v, p, way = [0] * (n + 1), [0] * (n + 1), [0] * (n + 1), [0] * (n + 1)
    for i in range(1, n + 1):
        p[0], j0 = i, 0
        minv, used = [inf] * (n + 1), [False] * (n + 1)
        while True:
            used[j0] = True
            i0, delta, j1 = p[j0], inf, 0
            for j in range(1, n + 1):
                if not used[j]:
                    cur = -w[i0 - 1][j - 1] - u[i0] - v[j]
                    if cur < minv[j]:
                        minv[j], way[j] = cur, j0
                    if minv[j] < delta:
                        delta, j1 = minv[j], j
            for j in range(n + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while j0:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
    return sum(w[p[j] - 1][j - 1] for j in range(1, n + 1))


def best_label_map(counts: list[list[int]]) -> list[int]:
    """For a k x k table counts[cluster][label index], the one-to-one map with the most agreement;
    among equals, the one whose label list in cluster order is smallest."""
    k = len(counts)
    best = _max_assignment(counts)
    chosen: list[int] = []
    fixed = 0
    for c in range(k):
        free = [j for j in range(k) if j not in chosen]
        for j in free:
            rest_rows = list(range(c + 1, k))
            rest_cols = [x for x in free if x != j]
            sub = [[counts[r][x] for x in rest_cols] for r in rest_rows]
            if fixed + counts[c][j] + _max_assignment(sub) == best:
                chosen.append(j)
                fixed += counts[c][j]
                break
    return chosen


def aligned_assignments(vectors: DataFrame, assigned: DataFrame) -> DataFrame:
    """Assignments with ``predicted_label``: each cluster mapped one to one onto a class.

    Only the k x k contingency counts per scaling reach the driver to choose the map.
    """
    spark = vectors.sparkSession
    labelled = assigned.join(vectors.select("vec_id", "label"), "vec_id")
    labels = sorted(r[0] for r in vectors.where(F.col("label").isNotNull())
                    .select("label").distinct().collect())
    index = {lab: i for i, lab in enumerate(labels)}
    k = len(labels)
    counts = (labelled.where(F.col("label").isNotNull())
              .groupBy("scaling", "cluster", "label").count().collect())
    tables: dict[str, list[list[int]]] = {}
    for r in counts:
        t = tables.setdefault(r["scaling"], [[0] * k for _ in range(k)])
        if r["cluster"] < k:
            t[r["cluster"]][index[r["label"]]] += r["count"]
    rows = []
    for scaling in sorted({r[0] for r in assigned.select("scaling").distinct().collect()}):
        mapping = best_label_map(tables.get(scaling, [[0] * k for _ in range(k)]))
        rows += [(scaling, c, labels[j]) for c, j in enumerate(mapping)]
    maps = spark.createDataFrame(rows, "scaling string, cluster int, predicted_label int")
    return labelled.join(F.broadcast(maps), ["scaling", "cluster"], "left")


def confusion_matrix(aligned: DataFrame) -> DataFrame:
    return aligned.groupBy("scaling", "label", "predicted_label").agg(
        F.count(F.lit(1)).alias("vectors"))


def scaling_comparison(aligned: DataFrame) -> DataFrame:
    """Per scaling and class: recall; per scaling: accuracy and error count."""
    correct = F.coalesce(F.col("label") == F.col("predicted_label"), F.lit(False))
    marked = aligned.withColumn("_ok", correct)
    overall = marked.groupBy("scaling").agg(
        (F.count_if("_ok") / F.count(F.lit(1))).alias("accuracy"),
        F.count_if(~F.col("_ok")).alias("errors"))
    per_label = marked.where(F.col("label").isNotNull()).groupBy("scaling", "label").agg(
        (F.count_if("_ok") / F.count(F.lit(1))).alias("recall"))
    return per_label.join(overall, "scaling").select("scaling", "label", "recall", "accuracy",
                                                     "errors")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (embeddings)
# ---------------------------------------------------------------------------------------------

def _vectors(spark, folder: str) -> DataFrame:
    from tablewright.sources.tables import read_table
    return usable_vectors(read_table(spark, folder, "embeddings"))


def standardize_features_job(spark, folder: str) -> DataFrame:
    return standardize(_vectors(spark, folder)).select("vec_id", "features")


def class_centroid_assign_job(spark, folder: str) -> DataFrame:
    return class_centroid_assign(_vectors(spark, folder))


def kmeans_cluster_assign_job(spark, folder: str) -> DataFrame:
    return kmeans_cluster_assign(_vectors(spark, folder))


def kmeans_elbow_sweep_job(spark, folder: str) -> DataFrame:
    return elbow_sweep(_vectors(spark, folder))


def kmeans_seeding_comparison_job(spark, folder: str) -> DataFrame:
    return seeding_comparison(_vectors(spark, folder))


def cluster_confusion_matrix_job(spark, folder: str) -> DataFrame:
    vectors = _vectors(spark, folder).cache()
    return confusion_matrix(aligned_assignments(vectors, kmeans_cluster_assign(vectors)))


def clustering_scaling_comparison_job(spark, folder: str) -> DataFrame:
    vectors = _vectors(spark, folder).cache()
    return scaling_comparison(aligned_assignments(vectors, kmeans_cluster_assign(vectors)))
