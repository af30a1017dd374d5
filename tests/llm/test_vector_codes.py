"""Vector codes against a plain k-means in whole numbers. All vectors are made up."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tablewright.llm.vector_codes import compress_vectors, embedding_codes, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, id int, code string, vector string"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by id, errors by label, and codebooks, found by comparing everything."""
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows
               if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
           for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            for k, found in members.items():
                book[k] = tuple(sum(x) // len(found) for x in zip(*found))
    final = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    by_label = defaultdict(int)
    for i, _, label, *_ in rows:
        if i in final:
            by_label[label] += sum(d for d, _ in final[i])
    digest = hashlib.sha256(
        ",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in final.items()
            }, by_label, digest


def rows(count=400, seed=1):
    rng = random.Random(seed)
    made = [(i, [rng.choice([-1, 1]) * rng.choice([0.0, 0.125, rng.random()]) for _ in range(8)],
             rng.choice([None, 0, 1]), 0, "c", "v") for i in range(count)]
    copies = [(count + i, made[5][1], 1, 0, "c", "v") for i in range(200)]  # a hot group
    odd = [None, [], [None] * 8, [math.nan] + [0.5] * 7, [0.5] * 7 + [math.inf], [0.0] * 8]
    return made + copies + [(-1 - i, v, None, None, None, None) for i, v in enumerate(odd)]


def test_codes_equal_a_plain_search(spark, tmp_path):
    data = rows()
    spark.createDataFrame(data, SCHEMA).repartition(5).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    codes, by_label, digest = plain(data)
    labels = {i: label for i, _, label, *_ in data}
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == codes
    assert all(r.label_error == by_label[labels[i]] for i, r in got.items())
    assert {r.codebooks_sha256 for r in got.values()} == {digest}


def test_stored_embeddings_equal_a_plain_search(spark, data_root):
    folder = f"{data_root}/odd"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    codes, _, digest = plain([(r.vec_id, r.embedding, r.label) for r in table])
    got = embedding_codes(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes
    assert {r.codebooks_sha256 for r in got} == {digest}


@pytest.mark.parametrize("scale", [10, 5_000, 30_000_000])
def test_nearest_entries_of_small_and_large_numbers(scale):
    random_numbers = np.random.default_rng(2)
    leaves = np.unique(random_numbers.integers(-scale, scale, (3000, 6)) // (scale // 3), axis=0)
    leaves, entries = leaves * (scale // 3), random_numbers.integers(-scale, scale, (50, 6))
    codes, errors = nearest_entries(leaves, entries)
    apart = ((leaves[:, None].astype(object) - entries) ** 2).sum(axis=2)
    assert codes.tolist() == apart.argmin(axis=1).tolist()
    assert errors.tolist() == apart.min(axis=1).tolist()


def test_few_vectors_no_vectors_and_other_lengths(spark):
    data = [(2, [0.5] * 4), (3, [0.25] * 4), (9, [0.1] * 8), (None, [0.5] * 4), (2, [0.5] * 4)]
    table = spark.createDataFrame([(i, v, None) for i, v in data],
                                  "vec_id long, embedding array<double>, label string")
    codes, codebooks = compress_vectors(table)
    assert codebooks.shape == (4, 4, 1)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (2, 0), (2, 0), (3, 0)]
    codes, codebooks = compress_vectors(table.limit(0))
    assert codes.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table.where("vec_id = 3"), parts=3)
