"""Centroid clustering against a plain version in numpy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_stats.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector string, distance string, products string"


def plain(rows, k, rounds):
    """Summary rows of clusters that start at the smallest ids."""
    scaled = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    ids, x = [i for i, _ in scaled], np.array([v for _, v in scaled], object)
    centroids = x[:k].copy()
    for done in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = np.array([min(range(len(centroids)), key=lambda c: (d[c], c)) for d in distances])
        for c in set(own) if done < rounds else ():
            centroids[c] = x[own == c].sum(axis=0) // int((own == c).sum())
    nearest = [int(d[c]) for d, c in zip(distances, own)]
    sums = {c: sum(d for d, o in zip(nearest, own) if o == c) for c in set(own)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, int(c), d, sums[c], sum(nearest), digests[c]) for i, c, d in zip(ids, own, nearest))


def clustered(spark, rows, k=4, rounds=5, dims=6):
    table = spark.createDataFrame([(i, v, "x", "x", "x", "x") for i, v in rows], SCHEMA)
    found = clusters.cluster_vectors(table, F.col("vec_id"), k, rounds, dims)
    return sorted(map(tuple, clusters.cluster_summary(*found).collect()))


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(0, 0.1, 6) + i % 3).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(200)]  # one group of copies
    odd = [(900, None), (901, []), (902, [0.0] * 7), *((903 + i, [x] * 6) for i, x in enumerate([None, math.nan, -math.inf]))]
    for rounds in (0, 1, 5):
        assert clustered(spark, rows + odd, rounds=rounds) == plain(rows, 4, rounds)


def test_ties_repeats_and_few_rows(spark):
    same = [(i, [1.0] * 6) for i in range(10)]
    assert {row[1] for row in clustered(spark, same)} == {0}  # equal centroids: the first one wins
    assert clustered(spark, same) == plain(same, 4, 5)
    assert clustered(spark, same[:2]) == plain(same[:2], 4, 5)
    repeated = [(1, [1.0] * 6), (1, [1.0] * 6), (1, [2.0] * 6)]
    assert len(clustered(spark, repeated, k=2)) == 3
    assert clustered(spark, [(1, None)]) == []


def test_large_components_are_exact_or_fail(spark):
    rows = [(i, [float(x)] + [0.0] * 5) for i, x in enumerate([1e6, 1e6 + 1, 2e6, 2e6 - 1, 0])]
    assert clustered(spark, rows, k=2) == plain(rows, 2, 5)
    for values in ([2.9e6, -2.9e6], [1e300, 0.0]):
        with pytest.raises(Exception, match="does not fit a long|too large"):
            clustered(spark, [(i, [x] * 6) for i, x in enumerate(values)], k=1)
