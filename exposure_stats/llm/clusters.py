"""Centroid clustering with an incremental distance matrix, in exact integers.

Vectors are scaled to integers, so that sums, centroids and distances are exact and any order of
the work gives the same clusters. Each vector is stored with its scalar products with all
centroids. After a round, a centroid has changed in some components only; each product is updated
by those changes alone, and the nearest centroid follows from the products and the centroids' own
squares. A round reads and writes one narrow table; only sums per cluster and component are
shuffled, and only the centroids reach the driver, so neither a cluster that holds most vectors
nor the number of vectors matters to any task's memory.

Vectors that are null, of another length, or hold a null or non-finite component take no part.
Repeated rows are vectors of their own; ties go to the cluster of the smaller number. With fewer
vectors than clusters, every vector starts a cluster. Other columns are ignored, whatever their
names. A distance or sum that a long cannot hold stops the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats.session import scratch_path

#: Components are stored as floor(SCALE * x).
SCALE = 1024
#: Scaled components beyond this have squares that no long can hold.
LARGEST = 2**31.5


def scaled_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id, vector`` of the vectors that take part."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(values) == dims) & finite)
    small = F.forall(values, lambda x: F.abs(x) <= LARGEST / SCALE)
    checked = F.when(small, values).otherwise(F.raise_error(F.lit("a component is too large to cluster exactly")))
    return kept.select(
        F.col("vec_id").cast("long"), F.transform(checked, lambda x: F.floor(x * SCALE).cast("long")).alias("vector")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(pa.list_(pa.int64()))


def _update(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """The state after the centroids have changed by ``change`` to ``centroids``."""
    n, dims = centroids.shape
    changed = [np.flatnonzero(row) for row in change]
    squares = (centroids**2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector, products = _matrix(batch.column(1), dims), _matrix(batch.column(2), n).copy()
            for k, at in enumerate(changed):
                if len(at):
                    products[:, k] += vector[:, at] @ change[k, at]
            # Products may wrap around a long; distances that fit one come out right all the same.
            distances = (vector**2).sum(axis=1)[:, None] - 2 * products + squares
            if np.abs(vector).max(initial=0) > 2**27 or np.abs(centroids).max() > 2**27:
                rough = ((vector[:, None, :].astype(float) - centroids) ** 2).sum(axis=2)
                if rough.max(initial=0) > 2**62.99:
                    raise OverflowError("a distance does not fit a long")
            nearest = distances.argmin(axis=1)
            columns = [
                *batch.columns[:2],
                _lists(products),
                pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(nearest)), nearest]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "products", "cluster", "distance"])

    schema = "vec_id long, vector array<long>, products array<long>, cluster int, distance long"
    return state.select("vec_id", "vector", "products").mapInArrow(update, schema)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's componentwise mean; empty clusters keep their centroid."""
    n, dims = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, vector = batch.column(0).to_numpy(), _matrix(batch.column(1), dims)
            for k in np.unique(cluster):
                own = vector[cluster == k]
                sums = pa.array(np.append(own.sum(axis=0), len(own)))  # the last one is the count
                at = [pa.array(np.full(dims + 1, k, np.int32)), pa.array(np.arange(dims + 1, dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*at, sums], names=["cluster", "place", "total"])

    parts = state.select("cluster", "vector").mapInArrow(total, "cluster int, place int, total long")
    whole = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {(row.cluster, row.place): int(row.total) for row in whole.collect()}
    means = centroids.copy()
    for k in {cluster for cluster, _ in totals}:
        means[k] = [totals[k, place] // totals[k, dims] for place in range(dims)]
    return means


def cluster_vectors(
    vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, dims: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, vector, products, cluster, distance`` of every vector, and the centroids.

    The vectors that come first in the order of ``first``, a column expression over ``vec_id``, are
    the initial centroids. ``distance`` is the squared distance to the vector's own centroid.
    """
    spark = vectors.sparkSession
    kept = scaled_vectors(vectors, dims)
    start = kept.withColumn("first", first).orderBy("first", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in start], np.int64).reshape(len(start), dims)
    products = F.array_repeat(F.lit(0).cast("long"), len(start))
    state, change = kept.withColumn("products", products), centroids
    if not start:
        return state.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for done in range(rounds + 1):
        path = scratch_path(spark, "vector-products")
        _update(state, centroids, change).write.parquet(path)
        state = spark.read.parquet(path)
        if done < rounds:
            means = _means(state, centroids)
            centroids, change = means, means - centroids
            if not change.any():  # further rounds would repeat this one
                break
    return state, centroids


def cluster_summary(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` with the sums of distances and the digest of the centroid.

    ``cluster_inertia`` and ``inertia`` sum the distances of the vector's cluster and of all.
    """
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    sums = state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    sums = sums.select(
        "cluster",
        F.col("total").cast("long").alias("cluster_inertia"),
        F.sum("total").over(Window.partitionBy(F.lit(0))).cast("long").alias("inertia"),  # one row a cluster
    )
    digest = F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster"))
    found = state.select("vec_id", "cluster", "distance").join(F.broadcast(sums), "cluster")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
