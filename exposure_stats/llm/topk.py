"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

Components are scaled to whole numbers. A block of vectors is indexed as posting segments: all
components of one magnitude level and dimension, largest magnitudes first, because those move
scores most. A search adds up one level after another for all its queries. After each level the
norm of what is still missing bounds every score from above and below. The search stops only when
these bounds prove that few vectors can still be among the best ``k``; those possible members are
then scored exactly, so the result is exact whatever the data look like.

Vectors and queries meet in a grid of blocks, both of bounded size: a pair of blocks is one task's
work, only the best ``k`` of each leave it, and Spark merges them. Equal vectors, however many,
spread over blocks by id.

Vectors that are null or hold null or non-finite components take no part. Vectors of different
lengths are compared as if the shorter one ended in zeros. Scores are exact whatever the size of
the components; one that does not fit a long ends the job with an error. Ties go to the smaller id.
A query without any candidate has no rows. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
VECTOR_BLOCK = 1024
QUERY_BLOCK = 2048
LEVELS = 8
#: A search goes on to the next level while more possible members than this are left per query.
FEW = 32
_PAIRS_AT_ONCE = 1 << 16


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the whole-number ``vector`` of the rows that can take part."""

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        too_large = F.raise_error(F.lit("a vector component is too large for scores that fit a long"))
        return F.when(F.abs(x * scale) < 2.0**62, F.floor(x * scale)).otherwise(too_large)

    vector = F.col("embedding").cast("array<double>")
    kept = vectors.where(vector.isNotNull() & F.forall(vector, usable))
    return kept.select(F.col("vec_id").cast("long"), F.transform(vector, whole).alias("vector"))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists as rows of a matrix, padded with zeros to the longest or to ``width``."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    result = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))), np.int64)
    result[np.arange(result.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return result


class ImpactIndex:
    """Posting segments of a block of vectors, ordered by descending magnitude level."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        size = np.abs(vectors)
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        # Levels hold about equally many postings each.
        edges = np.quantile(size, np.linspace(0, 1, LEVELS + 1)[1:-1]) if size.size else []
        level = LEVELS - 1 - np.searchsorted(edges, size, "left")
        self.segments, self.missing = [], []
        for one in range(LEVELS):
            segments = []
            for dimension in range(vectors.shape[1]):
                rows = np.flatnonzero((level[:, dimension] == one) & (size[:, dimension] > 0))
                if len(rows):
                    segments.append((dimension, rows, vectors[rows, dimension].astype(np.float64)))
            self.segments.append(segments)
            left = np.where(level > one, vectors, 0).astype(np.float64)
            self.missing.append(np.sqrt((left**2).sum(axis=1)))

    def possible(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and query positions that hold every query's best ``k``, ties included."""
        scores = np.zeros((len(self.vectors), len(queries)))
        by_dimension = np.ascontiguousarray(queries.T, dtype=np.float64)
        norms = np.sqrt((by_dimension**2).sum(axis=0))
        k = min(k, len(self.vectors))
        for level, segments in enumerate(self.segments):
            for dimension, rows, values in segments:
                scores[rows] += values[:, None] * by_dimension[dimension]
            if level < LEVELS // 2 and level < LEVELS - 1:
                continue  # bounds are too wide to prove anything yet
            # Rounding of the sums is far below what is added here.
            reach = (self.missing[level] + 2.0**-40 * self.norms)[:, None] * norms + 0.5
            sure = np.partition(scores - reach, len(scores) - k, axis=0)[len(scores) - k]
            member = scores + reach >= sure
            if level == LEVELS - 1 or member.sum() <= FEW * len(queries):
                return np.nonzero(member)
        raise AssertionError("the last level always returns")


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products row by row; raises where one does not fit a long."""
    if np.abs(np.einsum("ij,ij->i", vectors.astype(np.float64), queries)).max(initial=0) >= 2.0**63:
        raise OverflowError("a score does not fit a long; use a smaller scale")
    return np.einsum("ij,ij->i", vectors, queries)  # partial sums may wrap around, the whole does not


def best_of_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of a block for every query of another."""
    found = [np.empty((3, 0), np.int64)]
    if len(vectors) and len(queries):
        rows = matrix(vectors["vector"])
        asked = matrix(queries["vector"], rows.shape[1])
        rows = np.pad(rows, ((0, 0), (0, asked.shape[1] - rows.shape[1])))
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        # One more than k, as the query itself may be in the block.
        row, query = ImpactIndex(rows).possible(asked, k + 1)
        score = np.concatenate(
            [
                exact_scores(rows[row[at : at + _PAIRS_AT_ONCE]], asked[query[at : at + _PAIRS_AT_ONCE]])
                for at in range(0, len(row), _PAIRS_AT_ONCE)
            ]
        )
        other = ids[row] != query_ids[query]
        row, query, score = row[other], query[other], score[other]
        order = np.lexsort([ids[row], -score, query])
        row, query, score = row[order], query[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        first = place < k
        found.append(np.stack([query_ids[query[first]], ids[row[first]], score[first]]))
    columns = np.concatenate(found, axis=1)
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for each query but itself.

    Both tables have ``vec_id`` and ``embedding``.
    """
    vector_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = scaled(vectors, scale).withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))
    right = scaled(queries, scale).withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))
    found = (
        left.groupBy("v", "q")
        .cogroup(right.groupBy("v", "q"))
        .applyInArrow(lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
