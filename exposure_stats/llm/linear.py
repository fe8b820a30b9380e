"""Small linear models fitted in numpy on bounded samples, and the sampling itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(doc_id: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a stable split of documents into folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts))


def sample_ids(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of each label, in hash order; reads only ``doc_id`` and ``label``.

    Labels are counted first, so that only about twice the wanted ids of even the most frequent
    label are ranked.
    """
    ids = labelled.select("doc_id", "label", F.xxhash64("doc_id").alias("_hash"))
    counts = ids.groupBy("label").agg(F.count("*").alias("_count"))
    share = F.pmod("_hash", F.lit(1 << 20)) / F.lit(float(1 << 20))
    # One row per label, of each of which the caller's model holds a whole sample anyway.
    few = ids.join(F.broadcast(counts), "label").where(share * F.col("_count") <= 2 * per_label + 20)
    order = Window.partitionBy("label").orderBy(share, "_hash", "doc_id")
    ranked = few.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= per_label).select("doc_id", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 30) -> np.ndarray:
    """Weights of logistic regression without intercept (``y`` is 0 or 1), by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        slope, curve = penalty * weights, penalty * np.eye(x.shape[1])
        for at in range(0, len(x), 1024):  # the rows may be many, so never copied all at once
            some = x[at : at + 1024].astype(np.float64)
            chance = 1 / (1 + np.exp(-np.clip(some @ weights, -30, 30)))
            slope += some.T @ (chance - y[at : at + 1024]) / len(y)
            curve += (some * (chance * (1 - chance))[:, None]).T @ some / len(y)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_svm(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine (``sign`` is -1 or 1), squared hinge loss.

    The last weight belongs to a constant feature. Solved by Newton steps on the active rows, in the
    span of the rows or of the features, whichever are fewer; classes weigh the same.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    cost = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    if len(x) > x.shape[1]:
        return _fit_by_features(x, sign, cost, penalty, rounds)
    x = x.astype(np.float64)
    gram = x @ x.T
    part, active = np.zeros(len(x)), np.ones(len(x), bool)
    for _ in range(rounds):
        part = np.zeros(len(x))
        system = gram[np.ix_(active, active)] + np.diag(penalty / cost[active])
        part[active] = np.linalg.solve(system, sign[active])
        now = sign * (gram @ part) < 1
        if np.array_equal(now, active) or not now.any():
            break
        active = now
    return part @ x


def _fit_by_features(x: np.ndarray, sign: np.ndarray, cost: np.ndarray, penalty: float, rounds: int) -> np.ndarray:
    weights, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(rounds):
        curve, pull = penalty * np.eye(x.shape[1]), np.zeros(x.shape[1])
        for at in range(0, len(x), 1024):  # the rows may be many, so never copied all at once
            part = slice(at, at + 1024)
            some = x[part][active[part]].astype(np.float64)
            weighted = some.T * cost[part][active[part]]
            curve += weighted @ some
            pull += weighted @ sign[part][active[part]]
        weights = np.linalg.solve(curve, pull)
        now = sign * (x @ weights) < 1
        if np.array_equal(now, active) or not now.any():
            break
        active = now
    return weights
