"""Laws of corrected readings side by side: which fits best, and where each puts every reading.

Log-normal, Pareto and gamma laws follow from sums over the readings. The Student t law has no such
sums. Its fit groups the readings into narrow bins around their middle, of which there are a few
thousand however many readings there are, solves for the law on the bins' counts and means, and
repeats this with bins around the law found until it stays the same. For one degree of freedom or
more, location and scale have a single best value, so the only search is over the degrees of
freedom. The likelihood of the law is then summed over the readings themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.functions.math import log_base
from exposure_stats.operators.distribution import ranked
from exposure_stats.operators.fits import fit_gamma, fit_pareto, log_minus_digamma, student_t_log_constant
from exposure_stats.session import checkpoint_dir

#: Bins for each unit of asinh((x - location) / scale), in which the Student t fit counts readings.
BINS_PER_UNIT = 256
#: Degrees of freedom of the t law are searched as their inverse, from 0 (the normal law) to 1.
INVERSE_DF = np.linspace(0.0, 1.0, 33)
#: Points at which a law's distribution function is tabulated, and the least chance it covers.
TABLE_POINTS = 1 << 16
LEAST_CHANCE = 1e-16


def half_are_equal(values: DataFrame, column: str) -> bool:
    """Whether there are no values, or one makes up at least half of them.

    Such a value covers the whole second or third quarter of the ranks, so it is found at one of two
    approximate quantiles; its readings are then counted exactly.
    """
    n, found = values.agg(F.count("*"), F.percentile_approx(column, [0.375, 0.625], 10_000)).first()
    if not n:
        return True
    equal = values.agg(*(F.count_if(F.col(column) == F.lit(value)) for value in found)).first()
    return 2 * max(equal) >= n


def _location_and_scale(x: np.ndarray, count: np.ndarray, inverse_df: float) -> tuple[float, float, float]:
    """Best location and scale for given degrees of freedom, and the log-likelihood of one reading."""
    n = count.sum()
    at = (count * x).sum() / n
    scale = math.sqrt((count * (x - at) ** 2).sum() / n)
    if inverse_df == 0:
        return at, scale, -0.5 * math.log(2 * math.pi * scale**2) - 0.5
    df = 1 / inverse_df
    order = np.argsort(x)
    at = x[order][np.searchsorted(np.cumsum(count[order]), n / 2)]
    for _ in range(2000):
        weight = count * (df + 1) / (df + ((x - at) / scale) ** 2)
        moved = (weight * x).sum() / weight.sum()
        # Dividing by the weights instead of the count converges to the same scale, but faster.
        spread = math.sqrt((weight * (x - moved) ** 2).sum() / weight.sum())
        done = abs(moved - at) + abs(spread - scale) < 1e-12 * spread
        at, scale = moved, max(spread, 1e-300)
        if done:
            break
    tail = (count * np.log1p(((x - at) / scale) ** 2 / df)).sum() / n
    return at, scale, student_t_log_constant(df) - math.log(scale) - (df + 1) / 2 * tail


def _best_law(x: np.ndarray, count: np.ndarray) -> tuple[float, float, float]:
    """``df, location, scale`` of the likeliest t law with at least one degree of freedom."""

    def likelihood(inverse_df: float) -> float:
        return _location_and_scale(x, count, inverse_df)[2]

    best = int(np.argmax([likelihood(inverse) for inverse in INVERSE_DF]))
    low, high = INVERSE_DF[max(best - 1, 0)], INVERSE_DF[min(best + 1, len(INVERSE_DF) - 1)]
    ratio = (math.sqrt(5) - 1) / 2
    inner = [high - ratio * (high - low), low + ratio * (high - low)]
    found = [likelihood(inverse) for inverse in inner]
    while high - low > 1e-9:  # golden section
        if found[0] > found[1]:
            high, inner[1], found[1] = inner[1], inner[0], found[0]
            inner[0] = high - ratio * (high - low)
            found[0] = likelihood(inner[0])
        else:
            low, inner[0], found[0] = inner[0], inner[1], found[1]
            inner[1] = low + ratio * (high - low)
            found[1] = likelihood(inner[1])
    inverse_df = max([0.0, 1.0, (low + high) / 2], key=likelihood)
    at, scale, _ = _location_and_scale(x, count, inverse_df)
    return float(1 / inverse_df if inverse_df else math.inf), float(at), float(scale)


def fit_bounded_student_t(values: DataFrame, column: str) -> tuple[float, float, float]:
    """``df, location, scale`` of the likeliest Student t law with ``df`` from 1 up, infinity included.

    ``values`` is read several times, so it should be stored; fewer than half of its values may be equal.
    """
    x = F.col(column)
    quarters, deviation = values.agg(F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000), F.stddev_pop(x)).first()
    at, scale, inverse_df = quarters[1], (quarters[2] - quarters[0]) / 2 or deviation, 2.0
    for _ in range(20):
        distance = x - F.lit(at)  # means are taken of the distance, which keeps their digits
        bins = values.groupBy(F.floor(F.asinh(distance / F.lit(scale)) * BINS_PER_UNIT).alias("bin"))
        rows = bins.agg(F.count("*").alias("n"), F.avg(distance).alias("mean")).collect()
        means = np.array([row["mean"] for row in rows]) / scale
        df, moved, stretched = _best_law(means, np.array([row["n"] for row in rows], float))
        change = abs(moved) + abs(stretched - 1) + abs(1 / df - inverse_df)
        at, scale, inverse_df = at + moved * scale, scale * stretched, 1 / df
        if change < 1e-4:
            break
    return df, at, scale


def _stored(corrected: DataFrame) -> DataFrame:
    """The corrected readings and their base-10 logs, in the shared checkpoint folder."""
    checkpoint_dir(corrected.sparkSession)
    value = F.col("corrected").cast("double")
    return corrected.select(value.alias("corrected"), log_base(10.0, value).alias("x")).checkpoint()


def compare_laws(corrected: DataFrame) -> DataFrame:
    """One row per law: ``law, parameters, log_likelihood, aic, position``.

    All likelihoods are of the corrected readings, so the laws of their logs are divided by the slope
    of the log. The lowest ``aic``, twice the parameters less twice the log-likelihood, takes position
    1. Without readings, or if half of them are equal, no law can be compared and these are null.
    """
    values = _stored(corrected)
    laws = {"gamma": (2, None), "lognormal": (2, None), "pareto": (2, None), "student_t": (3, None)}
    if not half_are_equal(values, "corrected"):
        log = F.log("corrected")
        n, logs, mu, sigma = values.agg(F.count("*"), F.sum(log), F.avg("x"), F.stddev_pop("x")).first()
        slope = logs + n * math.log(math.log(10))
        lognormal = -n / 2 * (math.log(2 * math.pi * sigma**2) + 1) - slope
        alpha = fit_pareto(values).first()["alpha"]
        # At the best alpha, the logs above the least value sum to n / alpha.
        pareto = n * math.log(alpha) - n - logs
        shape = fit_gamma(values).first()["shape"]
        gamma = n * (_gamma_constant(shape) - shape * log_minus_digamma(shape)[0]) - logs
        df, at, scale = fit_bounded_student_t(values, "x")
        student_t = lognormal
        if math.isfinite(df):
            z = (F.col("x") - F.lit(at)) / F.lit(scale)
            tail = values.agg(F.sum(F.log1p(z * z / F.lit(df)))).first()[0]
            student_t = n * (student_t_log_constant(df) - math.log(scale)) - (df + 1) / 2 * tail - slope
        found = {"gamma": gamma, "lognormal": lognormal, "pareto": pareto, "student_t": max(student_t, lognormal)}
        laws = {law: (parameters, found[law]) for law, (parameters, _) in laws.items()}
    rows = [(law, k, fit, None if fit is None else 2.0 * k - 2.0 * fit) for law, (k, fit) in laws.items()]
    order = sorted((aic, law) for law, _, _, aic in rows if aic is not None)
    places = {law: place for place, (_, law) in enumerate(order, 1)}
    schema = "law string, parameters int, log_likelihood double, aic double, position int"
    return corrected.sparkSession.createDataFrame([(*row, places.get(row[0])) for row in rows], schema)


def _gamma_constant(shape: float) -> float:
    """``shape * ln(shape) - shape - lnGamma(shape)``, without cancellation for large shapes."""
    if shape > 1e5:
        return 0.5 * math.log(shape / (2 * math.pi)) - 1 / (12 * shape)
    return shape * math.log(shape) - shape - math.lgamma(shape)


@dataclass(frozen=True)
class QuantileTable:
    """A law's quantile function, from its density at evenly spaced points.

    Chances are tabulated from both ends as logs, so both tails are exact to the same relative error.
    """

    points: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, log_density: np.ndarray) -> QuantileTable:
        density = np.exp(log_density - log_density.max())
        area = (density[1:] + density[:-1]) / 2
        area /= area.sum()
        below, above = np.cumsum(area), np.cumsum(area[::-1])[::-1]
        kept = (below > 0) & (above > 0)
        middle = kept[1:] & kept[:-1]  # below[i] is the chance up to points[i + 1], above[i + 1] the rest
        return cls(points[1:-1][middle], np.log(below[:-1][middle]), np.log(above[1:][middle]))

    def __call__(self, below: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The quantiles at chances given from both ends."""
        low = np.interp(np.log(below), self.below, self.points)
        high = np.interp(-np.log(above), -self.above, self.points)
        return np.where(below < 0.5, low, high)


def gamma_quantiles(shape: float) -> QuantileTable:
    """For a gamma law of mean 1, the log of the quantile."""
    # Both tails lie below the least chance where exp(u) - 1 - u exceeds this (Chernoff's bound).
    bound = -math.log(LEAST_CHANCE) / shape
    ends = []
    for sign in (-1.0, 1.0):
        near, far = 0.0, sign * (bound + 2.0)
        for _ in range(200):
            middle = (near + far) / 2
            near, far = (near, middle) if math.expm1(min(middle, 700)) - middle > bound else (middle, far)
        ends.append(far)
    u = np.linspace(*ends, TABLE_POINTS)
    return QuantileTable.of(u, -shape * (np.expm1(u) - u))


def student_t_quantiles(df: float) -> QuantileTable:
    """For a Student t law of location 0 and scale 1, the asinh of the quantile."""
    s = np.linspace(-40, 40, TABLE_POINTS)
    square = np.sinh(s) ** 2
    tail = -square / 2 if math.isinf(df) else -(df + 1) / 2 * np.log1p(square / df)
    return QuantileTable.of(s, tail + np.log(np.cosh(s)))


def qq_other_laws(corrected: DataFrame) -> DataFrame:
    """Sorted readings against the quantiles of three laws: ``rank, reading, pareto, gamma, student_t``.

    Reading ``rank`` of ``n`` stands at the chance ``(rank - 0.5) / n``. Every law is fitted to the
    readings themselves; the column of a law that cannot be fitted is null.
    """
    values = ranked(_stored(corrected).select("corrected"), "corrected")
    n, x_min, alpha = fit_pareto(values).first()
    _, shape, scale = fit_gamma(values).first()
    gamma = gamma_quantiles(shape) if shape else None
    student_t = None
    if not half_are_equal(values, "corrected"):
        df, at, width = fit_bounded_student_t(values, "corrected")
        student_t = student_t_quantiles(df)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(0).to_numpy().astype(float)
            below, above = (rank - 0.5) / n, (n - rank + 0.5) / n
            none = pa.nulls(len(rank), pa.float64())
            columns = [
                *batch.columns,
                pa.array(x_min * above ** (-1 / alpha)) if alpha else none,
                pa.array(shape * scale * np.exp(gamma(below, above))) if gamma else none,
                pa.array(at + width * np.sinh(student_t(below, above))) if student_t else none,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["rank", "reading", "pareto", "gamma", "student_t"])

    schema = "rank long, reading double, pareto double, gamma double, student_t double"
    return values.select("rank", "corrected").mapInArrow(place, schema)
