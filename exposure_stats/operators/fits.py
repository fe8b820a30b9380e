"""Alternative laws fitted to corrected readings: Pareto, gamma and Student t (on the logs),
plus approximate percentiles.

The data never leaves the executors. A fit is one aggregate pass that reduces the readings to
a handful of sufficient statistics; where the estimate has no closed form the remaining
one-dimensional equation is solved on that single aggregated row with column expressions
(gamma), or the fit iterates aggregate passes over a checkpointed column of logs (Student t,
Fisher scoring).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.session import checkpoint_dir

# Percentiles reported for distribution plots.
PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def fit_pareto(corrected: DataFrame) -> DataFrame:
    """Maximum-likelihood Pareto law: ``n``, ``x_min`` and ``alpha = n / sum(ln(x / x_min))``.

    Uses ``sum(ln x) - n ln(x_min)``, so one pass suffices. ``alpha`` is null when the sum is 0
    (all values equal) or there are no readings.
    """
    x = F.col("corrected")
    stats = corrected.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("x_min"),
        F.sum(F.log(x)).alias("_sum_ln"),
        F.max(x).alias("_x_max"),
    )
    spread = F.col("_sum_ln") - F.col("n") * F.log(F.col("x_min"))
    alpha = F.when(
        (F.col("n") > 0) & (F.col("_x_max") > F.col("x_min")),
        F.col("n").cast("double") / spread,
    )
    return stats.select(F.col("n").cast("long"), "x_min", alpha.alias("alpha"))


def digamma(x: float) -> float:
    """Digamma function of a positive number: recurrence up to 10, then the asymptotic series."""
    result = 0.0
    while x < 10.0:
        result -= 1.0 / x
        x += 1.0
    inv2 = 1.0 / (x * x)
    series = inv2 * (
        1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 * (1 / 132 - inv2 * 691 / 32760))))
    )
    return result + math.log(x) - 0.5 / x - series


def trigamma(x: float) -> float:
    """Trigamma function of a positive number: recurrence up to 10, then the asymptotic series."""
    result = 0.0
    while x < 10.0:
        result += 1.0 / (x * x)
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return result + inv + inv2 / 2 + inv * inv2 * (
        1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * 5 / 66)))
    )


class FitError(RuntimeError):
    """A fit did not converge."""


def log_minus_digamma(k: float) -> tuple[float, float]:
    """``ln(k) - digamma(k)`` and its derivative, without cancellation for large ``k``."""
    if k < 30.0:
        return math.log(k) - digamma(k), 1.0 / k - trigamma(k)
    i, i2 = 1.0 / k, 1.0 / (k * k)
    value = i * (0.5 + i * (1 / 12 - i2 * (1 / 120 - i2 * (1 / 252 - i2 / 240))))
    return value, -i2 * (0.5 + i * (1 / 6 - i2 * (1 / 30 - i2 * (1 / 42 - i2 / 30))))


def gamma_shape(s: float, tolerance: float = 1e-13, most_steps: int = 100) -> float:
    """The ``k`` with ``ln(k) - digamma(k) = s``, by Newton's method on ``1 / k``."""
    k = (3.0 - s + math.sqrt((s - 3.0) ** 2 + 24.0 * s)) / (12.0 * s)
    for _ in range(most_steps):
        value, slope = log_minus_digamma(k)
        inverse = 1.0 / k + (value - s) / (slope * k * k)
        new = 1.0 / inverse if inverse > 0 else 2.0 * k
        if abs(new - k) <= tolerance * k * 10:
            return new
        k = new
    raise FitError("the gamma fit did not converge")


def fit_gamma(corrected: DataFrame) -> DataFrame:
    """Maximum-likelihood gamma law: ``n``, ``shape`` and ``scale``.

    The shape ``k`` solves ``ln(k) - digamma(k) = s``, where ``s`` is the log of the mean ``m``
    minus the mean log. It is summed up as the mean of ``d - ln(1 + d)`` with ``d = x / m - 1``,
    which stays exact when values hardly differ; this takes a second pass, so the values are
    stored in the shared checkpoint folder first. ``scale = m / k``. Null when ``n < 2`` or all
    values are equal.
    """
    spark = corrected.sparkSession
    checkpoint_dir(spark)
    values = corrected.select(F.col("corrected").cast("double").alias("x")).checkpoint()
    n, m, low, high = values.agg(F.count(F.lit(1)), F.avg("x"), F.min("x"), F.max("x")).first()
    shape = None
    if n >= 2 and high > low:
        d = (F.col("x") - F.lit(m)) / F.lit(m)
        s = values.agg(F.avg(d - F.log1p(d))).first()[0]
        shape = gamma_shape(s) if s > 0 else None
    row = (n, shape, m / shape if shape else None)
    return spark.createDataFrame([row], "n bigint, shape double, scale double")


def student_t_log_constant(nu: float) -> float:
    """``lnGamma((nu + 1) / 2) - lnGamma(nu / 2) - ln(nu * pi) / 2``."""
    return math.lgamma((nu + 1.0) / 2.0) - math.lgamma(nu / 2.0) - 0.5 * math.log(nu * math.pi)


def _student_t_information(nu: float, sigma: float) -> tuple[float, float, float, float]:
    """Expected information per reading of the location-scale t law.

    Returns the (location, location), (scale, scale), (scale, df) and (df, df) entries; the
    location is orthogonal to the other two.
    """
    i_mm = (nu + 1.0) / ((nu + 3.0) * sigma * sigma)
    i_ss = 2.0 * nu / ((nu + 3.0) * sigma * sigma)
    i_sn = -2.0 / ((nu + 3.0) * (nu + 1.0) * sigma)
    if nu > 1000.0:  # the exact terms cancel; this is their limit
        i_nn = 3.5 / nu**4
    else:
        i_nn = 0.5 * (
            0.5 * trigamma(nu / 2.0)
            - 0.5 * trigamma((nu + 1.0) / 2.0)
            - (nu + 5.0) / (nu * (nu + 1.0) * (nu + 3.0))
        )
    return i_mm, i_ss, i_sn, i_nn


# Fisher scoring moves 1 / df, in which the normal law is the regular point 0.
MIN_DF = 1e-3


def fit_student_t(
    logs: DataFrame, max_iterations: int = 200, tolerance: float = 1e-10
) -> DataFrame:
    """Maximum-likelihood Student t law of ``x``: degrees of freedom, location and scale.

    Fisher scoring: each iteration is one aggregate pass over ``x`` giving the score (the
    gradient of the log-likelihood), and the step solves the closed-form expected information
    matrix. ``x`` is first checkpointed to the shared folder, so each pass reads one column
    instead of re-running the eligibility plan. Returns one row: ``n``, ``df``, ``loc``,
    ``scale``, ``log_likelihood`` and ``iterations``.

    The likelihood may have several maxima, so the scoring starts twice: from the moments, and
    from heavy tails around the median. The likelier law is returned. When the values have a
    kurtosis of at most 3, the normal law (``df`` is infinity) is a maximum and takes the place of
    the first start. A heavy-tailed start that reaches no maximum of its own is left out; any
    other fit that does not converge raises ``FitError``.
    """
    spark = logs.sparkSession
    checkpoint_dir(spark)
    values = logs.select(F.col("x").cast("double").alias("x")).checkpoint()
    first = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mu"),
        F.stddev_pop("x").alias("sd"),
    ).first()
    n = int(first["n"])
    schema = "n bigint, df double, loc double, scale double, log_likelihood double, iterations int"
    if n < 2 or not first["sd"]:
        return spark.createDataFrame([(n, None, first["mu"], None, None, 0)], schema)
    mu, sigma = float(first["mu"]), float(first["sd"])
    x = F.col("x")
    fourth = values.agg(F.avg(((x - F.lit(mu)) / F.lit(sigma)) ** 4)).first()[0]
    if fourth <= 3.0:
        log_likelihood = -n / 2.0 * (math.log(2.0 * math.pi * sigma * sigma) + 1.0)
        law = (math.inf, mu, sigma, log_likelihood, 0)
    else:
        law = _student_t_maximum(values, n, (mu, sigma, 10.0), max_iterations, tolerance)
    median = values.agg(F.percentile_approx("x", 0.5, 10_000)).first()[0]
    deviation = values.agg(F.percentile_approx(F.abs(x - F.lit(median)), 0.5, 10_000)).first()[0]
    if deviation > 0:
        try:
            start = (float(median), float(deviation), 1.0)
            heavy = _student_t_maximum(values, n, start, max_iterations, tolerance, 1e-9 * sigma, 1e4)
        except FitError:
            heavy = law
        if heavy[3] > law[3] + 1e-9 * abs(law[3]):
            law = heavy
    return spark.createDataFrame([(n, *law)], schema)


def _student_t_maximum(
    values: DataFrame,
    n: int,
    start: tuple[float, float, float],
    max_iterations: int,
    tolerance: float,
    least_scale: float = 0.0,
    most_df: float = math.inf,
) -> tuple[float, float, float, float, int]:
    """``df, loc, scale, log_likelihood, iterations`` of the maximum reached from ``start``.

    Raises ``FitError`` when there is none within the limits of scale and degrees of freedom: the
    scale goes to 0 when a value is repeated often, the degrees of freedom to infinity at a normal law.
    """
    mu, sigma, nu = start
    x = F.col("x")
    for iterations in range(1, max_iterations + 1):
        z = (x - F.lit(mu)) / F.lit(sigma)
        u = z * z / F.lit(nu)
        q = F.lit(1.0) + u
        sums = values.agg(
            F.sum(z / q).alias("zq"), F.sum(u / q).alias("uq"), F.sum(F.log(q)).alias("lq")
        ).first()
        zq, uq, sum_log_q = float(sums["zq"]), float(sums["uq"]), float(sums["lq"])
        g_mu = (nu + 1.0) / (nu * sigma) * zq
        g_sigma = (-n + (nu + 1.0) * uq) / sigma
        d_const = 0.5 * digamma((nu + 1.0) / 2.0) - 0.5 * digamma(nu / 2.0) - 0.5 / nu
        g_nu = n * d_const - 0.5 * sum_log_q + (nu + 1.0) / (2.0 * nu) * uq
        i_mm, i_ss, i_sn, i_nn = _student_t_information(nu, sigma)
        det = i_ss * i_nn - i_sn * i_sn
        step_mu = g_mu / (n * i_mm)
        step_sigma = (i_nn * g_sigma - i_sn * g_nu) / (n * det)
        step_nu = (i_ss * g_nu - i_sn * g_sigma) / (n * det)
        if not math.isfinite(step_mu + step_sigma + step_nu):
            raise FitError("the Student t fit left the range of numbers")
        factor = 1.0
        step_inverse = -step_nu / (nu * nu)
        while (
            sigma + factor * step_sigma <= 0
            or not 0.01 / nu < 1.0 / nu + factor * step_inverse < 1.0 / MIN_DF
        ):
            factor /= 2.0
        new_mu = mu + factor * step_mu
        new_sigma = sigma + factor * step_sigma
        new_nu = 1.0 / (1.0 / nu + factor * step_inverse)
        change = max(
            abs(new_mu - mu) / max(abs(mu), 1.0),
            abs(new_sigma - sigma) / sigma,
            abs(1.0 / new_nu - 1.0 / nu),
        )
        mu, sigma, nu = new_mu, new_sigma, new_nu
        if not (sigma > least_scale and nu < most_df):
            raise FitError("the Student t fit has no maximum near its start")
        if change < tolerance:
            break
    else:
        raise FitError(f"the Student t fit did not converge in {max_iterations} passes")
    z2 = ((x - F.lit(mu)) / F.lit(sigma)) ** 2
    tail = values.agg(F.sum(F.log1p(z2 / F.lit(nu))).alias("s")).first()["s"]
    log_likelihood = n * (student_t_log_constant(nu) - math.log(sigma)) - (
        nu + 1.0
    ) / 2.0 * float(tail)
    return nu, mu, sigma, log_likelihood, iterations


def approx_quantiles(
    corrected: DataFrame, percentiles=PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of ``corrected``: one row per percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so the work is
    one distributed pass; the rank error is at most ``n / accuracy``.
    """
    fractions = [p / 100.0 for p in percentiles]
    values = corrected.agg(
        F.percentile_approx("corrected", fractions, accuracy).alias("values")
    )
    grid = corrected.sparkSession.createDataFrame(
        [(i, p) for i, p in enumerate(percentiles)], "position int, percentile int"
    )
    return grid.crossJoin(values).select(
        "percentile", F.col("values")[F.col("position")].alias("corrected")
    )
