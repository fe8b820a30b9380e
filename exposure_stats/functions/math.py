"""Numeric column expressions: base-b logs, half-up rounding and the standard normal quantile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_base(base: float, x: Column) -> Column:
    """``ln(x) / ln(base)``, as a plain quotient of natural logs.

    For 1000 this gives 2.9999999999999996, one histogram bin below ``log10``'s 3.0; the
    estimators are defined on this quotient.
    """
    return F.log(float(base), x)


def round_half_up(x: Column, places: int) -> Column:
    """``floor(x * 10^p + 0.5) / 10^p`` on the double value: ties go toward +infinity.

    Unlike ``F.round`` this gives 1.0 for the double nearest 1.005 and -0.12 for -0.125.
    """
    scale = float(10**places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def _poly(r: Column, coefficients: tuple[float, ...]) -> Column:
    """Horner evaluation of ``c0 + c1 r + ... + cn r^n``."""
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * r + F.lit(c)
    return acc


# Wichura's algorithm AS 241 (PPND16) for the standard normal quantile, about 1e-16 relative
# accuracy. Numerator and denominator coefficients of the three rational approximations,
# lowest degree first: central region |p - 0.5| <= 0.425, then tails with r = sqrt(-ln p)
# up to 5 and beyond 5.
_CENTRAL_NUM = (
    3.387132872796366608,
    133.14166789178437745,
    1971.5909503065514427,
    13731.693765509461125,
    45921.953931549871457,
    67265.770927008700853,
    33430.575583588128105,
    2509.0809287301226727,
)
_CENTRAL_DEN = (
    1.0,
    42.313330701600911252,
    687.1870074920579083,
    5394.1960214247511077,
    21213.794301586595867,
    39307.89580009271061,
    28729.085735721942674,
    5226.495278852854561,
)
_NEAR_TAIL_NUM = (
    1.42343711074968357734,
    4.6303378461565452959,
    5.7694972214606914055,
    3.64784832476320460504,
    1.27045825245236838258,
    0.24178072517745061177,
    0.0227238449892691845833,
    7.7454501427834140764e-4,
)
_NEAR_TAIL_DEN = (
    1.0,
    2.05319162663775882187,
    1.6763848301838038494,
    0.68976733498510000455,
    0.14810397642748007459,
    0.0151986665636164571966,
    5.475938084995344946e-4,
    1.05075007164441684324e-9,
)
_FAR_TAIL_NUM = (
    6.6579046435011037772,
    5.4637849111641143699,
    1.7848265399172913358,
    0.29656057182850489123,
    0.026532189526576123093,
    0.0012426609473880784386,
    2.71155556874348757815e-5,
    2.01033439929228813265e-7,
)
_FAR_TAIL_DEN = (
    1.0,
    0.59983220655588793769,
    0.13692988092273580531,
    0.0148753612908506148525,
    7.868691311456132591e-4,
    1.8463183175100546818e-5,
    1.4215117583164458887e-7,
    2.04426310338993978564e-15,
)


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile function (inverse CDF) of a probability column.

    Null outside the open interval (0, 1). Built from arithmetic, ``sqrt`` and ``ln`` only, so
    it stays inside whole-stage code generation.
    """
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _CENTRAL_NUM) / _poly(r_central, _CENTRAL_DEN)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(r - F.lit(1.6), _NEAR_TAIL_NUM) / _poly(r - F.lit(1.6), _NEAR_TAIL_DEN)
    far = _poly(r - F.lit(5.0), _FAR_TAIL_NUM) / _poly(r - F.lit(5.0), _FAR_TAIL_DEN)
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(F.abs(q) <= F.lit(0.425), central)
        .otherwise(signed_tail)
    )


# Asymptotic series of digamma and trigamma (Bernoulli-number coefficients), evaluated at
# x + 10 after shifting with the recurrences digamma(x) = digamma(x + 1) - 1/x and
# trigamma(x) = trigamma(x + 1) + 1/x^2; the truncation error is then below 1e-14.
_SHIFT = 10


def digamma(x: Column) -> Column:
    """Digamma function of a positive column."""
    shift = F.lit(0.0)
    for i in range(_SHIFT):
        shift = shift + F.lit(1.0) / (x + F.lit(float(i)))
    y = x + F.lit(float(_SHIFT))
    inv2 = F.lit(1.0) / (y * y)
    series = inv2 * (
        F.lit(1 / 12)
        - inv2
        * (
            F.lit(1 / 120)
            - inv2 * (F.lit(1 / 252) - inv2 * (F.lit(1 / 240) - inv2 * (F.lit(1 / 132) - inv2 * (691 / 32760))))
        )
    )
    return F.log(y) - F.lit(0.5) / y - series - shift


def trigamma(x: Column) -> Column:
    """Trigamma function of a positive column."""
    shift = F.lit(0.0)
    for i in range(_SHIFT):
        term = x + F.lit(float(i))
        shift = shift + F.lit(1.0) / (term * term)
    y = x + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = (
        inv
        + inv2 / 2
        + inv
        * inv2
        * (F.lit(1 / 6) - inv2 * (F.lit(1 / 30) - inv2 * (F.lit(1 / 42) - inv2 * (F.lit(1 / 30) - inv2 * (5 / 66)))))
    )
    return series + shift
