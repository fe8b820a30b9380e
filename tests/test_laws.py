"""Comparison of laws and their quantiles, against tabulated values and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from exposure_stats.operators import laws


def table(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "corrected double")


# Quantiles as printed in statistical tables: (law's parameter, chance, quantile).
CHI_SQUARE = [(1, 0.95, 3.841459), (2, 0.01, 0.0201007), (10, 0.5, 9.341818), (10, 0.999, 29.5883), (100, 0.05, 77.92947)]
STUDENT_T = [(1, 0.975, 12.7062), (1, 0.999, 318.3088), (5, 0.95, 2.015048), (30, 0.25, -0.682756), (math.inf, 0.975, 1.959964)]


def test_quantiles_match_tabulated_values():
    for freedom, p, expected in CHI_SQUARE:  # a gamma law with half the shape and mean ``freedom``
        found = freedom * np.exp(laws.gamma_quantiles(freedom / 2)(np.array([p]), np.array([1 - p])))
        assert found[0] == pytest.approx(expected, rel=1e-5)
    for df, p, expected in STUDENT_T:
        found = np.sinh(laws.student_t_quantiles(df)(np.array([p]), np.array([1 - p])))
        assert found[0] == pytest.approx(expected, rel=1e-5)


def test_quantiles_of_extreme_shapes_and_chances():
    for shape in (0.01, 1.0, 1e6, 1e12):
        table_ = laws.gamma_quantiles(shape)
        below = np.array([1e-13, 1e-6, 0.2, 0.5, 0.9, 1.0])
        found = table_(below, np.array([1.0, 1.0, 0.8, 0.5, 0.1, 1e-13]))
        assert np.isfinite(found).all() and (np.diff(found) > 0).all()
    exponential = np.exp(laws.gamma_quantiles(1.0)(np.array([1e-10, 1.0]), np.array([1.0, 1e-10])))
    assert exponential == pytest.approx([1e-10, 10 * math.log(10)], rel=1e-4)


def student_t_likelihood(x, df, at, scale):
    constant = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi) - math.log(scale)
    return len(x) * constant - (df + 1) / 2 * np.log1p(((x - at) / scale) ** 2 / df).sum()


@pytest.mark.parametrize("df", [0.5, 1.5, 4.0, math.inf])
def test_bounded_student_t_is_the_likeliest(spark, df):
    draw = np.random.default_rng(4)
    x = 7 + 0.01 * (draw.normal(size=4000) if math.isinf(df) else draw.standard_t(df, 4000))
    x[:1200] = 7.001  # repeated values pull the scale towards them
    found = laws.fit_bounded_student_t(table(spark, x), "corrected")
    assert found[0] >= 1
    best = student_t_likelihood(x, min(found[0], 1e8), *found[1:])
    for df_step in (1, 0.98, 1.02):
        for at in (-0.02, 0, 0.02):
            for scale in (0.98, 1, 1.02):
                near = max(1.0, min(found[0], 1e8) * df_step), found[1] + at * found[2], found[2] * scale
                assert student_t_likelihood(x, *near) <= best + 1e-3


def test_laws_are_ranked_by_their_likelihood(spark):
    draw = np.random.default_rng(5)
    samples = {
        "gamma": draw.gamma(2.0, 40.0, 4000),
        "lognormal": np.exp(draw.normal(4, 1, 4000)),
        "pareto": 30 * (1 + draw.pareto(1.5, 4000)),
        "student_t": 10 ** (2 + 0.2 * draw.standard_t(2, 4000)),
    }
    for law, x in samples.items():
        found = {row.law: row for row in laws.compare_laws(table(spark, x)).collect()}
        assert min(found.values(), key=lambda row: row.position).law == law
        assert sorted(row.position for row in found.values()) == [1, 2, 3, 4]
        log = np.log(x)
        normal = -len(x) / 2 * (math.log(2 * math.pi * log.var()) + 1) - log.sum()
        assert found["lognormal"].log_likelihood == pytest.approx(normal)
        alpha = len(x) / (log - log.min()).sum()
        pareto = (math.log(alpha) + alpha * log.min() - (alpha + 1) * log).sum()
        assert found["pareto"].log_likelihood == pytest.approx(pareto)
        assert found["student_t"].log_likelihood >= found["lognormal"].log_likelihood
        for row in found.values():
            assert row.aic == pytest.approx(2 * row.parameters - 2 * row.log_likelihood)
    x = samples["gamma"]
    shape = min(np.linspace(1.5, 2.5, 2001), key=lambda k: -laws._gamma_constant(k) + k * (np.log(x.mean()) - np.log(x).mean()))
    scale = x.mean() / shape
    gamma = ((shape - 1) * np.log(x) - x / scale - shape * math.log(scale) - math.lgamma(shape)).sum()
    found = {row.law: row for row in laws.compare_laws(table(spark, x)).collect()}
    assert found["gamma"].log_likelihood == pytest.approx(gamma, abs=1e-2)


@pytest.mark.parametrize("values", [[], [5.0], [1.0, 2.0], [3.0] * 500 + list(range(1000, 1500))])
def test_no_law_is_compared_when_half_of_the_readings_are_equal(spark, values):
    rows = laws.compare_laws(table(spark, values)).collect()
    assert [row.law for row in rows] == ["gamma", "lognormal", "pareto", "student_t"]
    assert {(row.log_likelihood, row.aic, row.position) for row in rows} == {(None, None, None)}
    found = laws.qq_other_laws(table(spark, values)).collect()
    assert len(found) == len(values) and all(row.student_t is None for row in found)


def test_quantile_pairs_grow_with_rank_and_scale(spark):
    draw = np.random.default_rng(6)
    x = np.exp(draw.normal(4, 1, 3000))
    first, second = (
        np.array(sorted(tuple(row) for row in laws.qq_other_laws(table(spark, k * x)).collect())) for k in (1, 50)
    )
    assert first[:, 0].tolist() == list(range(1, 3001)) and first[:, 1] == pytest.approx(np.sort(x))
    assert (np.diff(first, axis=0) >= 0).all()
    assert second[:, 1:4] == pytest.approx(50 * first[:, 1:4], rel=1e-3)
    scale = np.median(np.abs(x - np.median(x)))
    assert (abs(second[:, 4] / 50 - first[:, 4]) <= 1e-3 * abs(first[:, 4]) + 1e-3 * scale).all()
    alpha = len(x) / np.log(x / x.min()).sum()
    assert first[-1, 2] == pytest.approx(x.min() * (0.5 / 3000) ** (-1 / alpha))
