"""Fits and approximate statistics checked against brute-force calculations."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats.functions import math as M
from exposure_stats.operators import fits as FT


@pytest.fixture(scope="module")
def corrected_values(spark, small):
    return np.array([r[0] for r in jobs.correct_for_floor(spark, small).select("corrected").collect()])


def test_normal_quantile_matches_python(spark):
    probs = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.97575, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(M.normal_quantile(F.col("p"))).collect()]
    for p, value in zip(probs, got):
        assert value == pytest.approx(NormalDist().inv_cdf(p), rel=1e-9, abs=1e-12)
    edges = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double")
    assert [r[0] for r in edges.select(M.normal_quantile(F.col("p"))).collect()] == [None] * 3


def test_digamma_and_trigamma(spark):
    xs = [0.05, 0.5, 1.0, 2.5, 7.0, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(M.digamma(F.col("x")), M.trigamma(F.col("x"))).collect()
    for x, (psi, psi1) in zip(xs, rows):
        h = 1e-5
        numeric = (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)
        assert psi == pytest.approx(numeric, rel=1e-7, abs=1e-7)
        assert psi == pytest.approx(FT.digamma(x), rel=1e-12, abs=1e-12)
        assert psi1 == pytest.approx(FT.trigamma(x), rel=1e-12)
    assert rows[2][0] == pytest.approx(-0.5772156649015329, rel=1e-12)
    assert rows[2][1] == pytest.approx(math.pi**2 / 6, rel=1e-12)


def test_gamma_fit_solves_likelihood_equation(spark, small, corrected_values):
    row = jobs.fit_gamma(spark, small).first()
    x = corrected_values
    s = math.log(x.mean()) - np.log(x).mean()
    k = row["shape"]
    assert row["n"] == len(x)
    assert math.log(k) - FT.digamma(k) == pytest.approx(s, rel=1e-9)
    assert row["scale"] == pytest.approx(x.mean() / k, rel=1e-9)


def test_gamma_fit_null_when_values_equal(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "corrected double")
    row = FT.fit_gamma(df).first()
    assert (row["n"], row["shape"], row["scale"]) == (3, None, None)


def test_pareto_fit(spark, small, corrected_values):
    row = jobs.fit_pareto(spark, small).first()
    x = corrected_values
    assert row["x_min"] == x.min()
    assert row["alpha"] == pytest.approx(len(x) / np.log(x / x.min()).sum(), rel=1e-9)


def test_student_t_fit_is_a_likelihood_maximum(spark, small, corrected_values):
    row = jobs.fit_student_t_logs(spark, small).first()
    x = np.log(corrected_values) / math.log(10)

    def loglik(nu, mu, sigma):
        z2 = ((x - mu) / sigma) ** 2
        return float(np.sum(
            math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
            - math.log(sigma) - (nu + 1) / 2 * np.log1p(z2 / nu)
        ))

    best = loglik(row["df"], row["loc"], row["scale"])
    assert best == pytest.approx(row["log_likelihood"], rel=1e-9)
    for d_nu, d_mu, d_sigma in [(0.05, 0, 0), (-0.05, 0, 0), (0, 1e-3, 0), (0, -1e-3, 0),
                                (0, 0, 1e-3), (0, 0, -1e-3)]:
        assert loglik(row["df"] * (1 + d_nu), row["loc"] + d_mu, row["scale"] * (1 + d_sigma)) <= best


def test_student_t_fit_finds_a_narrow_peak_with_light_tails(spark):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(0, 0.02, 600), draw.normal(-1, 0.1, 200), draw.normal(1, 0.1, 200)])
    assert np.mean((x - x.mean()) ** 4) / x.var() ** 2 < 3
    row = FT.fit_student_t(spark.createDataFrame([(float(v),) for v in x], "x double")).first()
    normal = -len(x) / 2 * (math.log(2 * math.pi * x.var()) + 1)
    assert row["df"] < 2 and row["log_likelihood"] > normal + 100


def test_qq_pairs_match_brute_force(spark, small, corrected_values):
    rows = jobs.qq_normal_logs(spark, small).orderBy("rank").collect()
    x = np.sort(np.log(corrected_values) / math.log(10))
    n, mu, sigma = len(x), x.mean(), x.std()
    assert [r["rank"] for r in rows] == list(range(1, n + 1))
    assert np.allclose([r["sample_log"] for r in rows], x, rtol=0, atol=1e-12)
    expected = [mu + sigma * NormalDist().inv_cdf((i - 0.5) / n) for i in range(1, n + 1)]
    assert np.allclose([r["normal_log"] for r in rows], expected, rtol=1e-9, atol=1e-9)


def test_qq_ranks_split_a_hot_value(spark):
    # One value holds most rows; ranks stay 1..n without gaps.
    values = [(2.0,)] * 700 + [(float(i),) for i in range(300)]
    from exposure_stats.operators.distribution import ranked

    df = ranked(spark.createDataFrame(values, "x double"), "x", partitions=7)
    ranks = sorted(r["rank"] for r in df.collect())
    assert ranks == list(range(1, 1001))


def test_approx_quantiles_within_rank_tolerance(spark, small, corrected_values):
    rows = {r["percentile"]: r["corrected"] for r in
            jobs.approx_concentration_quantiles(spark, small).collect()}
    x = np.sort(corrected_values)
    n = len(x)
    for p, value in rows.items():
        target = math.ceil(p / 100 * n)
        ranks = np.nonzero(x == value)[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= 0.001 * n + 1


def test_approx_distinct_buildings_within_five_percent(spark, small):
    approx = {r["town_id"]: (r["buildings"], r["readings"]) for r in
              jobs.approx_distinct_buildings_by_town(spark, small).collect()}
    readings = spark.read.parquet(f"{small}/radon_readings.parquet").where("town_id is not null")
    exact = {r[0]: (r[1], r[2]) for r in readings.groupBy("town_id").agg(
        F.countDistinct("building_id"), F.count("*")).collect()}
    assert approx.keys() == exact.keys()
    for town, (buildings, rows) in exact.items():
        assert approx[town][1] == rows
        assert abs(approx[town][0] - buildings) <= 0.05 * buildings


def test_rank_partitions_split_a_hot_value(spark):
    from exposure_stats.operators.distribution import ranked

    values = spark.createDataFrame([(2.0,)] * 900 + [(float(i),) for i in range(100)], "x double")
    df = ranked(values, "x", partitions=4)
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 600


def test_lognormal_summary_of_nothing(spark):
    from exposure_stats.operators.distribution import fitted_density, lognormal_fit, lognormal_summary

    empty = spark.createDataFrame([], "x double")
    row = lognormal_summary(empty).collect()
    assert [tuple(r) for r in row] == [(0, None, None, None, None, 0, None)]
    densities = fitted_density(lognormal_fit(empty)).collect()
    assert len(densities) == 88 and all(r["density"] is None for r in densities)


def test_fitted_density_null_when_sigma_is_zero(spark):
    from exposure_stats.operators.distribution import fitted_density, lognormal_fit

    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert all(r["density"] is None for r in fitted_density(lognormal_fit(same)).collect())
