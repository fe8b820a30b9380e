"""Laws the estimators obey: scaling, repartitioning and ordering change results predictably."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats.operators import distribution as D
from exposure_stats.operators import eligibility as E
from exposure_stats.operators import floors as FL
from exposure_stats.plans import estimators as ES
from exposure_stats.sources.tables import load_tables


def _scaled(t, k):
    return t.readings.withColumn("concentration", F.col("concentration") * F.lit(k))


def test_scaling_readings_scales_the_mean(spark, small):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    base = ES.national_mean(t.readings, t.populations, floors).first()
    scaled = ES.national_mean(_scaled(t, 3.0), t.populations, floors).first()
    assert scaled["national_mean"] == pytest.approx(3.0 * base["national_mean"], rel=1e-12)
    assert scaled["covered_population"] == base["covered_population"]


def test_scaling_populations_changes_nothing(spark, small):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    base = ES.national_mean(t.readings, t.populations, floors).first()
    pops = t.populations.withColumn("population", F.col("population") * 7)
    scaled = ES.national_mean(t.readings, pops, floors).first()
    assert scaled["national_mean"] == pytest.approx(base["national_mean"], rel=1e-12)
    assert scaled["covered_population"] == 7 * base["covered_population"]


def test_repartitioning_changes_nothing(spark, small):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    base = ES.national_mean(t.readings, t.populations, floors).first()
    shuffled = t.readings.repartition(13, F.rand(seed=7)).orderBy(F.rand(seed=3))
    again = ES.national_mean(shuffled, t.populations, floors).first()
    assert again["national_mean"] == pytest.approx(base["national_mean"], rel=1e-12)


def test_tenfold_readings_add_one_to_mu(spark, small):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)

    def fit(readings):
        corrected = FL.correct_for_floor(E.eligible_measurements(readings, t.populations), floors)
        return D.lognormal_summary(D.log_concentrations(corrected)).first()

    base, scaled = fit(t.readings), fit(_scaled(t, 10.0))
    assert scaled["mu"] == pytest.approx(base["mu"] + 1, rel=1e-12)
    assert scaled["sigma"] == pytest.approx(base["sigma"], rel=1e-9)
    assert scaled["coverage"] == pytest.approx(base["coverage"], abs=2 / base["n"])


def test_building_value_laws(spark, small):
    mean = jobs.national_mean(spark, small).first()["national_mean"]
    top = jobs.national_mean_building_max(spark, small).first()["national_mean"]
    geo = jobs.national_mean_building_geomean(spark, small).first()["national_mean"]
    assert geo <= mean + 1e-9 <= top + 2e-9


def test_histogram_counts_every_reading(spark, small):
    bins = jobs.log_histogram(spark, small).agg(F.sum("readings")).first()[0]
    logs = D.log_concentrations(jobs.correct_for_floor(spark, small))
    outside = logs.where((F.col("x") < -1) | (F.col("x") >= 10)).count()
    assert bins + outside == jobs.lognormal_summary(spark, small).first()["n"]


def test_retention_is_consistent(spark, small):
    row = jobs.retention_summary(spark, small).first()
    assert row["total_rows"] == row["eligible_rows"] + row["removed_rows"]
    assert row["eligible_rows"] == jobs.eligible_measurements(spark, small).count()
    assert row["unknown_towns"] == jobs.unknown_towns(spark, small).count()
