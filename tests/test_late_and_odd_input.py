"""Late deliveries, quoted exports, hard-to-fit data and readings without a mean floor."""

from __future__ import annotations

import csv
import math
import os
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats.operators import fits, floors
from exposure_stats.plans import estimators
from exposure_stats.schema import EXPORT_COLUMNS
from exposure_stats.sources import csv as CSV
from exposure_stats.sources.tables import load_tables
from exposure_stats.streaming import estimators as streams
from tests.compare import assert_same_rows


def test_files_dated_weeks_earlier_count(spark, small, scratch):
    t = load_tables(spark, small)
    census = floors.census_floors(t.storey_census)
    late = F.col("measurement_id") % 2 == 0
    t.readings.where(~late).coalesce(1).write.parquet(f"{scratch}/inbox/first")
    streams.run_value_stream(spark, f"{scratch}/inbox", census, f"{scratch}/state")
    t.readings.where(late).coalesce(1).write.parquet(f"{scratch}/inbox/second")
    for file in Path(f"{scratch}/inbox/second").glob("*.parquet"):
        os.utime(file, (time.time() - 40 * 86400,) * 2)
    streams.run_value_stream(spark, f"{scratch}/inbox", census, f"{scratch}/state")
    mean = streams.national_mean_from_state(spark, f"{scratch}/state", t.populations)
    assert_same_rows(mean.collect(), jobs.national_mean(spark, small).collect())


def test_standard_csv_comes_back_unchanged(spark, scratch):
    texts = ['Zimmer "Süd"', 'Zimmer "Süd", oben', "C:\\", 'a;b\\"c', '"', "plain"]
    rows = [["ZH", i, "", 1, i, "Messung", "01.02.2003", "01.05.2003", text, "NO", 0, "1.5", 2.5, "Y"] for i, text in enumerate(texts)]
    for name, sep in (("typed", ","), ("wide", ";")):
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, delimiter=sep).writerows([EXPORT_COLUMNS, *rows])
    typed = CSV.read_measurements(spark, f"{scratch}/typed.csv").orderBy("measurement_id").collect()
    assert [row.room_type for row in typed] == texts
    prepared = CSV.prepare_measurements(spark, f"{scratch}/wide.csv", f"{scratch}/prepared")
    assert sorted(tuple(row)[8] for row in prepared.collect()) == sorted(texts)


@pytest.mark.parametrize("kind", ["normal", "uniform", "heavy"])
def test_student_t_converges_or_names_the_normal_law(spark, kind):
    draw = np.random.default_rng(3)
    x = {"normal": draw.normal(2, 0.5, 3000), "uniform": draw.uniform(0, 1, 3000), "heavy": draw.standard_t(4, 3000)}[kind]
    fit = fits.fit_student_t(spark.createDataFrame([(float(v),) for v in x], "x double")).first()
    assert fit.iterations < 100
    if kind == "uniform":
        assert math.isinf(fit.df) and fit.scale == pytest.approx(x.std())
    if kind == "heavy":
        assert 3 < fit.df < 5.5
    if kind == "normal":
        assert fit.df > 20


def test_gamma_of_nearly_equal_values(spark):
    fit = fits.fit_gamma(spark.createDataFrame([(5.0,), (5.00001,)], "corrected double")).first()
    # For a small spread the shape is (mean / deviation) squared, up to a constant.
    assert fit.shape == pytest.approx((5.000005 / 0.000005) ** 2, rel=1e-6)
    assert fit.shape * fit.scale == pytest.approx(5.000005)


# Every estimator that corrects readings for their floor, as a function of (spark, readings, tables).
def _with_residents(readings, t, census):
    living = readings.select("building_id", F.lit(2).alias("residents")).distinct()
    return estimators.resident_weighted_mean(readings, t.populations, census, living)


ESTIMATES = {
    name: lambda readings, t, census, name=name: getattr(estimators, name)(readings, t.populations, census)
    for name in (
        "national_mean", "national_mean_by_canton", "national_mean_uncertainty", "building_means",
        "town_means", "covered_population", "town_summary", "town_exceedance",
    )
} | {
    "resident_weighted_mean": _with_residents,
    "without_residents": lambda readings, t, census: estimators.resident_weighted_mean(
        readings, t.populations, census, readings.select("building_id", F.lit(2).alias("residents")).limit(0)
    ),
    "mean_change_since_2004": lambda readings, t, census: estimators.mean_change_since_2004(
        readings, t.populations, census, t.floor_2004
    ),
}


@pytest.mark.parametrize("estimate", sorted(ESTIMATES))
def test_only_eligible_readings_need_a_mean_floor(spark, small, estimate):
    t = load_tables(spark, small)
    clean = jobs.eligible_measurements(spark, small).select(*t.readings.columns)
    census = floors.census_floors(t.storey_census)
    one = clean.orderBy("measurement_id").limit(1).withColumn("canton", F.lit("XX"))
    eligible = one.withColumn("town_id", F.lit(None).cast("long"))
    with pytest.raises(Exception, match="no mean floor for canton XX"):
        ESTIMATES[estimate](clean.unionByName(eligible), t, census).collect()
    unknown_town = one.withColumn("town_id", F.lit(-1).cast("long"))
    not_validated = one.withColumn("validated", F.lit("N"))
    ESTIMATES[estimate](clean.unionByName(unknown_town).unionByName(not_validated), t, census).collect()


def test_equal_residents_give_the_national_mean(spark, small):
    t = load_tables(spark, small)
    census = floors.census_floors(t.storey_census)
    everyone = t.readings.select("building_id", F.lit(3).alias("residents")).distinct()
    weighted = estimators.resident_weighted_mean(t.readings, t.populations, census, everyone).first()
    mean = jobs.national_mean(spark, small).first()
    assert weighted.resident_weighted_mean == pytest.approx(mean.national_mean)
    assert weighted.covered_population == mean.covered_population and not weighted.buildings_left_out
