"""Laws of the curated register and of the re-estimated floor coefficient."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from exposure_stats.operators.floors import census_floors
from exposure_stats.plans import curation
from exposure_stats.plans.curation import curated_readings
from exposure_stats.plans.recalibration import recalibrate_floor_correction
from exposure_stats.sources.tables import load_tables


def test_copies_add_up_and_usable_ids_are_unique(spark, odd):
    t = load_tables(spark, odd)
    floors = census_floors(t.storey_census)
    rows = curated_readings(t.readings, t.populations, floors, t.town_merges).collect()
    assert sum(row.copies for row in rows) == t.readings.count()
    usable = [row for row in rows if not row.problems]
    assert len({row.measurement_id for row in usable}) == len(usable)
    assert all((row.corrected is None) == bool(row.problems) for row in rows)
    with pytest.raises(Exception, match="no mean floor"):
        curated_readings(t.readings, t.populations, floors.limit(0), t.town_merges).collect()


def test_frequent_and_missing_ids_are_judged_like_others(spark, odd, monkeypatch):
    t = load_tables(spark, odd)
    floors = census_floors(t.storey_census)
    missing = F.when(F.col("building_id") % 5 > 0, F.col("measurement_id"))
    readings = t.readings.withColumn("measurement_id", missing)

    def judged():
        rows = curated_readings(readings, t.populations, floors, t.town_merges)
        return Counter(map(str, rows.drop("corrected").collect()))

    usual = judged()
    assert sum("reused_id" in row for row in usual) > 0 and sum("not_superseded" in row for row in usual) > 0
    monkeypatch.setattr(curation, "FREQUENT_ID", 1)
    assert judged() == usual


def test_rows_are_judged_once_for_both_tables(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def problems(number):
        seen.add(1)
        return ["positive"] * (number % 2)

    rows = spark.range(10).withColumn("problems", problems.asNondeterministic()("id"))
    usable, set_aside = curation.write_curated(rows, scratch)
    assert (spark.read.parquet(usable).count(), spark.read.parquet(set_aside).count()) == (5, 5)
    assert seen.value == 10


def test_scaling_a_building_leaves_the_coefficient(spark, small):
    t = load_tables(spark, small)
    floors = census_floors(t.storey_census)
    scaled = F.when(F.col("building_id") % 3 == 0, F.col("concentration") * 8).otherwise(F.col("concentration"))
    first = recalibrate_floor_correction(t.readings, t.populations, floors).first()
    second = recalibrate_floor_correction(t.readings.withColumn("concentration", scaled), t.populations, floors).first()
    assert second.coefficient == pytest.approx(first.coefficient, rel=1e-9)
    assert second.standard_error == pytest.approx(first.standard_error, rel=1e-9)
    none = recalibrate_floor_correction(t.readings.limit(0), t.populations, floors).first()
    assert tuple(none) == (0, 0, None, None, None, None)
