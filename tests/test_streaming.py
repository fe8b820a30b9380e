"""The streaming estimators equal the batch ones, across restarts and late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats.operators import floors as FL
from exposure_stats.sources.tables import load_tables
from exposure_stats.streaming import estimators as ST
from tests.compare import assert_same_rows


def _split_register(spark, folder, target, parts):
    readings = spark.read.parquet(f"{folder}/radon_readings.parquet")
    bucket = F.abs(F.xxhash64("measurement_id", "building_id")) % parts
    for i in range(parts):
        readings.where(bucket == i).coalesce(1).write.parquet(f"{target}/part={i}")
    return [f"{target}/part={i}" for i in range(parts)]


def _feed(spark, part, inbox, i):
    spark.read.parquet(part).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/batch-{i}")


def test_stream_survives_restart(spark, small, scratch):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    parts = _split_register(spark, small, f"{scratch}/parts", 4)
    inbox, state = f"{scratch}/inbox", f"{scratch}/state"
    for i in range(2):
        _feed(spark, parts[i], inbox, i)
    ST.run_value_stream(spark, inbox, floors, state, max_files_per_trigger=1)
    ST.run_rule_stream(spark, inbox, f"{scratch}/rules", max_files_per_trigger=1)
    # Stopped; more files arrive; the restarted queries pick up only the new files.
    for i in range(2, 4):
        _feed(spark, parts[i], inbox, i)
    ST.run_value_stream(spark, inbox, floors, state)
    ST.run_rule_stream(spark, inbox, f"{scratch}/rules")
    mean = ST.national_mean_from_state(spark, state, t.populations).collect()
    assert_same_rows(mean, jobs.national_mean(spark, small).collect())
    rules = ST.rule_impact_from_state(spark, f"{scratch}/rules", t.populations).collect()
    assert_same_rows(rules, jobs.rule_impact(spark, small).collect())


def test_late_after_remediation_row_supersedes(spark, scratch, small):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    readings = t.readings
    remediated = readings.where(F.col("measurement_type") == "Messung nach der Sanierung")
    inbox, state = f"{scratch}/late-inbox", f"{scratch}/late-state"
    readings.join(remediated.select("building_id").distinct(), "building_id", "left_anti").unionByName(
        readings.join(remediated.select("building_id").distinct(), "building_id", "left_semi")
        .where(F.col("measurement_type") != "Messung nach der Sanierung")
    ).select(*readings.columns).write.parquet(f"{inbox}/first")
    ST.run_value_stream(spark, inbox, floors, state)
    before = ST.national_mean_from_state(spark, state, t.populations).first()
    remediated.write.parquet(f"{inbox}/late")
    ST.run_value_stream(spark, inbox, floors, state)
    after = ST.national_mean_from_state(spark, state, t.populations).first()
    expected = jobs.national_mean(spark, small).first()
    assert after["national_mean"] == pytest.approx(expected["national_mean"], rel=1e-12)
    assert before["national_mean"] != pytest.approx(expected["national_mean"], rel=1e-12)


def test_compacted_state_gives_the_same_result(spark, small, scratch):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    parts = _split_register(spark, small, f"{scratch}/cparts", 3)
    inbox, state = f"{scratch}/cinbox", f"{scratch}/cstate"
    _feed(spark, parts[0], inbox, 0)
    _feed(spark, parts[1], inbox, 1)
    ST.run_value_stream(spark, inbox, floors, state, max_files_per_trigger=1)
    before = ST.national_mean_from_state(spark, state, t.populations).first()
    last = ST.compact_state(spark, state)
    assert ST.national_mean_from_state(spark, state, t.populations).first() == before
    _feed(spark, parts[2], inbox, 2)
    ST.run_value_stream(spark, inbox, floors, state, max_files_per_trigger=1)
    assert ST.compact_state(spark, state) > last
    mean = ST.national_mean_from_state(spark, state, t.populations).collect()
    assert_same_rows(mean, jobs.national_mean(spark, small).collect())


def test_lognormal_summary_does_not_depend_on_deliveries(spark, small, scratch):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    expected = jobs.lognormal_summary(spark, small).collect()
    after = F.coalesce(F.col("measurement_type") == "Messung nach der Sanierung", F.lit(False))
    some = F.abs(F.xxhash64("measurement_id")) % 3 == 0
    deliveries = [t.readings.where(~after & some), t.readings.where(~after & ~some), t.readings.where(after)]
    for name, order in (("late", deliveries), ("early", deliveries[::-1])):
        inbox, state = f"{scratch}/{name}", f"{scratch}/{name}-state"
        for i, delivery in enumerate(order):  # stopped after every delivery, then started again
            delivery.write.parquet(f"{inbox}/{i}")
            ST.run_reading_stream(spark, inbox, floors, state, max_files_per_trigger=1)
        found = ST.lognormal_summary_from_state(spark, state, t.populations).collect()
        assert_same_rows(found, expected)


def test_lognormal_stream_needs_floors_of_eligible_readings_only(spark, small, scratch):
    t = load_tables(spark, small)
    floors = FL.census_floors(t.storey_census)
    one = jobs.eligible_measurements(spark, small).select(*t.readings.columns).limit(1)
    one = one.withColumn("canton", F.lit("XX"))
    for town, fails in ((-1, False), (None, True)):
        inbox, state = f"{scratch}/inbox{town}", f"{scratch}/state{town}"
        one.withColumn("town_id", F.lit(town).cast("long")).write.parquet(inbox)
        ST.run_reading_stream(spark, inbox, floors, state)
        if fails:
            with pytest.raises(Exception, match="no mean floor for canton XX"):
                ST.lognormal_summary_from_state(spark, state, t.populations).collect()
        else:
            assert ST.lognormal_summary_from_state(spark, state, t.populations).first().n == 0
    assert ST.lognormal_summary_from_state(spark, f"{scratch}/nothing", t.populations).first().n == 0
