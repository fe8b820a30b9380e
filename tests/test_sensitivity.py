"""Effects of rules and buildings on the national mean, and living-floor estimates, against plain calculations."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats import schema as S
from exposure_stats.operators.floors import census_floors
from exposure_stats.plans import screening as SC
from exposure_stats.plans import sensitivity as SE
from exposure_stats.sources.tables import load_tables
from tests.test_random_registers import write_tables


@pytest.fixture(scope="module", params=[1, 2])
def folder(request, spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp(f"sensitivity{request.param}")), request.param)


@pytest.fixture(scope="module")
def register(spark, folder):
    """Rows of the register, populations by town, and mean floors by canton, all as plain values."""
    tables = load_tables(spark, folder)
    people = {row.town_id: row.population for row in tables.populations.collect()}
    floors = {row.canton: row.mean_floor for row in census_floors(tables.storey_census).collect()}
    return tables.readings.collect(), people, floors


def failed_rules(row, remediated, people) -> set[str]:
    c = row.concentration
    passed = {
        "validated": row.validated == "Y",
        "occupied": row.occupancy in ("YES_LONG", "YES_SHORT"),
        "measured": c is not None,
        "known_town": row.town_id is None or row.town_id in people,
        "floor_range": row.floor_no is None or 0 <= row.floor_no <= 20,
        "not_superseded": not (row.measurement_type == "Messung" and row.building_id in remediated),
        "positive": c is None or c > 0,  # false for NaN
    }
    return {rule for rule, ok in passed.items() if not ok}


def judged(register) -> list:
    """Every usable row with its corrected value and the rules it fails."""
    rows, people, floors = register
    remediated = {row.building_id for row in rows if row.measurement_type == "Messung nach der Sanierung"}
    found = []
    for row in rows:
        if row.concentration is not None and not math.isnan(row.concentration):
            off = 0 if row.floor_no is None else floors[row.canton] - row.floor_no
            found.append((row, row.concentration * math.exp(-0.19 * off), failed_rules(row, remediated, people)))
    return found


def weighted_mean(readings, people) -> tuple[float | None, int]:
    towns = defaultdict(lambda: defaultdict(list))
    for row, value, _ in readings:
        if row.town_id in people:
            towns[row.town_id][row.building_id].append(value)
    means = {town: statistics.fmean(map(statistics.fmean, own.values())) for town, own in towns.items()}
    covered = sum(people[town] for town in means)
    return (sum(people[town] * mean for town, mean in means.items()) / covered if covered else None), covered


def test_rule_effects(spark, folder, register):
    rows = {row.rule: row for row in jobs.rule_effects_on_mean(spark, folder).collect()}
    assert tuple(rows) == SE.LEFT_OUT
    readings = judged(register)
    for rule, row in rows.items():
        counted = [reading for reading in readings if reading[2] <= {rule}]
        mean, covered = weighted_mean(counted, register[1])
        assert row.national_mean == pytest.approx(mean, rel=1e-12)
        assert (row.covered_population, row.readings) == (covered, len(counted))
    assert rows["none"].national_mean == pytest.approx(jobs.national_mean(spark, folder).first()[0], rel=1e-12)


def test_building_influence(spark, folder, register):
    people = register[1]
    readings = [reading for reading in judged(register) if not reading[2] and reading[0].town_id in people]
    found = {row.building_id: row for row in jobs.building_influence(spark, folder).collect()}
    assert found.keys() == {row.building_id for row, *_ in readings}
    everything = weighted_mean(readings, people)[0]
    for building, row in found.items():
        own = [value for other, value, _ in readings if other.building_id == building]
        rest = weighted_mean([r for r in readings if r[0].building_id != building], people)[0]
        assert row.readings == len(own)
        assert row.highest == pytest.approx(max(own), rel=1e-12)
        assert row.influence == pytest.approx(everything - rest, rel=1e-9, abs=1e-10 * everything)


def test_a_town_leaves_with_its_only_building(spark, folder):
    tables = load_tables(spark, folder)
    floors = census_floors(tables.storey_census)
    one = {"validated": "Y", "occupancy": "YES_LONG", "measurement_type": "Messung", "canton": "BE"}
    made = [{**one, "building_id": b, "town_id": t, "measurement_id": b, "concentration": c} for b, t, c in [(1, 1, 50.0), (2, 2, 80.0)]]
    readings = spark.createDataFrame(made, S.READINGS_SCHEMA)
    found = {row.building_id: row.influence for row in SE.building_influence(readings, tables.populations, floors).collect()}
    mean = (107 * 50 + 207 * 80) / 314
    assert found == {1: pytest.approx(mean - 80), 2: pytest.approx(mean - 50)}
    last = SE.building_influence(readings.where("building_id = 1"), tables.populations, floors).collect()
    assert [(row.building_id, row.influence) for row in last] == [(1, None)]


def test_missing_mean_floors_fail_only_for_counted_readings(spark, folder):
    tables = load_tables(spark, folder)
    floors = census_floors(tables.storey_census)
    one = {"validated": "Y", "occupancy": "YES_LONG", "measurement_type": "Messung", "canton": "XX", "building_id": 1, "measurement_id": 1, "concentration": 9.0}
    for job in (SE.rule_effects_on_mean, SE.building_influence, SC.living_floor_estimates):
        with pytest.raises(Exception, match="no mean floor for canton XX"):
            job(spark.createDataFrame([one], S.READINGS_SCHEMA), tables.populations, floors).collect()
        # Two rules exclude this reading, so no calculation counts it.
        spared = spark.createDataFrame([{**one, "validated": "N", "town_id": 99}], S.READINGS_SCHEMA)
        job(spared, tables.populations, floors).collect()


def test_living_means_and_screened_buildings(spark, folder, register):
    living, screened = defaultdict(list), set()
    for row, value, failed in judged(register):
        if not failed:
            living[row.building_id].append(value)
        elif failed <= {"occupied", "floor_range"}:
            screened.add(row.building_id)
    rows = jobs.living_floor_estimates(spark, folder).collect()
    assert {row.building_id for row in rows} == screened and len(rows) == len(screened)
    for row in rows:
        own = living.get(row.building_id)
        assert row.living_mean == (pytest.approx(statistics.fmean(own), rel=1e-12) if own else None)
        assert row.estimate > 0 and (own or not row.held_out)


def test_estimates_beat_canton_means_and_ignore_held_out_readings(spark, data_dir):
    tables = load_tables(spark, str(data_dir / "sf0.01"))
    floors = census_floors(tables.storey_census)
    estimates = SC.living_floor_estimates(tables.readings, tables.populations, floors)
    found = {row.building_id: row for row in estimates.collect()}
    error = SC.held_out_error(estimates).first()
    cantons = {row.building_id: row.canton for row in tables.readings.groupBy("building_id").agg(F.min("canton").alias("canton")).collect()}
    learned = defaultdict(list)
    for row in found.values():
        if row.living_mean and not row.held_out:
            learned[cantons[row.building_id]].append(math.log(row.living_mean))
    plain = [(math.log(r.living_mean) - statistics.fmean(learned[cantons[r.building_id]])) ** 2 for r in found.values() if r.held_out]
    assert error.buildings == len(plain) > 1000
    assert error.squared_log_error < 0.97 * statistics.fmean(plain)
    assert 0.17 < len(plain) / sum(r.living_mean is not None for r in found.values()) < 0.23

    held = spark.createDataFrame([(b,) for b, row in found.items() if row.held_out], "building_id long")
    lived_in = F.col("occupancy").isin("YES_LONG", "YES_SHORT") & F.coalesce(F.col("floor_no").between(0, 20), F.lit(True))
    louder = tables.readings.join(held.withColumn("held", F.lit(True)), "building_id", "left").withColumn(
        "concentration", F.when(F.col("held") & lived_in, F.col("concentration") * 7).otherwise(F.col("concentration"))
    )
    again = SC.living_floor_estimates(louder.drop("held"), tables.populations, floors).collect()
    assert all(row.estimate == pytest.approx(found[row.building_id].estimate, rel=1e-9) for row in again)


def test_few_buildings_and_none(spark, folder):
    tables = load_tables(spark, folder)
    floors = census_floors(tables.storey_census)
    one = {"validated": "Y", "measurement_type": "Messung", "canton": "BE", "measurement_id": 1, "floor_no": None}
    cellar, lived = {**one, "occupancy": "NO", "concentration": 90.0}, {**one, "occupancy": "YES_LONG", "concentration": 40.0}

    def estimates(rows):
        readings = spark.createDataFrame(rows, S.READINGS_SCHEMA)
        return {row.building_id: row for row in SC.living_floor_estimates(readings, tables.populations, floors).collect()}

    assert estimates([]) == {}
    assert estimates([{**cellar, "building_id": 1}, {**lived, "building_id": 2}])[1].estimate is None
    for building in range(12):  # some of these are held out
        found = estimates([{**cellar, "building_id": building}, {**lived, "building_id": building}])[building]
        assert found.estimate == pytest.approx(90.0 if found.held_out else 40.0)


def test_slopes_and_offsets_are_found_again():
    draw = np.random.default_rng(2)
    slopes, offsets = np.array([0.5, 0.1, -0.2, 0.05, 0.3]), {1: 0.4, 2: -0.4}
    moments = {}
    for canton, offset in offsets.items():
        x = draw.normal(1.0, 1.0, (50_000, len(slopes)))
        z = np.column_stack([np.ones(len(x)), x, 2.0 + offset + x @ slopes])
        moments[canton] = z.T @ z
    weights, found = SC.fit_levels(moments)
    assert weights == pytest.approx([2.0, *slopes], abs=2e-3)
    assert found == pytest.approx(offsets, abs=2e-3)


def test_groups_of_a_building_hold_few_sums_for_all_rules(spark, small, capsys):
    jobs.rule_effects_on_mean(spark, small).explain()
    plan = capsys.readouterr().out.splitlines()
    sums = [line.count("partial_") for line in plan if "Aggregate(keys=[building_id" in line]
    assert 0 < max(sums) <= 8
