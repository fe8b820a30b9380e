"""The radon map, publishable town means and the yearly index against plain calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_stats import jobs
from exposure_stats.operators.floors import census_floors
from exposure_stats.plans import towns as TW
from exposure_stats.plans import trends as TR
from exposure_stats.plans.estimators import building_means, national_mean
from exposure_stats.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, small):
    t = load_tables(spark, small)
    return t.readings, t.populations, census_floors(t.storey_census)


def pooled(towns: list[tuple[int, int]], least: int) -> set[tuple[int, ...]]:
    """Town ids per published row, one town after the other."""
    lone = [[town] for town in towns if town[1] >= least]
    areas, rest = [], []
    for town in sorted(town for town in towns if town[1] < least):
        rest.append(town)
        if sum(n for _, n in rest) >= least:
            areas.append(rest)
            rest = []
    if rest and areas:
        areas[-1] += rest
    elif rest and lone:
        min(lone, key=lambda row: (row[0][1], row[0][0])).extend(rest)
    return {tuple(sorted(town for town, _ in row)) for row in lone + areas}


@pytest.mark.parametrize(("codes", "least"), [(1, 12), (1000, 5), (1000, 3000)])
def test_publishable_means(spark, tables, monkeypatch, codes, least):
    monkeypatch.setattr(TW, "CODES_AT_ONCE", codes)
    buildings = building_means(*tables).where("town_id is not null").groupBy("town_id").count().collect()
    rows = TW.publishable_town_means(*tables, least=least).collect()
    towns = [tuple(row) for row in buildings]
    complete = sum(n for _, n in towns) >= least
    assert {tuple(row.town_ids) for row in rows} == (pooled(towns, least) if complete else set())
    if complete:
        assert all(row.buildings >= least for row in rows)
        mean = sum(row.population * row.mean for row in rows) / sum(row.population for row in rows)
        assert mean == pytest.approx(national_mean(*tables).first().national_mean, rel=1e-12)


def test_leftover_towns_join_the_smallest_lone_town(spark, tables):
    readings, populations, floors = tables
    counts = building_means(*tables).where("town_id is not null").groupBy("town_id").count().orderBy("count", "town_id")
    towns = [tuple(row) for row in counts.collect()]
    least = towns[0][1] + 1
    # One small town alone cannot fill an area.
    few = [towns[0], *[town for town in towns if town[1] >= least]]
    kept = readings.where(F.col("town_id").isin([town for town, _ in few]))
    rows = TW.publishable_town_means(kept, populations, floors, least=least).collect()
    assert {tuple(row.town_ids) for row in rows} == pooled(few, least)
    assert max(len(row.town_ids) for row in rows) == 2


def likelihood(y: dict[int, list[float]], m: float, v: float, w: float) -> float:
    """Log density of all values, from the full covariance matrix of each town."""
    total = 0.0
    for values in y.values():
        off = np.array(values) - m
        matrix = v * np.ones((len(off), len(off))) + w * np.eye(len(off))
        total -= (np.linalg.slogdet(matrix)[1] + off @ np.linalg.solve(matrix, off)) / 2
    return total


def test_variances_are_the_most_likely():
    draw = np.random.default_rng(5)
    y = {i: list(4 + draw.normal(0, 0.5) + draw.normal(0, 0.8, 1 + i % 6)) for i in range(60)}
    sizes = sorted({len(values) for values in y.values()})
    means = [np.array([np.mean(v) for v in y.values() if len(v) == n]) for n in sizes]
    within = sum(len(v) * np.var(v) for v in y.values())
    columns = [np.array(x, float) for x in (sizes, [len(m) for m in means], [m.mean() for m in means], [len(m) * m.var() for m in means])]
    found = TW.variance_ratio(*columns, within)
    best = likelihood(y, *found)
    for i in range(3):
        for step in (0.99, 1.01):
            assert likelihood(y, *[x * step if i == j else x for j, x in enumerate(found)]) < best


def test_radon_map(spark, tables):
    readings, populations, floors = tables
    first = {row.town_id: row for row in TW.town_radon_map(*tables).collect()}
    assert len(first) == populations.count()
    assert all(0 <= row.share_above <= 1 and row.typical > 0 for row in first.values())
    assert len({row.typical for row in first.values() if not row.buildings}) <= 1
    louder = readings.withColumn("concentration", F.col("concentration") * 3)
    for row in TW.town_radon_map(louder, populations, floors, level=900.0).collect():
        assert row.typical == pytest.approx(3 * first[row.town_id].typical, rel=1e-6)
        assert row.share_above == pytest.approx(first[row.town_id].share_above, rel=1e-5)
    none = TW.town_radon_map(readings.limit(0), populations, floors).collect()
    assert all(tuple(row)[2:] == (0, None, None) for row in none)
    with pytest.raises(Exception, match="no mean floor"):
        TW.town_radon_map(readings, populations, floors.limit(0))


def test_yearly_index_equals_regression_on_dummies(spark):
    draw = np.random.default_rng(3)
    rows = [(int(b), int(y), float(np.exp(draw.normal(4, 1)))) for b, y in zip(draw.integers(0, 40, 150), draw.integers(2000, 2008, 150))]
    rows += [(100, 1990, 50.0), (100, 1991, 70.0), (101, 2003, 10.0), (102, None, 1.0)]  # 1990 and 1991 have no link to 2003
    readings = spark.createDataFrame(rows, "building_id long, year int, corrected double")
    readings = readings.withColumn("end_date", F.make_date("year", F.lit(5), F.lit(1)))
    found = {row.year: row for row in TR.same_building_trend(readings).collect()}
    linked = [row for row in rows if row[1] and row[1] >= 2000]
    years, buildings = sorted({y for _, y, _ in linked}), sorted({b for b, _, _ in linked})
    x = np.zeros((len(linked), len(years) + len(buildings)))
    for i, (b, y, _) in enumerate(linked):
        x[i, years.index(y)] = x[i, len(years) + buildings.index(b)] = 1
    effects = np.linalg.lstsq(x, np.log([value for *_, value in linked]), rcond=None)[0]
    for i, year in enumerate(years):
        assert found[year].radon_index == pytest.approx(math.exp(effects[i] - effects[years.index(2003)]), rel=1e-9)
        assert found[year].readings == sum(y == year for _, y, _ in rows)
        assert found[year].buildings == len({b for b, y, _ in rows if y == year})
    assert found[1990].radon_index is None and found[1991].radon_index is None and len(found) == len(years) + 2
    without = TR.same_building_trend(readings.where("year != 2003")).collect()
    assert without and all(row.radon_index is None for row in without)
    assert TR.same_building_trend(readings.limit(0)).count() == 0


def test_jobs_run_on_odd_rows(spark, odd):
    for job in (jobs.town_radon_map, jobs.publishable_town_means, jobs.same_building_trend):
        assert job(spark, odd).count() >= 0
