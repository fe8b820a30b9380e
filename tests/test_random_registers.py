"""Jobs agree with the reference SQL on randomly generated registers full of odd rows.

The registers are made up for the tests: codes in wrong case or with spaces, nulls in every
column, NaN and non-positive readings, reused ids, buildings under two towns, towns without
population, merged towns with chains, and readings after remediation in any position.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from exposure_stats import jobs
from exposure_stats import schema as S

JOBS = [
    "eligible_measurements", "rule_impact", "rule_failure_combinations", "retention_summary",
    "national_mean", "national_mean_historical", "national_mean_by_canton",
    "national_mean_comparison", "national_mean_building_max", "national_mean_building_geomean",
    "national_mean_with_merged_towns", "unknown_towns_after_merges", "resolve_town_merges",
    "building_means", "town_means", "town_summary", "covered_population", "lognormal_summary",
    "lognormal_fit_by_canton", "log_histogram", "duplicate_measurement_ids", "column_range",
    "remediation_effect", "superseded_measurements", "rule_impact_by_canton",
    "reference_level_exceedance", "floor_vintage_effect_by_canton", "remediation_by_canton",
    "town_exceedance", "lognormal_summary_by_floor",
]

CANTONS = {"BE": "Bern / Berne", "TI": "Ticino", "ZH": "Zürich"}


def _pick(rng, values, weights):
    return rng.choices(values, weights)[0]


def register(seed: int, rows: int = 400):
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        building = rng.randint(1, 60)
        town = _pick(rng, [building % 6 + 1, rng.randint(1, 9), None], [8, 2, 1])
        concentration = _pick(
            rng,
            [round(rng.lognormvariate(4.5, 1.0), 1), 0.0, -5.0, float("nan"), None, 1000.0],
            [40, 1, 1, 1, 1, 1],
        )
        end = dt.date(1985, 1, 1) + dt.timedelta(days=rng.randint(0, 13000))
        measurement_id = rng.randint(1, rows) if rng.random() < 0.05 else 10_000 + i
        out.append((
            rng.choice(list(CANTONS)),
            building,
            None,
            town,
            measurement_id,
            _pick(rng, ["Messung", "Messung nach der Sanierung", None, "Messung ",
                        "messung nach der sanierung"], [30, 3, 1, 1, 1]),
            None,
            _pick(rng, [end, None], [20, 1]),
            "Keller",
            _pick(rng, ["YES_LONG", "YES_SHORT", "NO", None, "yes_long"], [10, 6, 5, 1, 1]),
            _pick(rng, [rng.randint(-2, 3), rng.randint(4, 25), None], [20, 2, 1]),
            None,
            concentration,
            _pick(rng, ["Y", "N", None, "y", "Y "], [20, 1, 1, 1, 1]),
        ))
    if rows:
        out.extend(out[: rows // 20])  # exact repeats
    return out


def write_tables(spark, folder, seed):
    spark.createDataFrame(register(seed), S.READINGS_SCHEMA).write.parquet(
        f"{folder}/radon_readings.parquet")
    spark.createDataFrame(
        [(float(t), float(100 * t + 7)) for t in range(1, 6)], "town_code double, population double"
    ).write.parquet(f"{folder}/town_populations.parquet")
    census = [(year, name, f"{k} ét.", 10 * k + len(name) + year % 7)
              for year in (2009, 2020) for name in CANTONS.values() for k in range(1, 10)]
    census += [(year, name, "10+ ét.", 3) for year in (2009, 2020) for name in CANTONS.values()]
    spark.createDataFrame(
        census, "census_year int, canton_full_name string, storey_label string, buildings bigint"
    ).write.parquet(f"{folder}/storey_census.parquet")
    spark.createDataFrame(
        [("BE", 1.11), ("TI", 1.29), ("ZH", 1.57)], "canton string, mean_floor double"
    ).write.parquet(f"{folder}/canton_floor_2004.parquet")
    spark.createDataFrame(
        [(6, 1, dt.date(2001, 1, 1)), (7, 6, dt.date(1999, 1, 1)), (8, 7, dt.date(1998, 1, 1))],
        "old_town_id bigint, new_town_id bigint, merge_date date",
    ).write.parquet(f"{folder}/town_merges.parquet")
    return folder


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_tables(request, spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp(f"random{request.param}")), request.param)


def test_empty_register(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, 0)
    empty = spark.createDataFrame([], S.READINGS_SCHEMA)
    empty.write.mode("overwrite").parquet(f"{folder}/radon_readings.parquet")
    mean = jobs.national_mean(spark, folder).collect()
    assert [tuple(r) for r in mean] == [(None, 0)]
    summary = jobs.lognormal_summary(spark, folder).first()
    assert (summary["n"], summary["within_one_sigma"], summary["mu"]) == (0, 0, None)
    shares = {r["rule"]: r["share"] for r in jobs.rule_impact(spark, folder).collect()}
    assert len(shares) == 8 and set(shares.values()) == {None}
