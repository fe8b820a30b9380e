"""Known answers on the 16-reading edge register (values computed by hand)."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from exposure_stats import jobs
from tests.edge_tables import EDGE_READINGS, write_edge_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def approx(value, rel=1e-6):
    return pytest.approx(value, rel=rel)


def test_rule_failures(spark, edge):
    failed = {r["rule"]: r["failed"] for r in jobs.rule_impact(spark, edge).collect()}
    assert failed == {
        "validated": 2, "occupied": 2, "measured": 1, "known_town": 1, "floor_range": 2,
        "not_superseded": 2, "positive": 2, "before_cutoff": 2,
    }


def test_rule_failure_combinations_add_up(spark, edge):
    combos = jobs.rule_failure_combinations(spark, edge).collect()
    assert sum(r["readings"] for r in combos) == len(EDGE_READINGS)
    kept = [r["readings"] for r in combos if r["failed_rules"] == []]
    assert kept == [6]
    by_rules = {tuple(r["failed_rules"]): r["readings"] for r in combos}
    assert by_rules[("validated", "occupied")] == 1


def test_eligible_and_corrected_values(spark, edge):
    rows = jobs.correct_for_floor(spark, edge).collect()
    corrected = {r["measurement_id"]: r["corrected"] for r in rows}
    assert set(corrected) == {1, 2, 3, 5, 6, 15}
    assert corrected[1] == approx(82.695913)
    assert corrected[2] == approx(200.0)
    assert corrected[3] == 1000.0
    assert corrected[5] == approx(80.0)
    assert corrected[6] == approx(61.138830)
    assert corrected[15] == approx(60.0)


def test_building_and_town_means(spark, edge):
    buildings = {r["building_id"]: r["building_mean"] for r in jobs.building_means(spark, edge).collect()}
    assert buildings == {10: approx(141.347957), 11: 1000.0, 20: approx(70.569415), 40: approx(60.0)}
    towns = {r["town_id"]: r["town_mean"] for r in jobs.town_means(spark, edge).collect()}
    assert towns == {1: approx(570.673978), 2: approx(70.569415), None: approx(60.0)}


def test_national_mean(spark, edge):
    row = jobs.national_mean(spark, edge).first()
    assert row["national_mean"] == approx(195.595556)
    assert row["covered_population"] == 4000


def test_national_mean_historical(spark, edge):
    row = jobs.national_mean_historical(spark, edge).first()
    assert row["national_mean"] == approx(181.191112)


def test_lognormal_summary(spark, edge):
    row = jobs.lognormal_summary(spark, edge).first()
    assert row["n"] == 6
    assert row["mu"] == approx(2.114345)
    assert row["sigma"] == approx(0.432675)
    assert row["geometric_mean"] == approx(130.120403)
    assert row["geometric_stddev"] == approx(2.708166)
    assert row["within_one_sigma"] == 5
    assert row["coverage"] == approx(5 / 6)


def test_lognormal_summary_historical(spark, edge):
    row = jobs.lognormal_summary_historical(spark, edge).first()
    assert (row["n"], row["within_one_sigma"]) == (4, 3)
    assert row["mu"] == approx(2.120488)
    assert row["sigma"] == approx(0.510788)


def test_histogram_uses_quotient_of_logs(spark, edge):
    bins = {r["bin"]: r["readings"] for r in jobs.log_histogram(spark, edge).collect()}
    assert len(bins) == 88
    assert {b: n for b, n in bins.items() if n} == {22: 2, 23: 2, 26: 1, 31: 1}


def test_fitted_density_peaks_near_mu(spark, edge):
    rows = jobs.fitted_density(spark, edge).orderBy("bin").collect()
    assert len(rows) == 88
    best = max(rows, key=lambda r: r["density"])
    assert abs(best["x"] - 2.114345) <= 0.0625
    sigma = 0.432675
    assert best["density"] <= 1 / (sigma * math.sqrt(2 * math.pi)) + 1e-9


def test_superseded_by_invalid_after_remediation_row(spark, edge):
    rows = {(r["measurement_id"], r["building_id"]) for r in
            jobs.superseded_measurements(spark, edge).collect()}
    assert rows == {(4, 20), (7, 21)}


def test_unknown_canton_fails(spark, tmp_path):
    rows = EDGE_READINGS + [(17, "XX", 1, 50, "Messung", None, "YES_LONG", 0, 10.0, "Y")]
    folder = write_edge_tables(spark, str(tmp_path), rows)
    with pytest.raises(PySparkException, match="no mean floor for canton XX"):
        jobs.national_mean(spark, folder).collect()
    with pytest.raises(PySparkException, match="no mean floor for canton XX"):
        jobs.correct_for_floor(spark, folder).select(F.col("corrected")).collect()


def test_unknown_canton_with_null_floor_fails(spark, tmp_path):
    rows = EDGE_READINGS + [(17, "XX", 1, 50, "Messung", None, "YES_LONG", None, 10.0, "Y")]
    folder = write_edge_tables(spark, str(tmp_path), rows)
    with pytest.raises(PySparkException, match="no mean floor for canton XX"):
        jobs.lognormal_summary(spark, folder).collect()


def test_unknown_census_name_fails(spark, tmp_path):
    folder = write_edge_tables(spark, str(tmp_path))
    census = spark.read.parquet(f"{folder}/storey_census.parquet")
    extra = spark.createDataFrame([(2020, "Bern", "1 ét.", 1)], census.schema)
    census.unionByName(extra).write.parquet(f"{folder}/census2.parquet")
    from exposure_stats.operators.floors import mean_inhabited_floor

    with pytest.raises(PySparkException, match="unknown canton name: Bern"):
        mean_inhabited_floor(spark.read.parquet(f"{folder}/census2.parquet")).collect()


def test_checked_mean_equals_mean_when_checks_pass(spark, tmp_path):
    rows = [r for r in EDGE_READINGS if r[0] != 15]
    folder = write_edge_tables(spark, str(tmp_path), rows)
    checked = jobs.national_mean_checked(spark, folder).first()
    plain = jobs.national_mean(spark, folder).first()
    assert tuple(checked) == tuple(plain)


def test_table_contract_with_expected_rows(spark, edge):
    rows = jobs.check_table_contract(spark, edge, {"radon_readings": 16, "town_populations": 4})
    result = {(r["table_name"], r["check_name"]): (r["expected"], r["actual"], r["passed"]) for r in rows.collect()}
    assert result[("radon_readings", "rows")] == (16, 16, True)
    assert result[("town_populations", "rows")] == (4, 3, False)
    assert result[("storey_census", "rows")] == (None, 4, True)
    assert result[("radon_readings", "unique:measurement_id")] == (0, 0, True)
    assert all(passed is not None for _, _, passed in result.values())
