"""Ready-to-run jobs over a data folder holding the radon register and its lookup tables.

Each job takes a ``SparkSession`` and the folder, and returns a lazy ``DataFrame`` (a few jobs
that must write files, iterate or check assumptions run Spark actions first). Tables are read
as ``<folder>/<table>.parquet``:

* ``radon_readings``: the reading register (fact table);
* ``town_populations``: current town codes and inhabitants;
* ``storey_census``: building counts by census year, canton and storey count;
* ``canton_floor_2004``: the mean inhabited floor per canton from the 2004 study;
* ``town_merges``: vanished town codes and the code each merged into.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.operators import distribution as D
from exposure_stats.operators import eligibility as E
from exposure_stats.operators import fits as FT
from exposure_stats.operators import floors as FL
from exposure_stats.operators import laws as LW
from exposure_stats.operators import merges as M
from exposure_stats.operators import quality as Q
from exposure_stats.plans import audits as A
from exposure_stats.plans import curation as C
from exposure_stats.plans import estimators as ES
from exposure_stats.plans import recalibration as RC
from exposure_stats.plans import screening as SC
from exposure_stats.plans import sensitivity as SE
from exposure_stats.plans import towns as TW
from exposure_stats.plans import trends as TR
from exposure_stats.session import scratch_path
from exposure_stats.sources import csv as CSV
from exposure_stats.sources.tables import load_tables, table_path
from exposure_stats.streaming import estimators as ST

log = logging.getLogger(__name__)


def _floors(tables, year: int = S.DEFAULT_CENSUS_YEAR) -> DataFrame:
    return FL.census_floors(tables.storey_census, year)


def _corrected(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    t = load_tables(spark, folder)
    eligible = E.eligible_measurements(t.readings, t.populations, cutoff=cutoff)
    return FL.correct_for_floor(eligible, _floors(t))


# Eligibility and its audits -------------------------------------------------------------


def eligible_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the register passing the seven shared eligibility rules."""
    t = load_tables(spark, folder)
    return E.eligible_measurements(t.readings, t.populations)


def superseded_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary readings of buildings measured after remediation."""
    return E.superseded_measurements(load_tables(spark, folder).readings)


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows failing each rule alone (seven rules plus the 2004 cutoff) and their share."""
    t = load_tables(spark, folder)
    return A.rule_impact(t.readings, t.populations)


def rule_impact_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Per canton and rule, raw rows failing the rule alone."""
    t = load_tables(spark, folder)
    return A.rule_impact_by_canton(t.readings, t.populations)


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after eligibility, and the number of unknown town codes."""
    t = load_tables(spark, folder)
    return A.retention_summary(t.readings, t.populations)


def rule_failure_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """How raw rows split over combinations of failed rules."""
    t = load_tables(spark, folder)
    return A.rule_failure_combinations(t.readings, t.populations)


# Profiles and checks --------------------------------------------------------------------


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every register column, in one pass."""
    return Q.null_counts(load_tables(spark, folder).readings)


def column_range(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of the ordered register columns."""
    columns = ["start_date", "end_date", "floor_no", "concentration", "measurement_id"]
    return Q.column_range(load_tables(spark, folder).readings, columns)


def distinct_measured_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null town codes of the register with their raw row counts."""
    return Q.town_reading_counts(load_tables(spark, folder).readings)


def count_zero_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings equal to zero, below zero and NaN."""
    return Q.count_special_readings(load_tables(spark, folder).readings)


def unknown_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Measured town codes without a population row."""
    t = load_tables(spark, folder)
    return Q.unknown_towns(t.readings, t.populations)


def count_unknown_town_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose non-null town code has no population row."""
    t = load_tables(spark, folder)
    return Q.count_unknown_town_rows(t.readings, t.populations)


def duplicate_measurement_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement ids on two or more raw rows: copies and distinct variants."""
    return Q.duplicate_ids(load_tables(spark, folder).readings, "measurement_id")


def approx_distinct_buildings_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buildings and exact row count per measured town."""
    readings = load_tables(spark, folder).readings
    return Q.distinct_by(readings, "town_id", "building_id").select(
        "town_id",
        F.col("distinct_values").alias("buildings"),
        F.col("rows").alias("readings"),
    )


def check_table_contract(spark: SparkSession, folder: str, expected_rows=None) -> DataFrame:
    """Row count, required non-null columns and key uniqueness of each input table."""
    t = load_tables(spark, folder)
    expected_rows = expected_rows or {}
    checks = [
        Q.table_contract(
            "radon_readings",
            t.readings,
            ["canton", "building_id", "measurement_id"],
            ["measurement_id"],
            expected_rows.get("radon_readings"),
        ),
        Q.table_contract(
            "town_populations",
            t.population_table,
            ["town_code", "population"],
            ["town_code"],
            expected_rows.get("town_populations"),
        ),
        Q.table_contract(
            "storey_census",
            t.storey_census,
            ["census_year", "canton_full_name", "storey_label", "buildings"],
            [],
            expected_rows.get("storey_census"),
        ),
        Q.table_contract(
            "canton_floor_2004",
            t.floor_2004,
            ["canton", "mean_floor"],
            [],
            expected_rows.get("canton_floor_2004"),
        ),
    ]
    out = checks[0]
    for frame in checks[1:]:
        out = out.unionByName(frame)
    return out


def check_never_null(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows with a null in a column the estimators rely on."""
    return Q.check_never_null(eligible_measurements(spark, folder), list(S.ESTIMATOR_COLUMNS))


def check_towns_known(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct town codes of eligible rows without a population row."""
    t = load_tables(spark, folder)
    return Q.check_towns_known(E.eligible_measurements(t.readings, t.populations), t.populations)


# Floors ---------------------------------------------------------------------------------


def mean_inhabited_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean inhabited floor per census year and canton."""
    return FL.mean_inhabited_floor(load_tables(spark, folder).storey_census)


def compare_floor_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Each canton's mean floor from 2004, 2009 and 2020 side by side."""
    t = load_tables(spark, folder)
    return FL.compare_floor_vintages(t.floor_2004, t.storey_census)


def correct_for_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible readings corrected to their canton's 2020 mean inhabited floor."""
    return _corrected(spark, folder)


def write_mean_floors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the 2020 mean floors as one headed CSV file and read the lines back.

    Without ``target`` the file goes to a fresh folder under the shared checkpoint folder.
    """
    target = target or scratch_path(spark, "mean-floors")
    floors = _floors(load_tables(spark, folder))
    CSV.write_mean_floors(floors, target)
    return CSV.read_mean_floor_file(spark, target)


def curate_register(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the curated register as two tables, usable rows and rows set aside, and read both back.

    Without ``target`` they go to a fresh folder under the shared checkpoint folder.
    """
    t = load_tables(spark, folder)
    curated = C.curated_readings(t.readings, t.populations, _floors(t), t.town_merges)
    return spark.read.parquet(*C.write_curated(curated, target or scratch_path(spark, "curated")))


# Population-weighted means --------------------------------------------------------------


def national_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted mean of town means of building means (2020 floors)."""
    t = load_tables(spark, folder)
    return ES.national_mean(t.readings, t.populations, _floors(t))


def national_mean_historical(spark: SparkSession, folder: str) -> DataFrame:
    """The 2004 method: readings ending before 2004 and the 2004 mean floors."""
    t = load_tables(spark, folder)
    return ES.national_mean_historical(t.readings, t.populations, t.floor_2004)


def national_mean_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Standard error and 95% interval of the national mean."""
    t = load_tables(spark, folder)
    return ES.national_mean_uncertainty(t.readings, t.populations, _floors(t))


def mean_change_since_2004(spark: SparkSession, folder: str) -> DataFrame:
    """What each town contributes to the change of the national mean since the 2004 method."""
    t = load_tables(spark, folder)
    return ES.mean_change_since_2004(t.readings, t.populations, _floors(t), t.floor_2004)


def town_radon_map(spark: SparkSession, folder: str) -> DataFrame:
    """Typical building level and share of buildings above 300 Bq/m3 for every town, measured or not."""
    t = load_tables(spark, folder)
    return TW.town_radon_map(t.readings, t.populations, _floors(t))


def publishable_town_means(spark: SparkSession, folder: str) -> DataFrame:
    """Town means in which every row covers at least five measured buildings."""
    t = load_tables(spark, folder)
    return TW.publishable_town_means(t.readings, t.populations, _floors(t))


def same_building_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly radon index from buildings measured in several years; 2003 is 1."""
    return TR.same_building_trend(_corrected(spark, folder))


def rule_effects_on_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The national mean without each eligibility rule in turn."""
    t = load_tables(spark, folder)
    return SE.rule_effects_on_mean(t.readings, t.populations, _floors(t))


def building_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each building moves the national mean, to find readings worth checking again."""
    t = load_tables(spark, folder)
    return SE.building_influence(t.readings, t.populations, _floors(t))


def living_floor_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Living-floor levels to expect in buildings measured in cellars or unused rooms."""
    t = load_tables(spark, folder)
    return SC.living_floor_estimates(t.readings, t.populations, _floors(t))


def recalibrate_floor_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The floor coefficient estimated anew, and what it does to the national mean."""
    t = load_tables(spark, folder)
    return RC.recalibrate_floor_correction(t.readings, t.populations, _floors(t))


def resident_weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The national mean with buildings weighted by their residents."""
    t = load_tables(spark, folder)
    residents = spark.read.parquet(table_path(folder, "building_residents"))
    return ES.resident_weighted_mean(t.readings, t.populations, _floors(t), residents)


def national_mean_checked(spark: SparkSession, folder: str) -> DataFrame:
    """The national mean after logging the rule audits and checking its assumptions.

    The audits are logged as warnings, which Python shows without any set-up.

    Fails with an error naming the failed check when eligible rows hold a null in a column
    the estimator relies on, or a town without a population row.
    """
    t = load_tables(spark, folder)
    # One pass gives both the per-rule failures and the retention counts.
    totals = A.rule_totals(t.readings, t.populations).first()
    for rule in (*S.RULE_ORDER, S.CUTOFF_RULE):
        share = totals[rule] / totals["total_rows"] if totals["total_rows"] else None
        log.warning("rule %s: %d rows fail (share %s)", rule, totals[rule], share)
    log.warning(
        "rows: %d before eligibility, %d after, %d removed; %d unknown town codes",
        totals["total_rows"], totals["eligible_rows"],
        totals["total_rows"] - totals["eligible_rows"], totals["unknown_towns"],
    )
    eligible = E.eligible_measurements(t.readings, t.populations)
    checks = Q.assumption_checks(eligible, t.populations, list(S.ESTIMATOR_COLUMNS)).first()
    failed = [name for name in ("never_null", "towns_known") if not checks[name]]
    if failed:
        raise Q.AssumptionError(
            f"assumption check failed: {', '.join(failed)} "
            f"({checks['null_rows']} eligible rows with a null in "
            f"{', '.join(S.ESTIMATOR_COLUMNS)}; {checks['unknown_towns']} unknown towns)"
        )
    return ES.national_mean(t.readings, t.populations, _floors(t))


def national_mean_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """The population-weighted mean computed separately per canton."""
    t = load_tables(spark, folder)
    return ES.national_mean_by_canton(t.readings, t.populations, _floors(t))


def national_mean_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """National mean with 2020 floors, with 2009 floors, and by the 2004 method."""
    t = load_tables(spark, folder)
    return ES.national_mean_comparison(
        t.readings, t.populations, _floors(t, 2020), _floors(t, 2009), t.floor_2004
    )


def floor_vintage_effect_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Per canton, the 2009 and 2020 mean floors and the canton mean under each."""
    t = load_tables(spark, folder)
    return ES.floor_vintage_effect_by_canton(t.readings, t.populations, _floors(t, 2009), _floors(t, 2020))


def national_mean_building_max(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean with each building represented by its highest corrected reading."""
    t = load_tables(spark, folder)
    return ES.national_mean(t.readings, t.populations, _floors(t), statistic="max")


def national_mean_building_geomean(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean with each building represented by the geometric mean of its readings."""
    t = load_tables(spark, folder)
    return ES.national_mean(t.readings, t.populations, _floors(t), statistic="geomean")


def national_mean_ground_floor_only(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean over eligible ground-floor readings only."""
    t = load_tables(spark, folder)
    return ES.national_mean_ground_floor_only(t.readings, t.populations, _floors(t))


def reference_level_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted share of buildings above the 300 Bq/m3 reference level."""
    t = load_tables(spark, folder)
    return ES.reference_level_exceedance(t.readings, t.populations, _floors(t))


def town_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Per town, buildings above the 300 Bq/m3 reference level and their share."""
    t = load_tables(spark, folder)
    return ES.town_exceedance(t.readings, t.populations, _floors(t))


def building_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean corrected reading per (building, town)."""
    t = load_tables(spark, folder)
    return ES.building_means(t.readings, t.populations, _floors(t))


def town_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of building means per town."""
    t = load_tables(spark, folder)
    return ES.town_means(t.readings, t.populations, _floors(t))


def covered_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population of the towns that keep at least one eligible reading."""
    t = load_tables(spark, folder)
    return ES.covered_population(t.readings, t.populations, _floors(t))


def town_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per town: population, raw and eligible readings, buildings and town mean."""
    t = load_tables(spark, folder)
    return ES.town_summary(t.readings, t.populations, _floors(t))


def remediation_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading before and after remediation for remediated buildings."""
    return E.remediation_effect(load_tables(spark, folder).readings)


def remediation_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Per canton, remediated buildings and readings before and after remediation."""
    return E.remediation_by_canton(load_tables(spark, folder).readings)


# Town merges ----------------------------------------------------------------------------


def resolve_town_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Final current town of every vanished town code."""
    return M.resolve_town_merges(load_tables(spark, folder).town_merges)


def national_mean_with_merged_towns(spark: SparkSession, folder: str) -> DataFrame:
    """National mean after moving readings of merged-away towns onto their current town."""
    t = load_tables(spark, folder)
    return ES.national_mean_with_merged_towns(t.readings, t.populations, _floors(t), t.town_merges)


def unknown_towns_after_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Town codes still without a population row after merge chains are resolved."""
    t = load_tables(spark, folder)
    remapped = M.remap_towns(t.readings, M.resolve_town_merges(t.town_merges))
    return Q.unknown_towns(remapped, t.populations)


# Distribution of corrected readings -----------------------------------------------------


def lognormal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal fit, geometric mean and deviation, and one-sigma coverage."""
    return D.lognormal_summary(D.log_concentrations(_corrected(spark, folder)))


def lognormal_summary_historical(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal fit of readings ending before 2004, with the 2020 floors."""
    return D.lognormal_summary(D.log_concentrations(_corrected(spark, folder, cutoff=S.CUTOFF_2004)))


def lognormal_fit_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal fit and one-sigma coverage per canton."""
    logs = D.log_concentrations(_corrected(spark, folder), keep=("canton",))
    return D.lognormal_summary(logs, by=("canton",))


def lognormal_summary_by_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal fit of corrected readings per floor group: ``0``, ``1``, ``2+`` and
    ``unknown`` (null floor). With a sound floor model the groups share one log mean."""
    corrected = _corrected(spark, folder)
    floor = F.col("floor_no")
    group = (
        F.when(floor.isNull(), F.lit("unknown"))
        .when(floor >= 2, F.lit("2+"))
        .otherwise(floor.cast("string"))
    )
    logs = D.log_concentrations(corrected.withColumn("floor_group", group), keep=("floor_group",))
    return D.lognormal_summary(logs, by=("floor_group",))


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of log10 corrected readings in the 88 bins of width 1/8 over [-1, 10)."""
    return D.log_histogram(D.log_concentrations(_corrected(spark, folder)))


def fitted_density(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted normal density of the logs at the 88 left bin edges."""
    return D.fitted_density(D.lognormal_fit(D.log_concentrations(_corrected(spark, folder))))


def qq_normal_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted log10 corrected readings against the fitted normal quantiles."""
    return D.qq_normal_logs(D.log_concentrations(_corrected(spark, folder)))


def fit_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood Pareto law of corrected readings."""
    return FT.fit_pareto(_corrected(spark, folder))


def fit_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood gamma law of corrected readings."""
    return FT.fit_gamma(_corrected(spark, folder))


def fit_student_t_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood Student t law of log10 corrected readings."""
    return FT.fit_student_t(D.log_concentrations(_corrected(spark, folder)))


def compare_distribution_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal, Pareto, gamma and Student t laws of corrected readings, ranked by Akaike's criterion."""
    return LW.compare_laws(_corrected(spark, folder))


def qq_other_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted corrected readings against fitted Pareto, gamma and Student t quantiles."""
    return LW.qq_other_laws(_corrected(spark, folder))


def approx_concentration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of corrected readings."""
    return FT.approx_quantiles(_corrected(spark, folder))


# Streams --------------------------------------------------------------------------------


def streaming_national_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The national mean kept current while the register is read as a stream of files.

    Runs the stream until every file present has been processed and returns the result
    over the stream's state. State and output live under the shared checkpoint folder.
    """
    t = load_tables(spark, folder)
    state = scratch_path(spark, "stream-national-mean")
    ST.run_value_stream(
        spark, table_path(folder, "radon_readings"), _floors(t), state
    )
    return ST.national_mean_from_state(spark, state, t.populations)


def streaming_lognormal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The log-normal fit and its coverage kept current while the register is read as a stream."""
    t = load_tables(spark, folder)
    state = scratch_path(spark, "stream-lognormal-summary")
    ST.run_reading_stream(spark, table_path(folder, "radon_readings"), _floors(t), state)
    return ST.lognormal_summary_from_state(spark, state, t.populations)


def streaming_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rule failure counts kept current while the register is read as a stream."""
    t = load_tables(spark, folder)
    state = scratch_path(spark, "stream-rule-impact")
    ST.run_rule_stream(spark, table_path(folder, "radon_readings"), state)
    return ST.rule_impact_from_state(spark, state, t.populations)
