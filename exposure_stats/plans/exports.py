"""Both estimates from the raw CSV exports, for users who have no tables yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.operators import distribution as D
from exposure_stats.operators.eligibility import eligible_measurements
from exposure_stats.operators.floors import census_floors, correct_for_floor
from exposure_stats.plans.estimators import national_mean
from exposure_stats.session import scratch_path
from exposure_stats.sources import csv as CSV


def estimates_from_exports(
    spark: SparkSession,
    register: str | list[str],
    population_sheets: str | list[str],
    census_sheet: str | list[str],
    year: int = S.DEFAULT_CENSUS_YEAR,
) -> DataFrame:
    """Prepare the exports and return the national mean and the log-normal fit in one row.

    The prepared files are written to the shared checkpoint folder and both estimates read them. The
    register, by far the largest, is compressed there.
    """
    base = scratch_path(spark, "prepared-exports")
    CSV.prepare_measurements(spark, register, f"{base}/register", compression="gzip")
    CSV.prepare_populations(spark, population_sheets, f"{base}/populations")
    CSV.prepare_storey_census(spark, census_sheet, f"{base}/census-{year}", year)
    readings = CSV.read_measurements(spark, f"{base}/register")
    populations = CSV.read_populations(spark, f"{base}/populations")
    census = CSV.read_storey_census(spark, f"{base}/census-{{year}}", year)
    census = census.withColumnRenamed("canton_name", "canton_full_name")
    floors = census_floors(census.withColumn("census_year", F.lit(year)), year)
    corrected = correct_for_floor(eligible_measurements(readings, populations), floors)
    summary = D.lognormal_summary(D.log_concentrations(corrected))
    return national_mean(readings, populations, floors).crossJoin(summary)  # one row each
