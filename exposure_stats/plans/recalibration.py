"""The floor coefficient re-estimated from buildings measured on several floors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.operators.eligibility import eligible_measurements
from exposure_stats.plans.estimators import national_mean
from exposure_stats.session import scratch_path


def recalibrate_floor_correction(
    readings: DataFrame, populations: DataFrame, floors: DataFrame
) -> DataFrame:
    """One row: the re-estimated ``coefficient``, its error, and the national mean with 0.19 and with it.

    Log concentrations are regressed on floors within each building, so what sets buildings apart
    plays no part. The standard error lets the readings of a building depend on each other. Only
    three sums per building are kept between the two passes.
    """
    spark = readings.sparkSession
    known = eligible_measurements(readings, populations).where(F.col("floor_no").isNotNull())
    floor, level = F.col("floor_no").cast("double"), F.ln("concentration")
    buildings = known.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("floor_no").alias("lowest"),
        F.max("floor_no").alias("highest"),
        F.regr_sxy(level, floor).alias("sxy"),
        F.regr_sxx(level, floor).alias("sxx"),
    )
    path = scratch_path(spark, "floors-of-buildings")
    buildings.where("lowest < highest").select("readings", "sxy", "sxx").write.parquet(path)
    buildings = spark.read.parquet(path)

    total = buildings.agg(
        F.coalesce(F.sum("readings"), F.lit(0)), F.count(F.lit(1)), F.sum("sxy"), F.sum("sxx")
    ).first()
    n, count, sxy, sxx = total
    coefficient = -sxy / sxx if count else None
    error = None
    if count > 1:
        left = F.col("sxy") + F.lit(coefficient) * F.col("sxx")
        error = math.sqrt(buildings.agg(F.sum(left * left)).first()[0]) / sxx
    result = national_mean(readings, populations, floors).select("national_mean")
    if coefficient is None:
        again = spark.range(1).select(F.lit(None).cast("double").alias("recalibrated_mean"))
    else:
        again = national_mean(readings, populations, floors, coefficient=-coefficient)
        again = again.select(F.col("national_mean").alias("recalibrated_mean"))
    return result.crossJoin(again).select(  # one row each
        F.lit(n).cast("long").alias("readings"),
        F.lit(count).cast("long").alias("buildings"),
        F.lit(coefficient).cast("double").alias("coefficient"),
        F.lit(error).cast("double").alias("standard_error"),
        "national_mean",
        "recalibrated_mean",
    )
