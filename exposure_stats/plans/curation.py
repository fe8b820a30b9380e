"""The analysis table: the raw register with repeats merged, towns recoded and reasons attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.operators.eligibility import (
    attach_known_towns,
    remediated_buildings,
    rule_columns,
    superseded_measurements,
)
from exposure_stats.operators.floors import attach_mean_floor, corrected_value, missing_floor_error
from exposure_stats.operators.merges import remap_towns, resolve_town_merges
from exposure_stats.session import scratch_path

#: Reported for rows whose measurement id another row has, too.
REUSED_ID = "reused_id"
#: Rows of one measurement id from which they are not brought together in one task.
FREQUENT_ID = 100_000


def curated_readings(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, town_merges: DataFrame
) -> DataFrame:
    """One row per distinct register row: its columns, ``copies``, ``problems`` and ``corrected``.

    ``problems`` names the failed eligibility rules in their order, judged with current town codes,
    and ``reused_id``. ``corrected`` is set where there are none; a canton without a mean floor then
    fails the job.
    """
    columns = list(S.READING_COLUMNS)
    rows = remap_towns(distinct_readings(readings), resolve_town_merges(town_merges))
    judged = attach_mean_floor(attach_known_towns(rows, populations), floors)
    failed = [F.when(~kept, F.lit(name)) for name, kept in rule_columns().items()]
    problems = F.array_compact(F.array(*failed, F.when(F.col("_reused"), F.lit(REUSED_ID))))
    judged = judged.withColumn("problems", problems)
    value = F.when(F.col("mean_floor").isNull(), missing_floor_error()).otherwise(corrected_value())
    return judged.select(
        *columns,
        "copies",
        "problems",
        F.when(F.size("problems") == 0, value).cast("double").alias("corrected"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Distinct register rows with ``copies``, ``_reused`` (another one has the id) and ``_remediated``.

    ``_remediated`` is only set for ordinary readings. Whole rows are moved once, to the others of
    their measurement id; what is known of buildings follows them there. Rows of an id that very many
    have, or of none, are merged and looked up apart, so that they are spread over tasks.
    """
    columns = list(S.READING_COLUMNS)
    frequent = readings.groupBy("measurement_id").count().where(F.col("count") > FREQUENT_ID)
    # Few by construction: each of them stands for many rows.
    frequent = F.broadcast(frequent.select("measurement_id", F.lit(True).alias("_frequent")))
    marked = readings.join(frequent, "measurement_id", "left")
    apart = F.col("_frequent").isNotNull() | F.col("measurement_id").isNull()
    copies = F.count(F.lit(1)).alias("copies")

    usual = marked.where(~apart).select(*columns).repartition("measurement_id").groupBy(*columns).agg(copies)
    same_id = Window.partitionBy("measurement_id")
    usual = usual.withColumn("_reused", F.count(F.lit(1)).over(same_id) > 1)
    superseded = superseded_measurements(readings).where("measurement_id is not null")
    superseded = superseded.join(frequent, "measurement_id", "left_anti").groupBy("measurement_id")
    superseded = superseded.agg(F.collect_set("building_id").alias("_buildings"))
    remediated = F.coalesce(F.array_contains("_buildings", F.col("building_id")), F.lit(False))
    usual = usual.join(superseded, "measurement_id", "left").withColumn("_remediated", remediated)

    others = marked.where(apart).select(*columns).groupBy(*columns).agg(copies)
    reused = others.groupBy("measurement_id").count().where(F.col("count") > 1)
    reused = F.broadcast(reused.select("measurement_id", F.lit(True).alias("_reused")))
    buildings = remediated_buildings(readings).withColumn("_remediated", F.lit(True))
    others = others.join(reused, "measurement_id", "left").join(buildings, "building_id", "left")
    others = others.fillna(False, ["_reused", "_remediated"])
    return usual.drop("_buildings").unionByName(others)


def write_curated(curated: DataFrame, target: str) -> tuple[str, str]:
    """Write the rows without and with problems as two parquet tables; returns their paths.

    The rows are stored once in the shared folder before, so that they are judged only once.
    """
    path = scratch_path(curated.sparkSession, "curated-readings")
    curated.write.parquet(path)
    curated = curated.sparkSession.read.parquet(path)
    usable, set_aside = f"{target}/readings", f"{target}/set_aside"
    curated.where(F.size("problems") == 0).write.parquet(usable)
    curated.where(F.size("problems") > 0).write.parquet(set_aside)
    return usable, set_aside
