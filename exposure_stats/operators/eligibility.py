"""Eligibility of readings: the remediation flag, the seven shared rules and their audits.

Two of the rules look beyond the row:

* ``known_town``: the town has a population row (a lookup on ``town_id``);
* ``not_superseded``: an ordinary reading is dropped when its building has, anywhere in the raw
  register (any date, valid or not), a reading taken after remediation.

Both are decided on the raw table before any other rule. Row-level outputs attach them with
two left joins against key sets (buildings measured after remediation, built by a partial
aggregation; town codes). Spark broadcasts a key set when its size is below the broadcast
threshold; otherwise the join shuffles on the key and adaptive execution splits the partition
of a hot building or town.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions import rules as R


def remediated_buildings(readings: DataFrame) -> DataFrame:
    """Distinct ``building_id`` of buildings with a reading typed after remediation."""
    return readings.where(R.is_after_remediation()).select("building_id").distinct()


def known_town_ids(populations: DataFrame) -> DataFrame:
    """Distinct non-null ``town_id`` of the population table."""
    return populations.where(F.col("town_id").isNotNull()).select("town_id").distinct()


def superseded_measurements(readings: DataFrame) -> DataFrame:
    """(measurement_id, building_id) of ordinary readings in remediated buildings.

    Dates, validity and readings play no part. One row per distinct pair.
    """
    remediated = remediated_buildings(readings)
    return (
        readings.where(R.is_ordinary())
        .select("measurement_id", "building_id")
        .join(remediated, "building_id", "left_semi")
        .distinct()
        .select("measurement_id", "building_id")
    )


def attach_lookups(readings: DataFrame, populations: DataFrame) -> DataFrame:
    """Add never-null ``_town_known`` and ``_remediated`` flags to every raw row."""
    remediated = remediated_buildings(readings).withColumn("_remediated", F.lit(True))
    flagged = readings.join(remediated, "building_id", "left")
    flagged = flagged.withColumn("_remediated", F.coalesce(F.col("_remediated"), F.lit(False)))
    return attach_known_towns(flagged, populations)


def attach_known_towns(readings: DataFrame, populations: DataFrame) -> DataFrame:
    """Add a never-null ``_town_known`` flag to every row."""
    towns = known_town_ids(populations).withColumn("_town_known", F.lit(True))
    return readings.join(towns, "town_id", "left").withColumn(
        "_town_known", F.coalesce(F.col("_town_known"), F.lit(False))
    )


def rule_columns(cutoff: _dt.date | None = None) -> dict[str, Column]:
    """All rules in report order over a frame from :func:`attach_lookups`."""
    local = R.row_local_rules(cutoff)
    ordered = {
        "validated": local["validated"],
        "occupied": local["occupied"],
        "measured": local["measured"],
        "known_town": R.known_town(F.col("_town_known")),
        "floor_range": local["floor_range"],
        "not_superseded": R.not_superseded(F.col("_remediated")),
        "positive": local["positive"],
    }
    if cutoff is not None:
        ordered[S.CUTOFF_RULE] = local[S.CUTOFF_RULE]
    return ordered


def eligible_measurements(
    readings: DataFrame,
    populations: DataFrame,
    cutoff: _dt.date | None = None,
    extra_rules: dict[str, Column] | None = None,
) -> DataFrame:
    """Rows passing the seven rules (plus the cutoff and any extra named rules), 14 columns.

    Repeated rows stay repeated. ``extra_rules`` are boolean columns over the register
    columns (for instance a room-type rule); a null result drops the row.
    """
    flagged = attach_lookups(readings, populations)
    rules = list(rule_columns(cutoff).values())
    rules += [F.coalesce(rule, F.lit(False)) for rule in (extra_rules or {}).values()]
    return flagged.where(R.all_of(rules)).select(*S.READING_COLUMNS)


def remediation_effect(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per remediated building: count and mean reading before and after remediation.

    Only validated readings above 0 (not NaN) count; dates and floors play no part. One row
    per building (and ``by`` group) with at least one such ordinary and one such
    after-remediation reading.
    """
    usable = readings.where(R.validated() & F.coalesce(
        (F.col("concentration") > 0) & ~F.isnan("concentration"), F.lit(False)
    ))
    c = F.col("concentration")
    ordinary, after = R.is_ordinary(), R.is_after_remediation()
    per_building = usable.groupBy(*by, "building_id").agg(
        F.count_if(ordinary).alias("ordinary_readings"),
        F.count_if(after).alias("after_readings"),
        F.avg(F.when(ordinary, c)).alias("ordinary_mean"),
        F.avg(F.when(after, c)).alias("after_mean"),
    )
    return per_building.where(
        (F.col("ordinary_readings") > 0) & (F.col("after_readings") > 0)
    ).select(
        *by,
        "building_id",
        F.col("ordinary_readings").cast("long"),
        F.col("after_readings").cast("long"),
        "ordinary_mean",
        "after_mean",
        (F.col("after_mean") / F.col("ordinary_mean")).alias("ratio"),
    )


def remediation_by_canton(readings: DataFrame) -> DataFrame:
    """Per canton: remediated buildings and the effect of remediation on their readings.

    Buildings are taken within each canton of their readings (see :func:`remediation_effect`).
    ``ordinary_mean`` and ``after_mean`` pool the canton's readings of those buildings;
    ``ratio`` is their quotient and ``mean_building_ratio`` the plain mean of the buildings'
    own ratios.
    """
    buildings = remediation_effect(readings, by=("canton",))
    c_ord = F.col("ordinary_mean") * F.col("ordinary_readings")
    c_aft = F.col("after_mean") * F.col("after_readings")
    per_canton = buildings.groupBy("canton").agg(
        F.count(F.lit(1)).alias("remediated_buildings"),
        F.sum("ordinary_readings").alias("ordinary_readings"),
        F.sum("after_readings").alias("after_readings"),
        F.sum(c_ord).alias("_ordinary_total"),
        F.sum(c_aft).alias("_after_total"),
        F.avg("ratio").alias("mean_building_ratio"),
    )
    ordinary_mean = F.col("_ordinary_total") / F.col("ordinary_readings")
    after_mean = F.col("_after_total") / F.col("after_readings")
    return per_canton.select(
        "canton",
        F.col("remediated_buildings").cast("long"),
        F.col("ordinary_readings").cast("long"),
        F.col("after_readings").cast("long"),
        ordinary_mean.alias("ordinary_mean"),
        after_mean.alias("after_mean"),
        (after_mean / ordinary_mean).alias("ratio"),
        "mean_building_ratio",
    )
