"""What single rules and single buildings do to the national mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats.functions import rules as R
from exposure_stats.operators import groups as G
from exposure_stats.operators.floors import attach_mean_floor, corrected_value
from exposure_stats.session import scratch_path

#: Label of the calculation with all rules in force.
ALL_RULES = "none"
#: Rows of :func:`rule_effects_on_mean`, in report order.
LEFT_OUT = (
    ALL_RULES, "validated", "occupied", "measured", "known_town", "floor_range", "not_superseded", "positive",
)


def rule_effects_on_mean(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """The national mean without each eligibility rule in turn: one row per rule, and ``none`` for all in force.

    ``readings`` counts the rows that pass the rules in force. Readings that are null or NaN never
    count, so leaving out ``measured`` changes nothing. Unknown towns have no population, so leaving
    out ``known_town`` only changes the count. All calculations share one scan: readings
    are grouped by building, town and the one rule they fail, if any, so a group holds few sums however
    many rules there are. A counted reading without a mean floor fails the job.
    """
    local = R.row_local_rules()
    usable = local.pop("measured") & ~F.coalesce(F.isnan("concentration"), F.lit(False))
    passing = (ALL_RULES, *local)
    # The one rule a reading fails, by its place in ``passing``: 0 for none, null where several fail.
    fails = sum((~rule).cast("int") for rule in local.values())
    which = sum(F.when(~rule, at).otherwise(0) for at, rule in enumerate(local.values(), 1))
    rows = attach_mean_floor(readings, floors).withColumn("failed", F.when(usable & (fails <= 1), which))
    after, ordinary, counts = R.is_after_remediation(), R.is_ordinary(), F.col("failed").isNotNull()
    value, missing = corrected_value(), F.col("mean_floor").isNull()
    canton = F.coalesce(G.canton_code(F.col("canton")), F.lit(0))
    groups = rows.where(counts | after).groupBy(*G.BUILDING_KEYS, "failed").agg(
        F.bool_or(after).alias("has_after"),
        *[
            column
            for kind, of_kind in (("ord", counts & ordinary), ("oth", counts & ~ordinary))
            for column in (
                F.count_if(of_kind).alias(f"n_{kind}"),
                F.coalesce(F.sum(F.when(of_kind, value)), F.lit(0.0)).alias(f"s_{kind}"),
                F.min(F.when(of_kind & missing, canton)).alias(f"bad_{kind}"),
            )
        ],
    )

    # One order serves both windows: a building's groups lie together, and in them those of each town.
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    building = Window.partitionBy("building_id").orderBy("town_id", "failed").rowsBetween(*whole)
    pair = Window.partitionBy(*G.BUILDING_KEYS)
    groups = groups.withColumn("remediated", F.bool_or("has_after").over(building))

    def per_building(name: str, at: int, keep: Column) -> list[Column]:
        """Sums over the readings of a building in a town that fail no rule, or only the one left out."""
        n = F.col("n_oth") + F.when(keep, F.col("n_ord")).otherwise(0)
        total = F.col("s_oth") + F.when(keep, F.col("s_ord")).otherwise(0.0)
        bad = F.least("bad_oth", F.when(keep, F.col("bad_ord")))
        taken = F.col("failed").isin(0, at)
        return [
            F.sum(F.when(taken, n)).over(pair).alias(f"n_{name}"),
            F.sum(F.when(taken, total)).over(pair).alias(f"s_{name}"),
            F.min(F.when(taken, bad)).over(pair).alias(f"bad_{name}"),
        ]

    buildings = groups.select(
        "town_id",
        F.row_number().over(pair.orderBy("failed")).alias("place"),
        *[column for at, name in enumerate(passing) for column in per_building(name, at, ~F.col("remediated"))],
        *per_building("not_superseded", 0, F.lit(True)),
    )
    towns = buildings.where("place = 1").groupBy("town_id").agg(
        *[
            column
            for name in (*passing, "not_superseded")
            for column in (
                F.sum(f"n_{name}").alias(f"n_{name}"),
                F.avg(F.try_divide(f"s_{name}", f"n_{name}")).alias(f"mean_{name}"),
                F.min(f"bad_{name}").alias(f"bad_{name}"),
            )
        ]
    )
    towns = towns.join(populations.select("town_id", "population"), "town_id", "left")
    known = F.col("population").isNotNull()

    def result(name: str) -> Column:
        source = ALL_RULES if name in ("measured", "known_town") else name
        counted = F.lit(True) if name == "known_town" else known | F.col("town_id").isNull()
        people = F.when(known & (F.col(f"n_{source}") > 0), F.col("population"))
        mean = F.try_divide(F.sum(people * F.col(f"mean_{source}")), F.sum(people).cast("double"))
        bad = F.min(F.when(counted, F.col(f"bad_{source}")))
        return F.struct(
            F.lit(name).alias("rule"),
            G.missing_floor_guard(mean, bad.isNotNull(), F.nullif(bad, F.lit(0))).alias("national_mean"),
            F.coalesce(F.sum(people), F.lit(0)).cast("long").alias("covered_population"),
            F.coalesce(F.sum(F.when(counted, F.col(f"n_{source}"))), F.lit(0)).cast("long").alias("readings"),
        )

    return towns.agg(F.array(*map(result, LEFT_OUT)).alias("results")).select(F.inline("results"))


def building_influence(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """How far each building moves the national mean: the mean minus what it would be without the building.

    One row per building with a corrected reading in a town with a population row: ``readings`` and
    the ``highest`` corrected value there, and ``influence``, null if no building would be left. A
    building is taken out of all its towns; a town that has no other leaves with its population.

    The change follows from each town's mean and number of buildings, so nothing is recalculated per
    building. Building values are stored once and joined with their town's; Spark broadcasts the
    towns or splits a large one.
    """
    spark = readings.sparkSession
    buildings = G.building_values(G.value_groups(readings, floors)).where("n > 0")
    people = populations.select("town_id", "population").where("town_id is not null and population is not null")
    found = buildings.join(people, "town_id", "left").where("population is not null or (town_id is null and bad)")
    value = G.missing_floor_guard(F.col("building_value"), F.col("bad"), F.col("bad_canton"))
    path = scratch_path(spark, "building-values")
    found.select("building_id", "town_id", "population", "n", "highest", value.alias("value")).write.parquet(path)
    found = spark.read.parquet(path)

    towns = found.groupBy("town_id").agg(
        F.first("population").alias("people"), F.count(F.lit(1)).alias("buildings"), F.avg("value").alias("town_mean")
    )
    total = towns.agg(
        F.sum("people").alias("all_people"),
        F.try_divide(F.sum(F.col("people") * F.col("town_mean")), F.sum("people")).alias("national_mean"),
    )
    alone = F.col("buildings") == 1
    off = F.col("town_mean") - F.col("value")
    parts = found.join(towns, "town_id").groupBy("building_id").agg(
        F.sum("n").alias("readings"),
        F.max("highest").alias("highest"),
        F.sum(F.when(alone, F.col("people")).otherwise(0)).alias("leaving"),
        # Change of the population-weighted sum where the town stays, and the sum that leaves.
        F.sum(F.when(~alone, F.col("people") * off / (F.col("buildings") - 1)).otherwise(0.0)).alias("change"),
        F.sum(F.when(alone, F.col("people") * F.col("value")).otherwise(0.0)).alias("leaving_sum"),
    )
    shift = F.col("leaving_sum") - F.col("leaving") * F.col("national_mean") - F.col("change")
    return parts.crossJoin(F.broadcast(total)).select(  # one row of totals
        "building_id",
        F.col("readings").cast("long"),
        "highest",
        F.try_divide(shift, F.col("all_people") - F.col("leaving")).cast("double").alias("influence"),
    )
