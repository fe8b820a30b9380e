"""Population-weighted mean radon concentration and its variants.

The estimate is a mean of means: floor-corrected eligible readings are averaged per
(building, town), building values are averaged per town without weights, and town means are
weighted by the town's population. Towns without an eligible reading or without a population
row stay out of the denominator.

All variants run on the aggregate-first plan of :mod:`exposure_stats.operators.groups`: one
scan of the register, a map-side partial aggregation per (building, town), and then only
building- and town-sized data moves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions.rules import before_cutoff
from exposure_stats.operators import groups as G
from exposure_stats.operators.floors import unique_floors
from exposure_stats.operators.merges import resolve_town_merges


def national_mean(
    readings: DataFrame,
    populations: DataFrame,
    floors: DataFrame,
    *,
    cutoff: _dt.date | None = None,
    statistic: str = "mean",
    level: float | None = None,
    row_filter: Column | None = None,
    by: tuple[str, ...] = (),
    coefficient: float = S.FLOOR_COEFFICIENT,
) -> DataFrame:
    """One row (per ``by`` group): ``national_mean``, ``covered_population``.

    ``cutoff`` adds the end-date rule; remediation and known towns are still decided on the
    whole register. ``statistic`` picks the building value (``mean``, ``max``, ``geomean``).
    ``row_filter`` keeps only matching readings after eligibility (e.g. ground floor only).
    """
    groups = G.value_groups(
        readings,
        floors,
        by=by,
        cutoff=cutoff,
        row_filter=row_filter,
        log_values=statistic == "geomean",
        coefficient=coefficient,
    )
    towns = G.town_values(G.building_values(groups, statistic, level), populations, by=by)
    result = G.population_weighted_mean(towns, by=by)
    if by:  # a group with a missing floor stays, so that its guard fails the job
        result = result.where((F.col("_matched") > 0) | F.col("_any_bad"))
    return result.drop("_matched", "_any_bad")


# Reference level for radon in homes, in Bq/m3.
REFERENCE_LEVEL = 300.0


def reference_level_exceedance(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, level: float = REFERENCE_LEVEL
) -> DataFrame:
    """Population-weighted share of buildings whose mean corrected reading exceeds ``level``.

    Each town contributes the share of its measured buildings above the level, weighted by
    its population exactly as the town means of :func:`national_mean`. One row:
    ``reference_level``, ``share_above``, ``covered_population``.
    """
    result = national_mean(readings, populations, floors, statistic="above", level=level)
    return result.select(
        F.lit(float(level)).alias("reference_level"),
        F.col("national_mean").alias("share_above"),
        "covered_population",
    )


def town_exceedance(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, level: float = REFERENCE_LEVEL
) -> DataFrame:
    """Per measured town with a population row: its buildings, how many have a mean corrected
    reading above ``level`` and their share, with the town's population.

    One row per town that keeps at least one eligible reading; buildings are its
    (building, town) groups as in :func:`town_means`.
    """
    groups = G.value_groups(readings, floors)
    towns = G.town_values(G.building_values(groups, "above", level), populations)
    kept = towns.where(
        F.col("eligible_town") & (F.col("readings") > 0) & (F.col("known") | F.col("any_bad"))
    )
    share = G.missing_floor_guard(F.col("town_mean"), F.col("any_bad"), F.col("bad_canton"))
    return kept.select(
        "town_id",
        F.col("population").cast("long"),
        F.col("buildings").cast("long"),
        # The share is a mean of 0/1 building values, so share * buildings is a whole count.
        F.round(share * F.col("buildings")).cast("long").alias("buildings_above"),
        share.alias("share_above"),
    )


def national_mean_historical(
    readings: DataFrame, populations: DataFrame, floor_2004: DataFrame
) -> DataFrame:
    """The 2004 method: readings ending before 2004-01-01 and the 2004 mean floors."""
    return national_mean(readings, populations, floor_2004, cutoff=S.CUTOFF_2004)


def national_mean_ground_floor_only(
    readings: DataFrame, populations: DataFrame, floors: DataFrame
) -> DataFrame:
    """Only eligible readings taken on the ground floor (null floors dropped)."""
    return national_mean(
        readings, populations, floors, row_filter=F.col("floor_no") == F.lit(0)
    )


def national_mean_by_canton(
    readings: DataFrame, populations: DataFrame, floors: DataFrame
) -> DataFrame:
    """The weighted mean per canton (``canton``, ``canton_mean``, ``covered_population``).

    Buildings and towns are grouped within a canton; a town whose readings carry two cantons
    counts in both. Remediation is still decided per building over all its readings.
    """
    result = national_mean(readings, populations, floors, by=("canton",))
    return result.select("canton", F.col("national_mean").alias("canton_mean"),
                         "covered_population")


def national_mean_with_merged_towns(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, town_merges: DataFrame
) -> DataFrame:
    """The national mean after moving readings of merged-away towns to their current town."""
    groups = G.remap_groups(G.value_groups(readings, floors), resolve_town_merges(town_merges))
    towns = G.town_values(G.building_values(groups), populations)
    return G.population_weighted_mean(towns).drop("_matched", "_any_bad")


def variant_means(
    readings: DataFrame,
    populations: DataFrame,
    variants: dict[str, tuple[DataFrame, _dt.date | None]],
    *,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The weighted mean under several (floor table, cutoff) variants from one scan.

    Each reading is expanded into its variants inside the scan's stage (as Spark does for
    grouping sets); each variant looks up its own floor table and applies its own end-date
    rule, and the partial aggregation runs per (variant, building, town). Remediation is
    still decided per building over all readings. Returns ``variant``, ``by`` columns,
    ``national_mean``, ``covered_population`` and ``_matched`` (matched towns).
    """
    # Variants travel as small integers through the scan and the aggregations (cheaper to
    # hash than names) and get their names back on the aggregated result.
    names = list(variants)
    floor_table = None
    for index, (floors, _) in enumerate(variants.values()):
        keyed = unique_floors(floors).select(F.lit(index).alias("variant"), "canton", "mean_floor")
        floor_table = keyed if floor_table is None else floor_table.unionByName(keyed)
    variant = F.col("variant")
    in_period = F.lit(True)
    for index, (_, cutoff) in enumerate(variants.values()):
        if cutoff is not None:
            in_period = F.when(variant == F.lit(index), before_cutoff(cutoff)).otherwise(in_period)
    rows = readings.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
    keys = ("variant", *by)
    groups = G.value_groups(
        rows, floor_table, by=keys, row_filter=in_period, floor_keys=("variant", "canton")
    )
    towns = G.town_values(G.building_values(groups), populations, by=keys)
    result = G.population_weighted_mean(towns, by=keys)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("variant") + 1)
    return result.withColumn("variant", name)


def national_mean_comparison(
    readings: DataFrame,
    populations: DataFrame,
    floors_2020: DataFrame,
    floors_2009: DataFrame,
    floor_2004: DataFrame,
) -> DataFrame:
    """Three variants side by side: 2020 floors, 2009 floors and the 2004 method, from one
    scan (see :func:`variant_means`)."""
    variants = {
        "floors_2020": (floors_2020, None),
        "floors_2009": (floors_2009, None),
        "method_2004": (floor_2004, S.CUTOFF_2004),
    }
    result = variant_means(readings, populations, variants)
    names = readings.sparkSession.createDataFrame([(n,) for n in variants], "variant string")
    return names.join(F.broadcast(result), "variant", "left").select(
        "variant",
        "national_mean",
        F.coalesce(F.col("covered_population"), F.lit(0)).cast("long").alias("covered_population"),
    )


def floor_vintage_effect_by_canton(
    readings: DataFrame, populations: DataFrame, floors_2009: DataFrame, floors_2020: DataFrame
) -> DataFrame:
    """Per canton: the 2009 and 2020 mean inhabited floors and the canton's population-weighted
    mean under each, with the change of the mean.

    One row per canton with a matched town; the floors come from the census tables, the means
    from one scan of the register (see :func:`variant_means`).
    """
    variants = {"2009": (floors_2009, None), "2020": (floors_2020, None)}
    means = variant_means(readings, populations, variants, by=("canton",)).where(
        (F.col("_matched") > 0) | F.col("_any_bad")
    )
    wide = means.groupBy("canton").pivot("variant", list(variants)).agg(
        F.first("national_mean")
    )
    floors = (
        unique_floors(floors_2009).select("canton", F.col("mean_floor").alias("floor_2009"))
        .join(unique_floors(floors_2020).select("canton", F.col("mean_floor").alias("floor_2020")),
              "canton", "full")
    )
    return wide.join(F.broadcast(floors), "canton", "left").select(
        "canton",
        "floor_2009",
        "floor_2020",
        F.col("2009").alias("canton_mean_2009"),
        F.col("2020").alias("canton_mean_2020"),
        (F.col("2020") - F.col("2009")).alias("mean_change"),
    )


def building_means(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """Mean corrected reading per (building_id, town_id) over eligible readings.

    Null town ids form their own group; a building under two towns gives two rows.
    """
    buildings = G.building_values(G.value_groups(readings, floors), "mean")
    known = G.attach_known_town(buildings.where(F.col("n") > 0), populations)
    return known.where(F.col("town_id").isNull() | F.col("known_town")).select(
        "building_id",
        "town_id",
        G.missing_floor_guard(F.col("building_value"), F.col("bad"), F.col("bad_canton"))
        .alias("building_mean"),
        F.col("n").alias("readings"),
    )


def town_means(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """Unweighted mean of building means per town (null town forms its own group)."""
    buildings = G.building_values(G.value_groups(readings, floors), "mean")
    towns = G.town_values(buildings, populations)
    return towns.where(F.col("eligible_town") & (F.col("readings") > 0)).select(
        "town_id",
        G.missing_floor_guard(F.col("town_mean"), F.col("any_bad"), F.col("bad_canton"))
        .alias("town_mean"),
        F.col("buildings").cast("long"),
    )


def covered_population(
    readings: DataFrame, populations: DataFrame, floors: DataFrame
) -> DataFrame:
    """Towns with at least one eligible reading that have a population row, and their total."""
    buildings = G.building_values(G.value_groups(readings, floors), "mean")
    towns = G.town_values(buildings, populations)
    covered = towns.where(F.col("eligible_town") & (F.col("readings") > 0)).agg(
        F.count_if("known").alias("towns"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("population"))), F.lit(0))
        .cast("long").alias("covered_population"),
        F.bool_or(F.col("any_bad")).alias("_any_bad"),
        F.min("bad_canton").alias("_bad_canton"),
    )
    total = populations.agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("total_population")
    )
    return covered.crossJoin(total).select(
        G.missing_floor_guard(F.col("towns"), F.col("_any_bad"), F.col("_bad_canton"))
        .cast("long").alias("towns"),
        "covered_population",
        "total_population",
    )


def town_summary(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """Per town known or measured: population, raw and eligible counts, buildings, town mean."""
    buildings = G.building_values(G.value_groups(readings, floors, raw_counts=True), "mean")
    measured = (
        G.town_values(buildings, populations)
        .where(F.col("town_id").isNotNull() | F.col("any_bad"))
        .select(
            "town_id",
            "raw_readings",
            F.when(F.col("known"), F.col("readings")).otherwise(F.lit(0)).alias("eligible"),
            F.when(F.col("known"), F.col("buildings")).otherwise(F.lit(0)).alias("nb"),
            F.when(F.col("eligible_town") & (F.col("readings") > 0),
                   G.missing_floor_guard(F.col("town_mean"), F.col("any_bad"),
                                         F.col("bad_canton"))).alias("mean"),
        )
    )
    pops = populations.where(F.col("town_id").isNotNull()).select("town_id", "population")
    return measured.join(pops, "town_id", "full").select(
        "town_id",
        F.col("population").cast("long"),
        F.coalesce(F.col("raw_readings"), F.lit(0)).cast("long").alias("raw_readings"),
        F.coalesce(F.col("eligible"), F.lit(0)).cast("long").alias("eligible_readings"),
        F.coalesce(F.col("nb"), F.lit(0)).cast("long").alias("buildings"),
        F.col("mean").cast("double").alias("town_mean"),
    )


def resident_weighted_mean(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, residents: DataFrame
) -> DataFrame:
    """The national mean with each building weighted by the people living in it.

    Buildings without a positive number of residents are left out. One row:
    ``resident_weighted_mean``, ``covered_population``, ``buildings_used``, ``buildings_left_out``.
    """
    means = building_means(readings, populations, floors)
    known = populations.where(F.col("town_id").isNotNull()).select("town_id", "population")
    living = residents.where(F.col("residents") > 0).select("building_id", "residents")
    weight = F.col("residents").cast("double")
    # Towns are summed up before their population is looked up, so a large town is no large key.
    # The mean stands first in the product, and readings without a town stay until the end, so that
    # a missing floor always fails the job.
    towns = means.join(living, "building_id", "left").groupBy("town_id").agg(
        (F.sum(F.col("building_mean") * weight) / F.sum(weight)).alias("mean"),
        F.count("residents").alias("used"),
        F.count_if(F.col("residents").isNull()).alias("left_out"),
    )
    counted = F.when(F.col("used") > 0, F.col("population"))
    matched = F.col("population").isNotNull()
    return towns.join(known, "town_id", "left").agg(
        F.try_divide(F.sum(counted * F.col("mean")), F.sum(counted).cast("double"))
        .alias("resident_weighted_mean"),
        F.coalesce(F.sum(counted), F.lit(0)).cast("long").alias("covered_population"),
        F.coalesce(F.sum(F.when(matched, F.col("used"))), F.lit(0)).cast("long").alias("buildings_used"),
        F.coalesce(F.sum(F.when(matched, F.col("left_out"))), F.lit(0)).cast("long").alias("buildings_left_out"),
    )


def national_mean_uncertainty(
    readings: DataFrame, populations: DataFrame, floors: DataFrame
) -> DataFrame:
    """The national mean with its standard error and 95% interval.

    A town's measured buildings count as a random sample of its buildings. Their variance around
    the town mean gives the error of that mean; a town with one building takes the variance
    pooled over all towns. Error and interval are null if no town has two buildings.
    """
    towns = G.town_values(G.building_values(G.value_groups(readings, floors)), populations)
    eligible = towns.where(F.col("eligible_town") & (F.col("readings") > 0))
    known, n = F.col("known"), F.col("buildings")
    weight = F.when(known, F.col("population").cast("double"))
    square = weight * weight
    sums = eligible.agg(
        F.sum(weight * F.col("town_mean")).alias("weighted"),
        F.sum(weight).alias("weight"),
        F.sum(F.when(n > 1, square * F.col("squared_deviations") / (n * (n - 1)))).alias("several"),
        F.sum(F.when(n == 1, square)).alias("single"),
        F.sum(F.when(known, F.col("squared_deviations"))).alias("deviations"),
        F.sum(F.when(known, n - 1)).alias("freedom"),
        F.count_if(known).alias("towns"),
        F.coalesce(F.sum(F.when(known, n)), F.lit(0)).alias("buildings"),
        F.count_if(known & (n == 1)).alias("single_building_towns"),
        F.bool_or("any_bad").alias("any_bad"),
        F.min("bad_canton").alias("bad_canton"),
    )
    pooled = F.try_divide(F.col("deviations"), F.col("freedom").cast("double"))
    variance = F.coalesce("several", F.lit(0.0)) + pooled * F.coalesce("single", F.lit(0.0))
    mean = G.missing_floor_guard(
        F.try_divide("weighted", "weight"), F.col("any_bad"), F.col("bad_canton")
    )
    margin = F.lit(1.96) * F.col("standard_error")
    return sums.select(
        mean.cast("double").alias("national_mean"),
        F.try_divide(F.sqrt(variance), F.col("weight")).alias("standard_error"),
        F.col("towns").cast("long"),
        F.col("buildings").cast("long"),
        F.col("single_building_towns").cast("long"),
    ).select(
        "national_mean",
        "standard_error",
        (F.col("national_mean") - margin).alias("lower"),
        (F.col("national_mean") + margin).alias("upper"),
        "towns",
        "buildings",
        "single_building_towns",
    )


def mean_change_since_2004(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, floor_2004: DataFrame
) -> DataFrame:
    """How much each town moved the national mean between the 2004 method and today's.

    One row per town that enters either calculation, with its mean and its share of the covered
    population in both. Contributions are taken relative to the old national mean, so that they
    sum to the change, and a newly measured town counts by its distance from the old mean. They
    are null if either calculation has no towns.
    """

    def towns(name: str, table: DataFrame, cutoff: _dt.date | None) -> DataFrame:
        groups = G.value_groups(readings, table, cutoff=cutoff)
        found = G.town_values(G.building_values(groups), populations)
        # A town with a missing floor stays, so that its guard fails the job.
        enters = F.col("known") | (F.col("eligible_town") & F.col("any_bad"))
        kept = found.where((F.col("readings") > 0) & enters)
        mean = G.missing_floor_guard(F.col("town_mean"), F.col("any_bad"), F.col("bad_canton"))
        return kept.select(
            "town_id",
            mean.cast("double").alias(f"{name}_mean"),
            F.col("population").cast("double").alias(f"{name}_people"),
        )

    both = towns("old", floor_2004, S.CUTOFF_2004).join(towns("new", floors, None), "town_id", "full")
    totals = both.agg(
        F.sum("old_people").alias("old_total"),
        F.sum("new_people").alias("new_total"),
        F.try_divide(F.sum(F.col("old_people") * F.col("old_mean")), F.sum("old_people")).alias("base"),
    )
    weights = {
        name: F.coalesce(F.try_divide(f"{name}_people", f"{name}_total"), F.lit(0.0))
        for name in ("old", "new")
    }
    moved = {
        name: F.when(weight == 0, 0.0).otherwise(weight * (F.col(f"{name}_mean") - F.col("base")))
        for name, weight in weights.items()
    }
    comparable = F.col("old_total").isNotNull() & F.col("new_total").isNotNull()
    return both.crossJoin(F.broadcast(totals)).select(
        "town_id",
        "old_mean",
        "new_mean",
        weights["old"].alias("old_weight"),
        weights["new"].alias("new_weight"),
        F.when(comparable, moved["new"] - moved["old"]).alias("contribution"),
    )
