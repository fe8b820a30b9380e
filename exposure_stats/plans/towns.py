"""Results per town for publication: a radon map of every town, and means that show no single building."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_stats.operators import groups as G
from exposure_stats.plans.estimators import building_means
from exposure_stats.session import scratch_path

#: Consecutive town codes whose small towns are pooled in one row, so at most as many towns.
CODES_AT_ONCE = 1000


def variance_ratio(
    n: np.ndarray, towns: np.ndarray, mean: np.ndarray, between: np.ndarray, within: float
) -> tuple[float, float, float]:
    """Most likely overall mean, variance between towns and variance within towns.

    Towns with equally many buildings are summed up: ``n`` buildings each, how many ``towns``, the
    ``mean`` of their means and the squared deviations ``between`` these. ``within`` is the sum of
    squared deviations of all buildings from their town's mean, above 0.
    """
    total = float(n @ towns)

    def state(ratio: float) -> tuple[float, float, float, float]:
        weight = n / (1 + n * ratio)
        center = float((weight * towns) @ mean / (weight @ towns))
        squares = towns * (mean - center) ** 2 + between
        left = within + float(weight @ squares)
        deviance = total * math.log(left) + float(towns @ np.log1p(n * ratio))
        slope = float(weight @ towns) - total * float(weight**2 @ squares) / left
        return deviance, slope, center, left / total

    # The likelihood can have several peaks, so the highest is first found on a grid.
    ratios = [0.0, *np.exp(np.linspace(-35, 35, 1401))]
    best = min(range(len(ratios)), key=lambda i: state(ratios[i])[0])
    low, high = ratios[max(best - 1, 0)], ratios[min(best + 1, len(ratios) - 1)]
    if best == 0 and state(0.0)[1] >= 0:
        high = 0.0
    for _ in range(200):
        middle = (low + high) / 2
        if state(middle)[1] < 0:
            low = middle
        else:
            high = middle
    _, _, center, variance = state(high)
    return center, high * variance, variance


@F.pandas_udf(T.DoubleType())
def normal_tail(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value exceeds ``z``."""
    return z.map(lambda x: math.erfc(x / math.sqrt(2)) / 2, na_action="ignore")


def town_radon_map(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, level: float = 300.0
) -> DataFrame:
    """Per town with a population row: the ``typical`` building mean and the share of buildings above ``level``.

    Logs of building means vary between towns and within them. A town's own mean counts the more,
    the more of its buildings are measured; a town without any takes the overall value. Both
    results are null if no town has two different building means.
    """
    spark = readings.sparkSession
    log = F.ln("building_mean")
    towns = building_means(readings, populations, floors).groupBy("town_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log).alias("mean"),
        (F.var_pop(log) * F.count(F.lit(1))).alias("within"),
        (F.min("building_mean") < F.max("building_mean")).alias("differ"),
    )
    # Readings without a town are written, too, so that a missing floor always fails the job.
    path = scratch_path(spark, "towns")
    towns.write.parquet(path)
    towns = spark.read.parquet(path).where(F.col("town_id").isNotNull())
    # Few rows: there are less than sqrt(2 b) different numbers of buildings among b buildings.
    sizes = towns.groupBy("n").agg(
        F.count(F.lit(1)).alias("towns"),
        F.avg("mean").alias("mean"),
        (F.var_pop("mean") * F.count(F.lit(1))).alias("between"),
        F.sum("within").alias("within"),
        F.bool_or("differ").alias("differ"),
    ).orderBy("n").toPandas()
    center = between = variance = None
    if sizes["differ"].any():
        columns = [sizes[name].to_numpy(float) for name in ("n", "towns", "mean", "between")]
        center, between, variance = variance_ratio(*columns, float(sizes["within"].sum()))
    m, v, w = (F.lit(x).cast("double") for x in (center, between, variance))
    n = F.coalesce("n", F.lit(0))
    trust = F.when(n > 0, v / (v + w / n)).otherwise(F.lit(0.0))
    expected = m + trust * (F.coalesce("mean", m) - m)
    z = (F.lit(math.log(level)) - expected) / F.sqrt(w + v * (1 - trust))
    return populations.join(towns, "town_id", "left").select(
        F.col("town_id").cast("long"),
        F.col("population").cast("long"),
        n.cast("long").alias("buildings"),
        F.exp(expected).alias("typical"),
        normal_tail(z).alias("share_above"),
    )


def _areas(small: DataFrame, least: int) -> tuple[DataFrame, int]:
    """``town_id, area`` of towns with fewer than ``least`` buildings, and the number of complete areas.

    Areas fill up in the order of town codes. Where an area begins depends on all towns before, so
    each block of codes first tells what it does to an area that it finds with 0, 1, ... buildings.
    """
    spark = small.sparkSession
    blocks = small.groupBy(F.floor(F.col("town_id") / CODES_AT_ONCE).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("town_id", F.col("buildings").cast("long").alias("n")))).alias("towns")
    )

    def filled(acc, town):
        full = acc["open"] + town["n"] >= least
        return F.when(full, F.lit(0).cast("long")).otherwise(acc["open"] + town["n"]), acc["area"] + full.cast("long")

    def count(acc, town):
        now, area = filled(acc, town)
        return F.struct(now.alias("open"), area.alias("area"))

    def place(acc, town):
        now, area = filled(acc, town)
        placed = F.array_append(acc["placed"], F.struct(town["town_id"].alias("town_id"), acc["area"].alias("area")))
        return F.struct(now.alias("open"), area.alias("area"), placed.alias("placed"))

    def start(now, area):
        return [now.cast("long").alias("open"), area.cast("long").alias("area")]

    after = F.transform(
        F.sequence(F.lit(0), F.lit(least - 1)), lambda s: F.aggregate("towns", F.struct(*start(s, F.lit(0))), count)
    )
    begins, now, area = [], 0, 0
    for row in blocks.select("block", after.alias("after")).orderBy("block").collect():  # one row per block of codes
        begins.append((row.block, now, area))
        now, area = row.after[now]["open"], area + row.after[now]["area"]
    begins = spark.createDataFrame(begins, "block long, open long, first long")
    empty = F.array().cast("array<struct<town_id:bigint,area:bigint>>").alias("placed")
    placed = F.aggregate("towns", F.struct(*start(F.col("open"), F.col("first")), empty), place)
    return blocks.join(begins, "block").select(F.inline(placed["placed"])), area


def publishable_town_means(
    readings: DataFrame, populations: DataFrame, floors: DataFrame, least: int = 5
) -> DataFrame:
    """Means of towns, those with fewer than ``least`` measured buildings pooled with their neighbours by code.

    Small towns fill areas in ascending order of their codes; an area is complete with ``least``
    buildings. Towns left over join the last area or, without one, the lone town with the fewest
    buildings; if there is none either, nothing is published. The population-weighted mean of the
    rows is the national mean.
    """
    spark = readings.sparkSession
    towns = G.town_values(G.building_values(G.value_groups(readings, floors)), populations)
    mean = G.missing_floor_guard(F.col("town_mean"), F.col("any_bad"), F.col("bad_canton"))
    # Readings without a town are written, too, so that a missing floor always fails the job.
    path = scratch_path(spark, "town-means")
    towns.where(F.col("eligible_town") & (F.col("readings") > 0)).select(
        F.col("town_id").cast("long"), "known", "buildings", F.col("population").cast("long"), mean.alias("mean")
    ).write.parquet(path)
    towns = spark.read.parquet(path).where("known")
    areas, complete = _areas(towns.where(F.col("buildings") < least), least)
    lone = towns.where(F.col("buildings") >= least)
    host = None
    if not complete:
        host = lone.orderBy("buildings", "town_id").select("town_id").first()
        if host is None:
            return towns.limit(0).select(
                F.array("town_id").alias("town_ids"), "buildings", "population", F.col("mean").cast("double")
            )
    joined = towns.join(areas, "town_id", "left")
    # A lone town is a group of its own code; areas are numbered, the one left open joins the last.
    area = F.least("area", F.lit(complete - 1)) if complete else F.lit(None).cast("long")
    code = F.when(F.col("area").isNull(), F.col("town_id"))
    if host:
        code = F.coalesce(code, F.lit(host.town_id))
    people = F.col("population").cast("double")
    return joined.groupBy(area.alias("area"), code.alias("code")).agg(
        F.array_sort(F.collect_list("town_id")).alias("town_ids"),
        F.sum("buildings").cast("long").alias("buildings"),
        F.sum("population").cast("long").alias("population"),
        F.try_divide(F.sum(people * F.col("mean")), F.sum(people)).alias("mean"),
    ).drop("area", "code")
