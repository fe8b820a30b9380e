"""How radon levels changed over the years in buildings measured more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.session import scratch_path

#: The last year of the 2004 calculation.
BASE_YEAR = S.CUTOFF_2004.year - 1


def year_effects(years: list[int], cross: np.ndarray, pull: np.ndarray, base: int) -> dict[int, float]:
    """Effects of the years linked to ``base``, relative to it, from the normal equations.

    Two years are linked if their entry in ``cross`` is not zero, or over a chain of such years.
    """
    if base not in years:
        return {}
    first = years.index(base)
    linked, ahead = {first}, [first]
    while ahead:
        found = set(np.flatnonzero(cross[ahead.pop()]).tolist()) - linked
        linked |= found
        ahead += found
    others = sorted(linked - {first})
    effects = np.linalg.solve(cross[np.ix_(others, others)], pull[others])
    return {base: 0.0, **{years[i]: float(effect) for i, effect in zip(others, effects, strict=True)}}


def same_building_trend(corrected: DataFrame, base: int = BASE_YEAR) -> DataFrame:
    """Per year: readings, buildings and the radon index, which is 1 in the ``base`` year.

    Logs of corrected readings are split into an effect of the building and one of the year by
    least squares, so it does not matter which buildings are measured in which year. Buildings are
    eliminated on Spark: each adds to one sum per pair of its years. The index is null for years
    that no chain of buildings links to the base year.
    """
    spark = corrected.sparkSession
    path = scratch_path(spark, "building-years")
    corrected.where(F.col("end_date").isNotNull()).groupBy("building_id", F.year("end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.ln("corrected")).alias("total")
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    counts = parts.groupBy("year").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("buildings"))
    counts = counts.orderBy("year").collect()  # one row per year

    # A building's list has at most one entry per year.
    buildings = parts.groupBy("building_id").agg(
        F.collect_list(F.struct("year", "n", "total")).alias("own"), F.sum("n").alias("all_n"), F.sum("total").alias("all_total")
    ).where(F.size("own") > 1)
    rows = buildings.select("own", "all_n", "all_total", F.inline("own"))
    pairs = rows.select(
        "year", "n", "total", "all_n", "all_total", F.explode("own").alias("other")
    ).groupBy("year", F.col("other.year").alias("other")).agg(
        F.sum(F.col("n") * F.col("other.n") / F.col("all_n")).alias("shared"),
        F.sum("n").alias("n"),
        F.sum(F.col("total") - F.col("n") * F.col("all_total") / F.col("all_n")).alias("pull"),
    )
    years = [row.year for row in counts]
    place = {year: i for i, year in enumerate(years)}
    cross, pull = np.zeros((len(years), len(years))), np.zeros(len(years))
    for row in pairs.collect():  # one row per pair of years
        i, j = place[row.year], place[row.other]
        cross[i, j] -= row.shared
        if i == j:
            cross[i, i] += row.n
            pull[i] = row.pull
    effects = year_effects(years, cross, pull, base)
    index = [float(np.exp(effects[year])) if year in effects else None for year in years]
    return spark.createDataFrame(
        [(row.year, row.readings, row.buildings, x) for row, x in zip(counts, index, strict=True)],
        "year int, readings long, buildings long, radon_index double",
    )
