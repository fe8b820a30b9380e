"""Mean inhabited floor per canton and the exponential floor correction of readings.

A reading taken on floor ``f`` in a canton whose residents live on average on floor ``m`` is
brought to that floor with ``c * exp(-0.19 * (m - f))``. The mean floors come from the building
census (half the building-weighted mean storey count) or from the ready-made 2004 table.

Floor tables hold at most one row per canton; cantons are a closed list of 26 codes, so the
tables are broadcast to the readings without a shuffle of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions.cantons import canton_code, storey_count


def recode_cantons(census: DataFrame, name_column: str = "canton_full_name") -> DataFrame:
    """Replace full canton names by their codes (column ``canton``); an unknown name fails."""
    return census.withColumn("canton", canton_code(F.col(name_column))).drop(name_column)


def parse_storeys(census: DataFrame, label_column: str = "storey_label") -> DataFrame:
    """Add the integer ``storeys`` of each census label."""
    return census.withColumn("storeys", storey_count(F.col(label_column)))


def mean_inhabited_floor(storey_census: DataFrame) -> DataFrame:
    """Per (census_year, canton): half the building-weighted mean storey count.

    ``mean_floor = sum(storeys * buildings) / sum(buildings) / 2``; null when the building
    total is 0. Rows with the same year, canton and label simply add.
    """
    rows = parse_storeys(recode_cantons(storey_census))
    return (
        rows.groupBy("census_year", "canton")
        .agg(
            (
                F.try_divide(
                    F.sum(F.col("storeys") * F.col("buildings")).cast("double"),
                    F.sum("buildings").cast("double"),
                )
                / F.lit(2.0)
            ).alias("mean_floor")
        )
        .select(F.col("census_year").cast("int"), "canton", "mean_floor")
    )


# Column metadata marking a floor table that holds at most one row per canton.
_UNIQUE_BY_CANTON = "one_row_per_canton"


def census_floors(storey_census: DataFrame, year: int = S.DEFAULT_CENSUS_YEAR) -> DataFrame:
    """Mean floors (``canton``, ``mean_floor``) of one census year, one row per canton."""
    census = storey_census.where(F.col("census_year") == F.lit(year))
    return mean_inhabited_floor(census).select(
        "canton", F.col("mean_floor").alias("mean_floor", metadata={_UNIQUE_BY_CANTON: True})
    )


def unique_floors(floors: DataFrame) -> DataFrame:
    """One row per canton; a canton listed twice fails the job instead of duplicating readings."""
    return floors.groupBy("canton").agg(
        F.when(
            F.count(F.lit(1)) > 1,
            F.raise_error(F.concat(F.lit("canton listed twice in the floor table: "),
                                   F.col("canton"))),
        )
        .otherwise(F.first("mean_floor"))
        .cast("double")
        .alias("mean_floor")
    )


def attach_mean_floor(
    readings: DataFrame, floors: DataFrame, keys: tuple[str, ...] = ("canton",)
) -> DataFrame:
    """Left-join each reading to its canton's ``mean_floor`` (null when the canton is absent).

    Census floors come out of a grouping by canton and hold one row per code of the closed
    list of 26, so they are broadcast as they are; any other floor table is first checked
    for cantons listed twice. ``keys`` adds lookup columns before ``canton`` (a table of
    several floor vintages keyed by variant); such a table must already be unique.
    """
    if keys == ("canton",) and not floors.schema["mean_floor"].metadata.get(_UNIQUE_BY_CANTON):
        floors = unique_floors(floors)
    return readings.join(F.broadcast(floors), list(keys), "left")


def corrected_value(
    concentration=None, floor_no=None, mean_floor=None, coefficient: float = S.FLOOR_COEFFICIENT
):
    """Floor-corrected concentration; a null floor leaves the reading unchanged.

    Null when ``mean_floor`` is null: callers decide whether that is an error.
    """
    c = F.col("concentration") if concentration is None else concentration
    f = F.col("floor_no") if floor_no is None else floor_no
    m = F.col("mean_floor") if mean_floor is None else mean_floor
    return (
        F.when(m.isNull(), F.lit(None).cast("double"))
        .when(f.isNull(), c)
        .otherwise(c * F.exp(F.lit(coefficient) * (m - f)))
    )


def missing_floor_error(canton=None):
    """Error raised for a reading whose canton has no mean floor."""
    canton = F.col("canton") if canton is None else canton
    return F.raise_error(
        F.concat(F.lit("no mean floor for canton "), F.coalesce(canton, F.lit("<null>")))
    )


def correct_for_floor(eligible: DataFrame, floors: DataFrame) -> DataFrame:
    """Eligible readings with ``mean_floor`` and ``corrected``; the raw concentration is dropped.

    A reading whose canton has no mean floor fails the job, also when its own floor is null.
    One output row per input row.
    """
    columns = [c for c in eligible.columns if c != "concentration"]
    joined = attach_mean_floor(eligible, floors)
    corrected = F.when(F.col("mean_floor").isNull(), missing_floor_error()).otherwise(
        corrected_value()
    )
    return joined.select(*columns, "mean_floor", corrected.cast("double").alias("corrected"))


def compare_floor_vintages(floor_2004: DataFrame, storey_census: DataFrame) -> DataFrame:
    """Each canton's mean floor from 2004, 2009 and 2020 side by side (null where missing)."""
    census = mean_inhabited_floor(storey_census).where(F.col("census_year").isin(2009, 2020))
    old = unique_floors(floor_2004).select(F.lit(2004).alias("census_year"), "canton", "mean_floor")
    vintages = old.unionByName(census.select("census_year", "canton", "mean_floor"))
    return (
        vintages.groupBy("canton")
        .pivot("census_year", [2004, 2009, 2020])
        .agg(F.first("mean_floor"))
        .select(
            "canton",
            F.col("2004").alias("floor_2004"),
            F.col("2009").alias("floor_2009"),
            F.col("2020").alias("floor_2020"),
        )
    )
