"""Parquet tables of the radon register and its lookups, one file (or folder) per table inside a data folder.

``readings`` is the fact table (it grows with the data); the others are dimensions. Readers
declare each table's schema, so no footer is read to infer it, and the scans prune to the
columns a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw reading register, 14 columns in register order."""
    return spark.read.schema(S.READINGS_SCHEMA).parquet(table_path(folder, "radon_readings"))


def read_population_table(spark: SparkSession, folder: str) -> DataFrame:
    """Town populations as published: ``town_code`` and ``population`` stored as doubles."""
    return spark.read.schema(S.POPULATIONS_SCHEMA).parquet(table_path(folder, "town_populations"))


def populations_by_town(population_table: DataFrame) -> DataFrame:
    """Populations keyed like the readings: ``town_id`` bigint, ``population`` bigint.

    Codes are whole numbers stored as doubles; a code with a fraction can equal no ``town_id``
    and is dropped, so an equi-join on ``town_id`` is exact.
    """
    code = F.col("town_code")
    return population_table.where(code == F.floor(code)).select(
        code.try_cast("long").alias("town_id"),
        F.col("population").try_cast("long").alias("population"),
    )


def read_town_merges(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.TOWN_MERGES_SCHEMA).parquet(table_path(folder, "town_merges"))


def read_storey_census_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.STOREY_CENSUS_SCHEMA).parquet(table_path(folder, "storey_census"))


def read_floor_2004(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.FLOOR_2004_SCHEMA).parquet(table_path(folder, "canton_floor_2004"))


@dataclass(frozen=True)
class RadonTables:
    """The register and lookup tables, loaded lazily from one folder."""

    readings: DataFrame
    population_table: DataFrame
    storey_census: DataFrame
    floor_2004: DataFrame
    town_merges: DataFrame

    @property
    def populations(self) -> DataFrame:
        return populations_by_town(self.population_table)


def load_tables(spark: SparkSession, folder: str) -> RadonTables:
    return RadonTables(
        readings=read_readings(spark, folder),
        population_table=read_population_table(spark, folder),
        storey_census=read_storey_census_table(spark, folder),
        floor_2004=read_floor_2004(spark, folder),
        town_merges=read_town_merges(spark, folder),
    )
