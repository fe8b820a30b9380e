"""Column helpers: half-up rounding, canton codes, storey labels and the fixed-width canton code."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from exposure_stats.functions.cantons import CANTON_CODES, canton_code, storey_count
from exposure_stats.functions.math import round_half_up
from exposure_stats.operators.groups import canton_code as fixed_width_code
from exposure_stats.operators.groups import canton_name


def test_round_half_up_matches_the_floor_formula(spark):
    rng = random.Random(11)
    values = [1.005, -0.125, 0.0, -0.0, 2.675, 1e-9, -1.5] + [rng.uniform(-10, 10) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_up(F.col("v"), 2)).collect()]
    assert got == [math.floor(v * 100.0 + 0.5) / 100.0 for v in values]
    assert got[0] == 1.0 and got[1] == -0.12


def test_every_census_name_has_its_code(spark):
    df = spark.createDataFrame([(n,) for n in CANTON_CODES], "name string")
    got = {r[0]: r[1] for r in df.select("name", canton_code(F.col("name"))).collect()}
    assert got == CANTON_CODES and len(set(got.values())) == 26


def test_storey_labels(spark):
    df = spark.createDataFrame([("1 ét.",), ("5 ét.",), ("10+ ét.",)], "label string")
    assert [r[0] for r in df.select(storey_count(F.col("label"))).collect()] == [1, 5, 10]
    bad = spark.createDataFrame([("plus de 10",)], "label string")
    with pytest.raises(PySparkException, match="storey label without a leading digit"):
        bad.select(storey_count(F.col("label"))).collect()


def test_fixed_width_canton_code_round_trips(spark):
    # Made-up canton values, including accents and a value longer than the code keeps.
    values = ["BE", "ZH", "X", "Zü", "ABCDEFGHIJ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "canton string")
    rows = df.select(canton_name(fixed_width_code(F.col("canton")))).collect()
    assert [r[0] for r in rows] == ["BE", "ZH", "X", "Zü", "ABCDEFG", None, None]
