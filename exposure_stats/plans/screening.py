"""Living-floor levels of buildings measured only in cellars or unused rooms."""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions import rules as R
from exposure_stats.operators import groups as G
from exposure_stats.operators.floors import attach_mean_floor, corrected_value
from exposure_stats.session import scratch_path

log = logging.getLogger(__name__)

#: One building in this many with both kinds of readings is held out.
HELD_OUT_ONE_IN = 5
#: A canton's own level counts as much as the national one once it has this many learning buildings.
CANTON_WEIGHT = 10.0
#: Evidence, in buildings, that a slope has to overcome.
SLOPE_WEIGHT = 1.0
#: What a building's screening readings tell; see :func:`screened_buildings`.
FEATURES = ("level", "steadied_level", "steadiness", "floor", "unoccupied")


def screened_buildings(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """Buildings with a screening reading: what those readings tell, and the mean living reading.

    Living readings are the floor-corrected eligible ones. Screening readings pass the other rules,
    but were taken in unoccupied rooms or outside the floor range. Per building: ``level`` is the
    mean log of its screening readings, ``steadiness`` grows with their number n as n / (n + 1),
    ``steadied_level`` is the product of both, ``floor`` the mean floor (0 where unknown, at most
    one step outside the usual range) and ``unoccupied`` the share taken in unoccupied rooms.
    """
    local = R.row_local_rules()
    shared = local["validated"] & local["measured"] & local["positive"]
    in_use = local["occupied"] & local["floor_range"]
    after, ordinary = R.is_after_remediation(), R.is_ordinary()
    rows = attach_mean_floor(readings, floors).where(shared | after)
    canton = F.coalesce(G.canton_code(F.col("canton")), F.lit(0))
    floor = F.greatest(F.least(F.coalesce("floor_no", F.lit(0)), F.lit(S.MAX_FLOOR + 1)), F.lit(S.MIN_FLOOR - 3))

    def sums(kind: str, of_kind: Column) -> list[Column]:
        living, screening = shared & in_use & of_kind, shared & ~in_use & of_kind
        return [
            F.count_if(living).alias(f"living_n_{kind}"),
            F.sum(F.when(living, corrected_value())).alias(f"living_{kind}"),
            F.min(F.when(living & F.col("mean_floor").isNull(), canton)).alias(f"bad_{kind}"),
            F.count_if(screening).alias(f"n_{kind}"),
            F.sum(F.when(screening, F.ln("concentration"))).alias(f"logs_{kind}"),
            F.sum(F.when(screening, floor)).alias(f"floors_{kind}"),
            F.count_if(screening & ~local["occupied"]).alias(f"unoccupied_{kind}"),
        ]

    groups = rows.groupBy(*G.BUILDING_KEYS).agg(
        F.bool_or(after).alias("has_after"), F.min(canton).alias("canton"), *sums("ord", ordinary), *sums("oth", ~ordinary)
    )
    groups = G.attach_known_town(G.with_remediation(groups), populations)
    groups = groups.where(F.col("town_id").isNull() | F.col("known_town"))

    def both(name: str) -> Column:
        kept = F.when(~F.col("remediated"), F.col(f"{name}_ord"))
        return F.coalesce(F.sum(F.coalesce(f"{name}_oth", F.lit(0)) + F.coalesce(kept, F.lit(0))), F.lit(0))

    bad = F.min(F.least("bad_oth", F.when(~F.col("remediated"), F.col("bad_ord"))))
    buildings = groups.groupBy("building_id").agg(
        F.min("canton").alias("canton"),
        bad.alias("bad"),
        *[both(name).alias(name) for name in ("living_n", "living", "n", "logs", "floors", "unoccupied")],
    )
    mean = F.try_divide(F.col("living"), F.col("living_n"))
    n = F.col("n")
    # A living reading without a mean floor fails the job, also in a building without screening readings.
    return buildings.where("n > 0 or bad is not null").select(
        "building_id",
        "canton",
        G.missing_floor_guard(mean, F.col("bad").isNotNull(), F.nullif("bad", F.lit(0))).alias("living_mean"),
        (F.col("logs") / n).alias("level"),
        (F.col("logs") / (n + 1)).alias("steadied_level"),
        (n / (n + 1)).alias("steadiness"),
        (F.col("floors") / n).alias("floor"),
        (F.col("unoccupied") / n).alias("unoccupied"),
    )


def fit_levels(moments: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, float]]:
    """Intercept with slopes, and each canton's offset, from the cross products per canton.

    Rows and columns of a matrix stand for 1, the features and the log living mean. Offsets and
    slopes are shrunk towards zero, so few buildings give a plain mean.
    """
    cantons, size = sorted(moments), len(FEATURES) + 1
    total = sum(moments.values())
    # Features are centred, so that shrinking slopes does not move the overall level.
    centre = total[0, :size] / total[0, 0]
    centre[0] = 0.0
    shift = np.eye(size + 1)
    shift[1:size, 0] = -centre[1:]
    centred = [shift @ moments[canton] @ shift.T for canton in cantons]
    left = np.zeros((size + len(cantons), size + len(cantons)))
    right = np.zeros(len(left))
    left[:size, :size] = sum(centred)[:size, :size] + np.diag([0.0] + [SLOPE_WEIGHT] * (size - 1))
    right[:size] = sum(centred)[:size, size]
    for i, own in enumerate(centred, size):
        left[i, :size] = left[:size, i] = own[0, :size]
        left[i, i] = own[0, 0] + CANTON_WEIGHT
        right[i] = own[0, size]
    found = np.linalg.solve(left, right)
    weights = found[:size].copy()
    weights[0] -= weights[1:] @ centre[1:]
    return weights, dict(zip(cantons, found[size:].tolist(), strict=True))


def held_out_error(estimates: DataFrame) -> DataFrame:
    """One row: held-out ``buildings`` and the mean squared error of their log estimates."""
    off = F.ln(F.col("estimate") / F.col("living_mean"))
    return estimates.where("held_out").agg(F.count(F.lit(1)).alias("buildings"), F.avg(off * off).alias("squared_log_error"))


def living_floor_estimates(readings: DataFrame, populations: DataFrame, floors: DataFrame) -> DataFrame:
    """Per building with a screening reading: its mean living reading, if any, and the level to expect.

    Log living means are regressed on what the screening readings tell, with an offset per canton,
    over buildings that have both. A fifth of these, chosen by a hash of the building id, is held
    out: it influences no estimate, and the error on it is logged. ``estimate`` is null if no building
    has both; if all of them are held out, it is the geometric mean of the building's screening readings.
    """
    spark = readings.sparkSession
    held_out = F.col("living_mean").isNotNull() & (F.pmod(F.xxhash64("building_id"), F.lit(HELD_OUT_ONE_IN)) == 0)
    path = scratch_path(spark, "screened-buildings")
    screened_buildings(readings, populations, floors).withColumn("held_out", held_out).write.parquet(path)
    buildings = spark.read.parquet(path)

    terms = [F.lit(1.0), *map(F.col, FEATURES), F.ln("living_mean")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = buildings.where("living_mean is not null and not held_out").groupBy("canton").agg(
        *[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs]
    )
    moments = {}
    for row in sums.collect():  # living readings have a canton of the floor table, so one row for each at most
        matrix = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, row[1:], strict=True):
            matrix[i, j] = matrix[j, i] = value
        moments[row.canton] = matrix

    if moments:
        weights, offsets = fit_levels(moments)
        table = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
        expected = F.lit(float(weights[0])) + F.coalesce(F.try_element_at(table, F.col("canton")), F.lit(0.0))
        for weight, feature in zip(weights[1:].tolist(), FEATURES, strict=True):
            expected += F.lit(weight) * F.col(feature)
    elif buildings.where("living_mean is not null").isEmpty():
        expected = F.lit(None).cast("double")
    else:
        expected = F.col("level")
    estimates = buildings.select("building_id", "living_mean", F.exp(expected).alias("estimate"), "held_out")
    error = held_out_error(estimates).first()
    if error.buildings:
        log.info(
            "living-floor estimates: typical factor off %.2f on %d held-out buildings",
            math.exp(math.sqrt(error.squared_log_error)), error.buildings,
        )
    return estimates
