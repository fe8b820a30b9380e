"""Aggregate-first evaluation of the estimators: (building, town) groups of the raw register.

Every eligibility rule is decided either by the row alone, by its town (``known_town``), or by
its building (``not_superseded``: the building has a reading after remediation anywhere in the
register). The building- and town-level estimators therefore never need the raw rows
re-shuffled: one scan of the register feeds a partial (map-side) aggregation keyed by
``(building_id, town_id)`` of the rows that can matter, and keeps, separately for ordinary and for other readings, the
count, sum and maximum of the floor-corrected values passing the row rules, plus whether the
group holds an after-remediation reading. Only these partial states cross the network. In a register ordered by date a building's readings
lie far apart, so with many scan tasks there is nearly one state per eligible reading; what the
partial aggregation saves is the hot key, as a building or town holding a large share of the
readings costs no more than any other.

Remediation is then applied per building on the small aggregated table (a window on
``building_id``), and the known-town rule per town, where the population join happens anyway.
The same group aggregation runs as the stateful part of the streaming estimators.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions import rules as R
from exposure_stats.functions.math import log_base
from exposure_stats.operators.floors import attach_mean_floor, corrected_value

BUILDING_KEYS = ("building_id", "town_id")
STATISTICS = ("mean", "max", "geomean", "above")


def _kind_aggregates(ok: Column, value: Column, missing: Column, suffix: str) -> list[Column]:
    return [
        F.count_if(ok).alias(f"n_{suffix}"),
        F.sum(F.when(ok, value)).alias(f"s_{suffix}"),
        F.max(F.when(ok, value)).alias(f"m_{suffix}"),
        F.count_if(ok & missing).alias(f"bad_{suffix}"),
    ]


def value_groups(
    readings: DataFrame,
    floors: DataFrame,
    *,
    by: tuple[str, ...] = (),
    cutoff: _dt.date | None = None,
    row_filter: Column | None = None,
    log_values: bool = False,
    floor_keys: tuple[str, ...] = ("canton",),
    raw_counts: bool = False,
    coefficient: float = S.FLOOR_COEFFICIENT,
) -> DataFrame:
    """Partial sums of corrected readings per ``(*by, building_id, town_id)``.

    ``row_filter`` is an extra row-level condition (null drops the row). With ``log_values``
    the summed value is ``log10`` of the corrected reading (for geometric means).
    ``floor_keys`` are the columns the floor table is looked up by, ``coefficient`` that of the
    floor correction. Works on a batch or a
    streaming ``readings`` frame. Rows that neither pass the row rules nor mark a remediated
    building leave before the aggregation; ``raw_counts`` keeps them, for the column ``rows``.
    """
    rows = attach_mean_floor(readings, floors, floor_keys)
    ok = R.all_of(R.row_local_rules(cutoff).values())
    if row_filter is not None:
        ok = ok & F.coalesce(row_filter, F.lit(False))
    value = corrected_value(coefficient=coefficient)
    if log_values:
        value = log_base(10.0, value)
    missing = F.col("mean_floor").isNull()
    ordinary = R.is_ordinary()
    if not raw_counts:
        rows = rows.where(ok | F.coalesce(R.is_after_remediation(), F.lit(False)))
    return rows.groupBy(*by, *BUILDING_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(R.is_after_remediation()).alias("has_after"),
        *_kind_aggregates(ok & ordinary, value, missing, "ord"),
        *_kind_aggregates(ok & ~ordinary, value, missing, "oth"),
        F.min(F.when(ok & missing, canton_code(F.col("canton")))).alias("bad_canton"),
    )


def remap_groups(groups: DataFrame, resolved: DataFrame) -> DataFrame:
    """Move the groups of vanished towns to their final town and add up groups that now coincide.

    ``resolved`` maps ``old_town_id`` to ``final_town_id``. Aggregated groups are joined, not
    readings, so a town that holds many readings is no large key.
    """
    mapping = resolved.select(F.col("old_town_id").alias("town_id"), "final_town_id")
    moved = groups.join(mapping, "town_id", "left")
    moved = moved.withColumn("town_id", F.coalesce("final_town_id", "town_id"))
    merge = {"has_after": F.bool_or, "m_ord": F.max, "m_oth": F.max, "bad_canton": F.min}
    values = [name for name in groups.columns if name not in BUILDING_KEYS]
    return moved.groupBy(*BUILDING_KEYS).agg(*[merge.get(name, F.sum)(name).alias(name) for name in values])


def with_remediation(groups: DataFrame) -> DataFrame:
    """Add ``remediated``: whether any group of the same building has an after-remediation row."""
    return groups.withColumn(
        "remediated", F.bool_or("has_after").over(Window.partitionBy("building_id"))
    )


def building_values(
    groups: DataFrame, statistic: str = "mean", level: float | None = None
) -> DataFrame:
    """One row per group with ``n`` eligible-by-row readings and the building value.

    Ordinary readings of remediated buildings are removed here. ``statistic`` is the value
    representing a building: ``mean`` or ``max`` of corrected readings, ``geomean``
    (``10^mean(log10)``, needs groups built with ``log_values=True``), or ``above``: 1.0 when
    the mean exceeds ``level``, else 0.0. ``building_value`` is null when ``n`` is 0; ``highest``
    is the largest of the readings' values; ``bad`` marks groups with an eligible reading lacking a mean floor.
    """
    if statistic not in STATISTICS:
        raise ValueError(f"statistic must be one of {STATISTICS}")
    keep = ~F.col("remediated")
    n = F.col("n_oth") + F.when(keep, F.col("n_ord")).otherwise(F.lit(0))
    total = F.coalesce(F.col("s_oth"), F.lit(0.0)) + F.when(
        keep, F.coalesce(F.col("s_ord"), F.lit(0.0))
    ).otherwise(F.lit(0.0))
    top = F.greatest(F.col("m_oth"), F.when(keep, F.col("m_ord")))
    bad = F.col("bad_oth") + F.when(keep, F.col("bad_ord")).otherwise(F.lit(0))
    mean = F.try_divide(total, n.cast("double"))
    if statistic == "above" and level is None:
        raise ValueError("statistic 'above' needs a level")
    above = (mean > F.lit(level)).cast("double") if level is not None else None
    value = {"mean": mean, "max": top, "geomean": F.pow(F.lit(10.0), mean), "above": above}[
        statistic
    ]
    passthrough = [c for c in groups.columns if c not in _STATE_COLUMNS]
    return with_remediation(groups).select(
        *passthrough,
        n.cast("long").alias("n"),
        F.when(n > 0, value).cast("double").alias("building_value"),
        top.cast("double").alias("highest"),
        (bad > 0).alias("bad"),
    )


_STATE_COLUMNS = {
    "has_after", "n_ord", "s_ord", "m_ord", "bad_ord", "n_oth", "s_oth", "m_oth", "bad_oth",
}


# Aggregation buffers of fixed width keep Spark on hash aggregation (a string minimum would
# force a sort of every raw row), so the canton named in the missing-floor error travels as a
# number: its first 7 UTF-8 bytes read as one integer. Codes are 2 letters, so this is exact
# for them; a longer unknown value is named by its first 7 bytes.
_CODE_BYTES = 7


def canton_code(canton: Column) -> Column:
    """Fixed-width integer standing for a canton value (see :func:`canton_name`)."""
    hex_digits = F.substring(F.hex(F.encode(canton, "UTF-8")), 1, 2 * _CODE_BYTES)
    return F.when(F.length(hex_digits) > 0, F.conv(hex_digits, 16, 10).cast("long"))


def canton_name(code: Column) -> Column:
    """The canton text back from :func:`canton_code`."""
    return F.decode(F.unhex(F.conv(code.cast("string"), 10, 16)), "UTF-8")


def missing_floor_guard(value: Column, any_bad: Column, canton: Column) -> Column:
    """``value``, or a job failure naming the canton when an eligible reading had no mean floor."""
    return F.when(
        F.coalesce(any_bad, F.lit(False)),
        F.raise_error(F.concat(F.lit("no mean floor for canton "),
                               F.coalesce(canton_name(canton), F.lit("<null>")))),
    ).otherwise(value)


def town_values(
    buildings: DataFrame, populations: DataFrame, *, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per ``(*by, town_id)``: the unweighted mean of building values and the population.

    ``eligible_town`` is the known-town rule: the town is null or has a population row.
    Groups with no eligible reading are not counted as buildings. ``squared_deviations`` is the
    sum over buildings of their squared distance from the town mean.
    """
    has = F.col("n") > 0
    towns = buildings.groupBy(*by, "town_id").agg(
        F.sum("rows").alias("raw_readings"),
        F.sum(F.when(has, F.col("n")).otherwise(F.lit(0))).cast("long").alias("readings"),
        F.count_if(has).alias("buildings"),
        F.avg(F.when(has, F.col("building_value"))).alias("town_mean"),
        (F.var_pop(F.when(has, F.col("building_value"))) * F.count_if(has)).alias("squared_deviations"),
        F.bool_or(has & F.col("bad")).alias("any_bad"),
        F.min(F.when(has & F.col("bad"), F.col("bad_canton"))).alias("bad_canton"),
    )
    pops = populations.select("town_id", "population", F.lit(True).alias("known"))
    return (
        towns.join(pops, "town_id", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
        .withColumn("eligible_town", F.col("town_id").isNull() | F.col("known"))
    )


def population_weighted_mean(towns: DataFrame, *, by: tuple[str, ...] = ()) -> DataFrame:
    """``sum(population * town_mean) / sum(population)`` over measured towns with a population.

    Null mean and 0 population when no town matches. Towns without readings are not in the
    denominator.
    """
    eligible = towns.where(F.col("eligible_town") & (F.col("readings") > 0))
    weight = F.when(F.col("known"), F.col("population").cast("double"))
    out = eligible.groupBy(*by).agg(
        F.sum(weight * F.col("town_mean")).alias("_weighted"),
        F.sum(weight).alias("_weight"),
        F.sum(F.when(F.col("known"), F.col("population"))).alias("_population"),
        F.bool_or("any_bad").alias("_any_bad"),
        F.min("bad_canton").alias("_bad_canton"),
        F.count_if(F.col("known")).alias("_matched"),
    )
    mean = missing_floor_guard(
        F.try_divide(F.col("_weighted"), F.col("_weight")), F.col("_any_bad"), F.col("_bad_canton")
    )
    result = out.select(
        *by,
        mean.cast("double").alias("national_mean"),
        F.coalesce(F.col("_population"), F.lit(0)).cast("long").alias("covered_population"),
        F.col("_matched"),
        F.coalesce("_any_bad", F.lit(False)).alias("_any_bad"),
    )
    return result


def rule_groups(
    readings: DataFrame,
    *,
    by: tuple[str, ...] = (),
    audit_cutoff: _dt.date | None = None,
    extra_rules: dict[str, Column] | None = None,
) -> DataFrame:
    """Per ``(*by, building_id, town_id)``: raw rows, failures of each row rule, and the
    counts needed for the two lookup rules (ordinary rows; rows passing every row rule).

    ``audit_cutoff`` adds a failure count of the end-date rule, which eligibility (``ok_*``)
    does not use. ``extra_rules`` are further named row rules (a null result fails): their
    failures are counted and eligibility requires them.
    """
    local = R.row_local_rules(None)
    extras = {name: F.coalesce(rule, F.lit(False)) for name, rule in (extra_rules or {}).items()}
    ok = R.all_of([*local.values(), *extras.values()])
    audited = dict(local)
    if audit_cutoff is not None:
        audited["before_cutoff"] = R.before_cutoff(audit_cutoff)
    audited.update(extras)
    ordinary = R.is_ordinary()
    return readings.groupBy(*by, *BUILDING_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(R.is_after_remediation()).alias("has_after"),
        F.count_if(ordinary).alias("ordinary_rows"),
        F.count_if(ok & ordinary).alias("ok_ord"),
        F.count_if(ok & ~ordinary).alias("ok_oth"),
        *[F.count_if(~rule).alias(f"fail_{name}") for name, rule in audited.items()],
    )


def attach_known_town(groups: DataFrame, populations: DataFrame) -> DataFrame:
    """Add ``known_town`` (never null) from the population keys, joined on ``town_id``."""
    keys = (
        populations.where(F.col("town_id").isNotNull())
        .select("town_id")
        .distinct()
        .withColumn("known_town", F.lit(True))
    )
    return groups.join(keys, "town_id", "left").withColumn(
        "known_town", F.coalesce(F.col("known_town"), F.lit(False))
    )
