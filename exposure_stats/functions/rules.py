"""Eligibility rules as boolean columns that are never null.

Each rule says which readings are *kept*. Text codes are compared exactly (case, spaces and
Unicode matter). The rules differ in how they treat a null: a null flag, occupancy or reading
fails rules 1-3, while a null town, floor or reading passes rules 4, 5 and 7, and a null end
date passes the optional cutoff rule.

``known_town`` and ``not_superseded`` look beyond the row (the population table, the other
readings of the building); they take the looked-up flag as a column argument.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposure_stats import schema as S


def validated() -> Column:
    """Rule 1: the validation flag is exactly ``Y``."""
    return F.col("validated").eqNullSafe(S.VALIDATED_CODE)


def occupied() -> Column:
    """Rule 2: the room is lived in (``YES_LONG`` or ``YES_SHORT``)."""
    return F.coalesce(F.col("occupancy").isin(*S.OCCUPIED_CODES), F.lit(False))


def measured() -> Column:
    """Rule 3: a concentration is present."""
    return F.col("concentration").isNotNull()


def known_town(town_known: Column) -> Column:
    """Rule 4: the town is null or has a population row (``town_known`` from a lookup)."""
    return F.col("town_id").isNull() | F.coalesce(town_known, F.lit(False))


def floor_range(low: int = S.MIN_FLOOR, high: int = S.MAX_FLOOR) -> Column:
    """Rule 5: the floor is null or within ``low..high`` inclusive."""
    return F.coalesce(F.col("floor_no").between(low, high), F.lit(True))


def is_ordinary() -> Column:
    """The measurement type is exactly ``Messung``."""
    return F.col("measurement_type").eqNullSafe(S.ORDINARY)


def is_after_remediation() -> Column:
    """The measurement type is exactly ``Messung nach der Sanierung``."""
    return F.col("measurement_type").eqNullSafe(S.AFTER_REMEDIATION)


def not_superseded(building_remediated: Column) -> Column:
    """Rule 6: false only for an ordinary reading in a building measured after remediation."""
    return ~(F.coalesce(building_remediated, F.lit(False)) & is_ordinary())


def positive() -> Column:
    """Rule 7: the concentration is null, or above 0 and not NaN (Spark ranks NaN above 0)."""
    c = F.col("concentration")
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(True))


def before_cutoff(cutoff: _dt.date = S.CUTOFF_2004) -> Column:
    """Optional rule 8: the end date is null or strictly before ``cutoff``."""
    return F.coalesce(F.col("end_date") < F.lit(cutoff), F.lit(True))


def row_local_rules(cutoff: _dt.date | None = None) -> dict[str, Column]:
    """The rules decided by the row alone, in report order (rule 8 only with a cutoff)."""
    rules = {
        "validated": validated(),
        "occupied": occupied(),
        "measured": measured(),
        "floor_range": floor_range(),
        "positive": positive(),
    }
    if cutoff is not None:
        rules[S.CUTOFF_RULE] = before_cutoff(cutoff)
    return rules


def all_of(columns) -> Column:
    """Conjunction of boolean columns (true for an empty list)."""
    result = F.lit(True)
    for column in columns:
        result = result & column
    return result
