"""Column names, table schemas and the constants of the exposure model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Reading register, in the order of the register export.
READING_COLUMNS = (
    "canton",
    "building_id",
    "egid",
    "town_id",
    "measurement_id",
    "measurement_type",
    "start_date",
    "end_date",
    "room_type",
    "occupancy",
    "floor_no",
    "exposure",
    "concentration",
    "validated",
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("canton", T.StringType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("egid", T.LongType()),
        T.StructField("town_id", T.LongType()),
        T.StructField("measurement_id", T.LongType()),
        T.StructField("measurement_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("occupancy", T.StringType()),
        T.StructField("floor_no", T.IntegerType()),
        T.StructField("exposure", T.StringType()),
        T.StructField("concentration", T.DoubleType()),
        T.StructField("validated", T.StringType()),
    ]
)

# Names the register export uses for the same 14 columns, in the same order.
EXPORT_COLUMNS = (
    "KANTON",
    "ID_HAUS",
    "EGID",
    "GEMEINDENUMMER",
    "ID_MESSUNG",
    "MESSTYP",
    "START_TIME",
    "END_TIME",
    "RAUMTYP",
    "PERSONENAUFENTHALT",
    "ETAGE",
    "RADONEXPOSITION_KBQH_M3",
    "RADONKONZENTRATION_BQ_M3",
    "VALIDIERUNG",
)

# Measurement type codes (matched exactly, no trimming or case folding).
ORDINARY = "Messung"
AFTER_REMEDIATION = "Messung nach der Sanierung"

# Occupancy codes meaning the room is lived in.
OCCUPIED_CODES = ("YES_LONG", "YES_SHORT")

# Validation flag of a validated reading.
VALIDATED_CODE = "Y"

# Accepted floor range of a reading, inclusive.
MIN_FLOOR = 0
MAX_FLOOR = 20

# Exponential floor model: c * exp(FLOOR_COEFFICIENT * (mean_floor - floor_no)).
FLOOR_COEFFICIENT = -0.19

# Cutoff of the 2004 method: readings must end strictly before this date.
CUTOFF_2004 = _dt.date(2004, 1, 1)

# Default grid of the log histogram: [-1, 10) in bins of 2^-3.
HIST_LOW = -1.0
HIST_HIGH = 10.0
HIST_WIDTH_EXP = -3

# Census year whose mean floors the estimators use by default.
DEFAULT_CENSUS_YEAR = 2020

# Order of the eligibility rules in every report.
RULE_ORDER = (
    "validated",
    "occupied",
    "measured",
    "known_town",
    "floor_range",
    "not_superseded",
    "positive",
)
CUTOFF_RULE = "before_cutoff"

# Columns the population-weighted mean relies on; its checks require them to be non-null.
ESTIMATOR_COLUMNS = ("building_id", "concentration", "town_id", "canton", "measurement_id")

# Lookup tables as stored. Reading with a declared schema spares Spark the footer reads of
# schema inference on every job start.
POPULATIONS_SCHEMA = T.StructType(
    [T.StructField("town_code", T.DoubleType()), T.StructField("population", T.DoubleType())]
)
STOREY_CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("census_year", T.IntegerType()),
        T.StructField("canton_full_name", T.StringType()),
        T.StructField("storey_label", T.StringType()),
        T.StructField("buildings", T.LongType()),
    ]
)
FLOOR_2004_SCHEMA = T.StructType(
    [T.StructField("canton", T.StringType()), T.StructField("mean_floor", T.DoubleType())]
)
TOWN_MERGES_SCHEMA = T.StructType(
    [
        T.StructField("old_town_id", T.LongType()),
        T.StructField("new_town_id", T.LongType()),
        T.StructField("merge_date", T.DateType()),
    ]
)
