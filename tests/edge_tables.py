"""A 16-reading register with hand-computed answers, written as parquet tables.

The rows are made up for the tests. Each rule is failed by a known set of ids, building 21
vanishes because an invalid after-remediation reading still supersedes its ordinary reading,
reading 15 has no town, and reading 3 (exactly 1000 Bq/m3 on an unknown floor) lands one
histogram bin below where log10 would put it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from exposure_stats import schema as S

# measurement_id, canton, town_id, building_id, measurement_type, end_date, occupancy,
# floor_no, concentration, validated
EDGE_READINGS = [
    (1, "BE", 1, 10, "Messung", "2003-12-31", "YES_LONG", 0, 100.0, "Y"),
    (2, "BE", 1, 10, "Messung", "2004-01-01", "YES_SHORT", 1, 200.0, "Y"),
    (3, "BE", 1, 11, "Messung", None, "YES_LONG", None, 1000.0, "Y"),
    (4, "TI", 2, 20, "Messung", "2001-03-01", "YES_LONG", 0, 900.0, "Y"),
    (5, "TI", 2, 20, "Messung nach der Sanierung", "2010-03-01", "YES_LONG", 2, 80.0, "Y"),
    (6, "TI", 2, 20, None, "2002-03-01", "YES_LONG", 20, 2.0, "Y"),
    (7, "TI", 2, 21, "Messung", "2002-03-01", "YES_LONG", 0, 500.0, "Y"),
    (8, "TI", 2, 21, "Messung nach der Sanierung", "2003-03-01", "YES_LONG", 0, 50.0, "N"),
    (9, "BE", 99, 30, "Messung", "2002-03-01", "YES_LONG", 0, 70.0, "Y"),
    (10, "BE", 1, 12, "Messung", "2002-03-01", "NO", -1, 300.0, "Y"),
    (11, "BE", 1, 12, "Messung", "2002-03-01", "YES_LONG", 21, 30.0, "Y"),
    (12, "BE", 1, 12, "Messung", "2002-03-01", "YES_LONG", 0, None, "Y"),
    (13, "BE", 1, 12, "Messung", "2002-03-01", "YES_LONG", 0, 0.0, "Y"),
    (14, "BE", 1, 12, "Messung", "2002-03-01", None, 0, 40.0, None),
    (15, "BE", None, 40, "Messung", "2002-03-01", "YES_LONG", 1, 60.0, "Y"),
    (16, "BE", 1, 12, "Messung", "2002-03-01", "YES_LONG", 0, float("nan"), "Y"),
]

POPULATIONS = [(1.0, 1000.0), (2.0, 3000.0), (3.0, 50000.0)]

# Mean floors: BE (1 + 3) / 2 / 2 = 1.0, TI (2*3 + 10) / 4 / 2 = 2.0.
CENSUS = [
    (2020, "Bern / Berne", "1 ét.", 1),
    (2020, "Bern / Berne", "3 ét.", 1),
    (2020, "Ticino", "2 ét.", 3),
    (2020, "Ticino", "10+ ét.", 1),
]

FLOORS_2004 = [("BE", 1.0), ("TI", 2.0)]


def reading_rows(rows=EDGE_READINGS):
    out = []
    for mid, canton, town, building, kind, end, occupancy, floor, conc, valid in rows:
        end_date = dt.date.fromisoformat(end) if end else None
        out.append((canton, building, None, town, mid, kind, None, end_date, "Wohnzimmer",
                    occupancy, floor, None, conc, valid))
    return out


def write_edge_tables(spark: SparkSession, folder: str, rows=EDGE_READINGS) -> str:
    spark.createDataFrame(reading_rows(rows), S.READINGS_SCHEMA).write.parquet(
        f"{folder}/radon_readings.parquet"
    )
    spark.createDataFrame(POPULATIONS, "town_code double, population double").write.parquet(
        f"{folder}/town_populations.parquet"
    )
    spark.createDataFrame(
        CENSUS, "census_year int, canton_full_name string, storey_label string, buildings bigint"
    ).write.parquet(f"{folder}/storey_census.parquet")
    spark.createDataFrame(FLOORS_2004, "canton string, mean_floor double").write.parquet(
        f"{folder}/canton_floor_2004.parquet"
    )
    spark.createDataFrame(
        [], "old_town_id bigint, new_town_id bigint, merge_date date"
    ).write.parquet(f"{folder}/town_merges.parquet")
    return folder
