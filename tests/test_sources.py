"""CSV readers, the mean-floor writer and the preparation of raw exports (made-up files)."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.session import remove_scratch, scratch_path
from exposure_stats.sources import csv as CSV

HEADER = "KANTON,ID_HAUS,EGID,GEMEINDENUMMER,ID_MESSUNG,MESSTYP,START_TIME,END_TIME,RAUMTYP,PERSONENAUFENTHALT,ETAGE,RADONEXPOSITION_KBQH_M3,RADONKONZENTRATION_BQ_M3,VALIDIERUNG"
# Made-up register lines: a clean one, one with bad cells, spaces and an empty quoted cell.
LINES = [
    "BE,10,,1,100,Messung,01.02.2003,15.03.2003,Küche,YES_LONG,0,\"12,5\",120.5,Y",
    "TI,11,77,2,101,Messung nach der Sanierung,1.2.2003,31.12.2003, Keller ,YES_LONG ,1.0,,NaN,Y ",
    "ZH,12,,,102,\"\",,,,,,,-3.0,",
]


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(text) + newline)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_read_measurements(spark, scratch, newline):
    path = f"{scratch}/register/part.csv"
    _write(path, [HEADER, *LINES], newline)
    rows = {r["measurement_id"]: r for r in CSV.read_measurements(spark, path).collect()}
    assert set(rows) == {100, 101, 102}
    first, second, third = rows[100], rows[101], rows[102]
    assert first["start_date"] == dt.date(2003, 2, 1)
    assert first["exposure"] == "12,5" and first["egid"] is None
    assert first["room_type"] == "Küche" and first["validated"] == "Y"
    assert second["start_date"] is None, "single-digit day does not parse"
    assert second["floor_no"] is None, "1.0 is not an int"
    assert second["room_type"] == " Keller " and second["occupancy"] == "YES_LONG "
    assert second["validated"] == "Y " and second["concentration"] != second["concentration"]
    assert third["measurement_type"] is None and third["town_id"] is None
    assert third["validated"] is None and third["concentration"] == -3.0


def test_read_measurements_rejects_extra_fields(spark, scratch):
    path = f"{scratch}/wide/part.csv"
    _write(path, [HEADER, LINES[0] + ",extra"])
    with pytest.raises(Exception, match="maxColumns|out of bounds for length 14"):
        CSV.read_measurements(spark, path).collect()


def test_register_round_trip(spark, scratch, small):
    readings = spark.read.parquet(f"{small}/radon_readings.parquet")
    path = f"{scratch}/roundtrip"
    readings.write.options(
        header=True, dateFormat="dd.MM.yyyy", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
    back = CSV.read_measurements(spark, path)
    assert back.schema == S.READINGS_SCHEMA
    # Exact round trip as multisets; NaN and null compare equal to themselves in EXCEPT ALL.
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_read_populations_truncates(spark, scratch):
    path = f"{scratch}/pop/part.csv"
    _write(path, ["town_code,population", "1234.0,5000.0", "99.9,12.7", "abc,-3.5"])
    rows = sorted(CSV.read_populations(spark, path).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in rows] == [(99, 12), (1234, 5000), (None, -3)]


def test_read_mean_floors_and_census(spark, scratch):
    _write(f"{scratch}/f2004/part.csv", ["canton;mean_floor", "BE;1.11", "TI;1.29"])
    floors = {r["canton"]: r["mean_floor"] for r in CSV.read_mean_floors_2004(spark, f"{scratch}/f2004").collect()}
    assert floors == {"BE": 1.11, "TI": 1.29}
    _write(f"{scratch}/census-2020/part.csv",
           ["canton_full_name,storey_label,buildings", "Genève,10+ ét.,12", "Zürich,1 ét.,7"])
    census = CSV.read_storey_census(spark, f"{scratch}/census-{{year}}", 2020).collect()
    assert sorted(tuple(r) for r in census) == [("Genève", "10+ ét.", 12), ("Zürich", "1 ét.", 7)]


def test_write_mean_floors_rounds_half_up_and_sorts(spark, scratch):
    floors = spark.createDataFrame(
        [("ZH", 1.005), ("AG", -0.125), ("BE", 1.2649), ("TI", None)], "canton string, mean_floor double"
    )
    target = f"{scratch}/floors"
    CSV.write_mean_floors(floors.limit(1), target)
    CSV.write_mean_floors(floors, target)
    parts = glob.glob(f"{target}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines == ["canton,mean_floor", "AG,-0.12", "BE,1.26", "TI,", "ZH,1.0"]
    back = {r["canton"]: r["mean_floor"] for r in CSV.read_mean_floor_file(spark, target).collect()}
    assert back == {"AG": -0.12, "BE": 1.26, "TI": None, "ZH": 1.0}


def test_prepare_measurements(spark, scratch):
    # A made-up wide export with an extra column and an all-empty line.
    names = list(S.EXPORT_COLUMNS)
    header = ";".join(names[:2] + ["NOTIZ"] + names[2:])
    line = ";".join(["BE", "10", "x"] + ["v"] * 11 + [" Y "])
    _write(f"{scratch}/export/part.csv", [header, line, ";" * 14, line.replace("BE", "TI")])
    out = CSV.prepare_measurements(spark, f"{scratch}/export", f"{scratch}/prepared")
    rows = out.collect()
    assert out.columns == names
    assert sorted(r["KANTON"] for r in rows) == ["BE", "TI"]
    assert rows[0]["VALIDIERUNG"] == " Y "


def test_prepare_storey_census(spark, scratch):
    # A made-up census sheet with a blank line and a missing count.
    _write(f"{scratch}/sheet/part.csv", [
        "Canton,Nombre d'étages,2009,2020,Note",
        "Genève,1 ét.,10,12,a",
        ",,,,",
        "Uri,10+ ét.,3,,b",
    ])
    rows = CSV.prepare_storey_census(spark, f"{scratch}/sheet", f"{scratch}/cut", 2020).collect()
    assert sorted(tuple(r) for r in rows) == [("Genève", "1 ét.", "12"), ("Uri", "10+ ét.", None)]


def test_prepare_populations_from_several_sheets(spark, scratch):
    # Made-up population sheets: preamble, header, notes to discard, then towns.
    preamble = ["Titre,,", "Sous-titre,,", ",,", "Etat,,", "Source,,"]
    header = ["Code commune,Commune,Habitants"]
    notes = ["Total,,1000", '"Note, provisoire",,', "---,,"]
    _write(f"{scratch}/sheets/a.csv", preamble + header + notes + ["1.0,\"Aa, Bb\",100.0", "", "2.0,Cc,200.0"])
    _write(f"{scratch}/sheets/b.csv", preamble + header + notes + ["3.0,Dd,300.0"])
    rows = CSV.prepare_populations(spark, f"{scratch}/sheets/*.csv", f"{scratch}/pops").collect()
    assert sorted(tuple(r) for r in rows) == [("1.0", "100.0"), ("2.0", "200.0"), ("3.0", "300.0")]


@pytest.fixture()
def small_splits(spark):
    """Files are read in parts of 200 bytes and written in several, so that small ones are split over tasks."""
    small = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_prepared_register_keeps_input_order(spark, scratch, small_splits):
    # A made-up export in three files of different sizes, with blank lines.
    names, ids = list(S.EXPORT_COLUMNS), iter(range(10_000))
    for part, size in enumerate([5, 120, 40]):
        rows = [";".join(["BE", str(next(ids)), *["v"] * 12]) for _ in range(size)]
        _write(f"{scratch}/export/part-{part}.csv", [";".join(names), rows[0], ";" * 13, *rows[1:]])
    out = CSV.prepare_measurements(spark, f"{scratch}/export", f"{scratch}/prepared")
    assert [int(r["ID_HAUS"]) for r in out.collect()] == list(range(165))
    assert len(glob.glob(f"{scratch}/prepared/part-*.csv")) > 1


def test_preparing_a_register_moves_no_rows_between_tasks(spark, scratch, capsys):
    # A made-up export whose file names hold characters that path patterns give a meaning.
    for name, house in (("a, {1} [b] 50%25.csv", "1"), ("a, {2} *.csv", "2")):
        _write(f"{scratch}/export/{name}", [";".join(S.EXPORT_COLUMNS), ";".join(["BE", house, *["v"] * 12])])
    out = CSV.prepare_measurements(spark, f"{scratch}/export", f"{scratch}/prepared")
    assert [r["ID_HAUS"] for r in out.collect()] == ["1", "2"]
    out.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_compressed_register_keeps_input_order_over_many_files(spark, scratch, monkeypatch):
    # A made-up export.
    monkeypatch.setattr(CSV, "_COMPRESSED_LINES", 10)
    rows = [";".join(["BE", str(i), *["v"] * 12]) for i in range(125)]
    _write(f"{scratch}/export/part.csv", [";".join(S.EXPORT_COLUMNS), *rows])
    out = CSV.prepare_measurements(spark, f"{scratch}/export", f"{scratch}/prepared", compression="gzip")
    assert len(glob.glob(f"{scratch}/prepared/part-*.csv.gz")) == 13
    assert [int(r["ID_HAUS"]) for r in out.collect()] == list(range(125))


def test_population_sheets_larger_than_a_split(spark, scratch, small_splits):
    # Made-up sheets; the second has its columns in another order.
    preamble, notes = ["Titre,,", "x,,", ",,", "Etat,,", "Source,,"], ["Total,,", "Note,,", "---,,"]
    first = [f'{i}.0,"Ort, {i}",{i * 10}.0' for i in range(400)]
    second = [f"{i * 10}.0,Ort,{i}.0" for i in range(400, 450)]
    _write(f"{scratch}/sheets/a.csv", [*preamble, "Code commune,Commune,Habitants", *notes, *first], "\r\n")
    _write(f"{scratch}/sheets/b.csv", [*preamble, "Habitants,Commune,Code commune", *notes, *second])
    rows = CSV.prepare_populations(spark, f"{scratch}/sheets/*.csv", f"{scratch}/pops").collect()
    assert [tuple(r) for r in rows] == [(f"{i}.0", f"{i * 10}.0") for i in range(450)]


def test_only_own_scratch_tables_are_removed(spark, scratch):
    path = scratch_path(spark, "kept")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError, match="not a scratch path"):
        remove_scratch(spark, scratch)
    assert spark.read.parquet(path).count() == 3
    remove_scratch(spark, path)
    assert not os.path.exists(path) and os.path.exists(scratch)
