"""Both estimates from raw CSV exports (made-up files)."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from exposure_stats import schema as S
from exposure_stats.plans.exports import estimates_from_exports
from exposure_stats.session import checkpoint_dir

TOWNS = {1: 100, 2: 300}


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    Path(path).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_estimates_from_exports_store_a_small_register(spark, scratch):
    # Made-up exports: 4,000 readings on the mean floor of their canton, of 10 and 100 Bq/m3 in one town, 100 and 1,000
    # in the other.
    readings = [
        f'BE;{i};;{1 + i % 2};{i};Messung;01.02.2003;15.03.2003;"Stube; ""gross""";YES_LONG;1;;{(10, 100, 100, 1000)[i % 4]}.0;Y'
        for i in range(4_000)
    ]
    _write(f"{scratch}/register/part.csv", [";".join(S.EXPORT_COLUMNS), readings[0], ";" * 13, *readings[1:]])
    _write(f"{scratch}/census/part.csv", ["Canton,Nombre d'étages,2009,2020", "Bern / Berne,2 ét.,5,7"])
    preamble, notes = ["Titre,", "x,", ",", "Etat,", "Source,"], ["Total,", "Note,", "---,"]
    towns = [f"{code}.0,{people}.0" for code, people in TOWNS.items()]
    _write(f"{scratch}/towns/part.csv", [*preamble, "Code commune,Habitants", *notes, *towns])

    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("prepared-exports-*"))
    row = estimates_from_exports(
        spark, f"{scratch}/register", f"{scratch}/towns", f"{scratch}/census"
    ).first()
    assert row["national_mean"] == pytest.approx((100 * 55 + 300 * 550) / 400)
    assert (row["covered_population"], row["n"], row["within_one_sigma"]) == (400, 4_000, 2_000)
    assert (row["mu"], row["sigma"]) == (pytest.approx(2.0), pytest.approx(0.5**0.5))

    (stored,) = set(folder.glob("prepared-exports-*")) - before
    size = sum(f.stat().st_size for f in stored.glob("register/part-*"))
    assert 0 < size < sum(map(len, readings)) / 4
