"""Canton codes and storey labels of the building census."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full canton names as the census publishes them, mapped to the two-letter codes, in code order.
CANTON_CODES = {
    "Aargau": "AG",
    "Appenzell Innerrhoden": "AI",
    "Appenzell Ausserrhoden": "AR",
    "Bern / Berne": "BE",
    "Basel-Landschaft": "BL",
    "Basel-Stadt": "BS",
    "Fribourg / Freiburg": "FR",
    "Genève": "GE",
    "Glarus": "GL",
    "Graubünden / Grigioni / Grischun": "GR",
    "Jura": "JU",
    "Luzern": "LU",
    "Neuchâtel": "NE",
    "Nidwalden": "NW",
    "Obwalden": "OW",
    "St. Gallen": "SG",
    "Schaffhausen": "SH",
    "Solothurn": "SO",
    "Schwyz": "SZ",
    "Thurgau": "TG",
    "Ticino": "TI",
    "Uri": "UR",
    "Vaud": "VD",
    "Valais / Wallis": "VS",
    "Zug": "ZG",
    "Zürich": "ZH",
}


def canton_code(full_name: Column) -> Column:
    """Two-letter code of a full canton name; a name outside the list fails the job."""
    mapping = F.create_map(*[F.lit(x) for pair in CANTON_CODES.items() for x in pair])
    code = mapping[full_name]
    return F.when(
        code.isNull(),
        F.raise_error(
            F.concat(F.lit("unknown canton name: "), F.coalesce(full_name, F.lit("<null>")))
        ),
    ).otherwise(code)


def storey_count(label: Column) -> Column:
    """Storeys of a census label: 10 when it starts with ``10``, else its first digit.

    ``10+ ét.`` counts as 10. A label that does not start with a digit fails the job.
    """
    first = F.substring(label, 1, 1)
    return (
        F.when(label.startswith("10"), F.lit(10))
        .when(first.rlike("^[0-9]$"), first.cast("int"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit("storey label without a leading digit: "),
                         F.coalesce(label, F.lit("<null>")))
            ).cast("int")
        )
    )
