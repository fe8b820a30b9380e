"""CSV exports of the radon tables: typed readers, the preparation of raw exports, and the mean-floor file.

All readers bind a fixed schema by position (header names are ignored) and keep Spark's
permissive mode: a cell that does not parse as its column's type becomes null, while a line
with more fields than the schema fails the read. Line ends are detected (LF and CRLF read
the same). Writers keep text exactly: leading and trailing spaces are not trimmed.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_stats import schema as S
from exposure_stats.functions.math import round_half_up
from exposure_stats.session import scratch_path

# Keep every character of a cell when writing CSV.
_WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    # A quote inside a quoted cell is doubled, and a backslash is a plain character.
    "escape": '"',
}


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    *,
    sep: str = ",",
    date_format: str | None = None,
    line_sep: str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Typed CSV scan with a header line, binding ``schema`` by position.

    ``multi_line`` reads quoted cells that hold line breaks; a file is then not split over tasks.

    ``maxColumns`` is the schema's width, so a line with more fields fails the read.
    """
    reader = spark.read.schema(schema).options(
        header=True,
        sep=sep,
        encoding=encoding,
        mode="PERMISSIVE",
        enforceSchema=True,
        escape='"',
        maxColumns=len(schema.fields),
        multiLine=multi_line,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def _empty_text_as_null(df: DataFrame) -> DataFrame:
    """Quoted empty cells read as empty strings; the exports mean null by an empty cell."""
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(""), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_measurements(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The reading register from its comma export: 14 typed columns, dates as ``dd.MM.yyyy``."""
    raw = read_delimited(spark, path, S.READINGS_SCHEMA, date_format="dd.MM.yyyy")
    return _empty_text_as_null(raw)


POPULATION_FILE_SCHEMA = T.StructType(
    [T.StructField("town_code", T.DoubleType()), T.StructField("population", T.DoubleType())]
)


def read_populations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Town populations from comma CSV; both numbers read as double, truncated to bigint."""
    raw = read_delimited(spark, path, POPULATION_FILE_SCHEMA)
    return raw.select(
        F.col("town_code").try_cast("long").alias("town_id"),
        F.col("population").try_cast("long").alias("population"),
    )


MEAN_FLOOR_SCHEMA = T.StructType(
    [T.StructField("canton", T.StringType()), T.StructField("mean_floor", T.DoubleType())]
)


def read_mean_floors_2004(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The ready-made 2004 mean floor per canton from a semicolon-separated file."""
    return read_delimited(spark, path, MEAN_FLOOR_SCHEMA, sep=";")


CENSUS_FILE_SCHEMA = T.StructType(
    [
        T.StructField("canton_name", T.StringType()),
        T.StructField("storey_label", T.StringType()),
        T.StructField("buildings", T.LongType()),
    ]
)


def read_storey_census(spark: SparkSession, path_template: str, year: int) -> DataFrame:
    """One census year's building counts by canton and storey label.

    ``path_template`` holds ``{year}``, which is replaced by the census year.
    """
    return read_delimited(spark, path_template.format(year=year), CENSUS_FILE_SCHEMA)


def write_mean_floors(floors: DataFrame, path: str) -> None:
    """Write ``canton,mean_floor`` as one headed CSV part file, sorted by canton.

    Values are rounded to two places with ties toward +infinity. Earlier content of ``path``
    is replaced. The table holds one row per canton, so one file is small by construction.
    """
    (
        floors.select("canton", round_half_up(F.col("mean_floor"), 2).alias("mean_floor"))
        .repartition(1)
        .sortWithinPartitions("canton")
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .csv(path)
    )


def read_mean_floor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back a file written by :func:`write_mean_floors`."""
    return read_delimited(spark, path, MEAN_FLOOR_SCHEMA)


def _blank(columns: list[str]) -> Column:
    """Whether all cells of a row are null or empty (a blank line of a sheet export)."""
    blank = F.lit(True)
    for name in columns:
        blank = blank & F.coalesce(F.col(f"`{name}`") == F.lit(""), F.lit(True))
    return blank


def _read_text_sheet(spark: SparkSession, path: str | list[str], sep: str) -> DataFrame:
    """A headed CSV sheet with every cell read as text."""
    return spark.read.options(
        header=True,
        sep=sep,
        encoding="UTF-8",
        escape='"',
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


# Where a row lies in its input: the file, the part of it that one task read, the row in that part.
_PLACE = ["_file", "_part", "_row"]


def _with_place(scan: DataFrame) -> DataFrame:
    """Add the place of every row to a file scan; rows sorted by it are in input order.

    Spark reads large files first and splits them over tasks, so a scan alone has no such order.
    """
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )


# A compressed file is read by one task, so each holds at most this many lines.
_COMPRESSED_LINES = 1_000_000


def _write_text_sheet(df: DataFrame, path: str, compression: str | None = None) -> None:
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    if compression:
        writer = writer.options(compression=compression, maxRecordsPerFile=_COMPRESSED_LINES)
    writer.csv(path)


def _bytes(size: str) -> int:
    """The number of bytes that a Spark setting such as ``128m`` means."""
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def _as_pattern(url: str) -> str:
    """A Hadoop path pattern that only the file of this URL matches."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(url)).replace(",", r"{\,}")


def _read_in_order(spark: SparkSession, files: list[str], columns: list[str], sep: str = ",") -> DataFrame:
    """Headed CSV files with every cell read as text, rows in order of ``files`` and their lines.

    Spark's file scans read large files first. Here the parts of the files are read in their order, so
    no row has to be moved to another task.
    """
    if not files:
        return spark.createDataFrame([], _text_schema(columns))
    lines = spark.sparkContext.newAPIHadoopFile(
        ",".join(map(_as_pattern, files)),
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "mapreduce.input.fileinputformat.split.maxsize": str(
                _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
            )
        },
    )
    lines = lines.filter(lambda line: line[0] > 0).values()  # the header is the line at byte 0 of each file
    return spark.read.schema(_text_schema(columns)).options(
        sep=sep,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(lines)


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_text_sheet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a comma CSV written by the preparation steps, every cell as text, in written order."""
    # Names differ only in the numbers of the task and of its file, which may outgrow their leading zeros.
    files = sorted(spark.read.text(path).inputFiles(), key=lambda name: [int(n) for n in re.findall(r"\d+", name)])
    return _read_in_order(spark, files, columns)


def prepare_measurements(
    spark: SparkSession, source: str | list[str], target: str, compression: str | None = None
) -> DataFrame:
    """Cut a wide semicolon register export to the 14 needed columns as comma CSV.

    Blank lines are dropped; every other line is kept with its cells unchanged. Files are taken in
    order of their names, and lines stay in their order within and over files. ``compression``
    (``gzip``, for instance) compresses the written files. Returns the written file read back in the
    same order.
    """
    scan = _read_text_sheet(spark, source, ";")
    sheet = _read_in_order(spark, sorted(scan.inputFiles()), scan.columns, ";")
    filled = sheet.where(~_blank(sheet.columns))
    _write_text_sheet(filled.select(*[F.col(f"`{c}`") for c in S.EXPORT_COLUMNS]), target, compression)
    return read_text_sheet(spark, target, list(S.EXPORT_COLUMNS))


STOREY_SHEET_COLUMNS = {"canton_full_name": "Canton", "storey_label": "Nombre d'étages"}


def prepare_storey_census(
    spark: SparkSession, source: str | list[str], target: str, year: int
) -> DataFrame:
    """Cut a wide storey census sheet to canton, storey label and one year's building count."""
    sheet = _read_text_sheet(spark, source, ",")
    cut = sheet.where(~_blank(sheet.columns)).select(
        *[F.col(f"`{name}`").alias(alias) for alias, name in STOREY_SHEET_COLUMNS.items()],
        F.col(f"`{year}`").alias("buildings"),
    )
    _write_text_sheet(cut, target)
    return read_text_sheet(spark, target, ["canton_full_name", "storey_label", "buildings"])


# Layout of a published population sheet saved as CSV: preamble lines before the header,
# and lines of totals and notes between the header and the first town.
POPULATION_SHEET_PREAMBLE = 5
POPULATION_SHEET_DISCARDED = 3
POPULATION_SHEET_COLUMNS = {"town_code": "Code commune", "population": "Habitants"}

# Splits a CSV line at commas outside double quotes.
_CSV_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _csv_cells(line):
    cells = F.split(line, _CSV_FIELD_SPLIT, -1)
    return F.transform(
        cells,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.regexp_replace(F.substring(c, 2, F.length(c) - 2), '""', '"'),
        ).otherwise(c),
    )


def numbered_lines(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """``sheet, line_no, line``: the lines of text files, counted from 0 in each file.

    A file may be split over many tasks: each part's lines are counted first, and the counts of the
    parts before it are added to a line's number within its part. The lines are stored once in the
    shared checkpoint folder, so that both steps see the same parts.
    """
    path = scratch_path(spark, "sheet-lines")
    _with_place(spark.read.text(source)).write.parquet(path)
    lines = spark.read.parquet(path)
    parts = lines.groupBy("_file", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_file", "_part", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    # One row per part of a file, of which Spark's own file listing holds as many.
    return lines.join(F.broadcast(parts), ["_file", "_part"]).select(
        F.col("_file").alias("sheet"),
        (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"),
        F.col("value").alias("line"),
    )


def prepare_populations(spark: SparkSession, source: str | list[str], target: str) -> DataFrame:
    """Extract town code and inhabitants from published population sheets saved as CSV.

    Each sheet has preamble lines, one header line, then lines of totals and notes to discard
    before the towns; their columns may stand in another order in each sheet. Returns the written
    file read back, sheets in order of their names and towns in the order of their lines.
    """
    lines = numbered_lines(spark, source)
    header_no = POPULATION_SHEET_PREAMBLE
    first_data = header_no + 1 + POPULATION_SHEET_DISCARDED
    headers = lines.where(F.col("line_no") == header_no).select(
        "sheet",
        *[
            F.array_position(_csv_cells(F.col("line")), name).alias(f"_pos_{alias}")
            for alias, name in POPULATION_SHEET_COLUMNS.items()
        ],
    )
    data = lines.where((F.col("line_no") >= first_data) & (F.trim(F.regexp_replace("line", ",", "")) != ""))
    data = data.withColumn("cells", _csv_cells(F.col("line")))
    # One header per file, of which Spark's own file listing holds as many.
    cut = data.join(F.broadcast(headers), "sheet").orderBy("sheet", "line_no").select(
        *[
            F.nullif(F.try_element_at("cells", F.col(f"_pos_{alias}").cast("int")), F.lit(""))
            .alias(alias)
            for alias in POPULATION_SHEET_COLUMNS
        ],
    )
    _write_text_sheet(cut, target)
    return read_text_sheet(spark, target, list(POPULATION_SHEET_COLUMNS))
