"""Parse the vendor's CSV export into typed rows and detect schema drift in its header."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.functions.reuse import built_once
from hindscore.functions.text import (
    csv_fields,
    first_line,
    index_of,
    lines_after_first,
    number,
    unquoted,
    whole_number,
)
from hindscore.functions.times import parse_iso_date, vendor_date
from hindscore.operators.frames import select_once
from hindscore.schemas import CAPTURE_KEY

# The export's columns in their expected order, followed by the subset required for parsing.
EXPECTED_COLUMNS = (
    "D_TEMP",
    "H_TEMP",
    "Q_TEMP",
    "F_WKND_HLDY",
    "D_LST_UPD",
    "C_LST_UPD_USER_ID",
    "C_REGION",
    "C_WEATHER_SOURCE",
)
REQUIRED_COLUMNS = ("D_TEMP", "H_TEMP", "Q_TEMP", "C_REGION", "C_WEATHER_SOURCE")

LINE_FIELDS = [name.lower() for name in REQUIRED_COLUMNS]


def capture_file_name(capture_date: Column, am_pm: Column | None = None) -> Column:
    """Return ``yyyy-MM-dd.csv`` for a morning capture and ``yyyy-MM-dd_pm.csv`` for an afternoon one."""
    suffix = (
        F.lit(".csv")
        if am_pm is None
        else F.when(am_pm == "pm", "_pm.csv").otherwise(".csv")
    )
    return F.concat(capture_date.cast("string"), suffix)


@built_once
def morning_capture_date(file_name: Column | str) -> Column:
    """Parse the date from a file named exactly ``yyyy-MM-dd.csv``. Return null for any other name."""
    return F.when(
        F.substr(file_name, F.lit(11)) == ".csv",
        parse_iso_date(F.substring(file_name, 1, 10)),
    )


def filter_by_capture_dates(
    split_lines: DataFrame, dates: Collection[date] | None
) -> DataFrame:
    """Filter to the morning captures of ``dates`` by file name, before parsing. ``None`` keeps all lines."""
    if dates is None:
        return split_lines
    return split_lines.filter(
        F.col("file_name").isin([f"{day}.csv" for day in sorted(dates)])
    )


@built_once
def _missing_columns(wanted: tuple[str, ...]) -> Column:
    return F.array_sort(F.array_except(F.lit(list(wanted)), "names"))


@built_once
def _get_field(name: str) -> Column:
    """Return the unquoted element of ``fields`` at the index stored in column ``name``."""
    return unquoted(F.get("fields", F.col(name))).alias(name)


def _with_header(files: DataFrame) -> DataFrame:
    """Add the ``header`` line, its column ``names``, and a ``usable`` flag set when all required columns exist."""
    header = F.regexp_replace(
        first_line(F.col("content").cast("string")), r"\A\x{FEFF}", ""
    )
    with_header = files.withColumn("header", F.make_valid_utf8(header))
    with_names = select_once(
        with_header,
        *with_header.columns,
        names=F.transform(csv_fields("header"), unquoted),
    )
    return with_names.withColumn(
        "usable", F.size(_missing_columns(REQUIRED_COLUMNS)) == 0
    )


def _cast_fields(lines: DataFrame, *keep: str, **extra_cols: Column) -> DataFrame:
    """Cast the five string fields. Filters on source code and region run before the other fields are parsed."""
    for name in ("c_weather_source", "c_region"):
        lines = select_once(
            lines,
            *(other for other in lines.columns if other != name),
            **{name: whole_number(name)},
        )
    return select_once(
        lines,
        *keep,
        "c_weather_source",
        "c_region",
        d_temp=vendor_date("d_temp"),
        h_temp=whole_number("h_temp"),
        q_temp=number("q_temp"),
        **extra_cols,
    ).select(*keep, *extra_cols, *LINE_FIELDS)


def parse_file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """Parse the data lines of captured files into typed columns, resolved by header name.

    Files missing a required column are skipped. An unparseable field becomes null and its row is kept.
    """
    id_cols = [*CAPTURE_KEY, *keep]
    lines = (
        _with_header(files.select(*id_cols, "content"))
        .filter("usable")
        .select(
            *id_cols,
            *(index_of("names", name).alias(name.lower()) for name in REQUIRED_COLUMNS),
            lines_after_first(F.col("content").cast("string")).alias("lines"),
        )
        .select(*id_cols, *LINE_FIELDS, F.explode_outer("lines").alias("line"))
        .filter(F.col("line") != "")
        .withColumn("fields", csv_fields("line"))
        .select(*id_cols, *map(_get_field, LINE_FIELDS))
    )
    return _cast_fields(lines, *id_cols)


def file_regions(files: DataFrame) -> DataFrame:
    """Return the distinct feed, capture date and region combinations in the captured files."""
    return parse_file_lines(files).select(*CAPTURE_KEY, "c_region").dropna().distinct()


def parse_split_lines(split_lines: DataFrame) -> DataFrame:
    """Parse lines that are already split into fields. Only morning files get a ``capture_date``."""
    return _cast_fields(
        split_lines, "feed_id", capture_date=morning_capture_date("file_name")
    )


def parse_morning_lines(split_lines: DataFrame) -> DataFrame:
    """Parse ``split_lines``, keeping only the morning captures."""
    return parse_split_lines(split_lines).filter(F.isnotnull("capture_date"))


def get_morning_captures(split_lines: DataFrame) -> DataFrame:
    """Return the feed and date of each morning capture present in ``split_lines``."""
    files = split_lines.select("feed_id", "file_name").distinct()
    captures = select_once(
        files, "feed_id", capture_date=morning_capture_date("file_name")
    )
    return captures.filter(F.isnotnull("capture_date"))


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the files missing required columns, with a ``reason`` listing those columns."""
    reason = F.concat(
        F.lit("missing "), F.array_join(_missing_columns(REQUIRED_COLUMNS), ", ")
    )
    return (
        _with_header(files)
        .filter(~F.col("usable"))
        .select(*files.columns, reason.alias("reason"))
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Compare each captured file's header with the expected header and with that of its feed's previous file."""
    feed_window = Window.partitionBy("feed_id").orderBy("capture_date")
    return _with_header(files.select(*CAPTURE_KEY, "content")).select(
        *CAPTURE_KEY,
        "header",
        _missing_columns(EXPECTED_COLUMNS).alias("missing_columns"),
        F.array_sort(F.array_except("names", F.lit([*EXPECTED_COLUMNS, ""]))).alias(
            "extra_columns"
        ),
        F.when(F.col("names") == F.lit(list(EXPECTED_COLUMNS)), "expected")
        .when(F.col("usable"), "compatible")
        .otherwise("unusable")
        .alias("status"),
        F.coalesce(
            F.col("header") != F.lag("header").over(feed_window), F.lit(False)
        ).alias("changed"),
    )
