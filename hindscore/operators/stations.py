"""Parse station readings from the archive's daily CSV files and from the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import HTTP_OK
from hindscore.functions.reuse import built_once
from hindscore.functions.text import (
    first_line,
    index_of,
    lines_after_first,
    null_if_empty,
    number,
)
from hindscore.functions.times import reading_time
from hindscore.operators.frames import last_by, select_once

# Required columns in an archive file's header.
FILE_COLUMNS = ("station", "valid", "tmpf")

STATION_DAY_KEY = ["icao", "obs_date"]


@built_once
def _parse_header_names() -> Column:
    return F.split(first_line("body"), ",")


@built_once
def file_defect() -> Column:
    """Return the reason an archive file is invalid, or null if it is valid.

    The header is checked too, because the archive can return error text with a success status.
    """
    missing_cols = F.array_except(F.lit(list(FILE_COLUMNS)), _parse_header_names())
    return F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "fetch_failed").when(
        F.isnull("body") | (F.size(missing_cols) > 0), "bad_header"
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the invalid archive files with a ``reason`` column."""
    return files.withColumn("reason", file_defect()).filter(F.isnotnull("reason"))


def get_latest_valid_files(files: DataFrame) -> DataFrame:
    """Return the most recently fetched valid file for each station and date."""
    return last_by(
        files.filter(F.isnull(file_defect())), STATION_DAY_KEY, "fetched_ts", "fetch_id"
    )


def parse_file_lines(valid_files: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of archive files into typed columns, resolved by header name."""
    id_cols = ["fetch_id", *STATION_DAY_KEY]
    lines = (
        valid_files.select(
            *id_cols,
            *(
                index_of(_parse_header_names(), name).alias(name)
                for name in FILE_COLUMNS
            ),
            lines_after_first("body").alias("lines"),
        )
        .select(*id_cols, *FILE_COLUMNS, F.explode_outer("lines").alias("line"))
        .filter(F.col("line") != "")
        .withColumn("fields", F.split("line", ","))
        .select(
            *id_cols,
            *(F.get("fields", F.col(name)).alias(name) for name in FILE_COLUMNS),
        )
    )
    return select_once(
        lines,
        *id_cols,
        station=null_if_empty(F.col("station")),
        reading_ts=reading_time("valid"),
        tmpf=number("tmpf"),
    )


def parse_archive_readings(valid_files: DataFrame) -> DataFrame:
    """Parse archive readings, dropping rows with an invalid timestamp. Invalid temperatures become null."""
    return parse_file_lines(valid_files).filter(F.isnotnull("reading_ts"))


def parse_live_readings(observations: DataFrame) -> DataFrame:
    """Parse live feed rows to the same types as archive readings, dropping rows with an invalid timestamp."""
    parsed = select_once(
        observations,
        "icao",
        "arrived_ts",
        reading_ts=reading_time("valid"),
        tmpf=number("tmpf"),
    )
    return parsed.filter(F.isnotnull("reading_ts"))


def find_scan_problems(files: DataFrame) -> DataFrame:
    """Return one ``problem`` row per invalid file and per line dropped from the latest valid files."""
    dropped_lines = parse_file_lines(get_latest_valid_files(files)).filter(
        F.isnull("reading_ts")
    )
    return (
        find_invalid_files(files)
        .select("fetch_id", F.col("reason").alias("problem"))
        .unionByName(
            dropped_lines.select("fetch_id", F.lit("dropped_line").alias("problem"))
        )
    )
