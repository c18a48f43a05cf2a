"""Convert parsed vendor lines into temperatures by zone and UTC hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import (
    VENDOR,
    VENDOR_DAYS_AHEAD,
    VENDOR_ISSUE_HOUR,
    VENDOR_TIME_ZONE,
)
from hindscore.functions.reuse import built_once
from hindscore.functions.text import whole_number
from hindscore.functions.times import (
    timestamp_at_hour,
    hour_ending_to_local_time,
    local_to_utc,
    utc_date,
    utc_wall_clock,
    vendor_date,
)
from hindscore.functions.units import celsius_to_fahrenheit
from hindscore.operators.frames import lookup_join, select_once
from hindscore.operators.zones import get_region_owners

# Values of c_weather_source. Forecasts are in Celsius; actuals are assumed to be in Fahrenheit.
FORECAST_CODE = 4
ACTUAL_CODES = (1, 2)


@built_once
def _valid_time(day: str, hour_ending: str) -> Column:
    return local_to_utc(
        hour_ending_to_local_time(day, F.col(hour_ending)), VENDOR_TIME_ZONE
    )


def summarize_valid_times(split_lines: DataFrame) -> DataFrame:
    """Return the local time, UTC timestamp and line count for each parseable date and hour ending."""
    raw_counts = split_lines.groupBy("d_temp", "h_temp").count()
    return (
        select_once(
            raw_counts,
            "count",
            local_date=vendor_date("d_temp"),
            hour_ending=whole_number("h_temp"),
        )
        .dropna()
        .groupBy("local_date", "hour_ending")
        .agg(F.sum("count").alias("n_rows"))
        .select(
            "local_date",
            "hour_ending",
            utc_wall_clock(
                hour_ending_to_local_time("local_date", F.col("hour_ending"))
            ).alias("valid_ts_local"),
            _valid_time("local_date", "hour_ending").alias("valid_ts_utc"),
            "n_rows",
        )
    )


def with_valid_time(lines: DataFrame) -> DataFrame:
    """Add ``valid_ts_utc``, which is null for unparseable times and for the ambiguous hour when DST ends."""
    return select_once(
        lines, *lines.columns, valid_ts_utc=_valid_time("d_temp", "h_temp")
    )


def get_valid_temperatures(lines: DataFrame, *source_codes: int) -> DataFrame:
    """Return the lines matching ``source_codes`` that have a non-null temperature and ``valid_ts_utc``."""
    filtered = lines.filter(
        F.col("c_weather_source").isin(*source_codes) & F.isnotnull("q_temp")
    )
    return with_valid_time(filtered).filter(F.isnotnull("valid_ts_utc"))


@built_once
def in_horizon() -> Column:
    """Check whether a line's forecast hour falls on a UTC date within its capture's scoring horizon."""
    return F.datediff(utc_date("valid_ts_utc"), "capture_date").between(
        0, VENDOR_DAYS_AHEAD
    )


def with_zone(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``zone`` that owns each line's region, dropping lines with an unmapped region."""
    return lookup_join(lines, get_region_owners(zones), ["c_region"])


def get_vendor_forecasts(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return Fahrenheit forecasts for each capture's UTC date and the next day, without deduplicating."""
    return with_zone(
        get_valid_temperatures(lines, FORECAST_CODE).filter(in_horizon()), zones
    ).select(
        timestamp_at_hour("capture_date", VENDOR_ISSUE_HOUR).alias("snapshot_ts_utc"),
        "valid_ts_utc",
        "zone",
        celsius_to_fahrenheit(F.col("q_temp")).alias("forecast_tmpf"),
        F.lit(VENDOR).alias("source"),
    )
