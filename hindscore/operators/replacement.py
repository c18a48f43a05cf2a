"""Convert the public forecast to the vendor's feed format: daily, by region, in Celsius and New York time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.config import VENDOR_ISSUE_HOUR, VENDOR_TIME_ZONE
from hindscore.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    is_in_dates,
    timestamp_at_hour,
    local_date,
    local_hour,
    add_hours,
    utc_date,
)
from hindscore.functions.units import fahrenheit_to_celsius
from hindscore.operators.frames import lookup_join
from hindscore.operators.vendor import FORECAST_CODE
from hindscore.operators.vendor_csv import EXPECTED_COLUMNS
from hindscore.operators.zones import get_region_owners
from hindscore.schemas import ZONE_HOUR_KEY


def _get_latest_predictions(predictions: DataFrame, date_col: str) -> DataFrame:
    return predictions.groupBy(date_col, *ZONE_HOUR_KEY).agg(
        F.max("snapshot_ts_utc").alias("snapshot_ts_utc"),
        F.max_by("temp_f", "snapshot_ts_utc").alias("temp_f"),
    )


def get_forecasts_at_cutoffs(history: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the latest temperature as of each ``capture_date`` cutoff, per location and whole hour from then on.

    The cutoff is the nominal issue hour of a vendor file. Snapshots never expire: each applies to every cutoff
    between its own timestamp and the forecast hour. Only the latest prediction between two consecutive cutoffs
    is therefore exploded across capture dates, which reduces the history about twentyfold before the shuffle.
    """
    start_date, end_date = (
        F.lit(bound(dates, default=None)).cast("date") for bound in (min, max)
    )
    snapshot_ts = F.col("snapshot_ts_utc")
    valid_ts = F.col("valid_ts_utc")
    is_in_range = (snapshot_ts <= timestamp_at_hour(end_date, VENDOR_ISSUE_HOUR)) & (
        valid_ts >= timestamp_at_hour(start_date, VENDOR_ISSUE_HOUR)
    )
    is_after_cutoff = snapshot_ts > timestamp_at_hour(
        utc_date(snapshot_ts), VENDOR_ISSUE_HOUR
    )
    first_capture_date = F.greatest(
        start_date, F.date_add(utc_date(snapshot_ts), is_after_cutoff.cast("int"))
    )
    last_capture_date = F.least(
        end_date, utc_date(add_hours(valid_ts, -VENDOR_ISSUE_HOUR))
    )
    predictions = (
        history.filter(
            is_in_range
            & F.isnotnull("temp_f")
            & (F.unix_micros(valid_ts) % (HOUR_S * MICROS_PER_SECOND) == 0)
        )
        .select(
            F.col("location_name").alias("zone"),
            valid_ts,
            snapshot_ts,
            "temp_f",
            first_capture_date.alias("first_served"),
        )
        .filter(F.col("first_served") <= last_capture_date)
    )
    capture_date = F.explode(F.sequence("first_served", last_capture_date))
    exploded = _get_latest_predictions(predictions, "first_served").withColumn(
        "capture_date", capture_date
    )
    return _get_latest_predictions(
        exploded.filter(is_in_dates("capture_date", dates)), "capture_date"
    )


def build_replacement_feed(
    history: DataFrame, zones: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Convert ``get_forecasts_at_cutoffs`` output to the vendor's date, hour ending and unit for region-owning zones.

    Midnight is hour 24 of the previous day, and both occurrences of the repeated DST hour are hour 1.
    Gaps are not filled.
    """
    day = local_date("valid_ts_utc", VENDOR_TIME_ZONE)
    hour = local_hour("valid_ts_utc", VENDOR_TIME_ZONE)
    return lookup_join(
        get_forecasts_at_cutoffs(history, dates), get_region_owners(zones), ["zone"]
    ).select(
        "capture_date",
        *ZONE_HOUR_KEY,
        "snapshot_ts_utc",
        "c_region",
        F.when(hour == 0, F.date_sub(day, 1)).otherwise(day).alias("d_temp"),
        F.when(hour == 0, 24).otherwise(hour).cast("bigint").alias("h_temp"),
        fahrenheit_to_celsius(F.col("temp_f")).alias("q_temp"),
    )


def to_export_lines(feed: DataFrame) -> DataFrame:
    """Select ``capture_date`` and the vendor file columns. The three unused columns are left null."""
    fields = {name.upper(): F.col(name) for name in ("h_temp", "q_temp", "c_region")}
    fields |= {
        "D_TEMP": F.date_format("d_temp", "M/d/yyyy"),
        "C_WEATHER_SOURCE": F.lit(FORECAST_CODE),
    }
    null_string = F.lit(None).cast("string")
    return feed.select(
        "capture_date",
        *(fields.get(name, null_string).alias(name) for name in EXPECTED_COLUMNS),
    )


def find_unserved_zones(
    feed: DataFrame, zones: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Find the region-owning zones that have no rows in the feed for each capture date."""
    capture_date = F.explode(F.lit(sorted(dates)).cast("array<date>")).alias(
        "capture_date"
    )
    feed_keys = feed.select("capture_date", "zone").distinct()
    return (
        get_region_owners(zones)
        .select(capture_date, "zone", "c_region")
        .join(feed_keys, ["capture_date", "zone"], "left_anti")
    )
