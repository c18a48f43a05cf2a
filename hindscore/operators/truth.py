"""Resample irregular station readings to one observed temperature per hour.

Finding the reading nearest to each hour would normally need a range join. Instead, each reading is
exploded to its one or two candidate hours, and a regular aggregation selects the nearest per hour.
The aggregate is mergeable, so a stream can merge late-arriving readings into stored hours.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.functions.times import (
    HOUR_S,
    MINUTE_S,
    timestamp_at_hour,
    minutes_between,
    add_hours,
    utc_date,
)
from hindscore.operators.frames import lookup_join
from hindscore.operators.stations import (
    STATION_DAY_KEY,
    parse_archive_readings,
    get_latest_valid_files,
    file_defect,
)
from hindscore.schemas import OBSERVED_HOURLY, ZONE_HOUR_KEY

WINDOW_MIN = 30
ARCHIVE_LABEL = "station_archive"
LIVE_LABEL = "station_live"

STATION_HOUR_KEY = ["icao", "valid_ts_utc"]


def build_hour_candidates(
    readings: DataFrame, within_date: Column | None = None, window_min: int = WINDOW_MIN
) -> DataFrame:
    """Explode each reading to one row per whole hour within ``window_min`` minutes of it.

    ``within_date``, if given, restricts the candidate hours to that UTC date.
    """
    epoch_s = F.unix_seconds("reading_ts")
    window_s = window_min * MINUTE_S
    first = F.ceil((epoch_s - window_s) / HOUR_S)
    last = F.floor((epoch_s + window_s) / HOUR_S)
    candidates = readings.withColumn(
        "hour", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    candidates = candidates.withColumn(
        "valid_ts_utc", F.timestamp_seconds(F.col("hour") * HOUR_S)
    )
    if within_date is not None:
        candidates = candidates.filter(utc_date("valid_ts_utc") == within_date)
    return candidates.select(
        *STATION_HOUR_KEY,
        F.col("tmpf").alias("tmpf_observed"),
        F.rint(minutes_between("valid_ts_utc", "reading_ts"))
        .cast("bigint")
        .alias("obs_minute_offset"),
        F.lit(1).cast("bigint").alias("n_obs_in_window"),
    )


def build_placeholder_hours(station_days: DataFrame) -> DataFrame:
    """Build 24 hourly placeholder candidates, with no reading, for each ``icao`` and ``obs_date``."""
    hours = station_days.select(
        *STATION_DAY_KEY, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return hours.select(
        "icao",
        timestamp_at_hour("obs_date", F.col("hour")).alias("valid_ts_utc"),
        F.lit(None).cast("double").alias("tmpf_observed"),
        F.lit(None).cast("bigint").alias("obs_minute_offset"),
        F.lit(0).cast("bigint").alias("n_obs_in_window"),
    )


def select_nearest_per_hour(candidates: DataFrame) -> DataFrame:
    """Select the nearest temperature per station and hour, breaking ties by earlier reading, then lower value."""
    sort_key = F.struct(
        F.abs("obs_minute_offset"), "obs_minute_offset", "tmpf_observed"
    )
    return (
        candidates.groupBy(*STATION_HOUR_KEY)
        .agg(
            F.min(F.when(F.isnotnull("tmpf_observed"), sort_key)).alias("best"),
            F.sum("n_obs_in_window").alias("n_obs_in_window"),
        )
        .select(
            *STATION_HOUR_KEY,
            "best.tmpf_observed",
            "best.obs_minute_offset",
            "n_obs_in_window",
        )
    )


def get_station_days(readings: DataFrame) -> DataFrame:
    """Return the distinct station and UTC date pairs that have a reading."""
    return readings.select("icao", utc_date("reading_ts").alias("obs_date")).distinct()


def resample_to_hourly(readings: DataFrame, window_min: int = WINDOW_MIN) -> DataFrame:
    """Resample to 24 hourly rows for each station and date with a reading. Windows can span midnight."""
    grid = build_placeholder_hours(get_station_days(readings)).select(*STATION_HOUR_KEY)
    nearest = select_nearest_per_hour(
        build_hour_candidates(readings, window_min=window_min)
    )
    return grid.join(nearest, STATION_HOUR_KEY, "left").fillna(0, "n_obs_in_window")


def build_archive_hours(latest_files: DataFrame) -> DataFrame:
    """Build 24 hourly rows for each archive file, using only that file's readings."""
    candidates = build_hour_candidates(
        parse_archive_readings(latest_files), within_date=F.col("obs_date")
    )
    return select_nearest_per_hour(
        candidates.unionByName(build_placeholder_hours(latest_files))
    )


def map_stations_to_zones(
    station_hours: DataFrame, zones: DataFrame, source_label: str
) -> DataFrame:
    """Join each station's hourly rows to every zone mapped to that station."""
    return (
        station_hours.join(zones.select("zone", "c_region", "icao"), "icao")
        .withColumn("source", F.lit(source_label))
        .select(utc_date("valid_ts_utc").alias("asos_date"), *OBSERVED_HOURLY.names)
    )


def build_archive_truth(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Build hourly truth for every zone and date whose station has a valid archive file."""
    return map_stations_to_zones(
        build_archive_hours(get_latest_valid_files(files)), zones, ARCHIVE_LABEL
    )


def summarize_fetch_outcomes(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, per requested date, the zones whose station did and did not return a valid file."""
    requests = files.groupBy(*STATION_DAY_KEY).agg(
        F.bool_or(F.isnull(file_defect())).alias("ok")
    )
    zone_counts = zones.groupBy("icao").agg(F.count("*").alias("n_zones"))
    n_zones = F.coalesce("n_zones", F.lit(0))
    return (
        requests.join(zone_counts, "icao", "left")
        .groupBy(F.col("obs_date").alias("asos_date"))
        .agg(
            F.sum(F.when(F.col("ok"), n_zones).otherwise(0)).alias("zones_ok"),
            F.sum(F.when(F.col("ok"), 0).otherwise(n_zones)).alias("zones_failed"),
        )
    )


def compute_truth_coverage(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Report the fetch status and the number of hours filled for every zone and requested date."""
    latest_files = get_latest_valid_files(files)
    filled_hours = build_archive_hours(latest_files).filter(
        F.isnotnull("tmpf_observed")
    )
    events = [
        files.select(
            *STATION_DAY_KEY,
            F.when(F.isnull(file_defect()), "usable").otherwise("unusable"),
        ),
        parse_archive_readings(latest_files).select(*STATION_DAY_KEY, F.lit("reading")),
        filled_hours.select("icao", utc_date("valid_ts_utc"), F.lit("hour")),
    ]
    kind = F.col("kind")
    counts = (
        reduce(DataFrame.union, events)
        .toDF("icao", "asos_date", "kind")
        .groupBy("icao", "asos_date")
        .agg(
            F.when(F.bool_or(kind == "usable"), "ok")
            .otherwise("failed")
            .alias("status"),
            F.count_if(kind.isin("usable", "unusable")).alias("n_attempts"),
            F.count_if(kind == "reading").alias("raw_readings"),
            F.count_if(kind == "hour").alias("hours_filled"),
        )
    )
    all_dates = files.agg(F.collect_set("obs_date")).scalar()
    grid = zones.withColumn("dates", all_dates).select(
        "zone", F.explode("dates").alias("asos_date"), "icao"
    )
    return (
        lookup_join(grid, counts, ["icao", "asos_date"], "left")
        .fillna(
            {
                "status": "not_requested",
                "n_attempts": 0,
                "raw_readings": 0,
                "hours_filled": 0,
            }
        )
        .select(
            "zone",
            "asos_date",
            "icao",
            "status",
            "n_attempts",
            "raw_readings",
            "hours_filled",
        )
    )


def merge_truth(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Full outer join archive and live truth on zone and hour, preferring the archive temperature when non-null."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        projected = df.select(*ZONE_HOUR_KEY, "tmpf_observed", "obs_minute_offset")
        return projected.toDF(*ZONE_HOUR_KEY, f"{prefix}_tmpf", f"{prefix}_offset")

    def select_by_origin(
        archive_value: Column | str, live_value: Column | str
    ) -> Column:
        return F.when(F.isnotnull("archive_tmpf"), archive_value).when(
            F.isnotnull("live_tmpf"), live_value
        )

    return (
        prefix_columns(archive, "archive")
        .join(prefix_columns(live, "live"), ZONE_HOUR_KEY, "full")
        .select(
            utc_date("valid_ts_utc").alias("asos_date"),
            *ZONE_HOUR_KEY,
            F.coalesce("archive_tmpf", "live_tmpf").alias("tmpf_observed"),
            select_by_origin(F.col("archive_offset"), F.col("live_offset")).alias(
                "obs_minute_offset"
            ),
            select_by_origin("archive", "live").otherwise("none").alias("origin"),
            "archive_tmpf",
            "live_tmpf",
            (F.col("live_tmpf") - F.col("archive_tmpf")).alias("difference"),
        )
    )


def summarize_origins_by_date(merged_truth: DataFrame) -> DataFrame:
    """Summarize ``merge_truth`` output per date: hour counts by origin and mean absolute live-archive difference."""
    hour_counts = (
        F.count_if(F.col("origin") == name).alias(f"{name}_hours")
        for name in ("archive", "live", "none")
    )
    return merged_truth.groupBy("asos_date").agg(
        *hour_counts, F.avg(F.abs("difference")).alias("mean_abs_difference")
    )


def filter_non_null_truth(truth: DataFrame) -> DataFrame:
    """Keep the zone hours that have an observed temperature."""
    return truth.filter(F.isnotnull("tmpf_observed")).select(
        "zone", "valid_ts_utc", "tmpf_observed"
    )


def get_shifted_truth(truth: DataFrame, **shifts: int) -> DataFrame:
    """Return one column per entry in ``shifts``, holding the temperature that many hours after each zone hour."""
    exploded = filter_non_null_truth(truth).withColumn(
        "shift_h", F.explode(F.lit(list(shifts.values())))
    )
    return exploded.groupBy(
        "zone", add_hours("valid_ts_utc", -F.col("shift_h")).alias("valid_ts_utc")
    ).agg(
        *(
            F.max(F.when(F.col("shift_h") == hours, F.col("tmpf_observed"))).alias(name)
            for name, hours in shifts.items()
        )
    )
