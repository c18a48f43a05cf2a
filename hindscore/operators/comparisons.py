"""Like-for-like comparisons of forecast sources against each other, a persistence baseline and ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import (
    PUBLIC,
    TIE_TOLERANCE,
    VENDOR,
    VENDOR_DAYS_AHEAD,
    VENDOR_ISSUE_HOUR,
)
from hindscore.functions.times import (
    timestamp_at_hour,
    hours_between,
    add_hours,
    utc_date,
)
from hindscore.functions.units import celsius_to_fahrenheit
from hindscore.operators.frames import lookup_join
from hindscore.operators.scoring import filter_bucketed, compute_forecast_errors
from hindscore.operators.truth import filter_non_null_truth
from hindscore.operators.vendor import (
    ACTUAL_CODES,
    FORECAST_CODE,
    get_valid_temperatures,
    with_zone,
)
from hindscore.operators.vendor_csv import parse_file_lines
from hindscore.schemas import CAPTURE_KEY, SERIES_KEY, ZONE_HOUR_KEY

MAX_PUBLIC_FORECAST_AGE_H = 24


def _abs_error(forecast: Column) -> Column:
    return F.abs(forecast - F.col("tmpf_observed"))


def match_forecasts_as_of(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """Join each scored vendor forecast to the latest public forecast available at its issue time.

    The vendor issues an hour's forecasts at fixed times, so this as-of join needs no range
    condition: public forecasts are reduced to one per issue time, which is then used as a join key.
    """
    issue_times = [
        timestamp_at_hour(F.date_sub(utc_date("valid_ts_utc"), days), VENDOR_ISSUE_HOUR)
        for days in range(VENDOR_DAYS_AHEAD + 1)
    ]
    public_forecasts = (
        forecasts.filter(F.col("source") == PUBLIC)
        .withColumn("issued", F.explode(F.array(*issue_times)))
        .filter(
            hours_between("snapshot_ts_utc", "issued").between(
                0, MAX_PUBLIC_FORECAST_AGE_H
            )
        )
        .groupBy(*ZONE_HOUR_KEY, "issued")
        .agg(F.max_by("forecast_tmpf", "snapshot_ts_utc").alias("public_tmpf"))
        .withColumnRenamed("issued", "snapshot_ts_utc")
    )
    vendor_pairs = filter_bucketed(
        compute_forecast_errors(forecasts.filter(F.col("source") == VENDOR), truth)
    )
    return lookup_join(
        vendor_pairs, public_forecasts, [*ZONE_HOUR_KEY, "snapshot_ts_utc"]
    ).select(
        *ZONE_HOUR_KEY,
        "snapshot_ts_utc",
        "bucket",
        "public_tmpf",
        F.col("forecast_tmpf").alias("vendor_tmpf"),
        "tmpf_observed",
    )


def compare_matched_forecasts(matches: DataFrame) -> DataFrame:
    """Compute each source's MAE and win count on the same hours, per zone and bucket."""
    vendor_error = _abs_error(F.col("vendor_tmpf"))
    public_error = _abs_error(F.col("public_tmpf"))
    return matches.groupBy("zone", "bucket").agg(
        F.count("*").alias("n"),
        F.avg(vendor_error).alias("vendor_mae"),
        F.avg(public_error).alias("public_mae"),
        F.count_if(public_error - vendor_error > TIE_TOLERANCE).alias("vendor_better"),
        F.count_if(vendor_error - public_error > TIE_TOLERANCE).alias("public_better"),
        F.count_if(F.abs(vendor_error - public_error) <= TIE_TOLERANCE).alias("ties"),
    )


def compute_am_pm_skill(
    emailed_files: DataFrame, zones: DataFrame, truth: DataFrame
) -> DataFrame:
    """Compute the next-day MAE of the vendor's morning and afternoon files on the same hours, per zone."""
    next_day_lines = parse_file_lines(emailed_files, "half").filter(
        F.datediff("d_temp", "capture_date") == 1
    )
    forecast = celsius_to_fahrenheit(F.col("q_temp"))
    am_pm_forecasts = (
        get_valid_temperatures(next_day_lines, FORECAST_CODE)
        .groupBy(*CAPTURE_KEY, "c_region", "valid_ts_utc")
        .agg(
            *(
                F.avg(F.when(F.col("half") == half, forecast)).alias(half)
                for half in ("am", "pm")
            )
        )
        .dropna()
    )
    return (
        with_zone(am_pm_forecasts, zones)
        .join(filter_non_null_truth(truth), ZONE_HOUR_KEY)
        .groupBy("zone")
        .agg(
            F.count("*").alias("n"),
            F.avg(_abs_error(F.col("am"))).alias("am_mae"),
            F.avg(_abs_error(F.col("pm"))).alias("pm_mae"),
            F.avg(F.abs(F.col("pm") - F.col("am"))).alias("mean_abs_change"),
        )
    )


def compute_persistence_skill(pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute each source's skill against persistence: the last known temperature for that hour of the day."""
    lag_days = F.floor(F.col("leadtime_h") / 24) + 1
    hourly_errors = (
        filter_bucketed(pairs)
        .withColumn("baseline_ts", add_hours("valid_ts_utc", -24 * lag_days))
        .groupBy(*SERIES_KEY, "valid_ts_utc", "baseline_ts")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("abs_error").alias("total"),
            F.max("tmpf_observed").alias("tmpf_observed"),
        )
    )
    baselines = filter_non_null_truth(truth).toDF("zone", "baseline_ts", "baseline")
    return (
        hourly_errors.join(baselines, ["zone", "baseline_ts"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("pairs").alias("n"),
            (F.sum("total") / F.sum("pairs")).alias("mae"),
            (
                F.sum(_abs_error(F.col("baseline")) * F.col("pairs")) / F.sum("pairs")
            ).alias("baseline_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("mae", "baseline_mae"))
    )


def compare_actuals_to_truth(
    vendor_lines: DataFrame, zones: DataFrame, truth: DataFrame
) -> DataFrame:
    """Compare the vendor's latest actuals, interpreted as both Fahrenheit and Celsius, to station observations."""
    hourly_key = ["c_region", "c_weather_source", "valid_ts_utc"]
    latest_actuals = (
        get_valid_temperatures(vendor_lines, *ACTUAL_CODES)
        .groupBy(*hourly_key, "capture_date")
        .agg(F.avg("q_temp").alias("actual"))
        .groupBy(*hourly_key)
        .agg(F.max_by("actual", "capture_date").alias("actual"))
    )
    actual = F.col("actual")
    is_likely_celsius = F.col("mae_as_f") - F.col("mae_as_c") > TIE_TOLERANCE
    return (
        with_zone(latest_actuals, zones)
        .join(filter_non_null_truth(truth), ZONE_HOUR_KEY)
        .groupBy("zone", F.col("c_weather_source").cast("int").alias("source_code"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(actual - F.col("tmpf_observed")).alias("bias_as_f"),
            F.avg(_abs_error(actual)).alias("mae_as_f"),
            F.avg(_abs_error(celsius_to_fahrenheit(actual))).alias("mae_as_c"),
        )
        .withColumn("likely_unit", F.when(is_likely_celsius, "C").otherwise("F"))
    )
