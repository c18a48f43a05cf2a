"""Data quality audits for rows that scoring silently drops and for stale scores."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.config import TIE_TOLERANCE
from hindscore.functions.times import (
    is_in_dates,
    timestamp_at_hour,
    minutes_between,
    utc_date,
)
from hindscore.operators import scoring, vendor
from hindscore.operators.frames import collect_distinct_dates, lookup_join, join_hourly
from hindscore.operators.vendor_csv import parse_split_lines
from hindscore.operators.zones import get_region_owners
from hindscore.schemas import SCORE_KEY, ZONE_HOUR_KEY

# The UTC hour of the following day at which a date is scored.
SCORING_HOUR = 9


def audit_unscored_forecasts(
    history: DataFrame, truth: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count history rows per location by their first exclusion reason, or ``scored`` if none applies."""
    hourly_truth = truth.select(
        *ZONE_HOUR_KEY, "tmpf_observed", F.lit(True).alias("has_hour")
    )
    outcome = (
        F.when(F.isnull("temp_f"), "no_temperature")
        .when(~scoring.in_snapshot_window(), "outside_window")
        .when(F.isnull("has_hour"), "no_truth")
        .when(F.isnull("tmpf_observed"), "station_outage")
        .when(F.isnull("bucket"), "no_bucket")
        .otherwise("scored")
    )
    outcome_counts = (
        scoring.with_lead_time(
            join_hourly(
                history.withColumnRenamed("location_name", "zone"),
                hourly_truth,
                how="left",
            )
        )
        .groupBy("zone", outcome.alias("outcome"))
        .count()
    )
    return (
        outcome_counts.join(zones.select("zone", "line_no"), "zone", "left")
        .groupBy(
            F.col("zone").alias("location_name"),
            F.when(F.isnull("line_no"), "unknown_zone")
            .otherwise(F.col("outcome"))
            .alias("outcome"),
        )
        .agg(F.sum("count").alias("n_rows"))
    )


def audit_vendor_lines(split_lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Count lines per feed by the first reason they are rejected as forecasts, or ``used`` if none applies."""
    outcome = (
        F.when(F.isnull("capture_date"), "not_a_morning_file")
        .when(
            ~F.col("c_weather_source").eqNullSafe(vendor.FORECAST_CODE),
            "not_a_forecast",
        )
        .when(F.isnull("zone"), "unowned_region")
        .when(F.isnull("q_temp"), "bad_temperature")
        .when(F.isnull("d_temp") | F.isnull("h_temp"), "bad_time")
        .when(F.isnull("valid_ts_utc"), "ambiguous_hour")
        .when(~vendor.in_horizon(), "outside_horizon")
        .otherwise("used")
    )
    return (
        lookup_join(
            vendor.with_valid_time(parse_split_lines(split_lines)),
            get_region_owners(zones),
            ["c_region"],
            "left",
        )
        .groupBy("feed_id", outcome.alias("outcome"))
        .agg(F.count("*").alias("n_lines"))
    )


def audit_stale_scores(
    stored: DataFrame, recomputed: DataFrame, truth: DataFrame
) -> DataFrame:
    """Reconcile stored and recomputed scores for each date with ground truth and a score on either side.

    ``n_orphaned`` counts stored keys that scoring no longer produces. An upsert does not delete them,
    so removing them requires a full rebuild of the store.
    """
    metric_cols = stored.drop(*SCORE_KEY).columns
    has_truth = is_in_dates(
        "asos_date", collect_distinct_dates(truth, utc_date("valid_ts_utc"))
    )
    stored = stored.filter(has_truth)
    recomputed = recomputed.filter(has_truth)
    old, new = F.col("old"), F.col("new")
    max_diff = F.greatest(*(F.abs(old[name] - new[name]) for name in metric_cols))
    return (
        stored.select(*SCORE_KEY, F.struct(*metric_cols).alias("old"))
        .join(
            recomputed.select(*SCORE_KEY, F.struct(*metric_cols).alias("new")),
            SCORE_KEY,
            "full",
        )
        .groupBy("asos_date")
        .agg(
            F.count_if(max_diff <= TIE_TOLERANCE).alias("n_current"),
            F.count_if(max_diff > TIE_TOLERANCE).alias("n_changed"),
            F.count_if(F.isnull(old)).alias("n_missing"),
            F.count_if(F.isnull(new)).alias("n_orphaned"),
        )
        .withColumn("needs_scoring", F.col("n_changed") + F.col("n_missing") > 0)
        .withColumn("needs_rebuild", F.col("n_orphaned") > 0)
    )


def audit_zone_readiness(
    zones: DataFrame,
    history: DataFrame,
    vendor_lines: DataFrame,
    truth: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Report each active zone's latest data time per pipeline stage, and list the stages with no data."""
    stages = {
        "snapshot": history.select("location_name", "snapshot_ts_utc"),
        "vendor_forecast": vendor.get_vendor_forecasts(vendor_lines, zones).select(
            "zone", "snapshot_ts_utc"
        ),
        "truth": truth.filter(F.isnotnull("tmpf_observed")).select(*ZONE_HOUR_KEY),
        "score": scores.select("zone", "asos_date"),
    }
    latest_per_stage = (
        df.toDF("zone", "time").groupBy("zone").agg(F.max("time").alias(f"last_{name}"))
        for name, df in stages.items()
    )
    missing_stages = F.array(
        *(F.when(F.isnull(f"last_{name}"), name) for name in stages)
    )
    joined = reduce(
        lambda acc, df: acc.join(df, "zone", "left"),
        latest_per_stage,
        zones.select("zone"),
    )
    return joined.withColumn("missing", F.array_compact(missing_stages))


def audit_reading_latency(
    readings: DataFrame, scoring_hour: int = SCORING_HOUR
) -> DataFrame:
    """Report arrival latency of live readings per station, and count those arriving after their date is scored."""
    delay = minutes_between("reading_ts", "arrived_ts")
    scored_at = timestamp_at_hour(F.date_add(utc_date("reading_ts"), 1), scoring_hour)
    return readings.groupBy("icao").agg(
        F.count("*").alias("n_readings"),
        F.median(F.floor(delay)).alias("median_delay_min"),
        F.max(delay).alias("max_delay_min"),
        F.count_if(F.col("arrived_ts") > scored_at).alias("n_after_scoring"),
    )
