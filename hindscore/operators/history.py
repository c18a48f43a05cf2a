"""Summarize the snapshot history and query each location's latest forecast."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.config import MEASURES
from hindscore.functions.times import (
    MINUTE_S,
    hours_between,
    timestamp_literal,
    utc_date,
)
from hindscore.operators.frames import semi_join, last_by, lookup_join
from hindscore.operators.ordering import with_sequence_number
from hindscore.schemas import LOCATION_HOUR_KEY, SNAPSHOT_KEY

# A HyperLogLog sketch with 2^14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def _rounded_wind() -> Column:
    return F.round("wind_speed_mph", 1).alias("wind_mph")


def get_snapshots(history: DataFrame) -> DataFrame:
    """Return the distinct combinations of location and snapshot timestamp."""
    return history.select(*SNAPSHOT_KEY).distinct()


def snapshot_catalog(history: DataFrame) -> DataFrame:
    """Return each snapshot's row count, forecast horizon and temperature range."""
    return history.groupBy("snapshot_ts_utc", "location_name").agg(
        F.count("*").alias("n_rows"),
        F.min("valid_ts_utc").alias("horizon_start"),
        F.max("valid_ts_utc").alias("horizon_end"),
        F.min("temp_f").alias("min_temp_f"),
        F.max("temp_f").alias("max_temp_f"),
    )


def get_latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest snapshot timestamp per location."""
    return history.groupBy("location_name").agg(
        F.max("snapshot_ts_utc").alias("snapshot_ts_utc")
    )


def last_snapshots_by_date(history: DataFrame) -> DataFrame:
    """Return the latest snapshot timestamp per location and UTC date."""
    by_date = history.groupBy(
        "location_name", utc_date("snapshot_ts_utc").alias("snapshot_date")
    )
    return by_date.agg(F.max("snapshot_ts_utc").alias("snapshot_ts_utc"))


def get_latest_rows(history: DataFrame, thin_first: bool = True) -> DataFrame:
    """Return all rows of each location's latest snapshot. Gaps are not filled from older snapshots.

    With ``thin_first``, the latest snapshot keys are computed eagerly and broadcast if small enough, so the
    history is neither sorted nor shuffled. Without it, downstream filters can be pushed down to the scan instead.
    """
    if thin_first:
        return semi_join(history, get_latest_snapshots(history))
    return history.join(
        get_latest_snapshots(history), SNAPSHOT_KEY, "left_semi"
    ).select(*history.columns)


def latest_forecast(history: DataFrame) -> DataFrame:
    """Return each location's latest snapshot in ``forecast_table`` format."""
    return forecast_table(get_latest_rows(history))


def forecast_table(history: DataFrame) -> DataFrame:
    """Select the history columns for display, with wind speed rounded."""
    return history.select(
        *SNAPSHOT_KEY,
        "valid_ts_utc",
        "hour_offset",
        "temp_f",
        "precip_prob_pct",
        "cloud_cover_pct",
        _rounded_wind(),
        "wind_dir_deg",
    )


def summarize_snapshots(history: DataFrame) -> DataFrame:
    """Aggregate each snapshot to its first hour's measures, coordinates, ``n_rows`` and distinct ``hours``."""
    return history.groupBy(*SNAPSHOT_KEY).agg(
        F.min("valid_ts_utc").alias("valid_ts_utc"),
        *(F.min_by(name, "valid_ts_utc").alias(name) for name in MEASURES),
        F.max("lat").alias("lat"),
        F.max("lon").alias("lon"),
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_set("valid_ts_utc")).alias("hours"),
    )


def get_current_conditions(history: DataFrame) -> DataFrame:
    """Return the first hour of each location's latest snapshot, preserving nulls."""
    first_hours = summarize_snapshots(history).select(
        *SNAPSHOT_KEY, "valid_ts_utc", *MEASURES
    )
    return last_by(first_hours, ["location_name"], "snapshot_ts_utc")


def _number_snapshots(history: DataFrame) -> DataFrame:
    """Return the distinct snapshots with their ``snapshot_no`` and the ``previous`` snapshot's timestamp."""
    numbered = with_sequence_number(
        get_snapshots(history), ["location_name"], "snapshot_ts_utc"
    )
    return numbered.withColumnRenamed("number", "snapshot_no")


def compute_forecast_drift(history: DataFrame, valid_ts: datetime) -> DataFrame:
    """Return all forecasts for one hour, numbering each location's snapshots chronologically."""
    forecasts = history.filter(F.col("valid_ts_utc") == timestamp_literal(valid_ts))
    return lookup_join(forecasts, _number_snapshots(forecasts), SNAPSHOT_KEY).select(
        "location_name",
        "snapshot_no",
        "snapshot_ts_utc",
        "hour_offset",
        "temp_f",
        "precip_prob_pct",
        "cloud_cover_pct",
        _rounded_wind(),
    )


def build_spaghetti_series(history: DataFrame) -> DataFrame:
    """Number every row by snapshot and hour for a spaghetti plot with one curve per snapshot."""
    points = lookup_join(
        history, build_snapshot_curves(summarize_snapshots(history)), SNAPSHOT_KEY
    )
    return points.select(
        "location_name",
        *(value.alias(name) for name, value in build_curve_columns(F.col).items()),
    )


def build_snapshot_curves(summaries: DataFrame) -> DataFrame:
    """Derive ``snapshot_no``, ``is_latest``, ``hours`` and ``n_rows`` from ``summarize_snapshots`` output."""
    numbered = _number_snapshots(summaries)
    latest = numbered.groupBy("location_name").agg(
        F.max("snapshot_no").alias("snapshot_no"), F.lit(True).alias("is_latest")
    )
    return (
        numbered.join(latest, ["location_name", "snapshot_no"], "left")
        .join(summaries.select(*SNAPSHOT_KEY, "hours", "n_rows"), SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "snapshot_no",
            F.isnotnull("is_latest").alias("is_latest"),
            "hours",
            "n_rows",
        )
    )


def build_curve_columns(get_field: Callable[[str], Column]) -> dict[str, Column]:
    """Build the column expressions for ``build_spaghetti_series``.

    ``get_field`` resolves the fields of a history row and of its matching ``build_snapshot_curves`` row.
    """
    # In a gap-free hourly curve, a point's index follows from its timestamp, which avoids an array search.
    valid_ts = get_field("valid_ts_utc")
    hours = get_field("hours")
    index = F.floor(hours_between(F.get(hours, 0), valid_ts))
    point_no = F.when(F.get(hours, index.cast("int")) == valid_ts, index + 1).otherwise(
        F.array_position(hours, valid_ts)
    )
    passthrough_cols = (
        "snapshot_ts_utc",
        "valid_ts_utc",
        "temp_f",
        "precip_prob_pct",
        "is_latest",
    )
    return {
        "snapshot_no": get_field("snapshot_no"),
        "point_no": point_no,
        **{name: get_field(name) for name in passthrough_cols},
    }


def compute_snapshot_cadence(history: DataFrame) -> DataFrame:
    """Compute each location's median snapshot gap in minute boundaries crossed; null for a single snapshot."""

    def to_epoch_minute(ts_col: str) -> Column:
        return F.floor(F.unix_seconds(ts_col) / MINUTE_S)

    gap = to_epoch_minute("snapshot_ts_utc") - to_epoch_minute("previous")
    return (
        _number_snapshots(history)
        .groupBy("location_name")
        .agg(F.median(gap).alias("median_gap_min"))
    )


def zone_metadata(history: DataFrame) -> DataFrame:
    """Return each location's snapshot count, time span, cadence and latest non-null coordinates."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.isnotnull(name), F.col("snapshot_ts_utc"))
        ).alias(name)

    summary = (
        history.groupBy(*SNAPSHOT_KEY)
        .agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
        .groupBy("location_name")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("snapshot_ts_utc").alias("first_snap"),
            F.max("snapshot_ts_utc").alias("last_snap"),
            latest_non_null("lat"),
            latest_non_null("lon"),
        )
    )
    return summary.join(compute_snapshot_cadence(history), "location_name").select(
        "location_name",
        "n_snapshots",
        "first_snap",
        "last_snap",
        "median_gap_min",
        "lat",
        "lon",
    )


def list_zones(history: DataFrame) -> DataFrame:
    """Return the distinct location names."""
    return history.select("location_name").distinct()


def compute_global_stats(
    history: DataFrame, preferred_zone: str | None = None, *extra_aggs: Column
) -> DataFrame:
    """Compute a single row of statistics across all locations.

    The default zone is ``preferred_zone`` if present, otherwise the first by name.
    ``extra_aggs`` are additional aggregates over the distinct values of ``location_name``.
    """
    location = F.col("location_name")
    snapshot_ts = F.col("snapshot_ts_utc")
    grouped = (
        get_snapshots(history)
        .groupingSets([[location], [snapshot_ts]], location, snapshot_ts)
        .count()
    )
    return grouped.agg(
        F.count(snapshot_ts).alias("n_snapshots_total"),
        F.count(location).alias("n_zones"),
        F.min(snapshot_ts).alias("first_snap"),
        F.max(snapshot_ts).alias("last_snap"),
        *extra_aggs,
        F.coalesce(
            F.max(F.when(location == F.lit(preferred_zone), location)), F.min(location)
        ).alias("default_zone"),
    )


def compute_global_metadata(
    history: DataFrame, preferred_zone: str | None = None
) -> DataFrame:
    """Return ``compute_global_stats`` output plus an array of all zone names.

    The array grows with the number of zones. If it is too large for one row, use ``list_zones``.
    """
    zone_names = F.sort_array(F.collect_list("location_name")).alias("zone_names")
    return compute_global_stats(history, preferred_zone, zone_names)


def estimate_history_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct locations, snapshots and hours per snapshot date, plus cumulative distinct hours.

    Only HyperLogLog sketches are shuffled, and the running union processes one sketch per date.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_LOG_SIZE)

    daily = history.groupBy(utc_date("snapshot_ts_utc").alias("snapshot_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(build_sketch("location_name")).alias("n_locations"),
        F.hll_sketch_estimate(build_sketch(*SNAPSHOT_KEY)).alias("n_snapshots"),
        build_sketch(*LOCATION_HOUR_KEY).alias("hours"),
    )
    cumulative_sketch = F.hll_union_agg("hours").over(Window.orderBy("snapshot_date"))
    return daily.withColumns(
        {
            "n_hours": F.hll_sketch_estimate("hours"),
            "n_hours_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("hours")
