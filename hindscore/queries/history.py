"""Queries over the snapshot history: metadata, latest forecasts and forecast revisions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hindscore.operators import history, revisions
from hindscore.plans import latest, maintenance
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse

# Default query parameters.
DRIFT_HOUR = datetime(2024, 11, 3, 6, tzinfo=UTC)
MAIN_ZONE = "ZHUB0"

LATEST_ROWS_SQL = """
FROM forecast_hourly QUALIFY snapshot_ts_utc = max(snapshot_ts_utc) OVER (PARTITION BY location_name)
"""


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every stored snapshot with its row count, horizon and temperature range."""
    return history.snapshot_catalog(Tables(spark, folder).history)


SNAPSHOT_CATALOG_SQL = """
SELECT snapshot_ts_utc, location_name, count(*) AS n_rows, min(valid_ts_utc) AS horizon_start,
       max(valid_ts_utc) AS horizon_end, min(temp_f) AS min_temp_f, max(temp_f) AS max_temp_f
FROM forecast_hourly
GROUP BY ALL
"""


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly forecast from each location's latest snapshot."""
    return history.latest_forecast(Tables(spark, folder).history)


def latest_forecast_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``latest_forecast`` sorted by location and hour for display."""
    return latest_forecast(spark, folder).orderBy("location_name", "valid_ts_utc")


def latest_stored_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``latest_forecast`` from the warehouse, using its summaries to read only the latest snapshots' dates."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables)
    warehouse.history.append(tables.history)
    maintenance.refresh_summaries(warehouse)
    return history.forecast_table(latest.read_latest_rows(warehouse))


LATEST_FORECAST_SQL = f"""
SELECT location_name, snapshot_ts_utc, valid_ts_utc, hour_offset, temp_f, precip_prob_pct, cloud_cover_pct,
       round(wind_speed_mph, 1) AS wind_mph, wind_dir_deg
FROM ({LATEST_ROWS_SQL})
"""


def zone_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's current conditions: the first hour of its latest snapshot."""
    return history.get_current_conditions(Tables(spark, folder).history)


ZONE_HEADLINE_SQL = """
SELECT DISTINCT ON (location_name) location_name, snapshot_ts_utc, valid_ts_utc, temp_f, precip_prob_pct,
       cloud_cover_pct, wind_speed_mph, wind_dir_deg
FROM forecast_hourly
ORDER BY snapshot_ts_utc DESC, valid_ts_utc
"""


def forecast_drift(
    spark: SparkSession, folder: str, valid_ts: datetime = DRIFT_HOUR
) -> DataFrame:
    """Track how each location's forecast for ``valid_ts`` changed across snapshots."""
    return history.compute_forecast_drift(Tables(spark, folder).history, valid_ts)


FORECAST_DRIFT_SQL = f"""
SELECT location_name, dense_rank() OVER (PARTITION BY location_name ORDER BY snapshot_ts_utc) AS snapshot_no,
       snapshot_ts_utc, hour_offset, temp_f, precip_prob_pct, cloud_cover_pct,
       round(wind_speed_mph, 1) AS wind_mph
FROM forecast_hourly
WHERE valid_ts_utc = '{DRIFT_HOUR}'
"""


def spaghetti_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's temperature and precipitation series, numbered in plotting order."""
    return history.build_spaghetti_series(Tables(spark, folder).history)


SPAGHETTI_SERIES_SQL = """
SELECT location_name, dense_rank() OVER (PARTITION BY location_name ORDER BY snapshot_ts_utc) AS snapshot_no,
       dense_rank() OVER (PARTITION BY location_name, snapshot_ts_utc ORDER BY valid_ts_utc) AS point_no,
       snapshot_ts_utc, valid_ts_utc, temp_f, precip_prob_pct,
       snapshot_ts_utc = max(snapshot_ts_utc) OVER (PARTITION BY location_name) AS is_latest
FROM forecast_hourly
"""


def snapshot_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's median interval between snapshots, in minutes."""
    return history.compute_snapshot_cadence(Tables(spark, folder).history)


SNAPSHOT_CADENCE_SQL = """
WITH polls AS (
    SELECT DISTINCT location_name, snapshot_ts_utc, floor(epoch(snapshot_ts_utc) / 60) AS minute_no
    FROM forecast_hourly
), gaps AS (
    SELECT *, minute_no - lag(minute_no) OVER (PARTITION BY location_name ORDER BY snapshot_ts_utc) AS gap
    FROM polls
)
SELECT location_name, median(gap) AS median_gap_min FROM gaps GROUP BY ALL
"""


def zone_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's snapshot count and time range, median polling interval and coordinates."""
    return history.zone_metadata(Tables(spark, folder).history)


ZONE_METADATA_SQL = f"""
SELECT location_name, count(DISTINCT snapshot_ts_utc) AS n_snapshots, min(snapshot_ts_utc) AS first_snap,
       max(snapshot_ts_utc) AS last_snap, median_gap_min,
       arg_max(lat, (snapshot_ts_utc, lat)) AS lat, arg_max(lon, (snapshot_ts_utc, lon)) AS lon
FROM forecast_hourly JOIN ({SNAPSHOT_CADENCE_SQL}) USING (location_name)
GROUP BY ALL
"""


def zone_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct stored locations, sorted by name."""
    return history.list_zones(Tables(spark, folder).history).orderBy("location_name")


ZONE_LIST_SQL = "SELECT location_name FROM forecast_hourly GROUP BY ALL"


def global_metadata(
    spark: SparkSession, folder: str, preferred_zone: str = MAIN_ZONE
) -> DataFrame:
    """Return overall snapshot statistics, the zone list and the default zone for the dashboard header."""
    return history.compute_global_metadata(
        Tables(spark, folder).history, preferred_zone
    )


GLOBAL_METADATA_SQL = f"""
WITH seen AS (
    SELECT list_sort(list(DISTINCT snapshot_ts_utc)) AS times, list_sort(list(DISTINCT location_name)) AS zone_names
    FROM forecast_hourly
)
SELECT coalesce(len(times), 0) AS n_snapshots_total, coalesce(len(zone_names), 0) AS n_zones,
       times[1] AS first_snap, times[-1] AS last_snap, zone_names,
       if(list_contains(zone_names, '{MAIN_ZONE}'), '{MAIN_ZONE}', zone_names[1]) AS default_zone
FROM seen
"""


def history_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of locations, snapshots and forecast hours, per snapshot date and cumulatively."""
    return history.estimate_history_counts(Tables(spark, folder).history)


def drift_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot's temperature with the latest forecast of the same hour, for the drift heatmap."""
    return revisions.compute_drift_vs_latest(Tables(spark, folder).history)


DRIFT_VS_LATEST_SQL = """
SELECT location_name, valid_ts_utc, snapshot_ts_utc, temp_f,
       first_value(temp_f) OVER (same_hour ORDER BY snapshot_ts_utc DESC) AS latest_temp_f,
       temp_f - latest_temp_f AS delta_f
FROM forecast_hourly
WINDOW same_hour AS (PARTITION BY location_name, valid_ts_utc)
QUALIFY count(DISTINCT snapshot_ts_utc) OVER same_hour >= 2
"""


def revised_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast temperatures for hours covered by at least two snapshots."""
    return drift_vs_latest(spark, folder).drop("latest_temp_f", "delta_f")


REVISED_HOURS_SQL = (
    f"SELECT * EXCLUDE (latest_temp_f, delta_f) FROM ({DRIFT_VS_LATEST_SQL})"
)


def forecast_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread of each hour's forecasts across snapshots."""
    return revisions.compute_forecast_stability(Tables(spark, folder).history)


_SPREADS_SQL = ", ".join(
    f"max({measure}) - min({measure}) AS {name}"
    for name, measure in revisions.SPREADS.items()
)

FORECAST_STABILITY_SQL = f"""
SELECT location_name, valid_ts_utc, max(hour_offset) AS max_leadtime, {_SPREADS_SQL},
       stddev_samp(temp_f) AS temp_std, count(DISTINCT snapshot_ts_utc) AS n_snaps
FROM forecast_hourly
GROUP BY ALL
HAVING n_snaps >= 2
"""


def stability_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average forecast spread per location and six-hour lead-time bucket."""
    return revisions.stability_curve(Tables(spark, folder).history)


STABILITY_CURVE_SQL = f"""
SELECT location_name, max_leadtime - max_leadtime % 6 AS leadtime_bucket,
       {", ".join(f"avg({name}) AS avg_{name}" for name in revisions.SPREADS)}, count(*) AS n
FROM ({FORECAST_STABILITY_SQL})
WHERE max_leadtime >= 0
GROUP BY ALL
"""


def forecast_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's forecast temperature as of the day-ahead scheduling cutoff."""
    return revisions.get_forecast_as_of(Tables(spark, folder).history)


FORECAST_AS_OF_SQL = """
SELECT location_name, valid_ts_utc, (valid_ts_utc::DATE - INTERVAL 10 HOUR)::TIMESTAMPTZ AS cutoff_ts,
       snapshot_ts_utc, temp_f, (epoch(cutoff_ts) - epoch(snapshot_ts_utc)) / 3600 AS age_h
FROM forecast_hourly
WHERE temp_f IS NOT NULL AND snapshot_ts_utc <= cutoff_ts
QUALIFY row_number() OVER (PARTITION BY location_name, valid_ts_utc ORDER BY snapshot_ts_utc DESC) = 1
"""


def forecast_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version of an hour's forecast temperature with its validity interval (SCD Type 2)."""
    return revisions.build_forecast_versions(Tables(spark, folder).history)


FORECAST_VERSIONS_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR temp_f IS DISTINCT FROM lag(temp_f) OVER in_order AS is_new
    FROM (SELECT DISTINCT * FROM forecast_hourly)
    WINDOW in_order AS (PARTITION BY location_name, valid_ts_utc ORDER BY snapshot_ts_utc)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY location_name, valid_ts_utc ORDER BY snapshot_ts_utc)
              AS version_no
    FROM marked
)
SELECT location_name, valid_ts_utc, version_no, temp_f, min(snapshot_ts_utc) AS known_from,
       lead(known_from) OVER (PARTITION BY location_name, valid_ts_utc ORDER BY version_no) AS known_until,
       count(*) AS n_snapshots
FROM numbered
GROUP BY location_name, valid_ts_utc, version_no, temp_f
"""


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the public feed's temperature revisions and how many reverse or continue the previous direction."""
    return revisions.summarize_forecast_revisions(Tables(spark, folder).history)


FORECAST_REVISIONS_SQL = """
WITH steps AS (
    SELECT *, temp_f - lag(temp_f) OVER (PARTITION BY location_name, valid_ts_utc ORDER BY snapshot_ts_utc) AS step
    FROM (SELECT DISTINCT * FROM forecast_hourly WHERE temp_f IS NOT NULL)
    QUALIFY step IS NOT NULL
), turns AS (
    SELECT *, sign(step) * lag(sign(step)) OVER (
                  PARTITION BY location_name, valid_ts_utc, step <> 0 ORDER BY snapshot_ts_utc
              ) AS turn
    FROM steps
)
SELECT location_name, floor(hour_offset / 24)::BIGINT AS lead_day, count(*) AS n_steps,
       count(*) FILTER (step <> 0) AS n_revisions, count(*) FILTER (turn < 0) AS n_reversals,
       count(*) FILTER (turn > 0) AS n_continuations, avg(abs(step)) AS mean_abs_change,
       max(abs(step)) AS max_abs_change
FROM turns
GROUP BY ALL
"""


def snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append unpartitioned history to a store partitioned by snapshot date, and list the snapshots read back."""
    tables = Tables(spark, folder)
    return history.snapshot_catalog(
        maintenance.import_history(tables.history, Warehouse.temporary(tables)).rows
    )


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history by date and location, dropping duplicate rows, and return counts per date."""
    return maintenance.compact_history(
        Warehouse.temporary(Tables(spark, folder), "forecast_hourly")
    )


COMPACTED_COUNTS_SQL = """
SELECT snapshot_ts_utc::DATE AS snapshot_date, count(*) AS rows_before, count(DISTINCT h) AS rows_after,
       count(DISTINCT (location_name, snapshot_ts_utc)) AS n_snapshots, count(DISTINCT location_name) AS n_locations
FROM forecast_hourly h
GROUP BY ALL
"""
