"""Health and data quality checks for the feeds and stored data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hindscore.operators import health, neighbors
from hindscore.queries.truth import TRUTH_SCAN_SQL
from hindscore.queries.zones import ACTIVE_ZONES_SQL
from hindscore.sources.tables import Tables

# Default as-of timestamp for the freshness check.
CHECKED_AT = datetime(2024, 11, 6, tzinfo=UTC)


def location_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows per location and flag locations missing from the zone table."""
    tables = Tables(spark, folder)
    return health.location_census(tables.history, tables.zones)


LOCATION_CENSUS_SQL = f"""
SELECT location_name, count(*) AS n_rows, location_name IN (SELECT zone FROM ({ACTIVE_ZONES_SQL})) AS configured,
       row_number() OVER (ORDER BY n_rows DESC, location_name) AS position
FROM forecast_hourly
GROUP BY location_name
"""


def feed_freshness(
    spark: SparkSession, folder: str, as_of: datetime = CHECKED_AT
) -> DataFrame:
    """Return each zone's latest snapshot time and flag zones whose public feed is stale."""
    tables = Tables(spark, folder)
    return health.feed_freshness(tables.history, tables.zones, as_of)


FEED_FRESHNESS_SQL = f"""
WITH polls AS (
    SELECT DISTINCT location_name AS zone, snapshot_ts_utc,
           (epoch(TIMESTAMPTZ '{CHECKED_AT}') - epoch(snapshot_ts_utc)) / 60 AS age
    FROM forecast_hourly WHERE age >= 0
)
SELECT zone, max(snapshot_ts_utc) AS last_snap, min(age) AS age_min, coalesce(min(age) > 90, true) AS stale,
       count(*) FILTER (age < 24 * 60) AS snapshots_24h
FROM ({ACTIVE_ZONES_SQL}) LEFT JOIN polls USING (zone)
GROUP BY ALL
"""


def daily_feed_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count snapshots and ground truth hours per zone and date; 24 of each are expected."""
    tables = Tables(spark, folder)
    return health.daily_feed_volume(tables.history, tables.truth, tables.zones)


DAILY_FEED_VOLUME_SQL = f"""
WITH polls AS (
    SELECT location_name AS zone, snapshot_ts_utc::DATE AS feed_date, count(DISTINCT snapshot_ts_utc) AS n,
           count(DISTINCT hour(snapshot_ts_utc)) AS hours_polled
    FROM forecast_hourly GROUP BY ALL
), truth AS (
    SELECT zone, valid_ts_utc::DATE AS feed_date, count(tmpf_observed) AS n FROM observed_hourly GROUP BY ALL
), grid AS (
    SELECT zone, unnest((SELECT generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY) FROM polls))::DATE
           AS feed_date
    FROM ({ACTIVE_ZONES_SQL})
)
SELECT zone, feed_date, coalesce(polls.n, 0) AS n_snapshots, 24 - coalesce(hours_polled, 0) AS hours_missed,
       coalesce(truth.n, 0) AS truth_hours
FROM grid LEFT JOIN polls USING (zone, feed_date) LEFT JOIN truth USING (zone, feed_date)
"""


def unit_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily MAE per source and flag jumps that suggest a unit change."""
    return health.unit_drift_check(Tables(spark, folder).scores)


UNIT_DRIFT_CHECK_SQL = """
WITH daily AS (
    SELECT source, asos_date, sum(n)::BIGINT AS total_obs, weighted_avg(mae, n) AS pooled_mae
    FROM daily_scores GROUP BY ALL
)
SELECT d.*, p.asos_date AS previous_date, p.pooled_mae AS previous_mae, d.pooled_mae >= 40 AS suspect,
       coalesce(suspect AND previous_mae < 40, false) AS jumped
FROM daily d ASOF LEFT JOIN daily p ON d.source = p.source AND d.asos_date > p.asos_date
"""


def truth_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find station outages in the stored ground truth: consecutive hours with a null temperature."""
    return health.truth_gaps(Tables(spark, folder).truth)


TRUTH_GAPS_SQL = """
WITH empty_hours AS (
    SELECT *, epoch(valid_ts_utc) / 3600 - row_number() OVER (PARTITION BY zone ORDER BY valid_ts_utc) AS island
    FROM observed_hourly WHERE tmpf_observed IS NULL
)
SELECT zone, min(valid_ts_utc) AS gap_start, max(valid_ts_utc) AS gap_end, count(*) AS n_hours,
       count(*) FILTER (n_obs_in_window = 0) AS silent_hours
FROM empty_hours
GROUP BY zone, island
"""


def truth_spike_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detect implausible one-hour spikes in the observed temperature."""
    return health.truth_spikes(Tables(spark, folder).truth)


TRUTH_SPIKE_CHECK_SQL = """
SELECT t.zone, t.valid_ts_utc, t.tmpf_observed, b.tmpf_observed AS tmpf_before, a.tmpf_observed AS tmpf_after,
       t.tmpf_observed - (tmpf_before + tmpf_after) / 2 AS spike_f
FROM observed_hourly t
JOIN observed_hourly b ON b.zone = t.zone AND b.valid_ts_utc = t.valid_ts_utc - INTERVAL 1 HOUR
JOIN observed_hourly a ON a.zone = t.zone AND a.valid_ts_utc = t.valid_ts_utc + INTERVAL 1 HOUR
WHERE round(t.tmpf_observed - tmpf_before, 6) > 15 AND round(t.tmpf_observed - tmpf_after, 6) > 15
   OR round(tmpf_before - t.tmpf_observed, 6) > 15 AND round(tmpf_after - t.tmpf_observed, 6) > 15
"""


def station_neighbor_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's observed temperatures with its three nearest neighbors to detect a misassigned station."""
    tables = Tables(spark, folder)
    return neighbors.station_neighbor_check(tables.zones, tables.truth)


STATION_NEIGHBOR_CHECK_SQL = f"""
WITH places AS (FROM ({ACTIVE_ZONES_SQL}) WHERE abs(lat) <= 90 AND abs(lon) <= 180),
distances AS (
    SELECT a.zone, b.zone AS neighbor,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
           ))) AS distance_km
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.icao <> b.icao
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY round(distance_km, 6), neighbor)::INTEGER AS position
    FROM distances WHERE round(distance_km, 6) <= 50 QUALIFY position <= 3
), compared AS (
    SELECT n.*, own.tmpf_observed - other.tmpf_observed AS difference
    FROM nearest n
    LEFT JOIN ({TRUTH_SCAN_SQL}) own USING (zone)
    LEFT JOIN ({TRUTH_SCAN_SQL}) other ON other.zone = neighbor AND other.valid_ts_utc = own.valid_ts_utc
)
SELECT zone, neighbor, position, distance_km, count(difference) AS n_hours, avg(difference) AS mean_diff,
       avg(abs(difference)) AS mean_abs_diff
FROM compared
GROUP BY ALL
"""


def zone_weather_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster nearby zones with similar observed temperatures so that their samples can be pooled."""
    tables = Tables(spark, folder)
    return neighbors.weather_groups(tables.zones, tables.truth)


ZONE_WEATHER_GROUPS_SQL = f"""
WITH RECURSIVE agreeing AS (
    FROM ({STATION_NEIGHBOR_CHECK_SQL}) WHERE n_hours >= 30 AND round(mean_abs_diff, 6) <= 2.5
), links AS (
    SELECT DISTINCT unnest([zone, neighbor]) AS here, unnest([neighbor, zone]) AS there FROM agreeing
), reachable (zone, member) AS (
    SELECT zone, zone FROM ({ACTIVE_ZONES_SQL})
    UNION SELECT zone, there FROM reachable JOIN links ON here = member
)
SELECT zone, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE here = zone) AS n_links
FROM reachable
GROUP BY zone
"""
