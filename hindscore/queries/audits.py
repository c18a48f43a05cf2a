"""Audit queries that explain why data was not scored and detect stale stored scores."""

from pyspark.sql import DataFrame, SparkSession

from hindscore.operators import audits
from hindscore.operators.scoring import compute_daily_bucket_scores
from hindscore.operators.stations import parse_live_readings
from hindscore.queries.scoring import DAILY_BUCKET_SCORES_SQL
from hindscore.queries.text_sql import parse_reading_time_sql
from hindscore.queries.truth import TRUTH_SCAN_SQL
from hindscore.queries.vendor import (
    TYPED_LINES_SQL,
    VENDOR_NORMALIZE_SQL,
    timestamped_lines_sql,
)
from hindscore.queries.zones import ACTIVE_ZONES_SQL, REGION_OWNERS_SQL
from hindscore.sources.tables import Tables


def unscored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Count history rows per location by outcome: scored, or the reason for exclusion."""
    tables = Tables(spark, folder)
    return audits.audit_unscored_forecasts(tables.history, tables.truth, tables.zones)


UNSCORED_FORECASTS_SQL = f"""
SELECT location_name,
       CASE WHEN z.zone IS NULL THEN 'unknown_zone'
            WHEN temp_f IS NULL THEN 'no_temperature'
            WHEN snapshot_ts_utc::DATE - f.valid_ts_utc::DATE NOT BETWEEN -8 AND 1 THEN 'outside_window'
            WHEN t.zone IS NULL THEN 'no_truth'
            WHEN tmpf_observed IS NULL THEN 'station_outage'
            WHEN floor((epoch(f.valid_ts_utc) - epoch(snapshot_ts_utc)) / 3600) BETWEEN 0 AND 167 THEN 'scored'
            ELSE 'no_bucket' END AS outcome,
       count(*) AS n_rows
FROM forecast_hourly f
LEFT JOIN ({ACTIVE_ZONES_SQL}) z ON z.zone = location_name
LEFT JOIN observed_hourly t ON t.zone = location_name AND t.valid_ts_utc = f.valid_ts_utc
GROUP BY ALL
"""


def vendor_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count captured vendor lines per feed by outcome: used as a forecast, or the reason for rejection."""
    tables = Tables(spark, folder)
    return audits.audit_vendor_lines(tables.read("vendor_raw"), tables.zones)


VENDOR_LINE_AUDIT_SQL = f"""
SELECT feed_id,
       CASE WHEN capture_date IS NULL THEN 'not_a_morning_file'
            WHEN c_weather_source IS DISTINCT FROM 4 THEN 'not_a_forecast'
            WHEN zone IS NULL THEN 'unowned_region'
            WHEN q_temp IS NULL THEN 'bad_temperature'
            WHEN valid_ts_local IS NULL THEN 'bad_time'
            WHEN valid_ts_utc IS NULL THEN 'ambiguous_hour'
            WHEN valid_ts_utc::DATE - capture_date IN (0, 1) THEN 'used'
            ELSE 'outside_horizon' END AS outcome,
       count(*) AS n_lines
FROM ({timestamped_lines_sql(TYPED_LINES_SQL)}) LEFT JOIN ({REGION_OWNERS_SQL}) USING (c_region)
GROUP BY ALL
"""


def stale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Flag dates whose stored scores differ from scores recomputed from current forecasts and ground truth."""
    tables = Tables(spark, folder)
    return audits.audit_stale_scores(
        tables.scores, compute_daily_bucket_scores(tables.pairs()), tables.truth
    )


STALE_SCORES_SQL = f"""
WITH compared AS (
    SELECT asos_date,
           CASE WHEN s.n IS NULL THEN 'missing' WHEN f.n IS NULL THEN 'orphaned'
                WHEN s.n = f.n AND abs(s.mae - f.mae) <= 1e-9 AND abs(s.bias - f.bias) <= 1e-9
                     AND abs(s.rmse - f.rmse) <= 1e-9 AND abs(s.max_abs_error - f.max_abs_error) <= 1e-9
                THEN 'current' ELSE 'changed' END AS state
    FROM daily_scores s FULL JOIN ({DAILY_BUCKET_SCORES_SQL}) f USING (asos_date, zone, source, bucket)
)
SELECT asos_date, count(*) FILTER (state = 'current') AS n_current, count(*) FILTER (state = 'changed') AS n_changed,
       count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'orphaned') AS n_orphaned,
       bool_or(state IN ('changed', 'missing')) AS needs_scoring, bool_or(state = 'orphaned') AS needs_rebuild
FROM compared
WHERE asos_date IN (SELECT valid_ts_utc::DATE FROM observed_hourly)
GROUP BY ALL
"""


def zone_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each zone has snapshots, vendor forecasts, ground truth and scores. Run after adding a zone."""
    tables = Tables(spark, folder)
    return audits.audit_zone_readiness(
        tables.zones, tables.history, tables.vendor_lines, tables.truth, tables.scores
    )


ZONE_READINESS_SQL = f"""
WITH latest AS (
    SELECT zone,
           (SELECT max(snapshot_ts_utc) FROM forecast_hourly WHERE location_name = z.zone) AS last_snapshot,
           (SELECT max(snapshot_ts_utc) FROM ({VENDOR_NORMALIZE_SQL}) WHERE zone = z.zone) AS last_vendor_forecast,
           (SELECT max(valid_ts_utc) FROM ({TRUTH_SCAN_SQL}) WHERE zone = z.zone) AS last_truth,
           (SELECT max(asos_date) FROM daily_scores WHERE zone = z.zone) AS last_score
    FROM ({ACTIVE_ZONES_SQL}) z
)
SELECT *, list_where(
              ['snapshot', 'vendor_forecast', 'truth', 'score'],
              [last_snapshot IS NULL, last_vendor_forecast IS NULL, last_truth IS NULL, last_score IS NULL]
          ) AS missing
FROM latest
"""


def reading_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure live reading latency per station and count readings that arrive after their date was scored."""
    return audits.audit_reading_latency(
        parse_live_readings(Tables(spark, folder).read("observations"))
    )


READING_LATENCY_SQL = f"""
WITH readings AS (
    SELECT icao, arrived_ts, {parse_reading_time_sql("o.valid")} AS reading_ts,
           (epoch_us(arrived_ts) - epoch_us(reading_ts)) / 6e7 AS delay
    FROM observations o WHERE reading_ts IS NOT NULL
)
SELECT icao, count(*) AS n_readings, median(floor(delay)) AS median_delay_min, max(delay) AS max_delay_min,
       count(*) FILTER (arrived_ts > reading_ts::DATE + INTERVAL 33 HOUR) AS n_after_scoring
FROM readings
GROUP BY ALL
"""
