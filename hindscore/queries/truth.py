"""Queries for station readings and the hourly ground truth derived from them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.operators import truth
from hindscore.operators.stations import parse_live_readings
from hindscore.plans import truth as truth_jobs
from hindscore.queries.text_sql import parse_double_sql, parse_reading_time_sql
from hindscore.queries.zones import ACTIVE_ZONES_SQL
from hindscore.schemas import OBSERVED_HOURLY
from hindscore.session import run_concurrently
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse

TRUTH_COLUMNS = ["asos_date", *OBSERVED_HOURLY.names]

LATEST_USABLE_FILES_SQL = r"""
SELECT *, string_split_regex(body, '\r?\n') AS lines, string_split(lines[1], ',') AS header
FROM station_files
WHERE http_status = 200 AND list_has_all(header, ['station', 'valid', 'tmpf'])
QUALIFY row_number() OVER (PARTITION BY icao, obs_date ORDER BY fetched_ts DESC, fetch_id DESC) = 1
"""

LIVE_READINGS_SQL = f"""
SELECT icao, {parse_reading_time_sql("o.valid")} AS reading_ts, {parse_double_sql("o.tmpf")} AS tmpf
FROM observations o
WHERE reading_ts IS NOT NULL
"""


def nearest_readings_sql(
    station_days_sql: str, readings_sql: str, join_condition: str
) -> str:
    """Build SQL that selects the nearest reading matching ``join_condition`` for each hour of each station day."""
    return f"""
    WITH grid AS (
        SELECT icao, obs_date, (obs_date + to_hours(unnest(range(24))))::TIMESTAMPTZ AS valid_ts_utc
        FROM ({station_days_sql})
    ), near AS (
        SELECT g.*, r.tmpf, date_diff('minute', g.valid_ts_utc, r.reading_ts) AS minutes_off
        FROM grid g LEFT JOIN ({readings_sql}) r
          ON r.icao = g.icao AND {join_condition} AND abs(epoch(r.reading_ts) - epoch(g.valid_ts_utc)) <= 1800
    )
    SELECT icao, valid_ts_utc, tmpf AS tmpf_observed,
           CASE WHEN tmpf IS NOT NULL THEN minutes_off END AS obs_minute_offset,
           count(minutes_off) OVER (PARTITION BY icao, valid_ts_utc) AS n_obs_in_window
    FROM near
    QUALIFY row_number() OVER (
        PARTITION BY icao, valid_ts_utc ORDER BY tmpf IS NULL, abs(minutes_off), minutes_off, tmpf
    ) = 1
    """


def observations_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the readings from the latest usable archive file for each station and date."""
    return truth_jobs.scan_readings(Tables(spark, folder).read("station_files"))


OBSERVATIONS_SCAN_SQL = f"""
WITH lines AS (
    SELECT fetch_id, icao, obs_date, header, string_split(unnest(lines[2:]), ',') AS fields
    FROM ({LATEST_USABLE_FILES_SQL})
)
SELECT fetch_id, icao, obs_date, nullif(fields[list_position(header, 'station')], '') AS station,
       {parse_reading_time_sql("fields[list_position(header, 'valid')]")} AS reading_ts,
       {parse_double_sql("fields[list_position(header, 'tmpf')]")} AS tmpf
FROM lines
WHERE reading_ts IS NOT NULL
"""


def nearest_hour_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest live reading for each station and hour, matching across date boundaries."""
    return truth.resample_to_hourly(
        parse_live_readings(Tables(spark, folder).read("observations"))
    )


READING_DAYS_SQL = (
    f"SELECT DISTINCT icao, reading_ts::DATE AS obs_date FROM ({LIVE_READINGS_SQL})"
)

NEAREST_HOUR_OBSERVATION_SQL = nearest_readings_sql(
    READING_DAYS_SQL, LIVE_READINGS_SQL, "true"
)


def build_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Build one observed temperature per zone and hour from the archive, and return the stored rows."""
    tables = Tables(spark, folder)
    result = truth_jobs.build_truth(
        tables.read("station_files"), tables.zones, Warehouse.temporary(tables)
    )
    return result.rows.select(*TRUTH_COLUMNS)


BUILD_TRUTH_SQL = f"""
SELECT valid_ts_utc::DATE AS asos_date, valid_ts_utc, zone, c_region, icao, tmpf_observed,
       obs_minute_offset, n_obs_in_window, 'station_archive' AS source
FROM ({nearest_readings_sql(LATEST_USABLE_FILES_SQL, OBSERVATIONS_SCAN_SQL, "r.obs_date = g.obs_date")})
JOIN ({ACTIVE_ZONES_SQL}) USING (icao)
"""


def truth_replace_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the dates covered by the archive, and return the truth store with rebuilt rows flagged."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, "observed_hourly")
    result = truth_jobs.build_truth(
        tables.read("station_files"), tables.zones, warehouse
    )
    return warehouse.truth.read().select(
        *TRUTH_COLUMNS, F.col("asos_date").isin(result.dates).alias("rebuilt")
    )


TRUTH_REPLACE_DATES_SQL = f"""
WITH built AS ({BUILD_TRUTH_SQL})
SELECT *, true AS rebuilt FROM built
UNION ALL
SELECT valid_ts_utc::DATE, *, false FROM observed_hourly
WHERE valid_ts_utc::DATE NOT IN (SELECT asos_date FROM built)
"""


LIVE_TRUTH_SQL = f"""
SELECT valid_ts_utc::DATE AS asos_date, zone, valid_ts_utc, icao, tmpf_observed, obs_minute_offset, n_obs_in_window
FROM ({nearest_readings_sql(READING_DAYS_SQL, LIVE_READINGS_SQL, "r.reading_ts::DATE = g.obs_date")})
JOIN ({ACTIVE_ZONES_SQL}) USING (icao)
"""


def reconcile_live_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored archive and live truth, returning both values, the resolved temperature and its origin."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, "observed_hourly")
    run_concurrently(
        spark,
        lambda: truth_jobs.build_truth(
            tables.read("station_files"), tables.zones, warehouse
        ),
        lambda: truth_jobs.merge_live_readings(
            tables.read("observations"), tables.zones, warehouse
        ),
    )
    return truth_jobs.reconcile_live_truth(warehouse).rows


RECONCILE_LIVE_TRUTH_SQL = f"""
SELECT valid_ts_utc::DATE AS asos_date, zone, valid_ts_utc, coalesce(a.tmpf_observed, l.tmpf_observed) AS tmpf_observed,
       if(a.tmpf_observed IS NULL, l.obs_minute_offset, a.obs_minute_offset) AS obs_minute_offset,
       if(a.tmpf_observed IS NULL, if(l.tmpf_observed IS NULL, 'none', 'live'), 'archive') AS origin,
       a.tmpf_observed AS archive_tmpf, l.tmpf_observed AS live_tmpf, l.tmpf_observed - a.tmpf_observed AS difference
FROM ({TRUTH_REPLACE_DATES_SQL}) a FULL JOIN ({LIVE_TRUTH_SQL}) l USING (zone, valid_ts_utc)
"""


def truth_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write a flat truth table to a date-partitioned store, and return the stored rows."""
    tables = Tables(spark, folder)
    return Warehouse.temporary(tables).truth.replace_dates(tables.truth).rows


TRUTH_SINK_SQL = "SELECT *, valid_ts_utc::DATE AS asos_date FROM observed_hourly"


def truth_scan(
    spark: SparkSession, folder: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Read non-null observations for ``dates`` (default: all). Raise ``LookupError`` if a date is missing."""
    store = Warehouse.temporary(Tables(spark, folder), "observed_hourly").truth
    missing_dates = sorted(set(dates).difference(store.dates(dates))) if dates else []
    if missing_dates:
        raise LookupError(f"there is no truth for {', '.join(map(str, missing_dates))}")
    return truth.filter_non_null_truth(store.read(dates))


TRUTH_SCAN_SQL = "SELECT zone, valid_ts_utc, tmpf_observed FROM observed_hourly WHERE tmpf_observed IS NOT NULL"


def truth_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the station fetch status and number of populated hours per zone and date."""
    tables = Tables(spark, folder)
    return truth.compute_truth_coverage(tables.read("station_files"), tables.zones)


TRUTH_COVERAGE_SQL = f"""
WITH attempts AS (SELECT icao, obs_date, count(*) AS n FROM station_files GROUP BY ALL),
readings AS (SELECT icao, obs_date, count(*) AS n FROM ({OBSERVATIONS_SCAN_SQL}) GROUP BY ALL),
filled AS (SELECT zone, asos_date AS obs_date, count(tmpf_observed) AS n FROM ({BUILD_TRUTH_SQL}) GROUP BY ALL)
SELECT zone, obs_date AS asos_date, icao,
       CASE WHEN fetch_id IS NOT NULL THEN 'ok' WHEN attempts.n > 0 THEN 'failed'
            ELSE 'not_requested' END AS status,
       coalesce(attempts.n, 0) AS n_attempts, coalesce(readings.n, 0) AS raw_readings,
       coalesce(filled.n, 0) AS hours_filled
FROM (SELECT zone, icao, unnest((SELECT list(DISTINCT obs_date) FROM attempts)) AS obs_date
      FROM ({ACTIVE_ZONES_SQL}))
LEFT JOIN attempts USING (icao, obs_date)
LEFT JOIN ({LATEST_USABLE_FILES_SQL}) USING (icao, obs_date)
LEFT JOIN readings USING (icao, obs_date)
LEFT JOIN filled USING (zone, obs_date)
"""
