"""Scoring queries that pair forecasts with ground truth, compute daily scores and store the results."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.config import BUCKET_EDGES
from hindscore.functions.times import is_in_dates, date_range
from hindscore.operators import scoring
from hindscore.plans import backfill
from hindscore.plans import scoring as scoring_jobs
from hindscore.plans.cycle import run_cycle
from hindscore.queries.text_sql import date_range_sql
from hindscore.queries.truth import BUILD_TRUTH_SQL
from hindscore.queries.vendor import (
    MAILED_FILES_SQL,
    VENDOR_NORMALIZE_SQL,
    file_lines_sql,
    vendor_forecasts_sql,
)
from hindscore.queries.zones import ACTIVE_ZONES_SQL
from hindscore.schemas import SCORE_KEY, ZONE_HOUR_KEY
from hindscore.session import materialize
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import ADOPTABLE_TABLES, Warehouse

# Default query parameters.
WINDOW_DATE = date(2024, 10, 31)
SCORED_DATE = date(2024, 10, 27)
BACKFILL_PERIOD = (date(2024, 3, 1), date(2024, 11, 12))
FINER_EDGES = (0, 3, 12, 24, 36, 48, 96, 168)


def _flag_matching_scores(
    scores_df: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each score's key exists in ``lookup_df``."""
    return scores_df.join(
        lookup_df.select(*SCORE_KEY, F.lit(True).alias(flag_col)), SCORE_KEY, "left"
    ).fillna(False, flag_col)


def forecast_error_pairs_sql(
    forecasts_sql: str,
    truth_sql: str = "FROM observed_hourly",
    edges: Sequence[int] = BUCKET_EDGES,
) -> str:
    """Build SQL that joins forecasts to ground truth and adds error, lead time and bucket columns."""
    bucket_cases = " ".join(
        f"WHEN leadtime_h >= {low} AND leadtime_h < {high} THEN '{low}-{high}h'"
        for low, high in pairwise(edges)
    )
    return f"""
    SELECT valid_ts_utc::DATE AS asos_date, valid_ts_utc, zone, f.source, snapshot_ts_utc,
           (epoch(valid_ts_utc) - epoch(snapshot_ts_utc)) / 3600 AS leadtime_h, CASE {bucket_cases} END AS bucket,
           forecast_tmpf, tmpf_observed, forecast_tmpf - tmpf_observed AS "error", abs("error") AS abs_error
    FROM ({forecasts_sql}) f JOIN ({truth_sql}) USING (zone, valid_ts_utc)
    WHERE tmpf_observed IS NOT NULL
    """


def scores_sql(pairs_sql: str) -> str:
    """Build SQL that aggregates forecast-observation pairs into daily scores."""
    return f"""
    SELECT asos_date, zone, source, bucket, count(*) AS n, avg(abs_error) AS mae, avg("error") AS bias,
           sqrt(avg(abs_error ** 2)) AS rmse, max(abs_error) AS max_abs_error
    FROM ({pairs_sql})
    WHERE bucket IS NOT NULL
    GROUP BY ALL
    """


def upserted_scores_sql(updates_sql: str) -> str:
    """Build SQL that returns the stored scores with the rows of ``updates_sql`` upserted by key."""
    return f"""
    WITH fresh AS ({updates_sql})
    FROM fresh UNION ALL FROM daily_scores ANTI JOIN fresh USING (asos_date, zone, source, bucket)
    """


PUBLIC_FORECASTS_SQL = f"""
SELECT snapshot_ts_utc, valid_ts_utc, location_name AS zone, temp_f AS forecast_tmpf, 'public' AS source
FROM forecast_hourly
WHERE temp_f IS NOT NULL AND snapshot_ts_utc::DATE - valid_ts_utc::DATE BETWEEN -8 AND 1
  AND location_name IN (SELECT z.zone FROM ({ACTIVE_ZONES_SQL}) z)
"""


def forecast_window_scan(
    spark: SparkSession, folder: str, day: date = WINDOW_DATE
) -> DataFrame:
    """Return the public temperature forecasts needed to score ``day`` for the active zones."""
    tables = Tables(spark, folder)
    return scoring.filter_by_active_zones(
        scoring.get_public_forecasts(tables.history, [day]), tables.zones
    )


FORECAST_WINDOW_SCAN_SQL = (
    f"FROM ({PUBLIC_FORECASTS_SQL}) WHERE valid_ts_utc::DATE = '{WINDOW_DATE}'"
)


def forecast_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return public and vendor forecasts for the active zones, including those without ground truth."""
    tables = Tables(spark, folder)
    return scoring.filter_by_active_zones(tables.forecasts(), tables.zones)


FORECAST_UNION_SQL = (
    f"FROM ({PUBLIC_FORECASTS_SQL}) UNION ALL FROM ({VENDOR_NORMALIZE_SQL})"
)


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every forecast that has ground truth, with its error, lead time and bucket."""
    return Tables(spark, folder).pairs()


FORECAST_ERRORS_SQL = forecast_error_pairs_sql(FORECAST_UNION_SQL)

BUCKETED_PAIRS_SQL = f"FROM ({FORECAST_ERRORS_SQL}) WHERE bucket IS NOT NULL"


def forecast_truth_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast count and temperature range per zone, observed hour and source."""
    return (
        forecast_errors(spark, folder)
        .groupBy(*ZONE_HOUR_KEY, "tmpf_observed", "source")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.min("forecast_tmpf").alias("min_forecast_tmpf"),
            F.max("forecast_tmpf").alias("max_forecast_tmpf"),
        )
    )


FORECAST_TRUTH_JOIN_SQL = f"""
SELECT zone, valid_ts_utc, tmpf_observed, source, count(*) AS n_forecasts,
       min(forecast_tmpf) AS min_forecast_tmpf, max(forecast_tmpf) AS max_forecast_tmpf
FROM ({FORECAST_ERRORS_SQL})
GROUP BY ALL
"""


def leadtime_bucket(
    spark: SparkSession, folder: str, edges: Sequence[float] = BUCKET_EDGES
) -> DataFrame:
    """Count forecasts per source and lead-time bucket, to preview ``edges`` before rescoring."""
    return (
        scoring.with_lead_time(forecast_union(spark, folder), edges)
        .groupBy("source", "bucket")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.min("leadtime_h").alias("min_leadtime_h"),
            F.max("leadtime_h").alias("max_leadtime_h"),
        )
    )


LEADTIME_BUCKET_SQL = f"""
WITH leads AS (
    SELECT source, (epoch(valid_ts_utc) - epoch(snapshot_ts_utc)) / 3600 AS leadtime_h FROM ({FORECAST_UNION_SQL})
), buckets AS (SELECT unnest({list(BUCKET_EDGES[:-1])}) AS low, unnest({list(BUCKET_EDGES[1:])}) AS high)
SELECT source, low || '-' || high || 'h' AS bucket, count(*) AS n_forecasts,
       min(leadtime_h) AS min_leadtime_h, max(leadtime_h) AS max_leadtime_h
FROM leads LEFT JOIN buckets ON leadtime_h >= low AND leadtime_h < high
GROUP BY ALL
"""


def daily_bucket_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pipeline's main output: error metrics per date, zone, source and lead-time bucket."""
    return scoring.compute_daily_bucket_scores(Tables(spark, folder).pairs())


DAILY_BUCKET_SCORES_SQL = scores_sql(FORECAST_ERRORS_SQL)


def scoring_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count ground truth, forecast, pair and score rows per date, with subtotals by source and zone."""
    tables = Tables(spark, folder)
    return scoring.summarize_run(tables.forecasts(), tables.truth, tables.zones)


SCORING_RUN_SUMMARY_SQL = f"""
WITH truth AS (
    SELECT valid_ts_utc::DATE AS asos_date, count(tmpf_observed) AS truth_rows,
           count(DISTINCT zone) FILTER (tmpf_observed IS NOT NULL) AS truth_zones
    FROM observed_hourly GROUP BY ALL
), items AS (
    SELECT valid_ts_utc::DATE AS asos_date, source, zone, snapshot_ts_utc, 'forecast' AS kind
    FROM ({FORECAST_UNION_SQL})
    UNION ALL SELECT asos_date, source, zone, NULL, 'pair' FROM ({FORECAST_ERRORS_SQL})
    UNION ALL SELECT asos_date, source, zone, NULL, 'score' FROM ({DAILY_BUCKET_SCORES_SQL})
), scoped AS (
    SELECT 'zone' AS level, * FROM items
    UNION ALL SELECT 'source', * REPLACE ('ALL' AS zone) FROM items
    UNION ALL SELECT 'date', * REPLACE ('ALL' AS zone, 'ALL' AS source) FROM items
    UNION ALL SELECT 'date', asos_date, 'ALL', 'ALL', NULL, 'truth' FROM truth
)
SELECT asos_date, level, source, zone, count(*) FILTER (kind = 'forecast') AS forecast_rows,
       count(DISTINCT snapshot_ts_utc) AS n_snapshots, count(*) FILTER (kind = 'pair') AS detail_rows,
       count(*) FILTER (kind = 'score') AS bucket_rows,
       max(truth_rows) FILTER (level = 'date') AS truth_rows,
       max(truth_zones) FILTER (level = 'date') AS truth_zones
FROM scoped JOIN truth USING (asos_date)
GROUP BY ALL
"""


def score_day(spark: SparkSession, folder: str, day: date = SCORED_DATE) -> DataFrame:
    """Run the daily job for ``day`` and return that date's stored scores, flagging those written by this run."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, *ADOPTABLE_TABLES)
    result = scoring_jobs.score_day(warehouse, tables.zones, day)
    return _flag_matching_scores(
        warehouse.scores.read([day]), result.scores, "rescored"
    )


SCORE_DAY_SQL = f"""
WITH fresh AS (FROM ({DAILY_BUCKET_SCORES_SQL}) WHERE asos_date = '{SCORED_DATE}')
SELECT *, true AS rescored FROM fresh
UNION ALL
SELECT *, false FROM daily_scores ANTI JOIN fresh USING (asos_date, zone, source, bucket)
WHERE asos_date = '{SCORED_DATE}'
"""


def score_date_range(
    spark: SparkSession, folder: str, period: tuple[date, date] = BACKFILL_PERIOD
) -> DataFrame:
    """Score every date in ``period`` against existing ground truth and return the period's stored scores."""
    tables = Tables(spark, folder)
    days = date_range(*period)
    warehouse = Warehouse.temporary(tables, *ADOPTABLE_TABLES)
    scoring_jobs.score_dates(warehouse, tables.zones, warehouse.truth.dates(days))
    return warehouse.scores.read(days)


SCORE_DATE_RANGE_SQL = f"""
FROM ({upserted_scores_sql(DAILY_BUCKET_SCORES_SQL)})
WHERE asos_date BETWEEN '{BACKFILL_PERIOD[0]}' AND '{BACKFILL_PERIOD[1]}'
"""


def score_detail_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pairs partitioned by date and return per-date totals of the rows read back."""
    tables = Tables(spark, folder)
    detail = Warehouse.temporary(tables).detail.replace_dates(tables.pairs())
    return scoring.compute_date_totals(scoring.aggregate_errors(detail.rows))


def _date_totals_sql(pairs_sql: str) -> str:
    return f"""
    SELECT asos_date, count(*) AS detail_rows,
           count(DISTINCT (zone, source, bucket)) FILTER (bucket IS NOT NULL) AS bucket_rows,
           avg(abs_error) FILTER (bucket IS NOT NULL) AS mae
    FROM ({pairs_sql}) GROUP BY ALL
    """


SCORE_DETAIL_SINK_SQL = _date_totals_sql(FORECAST_ERRORS_SQL)


def daily_scores_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly computed scores by key and return all stored scores with their change type."""
    tables = Tables(spark, folder)
    store = Warehouse.temporary(tables, "daily_scores").scores
    existing_df = store.read()
    updates_df = materialize(scoring.compute_daily_bucket_scores(tables.pairs()))
    # The store grows over time, so limit the change-detection shuffle to the dates in this batch.
    is_rescored = is_in_dates("asos_date", store.upsert(updates_df))
    merged_df = store.read()
    change_type = (
        F.when(~F.col("is_fresh"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    flagged_df = _flag_matching_scores(
        _flag_matching_scores(merged_df.filter(is_rescored), updates_df, "is_fresh"),
        existing_df.filter(is_rescored),
        "was_stored",
    )
    unchanged_df = merged_df.filter(~is_rescored.eqNullSafe(True)).withColumn(
        "change", F.lit("kept")
    )
    return flagged_df.select(
        *existing_df.columns, change_type.alias("change")
    ).unionByName(unchanged_df)


DAILY_SCORES_UPSERT_SQL = f"""
WITH fresh AS ({DAILY_BUCKET_SCORES_SQL})
SELECT fresh.*, if(earlier.n IS NULL, 'inserted', 'replaced') AS change
FROM fresh LEFT JOIN daily_scores earlier USING (asos_date, zone, source, bucket)
UNION ALL
SELECT *, 'kept' FROM daily_scores ANTI JOIN fresh USING (asos_date, zone, source, bucket)
"""


def rescore_history(
    spark: SparkSession, folder: str, edges: Sequence[float] = FINER_EDGES
) -> DataFrame:
    """Rebuild all stored detail rows and scores with new bucket edges, and return the new scores."""
    tables = Tables(spark, folder)
    return scoring_jobs.rescore_history(
        Warehouse.temporary(tables, *ADOPTABLE_TABLES), tables.zones, edges
    )


RESCORE_HISTORY_SQL = scores_sql(
    forecast_error_pairs_sql(FORECAST_UNION_SQL, edges=FINER_EDGES)
)


def recover_missed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missed vendor captures from the mailbox and return the scores that include recovered pairs."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, *ADOPTABLE_TABLES)
    return scoring_jobs.recover_missed_days(
        warehouse, tables.zones, tables.read("vendor_deliveries")
    )


_RECOVERED_FILES_SQL = f"""
FROM ({MAILED_FILES_SQL}) ANTI JOIN vendor_raw USING (feed_id, file_name) WHERE half = 'am'
"""

RECOVER_MISSED_DAYS_SQL = f"""
WITH recovered AS ({forecast_error_pairs_sql(vendor_forecasts_sql(file_lines_sql(_RECOVERED_FILES_SQL)))}),
together AS (FROM recovered UNION ALL FROM ({forecast_error_pairs_sql(VENDOR_NORMALIZE_SQL)}))
SELECT s.*, gained.n AS n_recovered
FROM ({scores_sql("FROM together")}) s
JOIN ({scores_sql("FROM recovered")}) gained USING (asos_date, zone, source, bucket)
"""


def backfill_plan(
    spark: SparkSession, folder: str, period: tuple[date, date] = BACKFILL_PERIOD
) -> DataFrame:
    """Dry-run a backfill, reporting which dates lack ground truth and which forecasts are available to score."""
    return backfill.plan_backfill(
        Warehouse.temporary(Tables(spark, folder), *ADOPTABLE_TABLES), *period
    )


BACKFILL_PLAN_SQL = f"""
WITH snapshots AS (SELECT DISTINCT location_name, snapshot_ts_utc FROM forecast_hourly),
files AS (SELECT DISTINCT feed_id, file_name FROM vendor_raw),
truth AS (SELECT valid_ts_utc::DATE AS asos_date, count(DISTINCT zone) AS n FROM observed_hourly GROUP BY ALL)
SELECT asos_date, coalesce(n, 0) AS truth_zones, n IS NULL AS needs_truth,
       (SELECT count(*) FROM snapshots WHERE snapshot_ts_utc::DATE BETWEEN d.asos_date - 8 AND d.asos_date + 1)
           AS public_snapshots,
       (SELECT count(*) FROM files WHERE file_name IN (d.asos_date || '.csv', (d.asos_date - 1) || '.csv'))
           AS vendor_captures
FROM (SELECT {date_range_sql(*BACKFILL_PERIOD)} AS asos_date) d LEFT JOIN truth USING (asos_date)
"""


def backfill_date_range(
    spark: SparkSession, folder: str, period: tuple[date, date] = BACKFILL_PERIOD
) -> DataFrame:
    """Build missing ground truth, score every date in ``period`` and return a status per date."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, *ADOPTABLE_TABLES)
    return backfill.backfill(
        warehouse, tables.zones, tables.read("station_files"), *period
    ).report


BACKFILL_DATE_RANGE_SQL = f"""
WITH truth AS (
    SELECT zone, valid_ts_utc, tmpf_observed, 'kept' AS action FROM observed_hourly
    UNION ALL
    SELECT zone, valid_ts_utc, tmpf_observed, 'built' FROM ({BUILD_TRUTH_SQL})
    WHERE asos_date NOT IN (SELECT valid_ts_utc::DATE FROM observed_hourly)
), daily AS (SELECT valid_ts_utc::DATE AS asos_date, action, count(tmpf_observed) AS n FROM truth GROUP BY ALL)
SELECT asos_date, coalesce(action, 'failed') AS truth_action,
       CASE WHEN action IS NULL THEN 'missing_truth' WHEN t.detail_rows IS NULL THEN 'no_overlap'
            ELSE 'scored' END AS status,
       coalesce(n, 0) AS truth_rows, coalesce(t.detail_rows, 0) AS detail_rows,
       coalesce(t.bucket_rows, 0) AS bucket_rows, mae
FROM (SELECT {date_range_sql(*BACKFILL_PERIOD)} AS asos_date)
LEFT JOIN daily USING (asos_date)
LEFT JOIN ({_date_totals_sql(forecast_error_pairs_sql(FORECAST_UNION_SQL, "FROM truth"))}) t USING (asos_date)
"""


def raw_feeds_to_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the raw feeds, with no existing ground truth or scores, and return the scores."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(tables, "forecast_hourly", "vendor_raw")
    feeds = [
        tables.read(name)
        for name in ("forecast_documents", "vendor_files", "station_files")
    ]
    run_cycle(warehouse, tables.zones, *feeds)
    return warehouse.scores.read()
