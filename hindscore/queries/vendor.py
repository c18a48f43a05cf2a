"""Vendor feed queries: file capture, email recovery, CSV parsing and the replacement feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.functions import units
from hindscore.operators import captures, mail, vendor, vendor_csv
from hindscore.plans import vendor as vendor_jobs
from hindscore.plans.replacement import write_replacement_feed
from hindscore.queries.text_sql import (
    date_range_sql,
    parse_double_sql,
    parse_vendor_date_sql,
    parse_integer_sql,
)
from hindscore.queries.zones import REGION_OWNERS_SQL
from hindscore.schemas import CAPTURE_KEY
from hindscore.session import create_scratch_folder
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse

EXPECTED_CAPTURE_PERIOD = (date(2024, 10, 21), date(2024, 11, 5))


def _get_latest_vendor_files(tables: Tables) -> DataFrame:
    return captures.get_latest_sightings(
        captures.with_capture_metadata(tables.read("vendor_files"))
    )


def _csv_fields_sql(line_expr: str) -> str:
    fields_expr = (
        f"""regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    return f"""[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN {fields_expr}]"""


def _split_files_sql(files_sql: str) -> str:
    return rf"""
    SELECT *, {_csv_fields_sql("lines[1]")} AS header_names
    FROM (SELECT * EXCLUDE (content), string_split_regex(ltrim(decode(content), chr(65279)), '\r?\n') AS lines
          FROM ({files_sql}))
    """


_TYPED_FIELDS_SQL = f"""
{parse_vendor_date_sql("l.d_temp")} AS d_temp, {parse_integer_sql("l.h_temp")} AS h_temp,
{parse_double_sql("l.q_temp")} AS q_temp, {parse_integer_sql("l.c_region")} AS c_region,
{parse_integer_sql("l.c_weather_source")} AS c_weather_source
"""


def file_lines_sql(files_sql: str, id_cols: str = "feed_id, capture_date") -> str:
    """Build SQL that parses CSV files into typed rows. ``files_sql`` must return ``id_cols`` and ``content``."""
    required = list(vendor_csv.REQUIRED_COLUMNS)
    projection = ", ".join(
        f"fields[list_position(header_names, '{name}')] AS {name.lower()}"
        for name in required
    )
    return f"""
    WITH lines AS (
        SELECT {id_cols}, header_names, unnest(lines[2:]) AS line
        FROM ({_split_files_sql(files_sql)}) WHERE list_has_all(header_names, {required})
    ), split AS (SELECT *, {_csv_fields_sql("line")} AS fields FROM lines WHERE line <> '')
    SELECT {id_cols}, {_TYPED_FIELDS_SQL} FROM (SELECT {id_cols}, {projection} FROM split) l
    """


def timestamped_lines_sql(lines_sql: str) -> str:
    """Build SQL that adds local and UTC timestamps. DuckDB maps an ambiguous DST hour to its second occurrence."""
    return f"""
    WITH clocks AS (
        SELECT *, d_temp + to_hours(if(h_temp = 24, 24, (h_temp % 24 + 24) % 24)) AS valid_ts_local,
               timezone('America/New_York', valid_ts_local) AS last_pass
        FROM ({lines_sql})
    )
    SELECT * EXCLUDE (last_pass),
           CASE WHEN timezone('America/New_York', last_pass - INTERVAL 1 HOUR) <> valid_ts_local
                THEN last_pass END AS valid_ts_utc
    FROM clocks
    """


def vendor_forecasts_sql(lines_sql: str) -> str:
    """Build SQL that selects the scorable forecasts from the typed rows of ``lines_sql``."""
    return f"""
    SELECT (capture_date + INTERVAL 14 HOUR)::TIMESTAMPTZ AS snapshot_ts_utc, valid_ts_utc, zone,
           q_temp * 9 / 5 + 32 AS forecast_tmpf, 'vendor' AS source
    FROM ({timestamped_lines_sql(lines_sql)}) JOIN ({REGION_OWNERS_SQL}) USING (c_region)
    WHERE c_weather_source = 4 AND q_temp IS NOT NULL AND valid_ts_utc::DATE - capture_date IN (0, 1)
    """


TYPED_LINES_SQL = rf"""
SELECT feed_id, try_cast(regexp_extract(file_name, '^(\d\d\d\d-\d\d-\d\d)\.csv$', 1) AS DATE) AS capture_date,
       {_TYPED_FIELDS_SQL}
FROM vendor_raw l
"""

MORNING_LINES_SQL = f"FROM ({TYPED_LINES_SQL}) WHERE capture_date IS NOT NULL"


def capture_vendor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest sightings of the overwritten export files into an empty store, and return the action taken for each."""
    tables = Tables(spark, folder)
    return vendor_jobs.capture_vendor_files(
        tables.read("vendor_files"), Warehouse.temporary(tables)
    ).actions()


CAPTURE_VENDOR_FILES_SQL = """
WITH dated AS (
    SELECT *, timezone('America/New_York', modified_ts)::DATE AS capture_date, sha256(content) AS digest
    FROM vendor_files
), applied AS (
    SELECT *, CASE WHEN lag(digest) OVER in_order IS NULL THEN 'new'
                   WHEN lag(digest) OVER in_order = digest THEN 'skipped' ELSE 'replaced' END AS action
    FROM dated
    WINDOW in_order AS (PARTITION BY feed_id, capture_date ORDER BY seen_ts, sighting_id)
)
SELECT sighting_id, feed_id, capture_date, capture_date || '.csv' AS file_name, digest AS sha256, action,
       row_number() OVER (
           PARTITION BY feed_id, capture_date ORDER BY action = 'skipped', seen_ts DESC, sighting_id DESC
       ) = 1 AS kept
FROM applied
"""

DEDUPLICATED_FILES_SQL = f"""
SELECT c.feed_id, capture_date, file_name, octet_length(content) AS n_bytes, c.sha256, content
FROM ({CAPTURE_VENDOR_FILES_SQL}) c JOIN vendor_files USING (sighting_id)
WHERE kept
"""


def vendor_capture_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate captures to one file per feed and date, with its size and hash. Nothing is written."""
    return _get_latest_vendor_files(Tables(spark, folder)).select(
        *CAPTURE_KEY, "file_name", "n_bytes", "sha256"
    )


VENDOR_CAPTURE_DEDUP_SQL = f"SELECT * EXCLUDE (content) FROM ({DEDUPLICATED_FILES_SQL})"


def vendor_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse captured files into typed rows, quarantining files that are missing a required column."""
    tables = Tables(spark, folder)
    files_df = _get_latest_vendor_files(tables)
    vendor_jobs.validate_captures(files_df, Warehouse.temporary(tables))
    return vendor_csv.parse_file_lines(files_df)


VENDOR_SCAN_SQL = file_lines_sql(DEDUPLICATED_FILES_SQL)


def vendor_format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift in each captured file against the expected columns and the feed's previous file."""
    return vendor_csv.detect_schema_drift(
        _get_latest_vendor_files(Tables(spark, folder))
    )


VENDOR_FORMAT_DRIFT_SQL = f"""
WITH files AS (
    SELECT *, lines[1] AS header, {list(vendor_csv.EXPECTED_COLUMNS)} AS expected
    FROM ({_split_files_sql(DEDUPLICATED_FILES_SQL)})
)
SELECT feed_id, capture_date, header,
       list_sort([one FOR one IN expected IF NOT list_contains(header_names, one)]) AS missing_columns,
       list_sort(list_distinct([one FOR one IN header_names IF one <> '' AND NOT list_contains(expected, one)]))
           AS extra_columns,
       CASE WHEN header_names = expected THEN 'expected'
            WHEN list_has_all(header_names, expected[:3] || expected[7:]) THEN 'compatible'
            ELSE 'unusable' END AS status,
       coalesce(header <> lag(header) OVER (PARTITION BY feed_id ORDER BY capture_date), false) AS changed
FROM files
"""

_MAIL_OUTCOMES_SQL = """
SELECT *, [one FOR one IN attachments IF one.file_name ILIKE '%.csv'][1] AS attachment,
       if(hour(received_ts) < 12, 'am', 'pm') AS half,
       CASE WHEN starts_with(subject, 'Hourly_Temp_Export') IS NOT TRUE THEN 'other_subject'
            WHEN kind <> 'MailItem' THEN 'not_mail'
            WHEN contains(lower(sender), 'ops_robot') IS NOT TRUE THEN 'sender_mismatch'
            WHEN attachment IS NULL THEN 'no_csv'
            ELSE 'saved_' || half END AS outcome
FROM vendor_deliveries
"""


def vendor_delivery_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mailbox item with its email recovery outcome."""
    deliveries_df = Tables(spark, folder).read("vendor_deliveries")
    return mail.with_outcome(deliveries_df).select(
        "delivery_id", "feed_id", "received_ts", "outcome"
    )


VENDOR_DELIVERY_SELECT_SQL = (
    f"SELECT delivery_id, feed_id, received_ts, outcome FROM ({_MAIL_OUTCOMES_SQL})"
)


def vendor_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count mailbox items by feed and email recovery outcome."""
    return mail.audit_deliveries(Tables(spark, folder).read("vendor_deliveries"))


VENDOR_DELIVERY_AUDIT_SQL = f"""
SELECT feed_id, outcome, count(*) AS n_items, min(received_ts) AS first_received,
       max(received_ts) AS last_received
FROM ({_MAIL_OUTCOMES_SQL})
GROUP BY ALL
"""


def recover_vendor_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Save the morning and afternoon exports found in the mailboxes, and return the file metadata."""
    tables = Tables(spark, folder)
    result = vendor_jobs.recover_vendor_mail(
        tables.read("vendor_deliveries"), Warehouse.temporary(tables)
    )
    return result.files.drop("content")


MAILED_FILES_SQL = f"""
WITH accepted AS (
    SELECT *, received_ts::DATE AS capture_date, coalesce(attachment.content, ''::BLOB) AS content
    FROM ({_MAIL_OUTCOMES_SQL}) WHERE outcome LIKE 'saved%'
)
SELECT feed_id, capture_date, half, capture_date || if(half = 'am', '.csv', '_pm.csv') AS file_name,
       delivery_id, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY feed_id, capture_date, half) AS n_deliveries, content
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY feed_id, capture_date, half ORDER BY received_ts DESC, delivery_id DESC
) = 1
"""

RECOVER_VENDOR_MAIL_SQL = f"SELECT * EXCLUDE (content) FROM ({MAILED_FILES_SQL})"


def vendor_missed_captures(
    spark: SparkSession,
    folder: str,
    period: tuple[date, date] = EXPECTED_CAPTURE_PERIOD,
) -> DataFrame:
    """Find dates in ``period`` where a feed's morning file is missing, and whether it is recoverable from email."""
    tables = Tables(spark, folder)
    return mail.find_missed_captures(
        tables.read("vendor_raw"), tables.read("vendor_deliveries"), *period
    )


VENDOR_MISSED_CAPTURES_SQL = f"""
WITH expected AS (
    SELECT feed_id, {date_range_sql(*EXPECTED_CAPTURE_PERIOD)} AS capture_date
    FROM (SELECT feed_id FROM vendor_raw UNION SELECT feed_id FROM vendor_deliveries)
)
SELECT feed_id, capture_date,
       CASE min(half) WHEN 'am' THEN 'morning_mail' WHEN 'pm' THEN 'afternoon_only' ELSE 'none' END AS remedy,
       max(delivery_id) FILTER (half = 'am') AS delivery_id
FROM expected e LEFT JOIN ({MAILED_FILES_SQL}) USING (feed_id, capture_date)
WHERE NOT EXISTS (FROM vendor_raw r WHERE r.feed_id = e.feed_id AND r.file_name = e.capture_date || '.csv')
GROUP BY ALL
"""


def vendor_valid_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local and UTC timestamps for each distinct local date and hour ending in the vendor data."""
    return vendor.summarize_valid_times(Tables(spark, folder).read("vendor_raw"))


VENDOR_VALID_TIMES_SQL = f"""
SELECT d_temp AS local_date, h_temp AS hour_ending, valid_ts_local, valid_ts_utc, count(*) AS n_rows
FROM ({timestamped_lines_sql(f"SELECT {_TYPED_FIELDS_SQL} FROM vendor_raw l")})
WHERE valid_ts_local IS NOT NULL
GROUP BY ALL
"""


def hour_ending_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by hour-ending value and the local hour it maps to, to expose anomalous values."""
    return (
        vendor_valid_times(spark, folder)
        .groupBy(
            "hour_ending",
            F.hour("valid_ts_local").alias("clock_hour"),
            (F.col("valid_ts_local").cast("date") > F.col("local_date")).alias(
                "is_next_day"
            ),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )


HOUR_ENDING_TIMESTAMP_SQL = f"""
SELECT hour_ending, ((hour_ending % 24 + 24) % 24)::INTEGER AS clock_hour, hour_ending = 24 AS is_next_day,
       sum(n_rows)::BIGINT AS n_rows
FROM ({VENDOR_VALID_TIMES_SQL})
GROUP BY ALL
"""


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the vendor's UTC hour coverage per local date, and count rows made ambiguous by a DST transition."""
    return (
        vendor_valid_times(spark, folder)
        .groupBy("local_date")
        .agg(
            F.min("valid_ts_utc").alias("first_ts_utc"),
            F.max("valid_ts_utc").alias("last_ts_utc"),
            F.count_distinct("valid_ts_utc").alias("n_hours"),
            F.sum(F.when(F.isnull("valid_ts_utc"), F.col("n_rows")).otherwise(0)).alias(
                "ambiguous_rows"
            ),
        )
    )


LOCAL_TO_UTC_SQL = f"""
SELECT local_date, min(valid_ts_utc) AS first_ts_utc, max(valid_ts_utc) AS last_ts_utc,
       count(DISTINCT valid_ts_utc) AS n_hours, sum(if(valid_ts_utc IS NULL, n_rows, 0))::BIGINT AS ambiguous_rows
FROM ({VENDOR_VALID_TIMES_SQL})
GROUP BY ALL
"""


def celsius_to_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Fahrenheit forecast range per capture and region, to expose unit errors without ground truth."""
    forecast_tmpf = units.celsius_to_fahrenheit(F.col("q_temp"))
    return (
        Tables(spark, folder)
        .vendor_lines.filter(F.col("c_weather_source") == vendor.FORECAST_CODE)
        .groupBy(*CAPTURE_KEY, "c_region")
        .agg(
            F.count(forecast_tmpf).alias("n"),
            F.min(forecast_tmpf).alias("min_tmpf"),
            F.max(forecast_tmpf).alias("max_tmpf"),
        )
    )


CELSIUS_TO_FAHRENHEIT_SQL = f"""
SELECT feed_id, capture_date, c_region, count(q_temp) AS n, min(q_temp) * 9 / 5 + 32 AS min_tmpf,
       max(q_temp) * 9 / 5 + 32 AS max_tmpf
FROM ({MORNING_LINES_SQL})
WHERE c_weather_source = 4
GROUP BY ALL
"""


def region_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join morning capture rows to the zone that owns their region, dropping unmatched regions."""
    tables = Tables(spark, folder)
    return vendor.with_zone(tables.vendor_lines, tables.zones).select(
        *tables.vendor_lines.columns, "zone"
    )


REGION_ZONE_LOOKUP_SQL = (
    f"SELECT * FROM ({MORNING_LINES_SQL}) JOIN ({REGION_OWNERS_SQL}) USING (c_region)"
)


def vendor_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize vendor forecasts to Fahrenheit by zone and UTC hour for scoring."""
    tables = Tables(spark, folder)
    return vendor.get_vendor_forecasts(tables.vendor_lines, tables.zones)


VENDOR_NORMALIZE_SQL = vendor_forecasts_sql(MORNING_LINES_SQL)


def public_replacement_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the public forecast as daily files in the vendor's format, and return their rows."""
    tables = Tables(spark, folder)
    return write_replacement_feed(
        tables.history, tables.zones, create_scratch_folder(spark, "feed")
    ).rows


PUBLIC_REPLACEMENT_FEED_SQL = f"""
WITH cutoffs AS (
    SELECT DISTINCT snapshot_ts_utc::DATE AS capture_date, capture_date::TIMESTAMPTZ + INTERVAL 14 HOUR AS cutoff
    FROM forecast_hourly
), known AS (
    SELECT DISTINCT ON (capture_date, zone, valid_ts_utc) *,
           timezone('America/New_York', valid_ts_utc) - INTERVAL 1 HOUR AS hour_start
    FROM forecast_hourly
    JOIN ({REGION_OWNERS_SQL}) ON zone = location_name
    JOIN cutoffs ON cutoff BETWEEN snapshot_ts_utc AND valid_ts_utc
    WHERE temp_f IS NOT NULL AND valid_ts_utc = date_trunc('hour', valid_ts_utc)
    ORDER BY snapshot_ts_utc DESC
)
SELECT capture_date, zone, valid_ts_utc, snapshot_ts_utc, c_region, hour_start::DATE AS d_temp,
       hour(hour_start) + 1 AS h_temp, (temp_f - 32) * 5 / 9 AS q_temp
FROM known
"""
