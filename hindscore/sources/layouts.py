"""Layouts of all warehouse stores, keyed by store name."""

from pyspark.sql.types import ArrayType, DataType, StructType

from hindscore import schemas
from hindscore.operators import spread_state
from hindscore.schemas import (
    BYTES,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    SNAPSHOT_KEY,
    STRING,
    ZONE_HOUR_KEY,
    columns,
    extend_schema,
)
from hindscore.sources.store import Layout

_SNAPSHOT_SCHEMA = columns(location_name=STRING, snapshot_ts_utc=TIMESTAMP)
_ZONE_HOUR_SCHEMA = columns(zone=STRING, valid_ts_utc=TIMESTAMP)
_VENDOR_FILE_SCHEMA = columns(
    feed_id=LONG,
    capture_date=DATE,
    file_name=STRING,
    n_bytes=LONG,
    sha256=STRING,
    content=BYTES,
)


def _build_date_layout(
    schema: StructType, date_column: str, timestamp_column: str, *key_columns: str
) -> Layout:
    return Layout(
        extend_schema(schema, **{date_column: DATE}),
        date_column,
        key_columns,
        timestamp_column,
    )


def _build_snapshot_layout(schema: StructType, *extra_key_columns: str) -> Layout:
    return _build_date_layout(
        schema, "snapshot_date", "snapshot_ts_utc", *SNAPSHOT_KEY, *extra_key_columns
    )


def _build_zone_hour_layout(
    schema: StructType = _ZONE_HOUR_SCHEMA, **extra_columns: DataType
) -> Layout:
    return _build_date_layout(
        extend_schema(schema, **extra_columns),
        "asos_date",
        "valid_ts_utc",
        *ZONE_HOUR_KEY
    )


def _build_run_layout(key_column: str, count_column: str, date_column: str) -> Layout:
    schema = columns(
        **{key_column: STRING},
        run_start=TIMESTAMP,
        run_end=TIMESTAMP,
        **{count_column: LONG}
    )
    return _build_date_layout(schema, date_column, "run_start", key_column, "run_start")


# Stores written by the batch jobs.
LAYOUTS = {
    "forecast_hourly": _build_snapshot_layout(schemas.FORECAST_HOURLY, "valid_ts_utc"),
    "observed_hourly": _build_zone_hour_layout(schemas.OBSERVED_HOURLY),
    "score_detail": Layout(schemas.SCORE_DETAIL, "asos_date", tuple(ZONE_HOUR_KEY)),
    "daily_scores": Layout(
        schemas.DAILY_SCORES, "asos_date", tuple(schemas.SERIES_KEY)
    ),
    "vendor_captures": Layout(_VENDOR_FILE_SCHEMA, "capture_date", ("feed_id",)),
    "vendor_last_seen": Layout(
        columns(feed_id=LONG, capture_date=DATE, seen_ts=TIMESTAMP, sighting_id=LONG),
        "capture_date",
        ("feed_id",),
    ),
    "vendor_mail": Layout(
        extend_schema(
            _VENDOR_FILE_SCHEMA, half=STRING, delivery_id=LONG, n_deliveries=LONG
        ),
        "capture_date",
        ("feed_id", "file_name"),
    ),
    "ingest_warnings": _build_snapshot_layout(
        extend_schema(
            _SNAPSHOT_SCHEMA,
            warning=STRING,
            subject=STRING,
            n_values=LONG,
            n_times=LONG,
        ),
        "warning",
        "subject",
    ),
    "quarantine/documents": _build_snapshot_layout(
        extend_schema(schemas.FORECAST_DOCUMENTS, reason=STRING)
    ),
    "quarantine/station_files": Layout(
        extend_schema(schemas.STATION_FILES, reason=STRING),
        "obs_date",
        ("icao", "fetch_id"),
    ),
    "quarantine/vendor_files": Layout(
        extend_schema(_VENDOR_FILE_SCHEMA, reason=STRING),
        "capture_date",
        ("feed_id", "sha256"),
    ),
}

# Stores maintained by the streaming jobs, and stores derived from them.
LIVE_LAYOUTS = {
    "live/truth": LAYOUTS["observed_hourly"],
    "live/station_hours": _build_date_layout(
        columns(
            icao=STRING,
            valid_ts_utc=TIMESTAMP,
            tmpf_observed=DOUBLE,
            obs_minute_offset=LONG,
            n_obs_in_window=LONG,
        ),
        "obs_date",
        "valid_ts_utc",
        "icao",
        "valid_ts_utc",
    ),
    "live/combined_truth": _build_zone_hour_layout(
        tmpf_observed=DOUBLE,
        obs_minute_offset=LONG,
        origin=STRING,
        archive_tmpf=DOUBLE,
        live_tmpf=DOUBLE,
        difference=DOUBLE,
    ),
    "live/station_runs": _build_run_layout("icao", "n_rows", "arrival_date"),
    "live/latest_forecast": LAYOUTS["forecast_hourly"],
    "live/spreads": _build_date_layout(
        spread_state.SCHEMA, "valid_date", "valid_ts_utc", *schemas.LOCATION_HOUR_KEY
    ),
    "live/hours_seen": _build_snapshot_layout(
        extend_schema(_SNAPSHOT_SCHEMA, hours=ArrayType(TIMESTAMP))
    ),
    "live/polls": _build_snapshot_layout(_SNAPSHOT_SCHEMA),
    "live/polling_runs": _build_run_layout(
        "location_name", "n_snapshots", "snapshot_date"
    ),
    "live/errors": LAYOUTS["score_detail"],
    "live/early_forecasts": _build_zone_hour_layout(
        snapshot_ts_utc=TIMESTAMP, forecast_tmpf=DOUBLE, source=STRING
    ),
    "live/truth_seen": _build_zone_hour_layout(tmpf_observed=DOUBLE),
}

# Summaries of other stores, which jobs use for data skipping.
SUMMARY_LAYOUTS = {
    "summaries/last_snapshots": _build_snapshot_layout(_SNAPSHOT_SCHEMA),
    "summaries/capture_regions": Layout(
        columns(feed_id=LONG, capture_date=DATE, c_region=LONG),
        "capture_date",
        ("feed_id", "c_region"),
    ),
}
