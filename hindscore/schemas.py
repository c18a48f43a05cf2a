"""Explicit table schemas and keys. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hindscore.config import MEASURES

BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**column_types)])


SNAPSHOT_KEY = ["location_name", "snapshot_ts_utc"]
LOCATION_HOUR_KEY = ["location_name", "valid_ts_utc"]
ZONE_HOUR_KEY = ["zone", "valid_ts_utc"]
CAPTURE_KEY = ["feed_id", "capture_date"]
SERIES_KEY = ["zone", "source", "bucket"]
SCORE_KEY = ["asos_date", *SERIES_KEY]

ZONES = columns(
    line_no=LONG,
    zone=STRING,
    c_region=STRING,
    icao=STRING,
    wban=STRING,
    lat=STRING,
    lon=STRING,
)

FORECAST_DOCUMENTS = columns(
    location_name=STRING, snapshot_ts_utc=TIMESTAMP, http_status=INT, xml=STRING
)

FORECAST_HOURLY = columns(
    snapshot_ts_utc=TIMESTAMP,
    location_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    valid_ts_local=TIMESTAMP_NTZ,
    valid_ts_utc=TIMESTAMP,
    hour_offset=LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
)

STATION_FILES = columns(
    fetch_id=LONG,
    icao=STRING,
    obs_date=DATE,
    fetched_ts=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

OBSERVATIONS = columns(
    icao=STRING, station=STRING, valid=STRING, tmpf=STRING, arrived_ts=TIMESTAMP
)

OBSERVED_HOURLY = columns(
    valid_ts_utc=TIMESTAMP,
    zone=STRING,
    c_region=LONG,
    icao=STRING,
    tmpf_observed=DOUBLE,
    obs_minute_offset=LONG,
    n_obs_in_window=LONG,
    source=STRING,
)

VENDOR_RAW = columns(
    feed_id=LONG,
    file_name=STRING,
    d_temp=STRING,
    h_temp=STRING,
    q_temp=STRING,
    f_wknd_hldy=STRING,
    d_lst_upd=STRING,
    c_lst_upd_user_id=STRING,
    c_region=STRING,
    c_weather_source=STRING,
)

VENDOR_FILES = columns(
    sighting_id=LONG,
    feed_id=LONG,
    path=STRING,
    seen_ts=TIMESTAMP,
    modified_ts=TIMESTAMP,
    length=LONG,
    content=BYTES,
)

VENDOR_DELIVERIES = columns(
    delivery_id=LONG,
    feed_id=LONG,
    kind=STRING,
    subject=STRING,
    sender=STRING,
    received_ts=TIMESTAMP_NTZ,
    attachments=ArrayType(columns(file_name=STRING, content=BYTES)),
)

SCORE_DETAIL = columns(
    asos_date=DATE,
    valid_ts_utc=TIMESTAMP,
    zone=STRING,
    source=STRING,
    snapshot_ts_utc=TIMESTAMP,
    leadtime_h=DOUBLE,
    bucket=STRING,
    forecast_tmpf=DOUBLE,
    tmpf_observed=DOUBLE,
    error=DOUBLE,
    abs_error=DOUBLE,
)

DAILY_SCORES = columns(
    asos_date=DATE,
    zone=STRING,
    source=STRING,
    bucket=STRING,
    n=LONG,
    mae=DOUBLE,
    bias=DOUBLE,
    rmse=DOUBLE,
    max_abs_error=DOUBLE,
)

TABLE_SCHEMAS = {
    "zones": ZONES,
    "forecast_documents": FORECAST_DOCUMENTS,
    "forecast_hourly": FORECAST_HOURLY,
    "station_files": STATION_FILES,
    "observations": OBSERVATIONS,
    "observed_hourly": OBSERVED_HOURLY,
    "vendor_raw": VENDOR_RAW,
    "vendor_files": VENDOR_FILES,
    "vendor_deliveries": VENDOR_DELIVERIES,
    "daily_scores": DAILY_SCORES,
}
