"""Date, timestamp and local time helpers. All results are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hindscore.functions.reuse import built_once
from hindscore.functions.text import WHITESPACE_CHARS, trim_whitespace

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_SECOND = 1_000_000

YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
PADDED_US_DATE_PATTERN = (
    rf"\A[{WHITESPACE_CHARS}]*+\d\d?/\d\d?/{YEAR_PATTERN}[{WHITESPACE_CHARS}]*+\z"
)
OBSERVATION_TIME_PATTERN = rf"\A{ISO_DATE_PATTERN} \d\d:\d\d\z"
XML_TIME_PATTERN = rf"\A{ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"


def yesterday() -> date:
    """Return the last complete UTC date."""
    return datetime.now(UTC).date() - timedelta(days=1)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def timestamp_literal(value: datetime | date) -> Column:
    """Create a timestamp literal. Dates are treated as midnight, and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value if value.tzinfo else value.replace(tzinfo=UTC))


@built_once
def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_S).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(ts) / HOUR_S), F.lit(24)).cast("int")


def local_date(ts: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(ts, time_zone))


def local_hour(ts: Column | str, time_zone: str) -> Column:
    """Return the hour (0-23) of a timestamp in ``time_zone``."""
    return utc_hour(F.from_utc_timestamp(ts, time_zone))


def timestamp_at_hour(day: Column | str, hour: Column | int) -> Column:
    """Return the timestamp ``hour`` hours after midnight UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_S + hour * HOUR_S)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + hours * F.lit(HOUR_S * MICROS_PER_SECOND)
    )


@built_once
def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR_S * MICROS_PER_SECOND)


@built_once
def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (MINUTE_S * MICROS_PER_SECOND)


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in ``dates``. Uses a SQL string so a long list needs only one JVM call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"`{date_col}` IN ({literals})") if dates else F.lit(False)


def is_timestamp_on_dates(ts: str, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the UTC dates, using a range filter for predicate pushdown."""
    if not dates:
        return F.lit(False)
    start, end = min(dates), max(dates)
    in_range = (F.col(ts) >= timestamp_literal(start)) & (
        F.col(ts) < timestamp_literal(end + timedelta(days=1))
    )
    has_gaps = len(set(dates)) <= (end - start).days
    return in_range & utc_date(ts).isin(list(dates)) if has_gaps else in_range


def utc_wall_clock(ts: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC, truncated to seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text).try_cast("date")


@built_once
def vendor_date(text: Column | str) -> Column:
    """Parse a date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format, returning null if invalid."""
    trimmed = trim_whitespace(text)
    month_day = F.replace(F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.concat_ws("-", F.substring_index(trimmed, "/", -1), month_day)
    return F.when(
        F.rlike(text, F.lit(PADDED_US_DATE_PATTERN)), year_first.try_cast("date")
    ).otherwise(parse_iso_date(trimmed))


@built_once
def reading_time(text: Column | str) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-dd HH:mm`` format, returning null if invalid."""
    text = trim_whitespace(text)
    return F.when(
        text.rlike(OBSERVATION_TIME_PATTERN), F.concat(text, F.lit(":00Z"))
    ).try_cast("timestamp")


def xml_time(text: Column) -> Column:
    """Parse a timestamp with an offset into a struct of the ``utc`` timestamp and the ``local`` time as written.

    ``utc`` is null if the text is not a valid timestamp with an offset.
    """
    text = trim_whitespace(text)
    return F.struct(
        F.when(text.rlike(XML_TIME_PATTERN), text).try_cast("timestamp").alias("utc"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz").alias("local"),
    )


def hour_ending_to_local_time(day: Column | str, hour_ending: Column) -> Column:
    """Convert a date and an hour-ending number to a local time, stored as if it were UTC.

    Hour 24 maps to midnight of the next day. All other values are taken modulo 24 on the same date.
    """
    return timestamp_at_hour(
        day, F.when(hour_ending == 24, 24).otherwise(F.pmod(hour_ending, F.lit(24)))
    )


def local_to_utc(local_ts: Column, time_zone: str) -> Column:
    """Convert ``local_ts``, a local time in ``time_zone`` stored as if it were UTC, to the actual UTC timestamp.

    Times in the spring DST gap shift forward. Ambiguous times in the autumn overlap become null,
    because guessing would score a forecast against the wrong hour half of the time.
    """
    earliest_utc = F.to_utc_timestamp(local_ts, time_zone)
    return F.when(
        F.from_utc_timestamp(add_hours(earliest_utc, 1), time_zone) != local_ts,
        earliest_utc,
    )
