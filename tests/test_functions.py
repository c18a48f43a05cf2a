"""Tests for number, date and time parsing, DST transitions, unit conversion and bucketing."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hindscore.functions import metrics, text, times, units
from tests import brute_force
from tests.support import utc


def evaluate(spark, column_fn, values, arrow_type=None):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), arrow_type)}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_number_parsing(spark):
    valid_cases = {"4": 4.0, " -4.5\t\r\n": -4.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    invalid_inputs = [
        None,
        "",
        "M",
        "T",
        "NaN",
        "Infinity",
        "inf",
        "4,5",
        "1d",
        "0x1p3",
        "1e999",
        ".",
        "1 2",
        "\x0b1",
        "٣",
    ]
    assert_cases(spark, text.number, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing(spark):
    valid_cases = {
        "24": 24,
        "24.0": 24,
        " 2.4e1 ": 24,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
    }
    valid_cases |= {"-9223372036854775808": -(2**63), "9007199254740993.0": 2**53 + 1}
    invalid_inputs = [
        None,
        "7.5",
        "HE",
        "9223372036854775808",
        "1e19",
        "1e-30",
        "24.00000000000000001",
    ]
    assert_cases(spark, text.whole_number, valid_cases | dict.fromkeys(invalid_inputs))


@search(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0012.+-e \tdx", max_size=5), min_size=100, max_size=200))
def test_number_parsing_matches_reference_implementation(spark, strings):
    assert evaluate(spark, text.number, strings) == [
        brute_force.number(value) for value in strings
    ]
    assert evaluate(spark, text.whole_number, strings) == [
        brute_force.parse_integer(value) for value in strings
    ]


def test_expression_is_cached_by_column_name_and_reusable_across_dataframes(spark):
    assert text.number("value") is text.number("value")
    assert [
        evaluate(spark, lambda _: text.number("value"), [value]) for value in ("1", "2")
    ] == [[1], [2]]


def test_csv_field_parsing(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ',"x, ""y""",z': ["", 'x, "y"', "z"],
        '"",1': ["", "1"],
        '1,"cut, off': ["1", "cut, off"],
        'a"b,c': ['a"b', "c"],
    }
    assert_cases(
        spark, lambda line: F.transform(text.csv_fields(line), text.unquoted), cases
    )


def test_vendor_date_parsing(spark):
    valid_cases = dict.fromkeys(
        ["1/5/2024", "01/05/2024", " 2024-01-05\t", "\n1/5/2024 "], date(2024, 1, 5)
    )
    invalid_inputs = [
        None,
        "2/30/2024",
        "13/1/2024",
        "1/5/24",
        "2024-1-5",
        "2024-01-05 00:00",
        "1/5/0000",
        "2024",
    ]
    assert_cases(spark, times.vendor_date, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_time_functions_are_independent_of_session_time_zone(
    spark, settings, session_zone
):
    settings({"spark.sql.session.timeZone": session_zone})
    invalid_cases = dict.fromkeys(
        [
            "2024-03-10 24:00",
            "2024-03-10 2:30",
            "2024-03-10 02:30:00",
            "2023-02-29 00:00",
        ]
    )
    assert_cases(
        spark,
        times.reading_time,
        {"2024-03-10 02:30": utc("2024-03-10 02:30")} | invalid_cases,
    )
    assert_cases(
        spark,
        times.utc_date,
        {
            utc("1969-12-31 23:59:59"): date(1969, 12, 31),
            utc("2024-03-10"): date(2024, 3, 10),
        },
    )
    assert_cases(
        spark,
        times.utc_wall_clock,
        {utc("2024-03-10 02:30"): datetime(2024, 3, 10, 2, 30)},
    )
    expected = {"utc": utc("2024-03-10 07:30"), "local": datetime(2024, 3, 10, 2, 30)}
    assert_cases(spark, times.xml_time, {"2024-03-10T02:30:00-05:00": expected})


def test_only_hour_ending_24_rolls_over_to_next_day(spark):
    cases = {
        1: "05 01:00",
        24: "06 00:00",
        0: "05 00:00",
        25: "05 01:00",
        48: "05 00:00",
        -1: "05 23:00",
    }
    expected = {
        hour: utc(f"2024-01-{day_and_time}") for hour, day_and_time in cases.items()
    }
    assert_cases(
        spark,
        lambda hour: times.hour_ending_to_local_time(F.lit(date(2024, 1, 5)), hour),
        expected,
    )


def test_local_to_utc_matches_zoneinfo_over_full_year(spark):
    new_york = ZoneInfo("America/New_York")
    local_times = [
        utc("2024-01-01") + timedelta(hours=hour) for hour in range(366 * 24)
    ]
    expected = {
        local_ts: local_ts - local_ts.replace(tzinfo=new_york).utcoffset()
        for local_ts in local_times
    }
    expected[utc("2024-11-03 01:00")] = None
    assert (
        expected[utc("2024-03-10 02:00")]
        == expected[utc("2024-03-10 03:00")]
        == utc("2024-03-10 07:00")
    )
    assert_cases(
        spark,
        lambda local_ts: times.local_to_utc(local_ts, "America/New_York"),
        expected,
    )


def test_date_filter_matches_only_listed_dates(spark):
    dates = [date(2024, 1, 1), date(2024, 1, 3)]
    cases = {
        "2024-01-01": True,
        "2024-01-02": False,
        "2024-01-03 23:59:59": True,
        "2024-01-04": False,
    }
    assert_cases(
        spark,
        lambda _: times.is_timestamp_on_dates("value", dates),
        {utc(ts): expected for ts, expected in cases.items()},
    )


def test_wind_unit_conversion(spark):
    cases = {
        "Knots": 1.15077945,
        "m/s": 2.23694,
        "KILOMETERS": 2.23694,
        "furlongs": 1.0,
        None: 1.0,
    }
    assert_cases(spark, units.mph_per_unit, cases)


def test_leadtime_buckets_include_only_lower_bound(spark):
    cases = {
        -0.1: None,
        0.0: "0-6h",
        5.99: "0-6h",
        6.0: "6-24h",
        167.99: "72-168h",
        168.0: None,
        None: None,
    }
    assert_cases(spark, metrics.leadtime_bucket, cases)
    assert_cases(
        spark,
        lambda leadtime: metrics.leadtime_bucket(leadtime, [0.0, 1.5]),
        {1.0: "0-1.5h"},
    )


@pytest.mark.parametrize("edges", [[], [6], [0, 6, 6], [6, 0]])
def test_bucket_edges_must_be_strictly_increasing(spark, edges):
    with pytest.raises(ValueError, match="rising"):
        metrics.leadtime_bucket(F.lit(1.0), edges)


def test_sample_tiers(spark):
    cases = {
        29: "insufficient",
        30: "usable",
        99: "usable",
        100: "solid",
        199: "solid",
        200: "decisive",
    }
    assert_cases(spark, metrics.sample_tier, cases)
