"""Small examples with hand-computed results, and property-based tests of score invariants."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from hindscore.operators import history, revisions, scoring, stations, truth, vendor
from hindscore.operators.captures import with_capture_metadata
from hindscore.operators.vendor_csv import parse_file_lines, parse_morning_lines
from hindscore.operators.zones import get_active_zones, get_zone_statuses
from tests import builders as make
from tests.support import create_df, collect_sorted_tuples, utc

NEAREST_READING_COLUMNS = [
    "valid_ts_utc",
    "tmpf_observed",
    "obs_minute_offset",
    "n_obs_in_window",
]


@pytest.fixture
def zones(spark):
    return get_active_zones(create_df(spark, "zones", [make.zone(1, "A")]))


def test_last_valid_line_per_zone_is_active(spark):
    lines = [
        make.zone(1, "A", 7),
        make.zone(2, " A ", 7),
        make.zone(3, "A", lat="x"),
        make.zone(4, "a", 7),
    ]
    assert collect_sorted_tuples(
        get_zone_statuses(create_df(spark, "zones", lines)),
        "line_no",
        "status",
        "owns_region",
    ) == [
        (1, "superseded", False),
        (2, "active", False),
        (3, "bad_coordinates", False),
        (4, "active", True),
    ]


def test_hourly_resampling_selects_nearest_valid_reading(spark):
    raw_temps = {
        "05:30": "55",
        "11:53": "60",
        "12:02": "M",
        "12:20": "62",
        "14:50": "60",
        "15:10": "58",
        "20:00": "T",
    }
    readings = [
        make.reading("KA", f"2024-01-05 {obs_time}", tmpf)
        for obs_time, tmpf in raw_temps.items()
    ]
    hourly_df = truth.resample_to_hourly(
        stations.parse_live_readings(create_df(spark, "observations", readings))
    )
    assert hourly_df.count() == 24
    assert collect_sorted_tuples(
        hourly_df.filter("n_obs_in_window > 0"), *NEAREST_READING_COLUMNS
    ) == [
        (utc("2024-01-05 05:00"), 55, 30, 1),
        (utc("2024-01-05 06:00"), 55, -30, 1),
        (utc("2024-01-05 12:00"), 60, -7, 3),
        (utc("2024-01-05 15:00"), 60, -10, 2),
        (utc("2024-01-05 20:00"), None, None, 1),
    ]


def test_archive_readings_apply_only_to_their_file_date(spark, zones):
    files = [
        make.station_file(1, "KA", "2024-01-04", "A,2024-01-04 23:53,40"),
        make.station_file(2, "KA", "2024-01-05"),
        make.station_file(3, "KA", "2024-01-06", status=503),
    ]
    hourly_df = truth.build_archive_truth(
        create_df(spark, "station_files", files), zones
    )
    assert collect_sorted_tuples(
        hourly_df.groupBy("asos_date", *NEAREST_READING_COLUMNS[1:]).count()
    ) == [
        (date(2024, 1, 4), None, None, 0, 24),
        (date(2024, 1, 5), None, None, 0, 24),
    ]


def test_vendor_forecasts_are_converted_from_celsius_and_new_york_time(spark, zones):
    lines = [
        make.vendor_line("2024-01-05.csv", "1/5/2024", 24, 30),
        make.vendor_line("2024-01-05.csv", "1/5/2024", 24, 86, code=1),
        make.vendor_line("2024-01-05.csv", "1/5/2024", 24, 30, region=2),
        make.vendor_line("2024-01-05_pm.csv", "1/5/2024", 24, 30),
        *(
            make.vendor_line("2024-03-10.csv", "3/10/2024", hour, 0)
            for hour in (1, 2, 3)
        ),
        *(make.vendor_line("2024-11-03.csv", "11/3/2024", hour, 10) for hour in (1, 2)),
    ]
    forecasts = vendor.get_vendor_forecasts(
        parse_morning_lines(create_df(spark, "vendor_raw", lines)), zones
    )
    assert collect_sorted_tuples(forecasts, "valid_ts_utc", "forecast_tmpf") == [
        (utc("2024-01-06 05:00"), 86),
        (utc("2024-03-10 06:00"), 32),
        (utc("2024-03-10 07:00"), 32),
        (utc("2024-03-10 07:00"), 32),
        (utc("2024-11-03 07:00"), 50),
    ]


def test_vendor_file_with_invalid_utf8_is_still_parsed(spark):
    # Deliberately corrupted: one line is invalid UTF-8, and the last is truncated mid-character.
    content = (
        make.vendor_csv(("1/5/2024", 1, 10, 1, 4)).replace(b"LOAD", b"\xff")
        + b"1/5/2024,2,11,0,,Pr\xc3"
    )
    files = with_capture_metadata(
        create_df(
            spark, "vendor_files", [make.sighting(1, "2024-11-06 14:00", content)]
        )
    )
    assert collect_sorted_tuples(
        parse_file_lines(files), "h_temp", "q_temp", "c_region"
    ) == [(1, 10, 1), (2, 11, None)]


def compute_scores(spark, zones, history_rows, vendor_rows, truth_rows):
    lines = parse_morning_lines(create_df(spark, "vendor_raw", vendor_rows))
    forecasts = scoring.get_all_forecasts(
        create_df(spark, "forecast_hourly", history_rows), lines, zones
    )
    observed = scoring.scorable_truth(
        create_df(spark, "observed_hourly", truth_rows), zones
    )
    return scoring.compute_daily_bucket_scores(
        scoring.compute_forecast_errors(forecasts, observed)
    )


def test_full_vendor_day_spans_three_lead_time_buckets(spark, zones):
    lines = [
        make.vendor_line(f"2024-01-0{capture_day}.csv", f"1/{day}/2024", hour, 10)
        for capture_day in (4, 5)
        for day in (4, 5, 6)
        for hour in range(1, 25)
    ]
    observed = [
        make.observed("A", utc("2024-01-05") + timedelta(hours=hour), 50)
        for hour in range(24)
    ]
    assert collect_sorted_tuples(
        compute_scores(spark, zones, [], lines, observed), "bucket", "n", "mae"
    ) == [
        ("0-6h", 6, 0),
        ("24-48h", 10, 0),
        ("6-24h", 18, 0),
    ]


def test_score_metrics_for_two_forecast_errors(spark, zones):
    rows = [
        make.forecast("A", "2024-01-05 09:00", "2024-01-05 12:00", 53),
        make.forecast("A", "2024-01-05 10:00", "2024-01-05 12:00", 46),
        make.forecast("A", "2024-01-05 12:01", "2024-01-05 12:00", 99),
    ]
    assert collect_sorted_tuples(
        compute_scores(
            spark, zones, rows, [], [make.observed("A", "2024-01-05 12:00", 50)]
        )
    ) == [
        (
            date(2024, 1, 5),
            "A",
            "public",
            "0-6h",
            2,
            3.5,
            -0.5,
            approx(math.sqrt(12.5)),
            4,
        )
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 47), st.integers(-60, 11_000), st.integers(-40, 120)),
        min_size=20,
    )
)
def test_metrics_are_ordered_and_weighted_mae_matches_overall_mae(spark, forecasts):
    hours = [utc("2024-01-20") + timedelta(hours=hour) for hour in range(48)]
    rows = [
        make.forecast("A", hours[idx] - timedelta(minutes=lead), hours[idx], tmpf)
        for idx, lead, tmpf in forecasts
    ]
    zones = get_active_zones(create_df(spark, "zones", [make.zone(1, "A")]))
    scores = compute_scores(
        spark, zones, rows, [], [make.observed("A", hour, 50) for hour in hours]
    ).collect()
    assert all(
        abs(score.bias) <= score.mae <= score.rmse + 1e-9 <= score.max_abs_error + 2e-9
        for score in scores
    )
    abs_errors = [abs(tmpf - 50) for _, lead, tmpf in forecasts if 0 <= lead < 168 * 60]
    assert sum(score.n for score in scores) == len(abs_errors)
    assert sum(score.n * score.mae for score in scores) == approx(sum(abs_errors))


def test_snapshot_window_spans_eight_days_before_to_one_day_after(spark):
    rows = [
        make.forecast("A", f"2024-01-{day}", "2024-01-20 12:00", day)
        for day in (11, 12, 21, 22)
    ]
    forecasts = scoring.get_public_forecasts(
        create_df(spark, "forecast_hourly", rows), [date(2024, 1, 20)]
    )
    assert collect_sorted_tuples(forecasts, "forecast_tmpf") == [(12,), (21,)]


def test_latest_snapshot_with_fewer_hours_and_null_temperature(spark):
    older_ts = "2024-01-05 23:07:50"
    newer_ts = "2024-01-06 00:07:10"
    forecasts = [
        make.forecast("A", older_ts, "2024-01-06 12:00", 60),
        make.forecast("A", older_ts, "2024-01-06 13:00", 61),
        make.forecast("A", newer_ts, "2024-01-06 12:00", None),
    ]
    forecasts = create_df(spark, "forecast_hourly", forecasts)
    assert collect_sorted_tuples(
        history.latest_forecast(forecasts), "valid_ts_utc", "temp_f"
    ) == [(utc("2024-01-06 12:00"), None)]
    assert collect_sorted_tuples(history.compute_snapshot_cadence(forecasts)) == [
        ("A", 60)
    ]
    assert collect_sorted_tuples(
        revisions.compute_forecast_stability(forecasts),
        "temp_spread",
        "temp_std",
        "n_snaps",
    ) == [(0, None, 2)]
    assert collect_sorted_tuples(
        revisions.compute_drift_vs_latest(forecasts), "delta_f"
    ) == [(None,), (None,)]


def test_versions_and_revisions_for_single_forecast_hour(spark):
    temps_by_hour = enumerate([50, 50, 52, None, 52, 53, 50])
    forecasts = [
        make.forecast("A", f"2024-01-05 0{hour}:00", "2024-01-05 12:00", temp_f)
        for hour, temp_f in temps_by_hour
    ]
    forecasts = create_df(spark, "forecast_hourly", forecasts * 2)
    assert collect_sorted_tuples(
        revisions.build_forecast_versions(forecasts),
        "version_no",
        "temp_f",
        "n_snapshots",
    ) == [
        (1, 50, 2),
        (2, 52, 1),
        (3, None, 1),
        (4, 52, 1),
        (5, 53, 1),
        (6, 50, 1),
    ]
    assert collect_sorted_tuples(revisions.summarize_forecast_revisions(forecasts)) == [
        ("A", 0, 5, 3, 1, 1, 1.2, 3)
    ]
