"""Boundary tests for reports, audits and corrections, with hand-computed values on both sides of each threshold."""

from datetime import date, timedelta

import pytest
from pytest import approx

from hindscore.operators import audits, calibration, comparisons, revisions, scoring
from hindscore.operators.mail import extract_mail_attachments
from hindscore.operators.truth import filter_non_null_truth, compute_truth_coverage
from hindscore.operators.vendor_csv import parse_morning_lines
from hindscore.operators.zones import get_active_zones
from tests import builders as make
from tests.support import create_df, collect_sorted_tuples, utc

# Times in these tests are hour offsets from midnight UTC on this Monday.
MONDAY = utc("2024-01-01")
SECOND_IN_HOURS = 1 / 3600


def at(hour):
    return MONDAY + timedelta(hours=hour)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def approx_rows(rows):
    return [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture
def zones(spark):
    return get_active_zones(
        create_df(
            spark, "zones", [make.zone(n, name) for n, name in enumerate("ABCD", 1)]
        )
    )


@pytest.fixture
def forecasts(spark):
    """Return a factory that builds forecasts from (source, zone, issue hour, valid hour, temperature) tuples."""

    def build(*rows):
        schema = "source string, zone string, snapshot_ts_utc timestamp, valid_ts_utc timestamp, forecast_tmpf double"
        records = [
            (source, zone, at(issued), at(valid), float(value))
            for source, zone, issued, valid, value in rows
        ]
        return spark.createDataFrame(records, schema).coalesce(1)

    return build


@pytest.fixture
def observed(spark):
    """Return a factory that builds stored observations from (zone, hour, temperature) tuples."""
    return lambda *rows: create_df(
        spark,
        "observed_hourly",
        [make.observed(z, at(hour), value) for z, hour, value in rows],
    )


@pytest.fixture
def scores(spark):
    """Return a factory that builds daily scores from (day of month, zone, source, pair count, MAE) tuples."""
    return lambda *rows: create_df(
        spark,
        "daily_scores",
        [make.score(day(day_of_month), *rest) for day_of_month, *rest in rows],
    )


def test_as_of_forecast_cutoff_is_inclusive(spark):
    rows = [
        ("A", 10, 50),
        ("A", 14, 51),
        ("A", 14 + SECOND_IN_HOURS, 52),
        ("B", -10, 40),
        ("B", 13, None),
        ("C", 15, 30),
    ]
    history_df = create_df(
        spark,
        "forecast_hourly",
        [make.forecast(name, at(hour), at(47), t) for name, hour, t in rows],
    )
    actual = collect_sorted_tuples(
        revisions.get_forecast_as_of(history_df),
        "location_name",
        "cutoff_ts",
        "temp_f",
        "age_h",
    )
    assert actual == [("A", at(14), 51, 0), ("B", at(14), 40, 24)]


def test_as_of_join_matches_public_forecasts_0_to_24_hours_older(forecasts, observed):
    public_by_hour = {
        15: [(14, 51), (13, 99)],
        16: [(-10, 55)],
        17: [(-10 - SECOND_IN_HOURS, 50), (14 + SECOND_IN_HOURS, 50)],
        18: [(0, 48)] * 2,
    }
    rows = [
        ("public", "A", issued, valid, value)
        for valid, candidates in public_by_hour.items()
        for issued, value in candidates
    ]
    forecasts_df = forecasts(
        *rows, *(("vendor", "A", 14, valid, 52) for valid in public_by_hour)
    )
    matches_df = comparisons.match_forecasts_as_of(
        forecasts_df,
        filter_non_null_truth(
            observed(*(("A", valid, 50) for valid in public_by_hour))
        ),
    )
    assert collect_sorted_tuples(
        comparisons.compare_matched_forecasts(matches_df)
    ) == approx_rows([("A", "0-6h", 3, 2.0, 8 / 3, 1, 1, 1)])


def test_persistence_baseline_lags_an_extra_day_at_24_hour_lead(forecasts, observed):
    truth_df = observed(
        ("A", 0, 42), ("A", 24, 46), ("A", 48, 50), ("B", 24, 50), ("B", 48, 50)
    )
    rows = [
        ("public", zone, issued, 48, 51)
        for zone in "AB"
        for issued in (24, 24 + SECOND_IN_HOURS)
    ]
    skill_df = comparisons.compute_persistence_skill(
        scoring.compute_forecast_errors(
            forecasts(*rows), filter_non_null_truth(truth_df)
        ),
        truth_df,
    )
    assert collect_sorted_tuples(skill_df.drop("source")) == [
        ("A", "24-48h", 1, 1, 8, 0.875),
        ("A", "6-24h", 1, 1, 4, 0.75),
        ("B", "6-24h", 1, 1, 0, None),
    ]


def test_run_summary_counts_unmatched_and_unbucketed_forecasts(
    forecasts, observed, zones
):
    public_rows = [("public", "A", 0, 1, 50)] * 2 + [
        ("public", "A", 2, 1, 50),
        ("public", "B", 0, 1, 50),
    ]
    forecasts_df = forecasts(
        *public_rows,
        ("vendor", "A", -10, 1, 50),
        ("public", "retired", 0, 1, 50),
        ("public", "A", 0, 50, 50),
    )
    truth_df = observed(
        ("A", 1, 50), ("B", 1, None), ("retired", 1, 50), ("A", 25, None)
    )
    assert collect_sorted_tuples(
        scoring.summarize_run(forecasts_df, truth_df, zones)
    ) == [
        (day(1), "date", "ALL", "ALL", 5, 3, 4, 2, 2, 2),
        (day(1), "source", "public", "ALL", 4, 2, 3, 1, None, None),
        (day(1), "source", "vendor", "ALL", 1, 1, 1, 1, None, None),
        (day(1), "zone", "public", "A", 3, 2, 3, 1, None, None),
        (day(1), "zone", "public", "B", 1, 1, 0, 0, None, None),
        (day(1), "zone", "vendor", "A", 1, 1, 1, 1, None, None),
        (day(2), "date", "ALL", "ALL", 0, 0, 0, 0, 0, 0),
    ]


def test_coverage_distinguishes_empty_failed_and_unrequested_stations(spark, zones):
    lines = [
        "A,2024-01-01 05:30,50",
        "A,2024-01-01 05:30,50",
        "A,2024-01-01 09:00,M",
        "A,2024-01-01 23:31,50",
    ]
    files = [
        make.station_file(1, "KA", "2024-01-01", *lines),
        make.station_file(2, "KA", "2024-01-01", status=500),
        make.station_file(3, "KB", "2024-01-01"),
        make.station_file(4, "KC", "2024-01-01", status=429),
    ]
    actual = collect_sorted_tuples(
        compute_truth_coverage(create_df(spark, "station_files", files), zones).drop(
            "asos_date", "icao"
        )
    )
    assert actual == [
        ("A", "ok", 2, 4, 2),
        ("B", "ok", 1, 0, 0),
        ("C", "failed", 1, 0, 0),
        ("D", "not_requested", 0, 0, 0),
    ]


def test_am_pm_skill_uses_common_next_day_hours(spark, zones, observed):
    def build_csv(*rows):
        return make.vendor_csv(
            *(
                (f"1/{day_of_month}/2024", hour, celsius, 1, 4)
                for day_of_month, hour, celsius in rows
            )
        )

    # Synthetic emails. Hour ending 1 in New York is 06:00 UTC.
    morning = make.delivery(
        1,
        "2024-01-01 11:59:59",
        build_csv((2, 1, 10), (2, 1, 20), (2, 2, 10), (1, 20, 0)),
    )
    afternoon = make.delivery(2, "2024-01-01 12:00", build_csv((2, 1, 10), (1, 20, 0)))
    attachments_df = extract_mail_attachments(
        create_df(spark, "vendor_deliveries", [morning, afternoon])
    )
    truth_df = observed(("A", 25, 0), ("A", 30, 52), ("A", 31, 0))
    assert collect_sorted_tuples(
        comparisons.compute_am_pm_skill(attachments_df, zones, truth_df)
    ) == [("A", 1, 7, 2, 9)]


def test_temperature_unit_is_inferred_from_latest_actuals(spark, zones, observed):
    rows = [(2, 0, 1), (3, 50, 1), (3, 52, 1), (3, 10, 2), (3, 99, 4)]
    lines = [
        make.vendor_line(f"{day(day_of_month)}.csv", "1/1/2024", 1, value, code=code)
        for day_of_month, value, code in rows
    ]
    parsed_df = parse_morning_lines(create_df(spark, "vendor_raw", lines))
    comparison_df = comparisons.compare_actuals_to_truth(
        parsed_df, zones, observed(("A", 6, 50))
    )
    assert collect_sorted_tuples(comparison_df) == approx_rows(
        [("A", 1, 1, 1.0, 1.0, 73.8, "F"), ("A", 2, 1, -40.0, 40.0, 0.0, "C")]
    )


def test_linear_calibration_requires_30_pairs_before_cutoff(forecasts, observed):
    zone_hours = [("A", hour) for hour in range(31)] + [
        ("B", hour) for hour in range(1, 31)
    ]
    rows = [("public", zone, hour, hour, hour) for zone, hour in zone_hours] + [
        ("public", "B", 30 - SECOND_IN_HOURS, 30, 0)
    ]
    truth_df = filter_non_null_truth(
        observed(*((zone, hour, 5 + 2 * hour) for zone, hour in zone_hours))
    )
    calibration_df = calibration.fit_linear_calibration(
        scoring.compute_forecast_errors(forecasts(*rows), truth_df), at(30)
    )
    expected = [
        ("A", 30, 1, True, 5.0, 2.0, 35.0, 0.0),
        ("B", 29, 1, False, 0.0, 1.0, 35.0, 35.0),
    ]
    assert collect_sorted_tuples(
        calibration_df.drop("source", "bucket")
    ) == approx_rows(expected)


def test_source_blend_requires_30_matches_and_clamps_weight(spark):
    schema = "zone string, valid_ts_utc timestamp, snapshot_ts_utc timestamp"
    schema += ", public_tmpf double, vendor_tmpf double, tmpf_observed double"
    cases = [("A", 0, 53.0), ("B", 1, 53.0), ("C", 0, 56.0)]
    rows = [
        (zone, at(hour), at(hour), 54.0, 50.0, truth)
        for zone, start_hour, truth in cases
        for hour in range(start_hour, 31)
    ]
    assert collect_sorted_tuples(
        calibration.fit_source_blend(spark.createDataFrame(rows, schema), at(30))
    ) == [
        ("A", 30, 1, 0.75, 1, 3, 0),
        ("B", 29, 1, 0.5, 1, 3, 1),
        ("C", 30, 1, 1.0, 2, 6, 2),
    ]


def test_decaying_bias_correction_uses_only_dates_before_snapshot(forecasts, observed):
    rows = [
        ("public", "A", issued, valid, 60)
        for issued, valid in [(0, 1), (24 - SECOND_IN_HOURS, 25), (24, 25), (240, 241)]
    ]
    truth_df = filter_non_null_truth(
        observed(*(("A", hour, 50) for hour in (1, 25, 241)))
    )
    pairs_df = scoring.compute_forecast_errors(forecasts(*rows), truth_df)
    actual = collect_sorted_tuples(
        calibration.evaluate_decaying_bias_correction(pairs_df),
        "asos_date",
        "n",
        "estimate_after",
        "corrected_mae",
    )
    assert actual == approx_rows(
        [(day(1), 1, 2.0, 10.0), (day(2), 2, 3.6, 9.0), (day(11), 1, 4.88, 6.4)]
    )


def test_audit_reports_date_with_truth_and_only_orphaned_scores(scores, observed):
    stored_df = scores(
        *((day_of_month, "A", "public", 1, 1.0) for day_of_month in (1, 2, 3, 4))
    )
    recomputed_df = scores(
        (1, "A", "public", 1, 1.0),
        (2, "A", "public", 2, 1.0),
        (2, "B", "public", 1, 1.0),
    )
    assert collect_sorted_tuples(
        audits.audit_stale_scores(
            stored_df,
            recomputed_df,
            observed(("A", 0, 50), ("A", 24, 50), ("B", 48, None)),
        )
    ) == [
        (day(1), 1, 0, 0, 0, False, False),
        (day(2), 0, 1, 1, 0, True, False),
        (day(3), 0, 0, 0, 1, False, True),
    ]
