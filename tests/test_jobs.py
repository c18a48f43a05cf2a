"""Tests for batch job outcomes, idempotency and recovery after a restart."""

from datetime import date
from pathlib import Path

import pytest

from hindscore.functions.times import date_range, yesterday
from hindscore.operators.mail import MailFilter
from hindscore.plans import maintenance, scoring, vendor
from hindscore.plans.backfill import backfill
from hindscore.plans.cycle import run_cycle
from hindscore.plans.truth import build_truth, scan_readings
from hindscore.queries.truth import truth_scan
from hindscore.sources.layouts import LAYOUTS
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import ADOPTABLE_TABLES, Warehouse
from tests import builders as make
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

FIRST = date(2024, 10, 27)
LAST = date(2024, 10, 29)


@pytest.fixture
def tables(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture
def stocked(tables):
    return Warehouse.temporary(tables, *ADOPTABLE_TABLES)


def assert_same_stores(actual, expected, *store_names):
    for name in store_names:
        assert_same_rows(actual.store(name).read(), expected.store(name).read())


def changed_stores(warehouse):
    return {path.parent.name for path in Path(warehouse.root).rglob("_versions")}


def test_score_day_fails_on_missing_truth_but_not_on_empty_overlap(tables, stocked):
    missing_truth = scoring.score_day(stocked, tables.zones)
    no_overlap = scoring.score_day(stocked, tables.zones, "2024-10-20")
    assert (missing_truth.day, missing_truth.status, missing_truth.failed) == (
        yesterday(),
        "missing_truth",
        True,
    )
    assert (no_overlap.status, no_overlap.failed, no_overlap.scores.count()) == (
        "no_overlap",
        False,
        0,
    )
    assert changed_stores(stocked) == set()


def test_invalid_dates_are_rejected(spark, awkward, tables, stocked):
    with pytest.raises(ValueError):
        scoring.score_day(stocked, tables.zones, "2024-02-30")
    with pytest.raises(ValueError, match="before it starts"):
        backfill(
            stocked,
            tables.zones,
            tables.read("station_files"),
            LAST,
            FIRST,
            dry_run=True,
        )
    with pytest.raises(LookupError, match="2024-10-29"):
        truth_scan(spark, awkward, [FIRST, LAST])


def test_score_day_reports_row_counts_and_preserves_other_dates(tables, stocked):
    result = scoring.score_day(stocked, tables.zones, FIRST)
    assert_same_rows(stocked.detail.read(), tables.pairs([FIRST]))
    assert (result.detail_rows, result.bucket_rows) == (
        stocked.detail.read().count(),
        result.scores.count(),
    )
    other_dates_filter = f"asos_date <> '{FIRST}'"
    assert_same_rows(
        stocked.scores.read().filter(other_dates_filter),
        tables.scores.filter(other_dates_filter),
    )


def test_restarted_backfill_matches_per_date_backfills(tables, stocked, stop_at_commit):
    files_df = tables.read("station_files")
    expected_warehouse = Warehouse.temporary(tables, *ADOPTABLE_TABLES)
    for day in date_range(FIRST, LAST):
        backfill(expected_warehouse, tables.zones, files_df, day, day)
    stop_at_commit(1, "daily_scores")
    with pytest.raises(InterruptedError):
        backfill(stocked, tables.zones, files_df, FIRST, LAST)
    assert backfill(stocked, tables.zones, files_df, FIRST, LAST).failed_dates == [LAST]
    assert_same_stores(
        stocked, expected_warehouse, "observed_hourly", "score_detail", "daily_scores"
    )


def test_dry_run_writes_nothing_and_truth_only_skips_scoring(tables, stocked):
    args = (stocked, tables.zones, tables.read("station_files"), FIRST, LAST)
    assert collect_sorted_tuples(
        backfill(*args, dry_run=True).report, "needs_truth"
    ) == [(False,), (True,), (True,)]
    assert changed_stores(stocked) == set()
    assert collect_sorted_tuples(
        backfill(*args, truth_only=True).report, "truth_action", "status"
    ) == [
        ("built", "not_scored"),
        ("failed", "missing_truth"),
        ("kept", "not_scored"),
    ]
    assert changed_stores(stocked) == {"observed_hourly", "station_files"}


def test_repeatedly_interrupted_cycle_matches_uninterrupted_cycle(
    tables, stop_at_commit
):
    feeds = [
        tables.read(name)
        for name in ("forecast_documents", "vendor_files", "station_files")
    ]
    uninterrupted, interrupted = (
        Warehouse.temporary(tables, "forecast_hourly", "vendor_raw") for _ in range(2)
    )
    run_cycle(uninterrupted, tables.zones, *feeds)
    for commit in (2, 5):
        stop_at_commit(commit)
        with pytest.raises(InterruptedError):
            run_cycle(interrupted, tables.zones, *feeds)
    run_cycle(interrupted, tables.zones, *feeds)
    assert_same_stores(interrupted, uninterrupted, *LAYOUTS)
    assert all(
        uninterrupted.store(name).dates() for name in LAYOUTS if name != "vendor_mail"
    )


def test_recover_missed_days_is_restartable_and_idempotent(
    tables, stocked, stop_at_commit
):
    args = (stocked, tables.zones, tables.read("vendor_deliveries"))
    stop_at_commit(1, "daily_scores")
    with pytest.raises(InterruptedError):
        scoring.recover_missed_days(*args)
    assert not scoring.recover_missed_days(*args).isEmpty()
    recovered_df = stocked.scores.read()
    assert scoring.recover_missed_days(*args).isEmpty()
    scoring.score_day(stocked, tables.zones, FIRST)
    assert_same_rows(stocked.scores.read(), recovered_df)


def test_rescoring_applies_new_buckets_to_detail_and_subsequent_scores(
    spark, tables, stocked
):
    scoring.rescore_history(stocked, tables.zones, [0, 168])
    scoring.score_day(Warehouse(spark, stocked.root), tables.zones, FIRST)
    assert collect_sorted_tuples(stocked.detail.read().select("bucket").distinct()) == [
        ("0-168h",),
        (None,),
    ]
    assert collect_sorted_tuples(stocked.scores.read().select("bucket").distinct()) == [
        ("0-168h",)
    ]


def test_retire_zones_preserves_other_rows_and_stores(tables, stocked):
    maintenance.retire_zones(stocked, tables.zones)
    expected_df = tables.history.filter("location_name NOT IN ('retired', 'once')")
    assert_same_rows(stocked.history.read().drop("snapshot_date"), expected_df)
    assert maintenance.retire_zones(stocked, tables.zones).filter("removed").isEmpty()
    assert changed_stores(stocked) == {"forecast_hourly"}


def test_compaction_deduplicates_and_import_skips_existing_snapshots(tables, stocked):
    for _ in range(2):
        maintenance.compact_history(stocked)
        assert_same_rows(
            stocked.history.read().drop("snapshot_date"), tables.history.distinct()
        )
    assert maintenance.import_history(tables.history, stocked).dates == []


def test_build_truth_reports_failures_and_overwrites_only_successful_dates(
    spark, tables, stocked, caplog
):
    files_df = create_df(
        spark,
        "station_files",
        [
            make.station_file(
                1, "KB", "2024-10-26", "B,2024-10-26 11:53,60", "B,noon,60"
            ),
            make.station_file(2, "KA", "2024-10-26", header="Archive busy."),
            make.station_file(3, "KA", "2024-10-27", status=429),
        ],
    )
    original_truth_df = stocked.truth.read([FIRST])
    result = build_truth(files_df, tables.zones, stocked)
    assert result.outcomes == [(date(2024, 10, 26), 2, 1), (FIRST, 0, 1)]
    assert collect_sorted_tuples(
        stocked.truth.read(result.dates).groupBy("icao").count()
    ) == [("KB", 48)]
    assert_same_rows(stocked.truth.read([FIRST]), original_truth_df)
    quarantined_df = stocked.store("quarantine/station_files").read()
    assert collect_sorted_tuples(quarantined_df, "fetch_id", "reason") == [
        (2, "bad_header"),
        (3, "fetch_failed"),
    ]
    with caplog.at_level("INFO", "hindscore"):
        scan_readings(files_df)
    assert "{'bad_header': 1, 'dropped_line': 1, 'fetch_failed': 1}" in caplog.text


def test_capture_preserves_bytes_and_skips_duplicate_and_late_files(spark, warehouse):
    # Synthetic payloads; the first is not valid text.
    binary_payload = b"\xff\x00 not CSV"
    csv_payload = make.vendor_csv()

    def run_capture(*rows):
        result = vendor.capture_vendor_files(
            create_df(spark, "vendor_files", rows), warehouse
        )
        return collect_sorted_tuples(result.actions(), "sighting_id", "action", "kept")

    initial_rows = [
        make.sighting(hour, f"2024-11-06 {hour}:00", payload)
        for hour, payload in (
            (14, binary_payload),
            (15, csv_payload),
            (16, binary_payload),
        )
    ]
    assert run_capture(*initial_rows) == [
        (14, "new", False),
        (15, "replaced", False),
        (16, "replaced", True),
    ]
    original_files = warehouse.captures.read().inputFiles()
    assert {
        action
        for _, action, _ in run_capture(
            *initial_rows, make.sighting(18, "2024-11-06 18:00", binary_payload)
        )
    } == {"skipped"}
    assert run_capture(make.sighting(17, "2024-11-06 17:00", csv_payload)) == [
        (17, "skipped", False)
    ]
    assert warehouse.captures.read().inputFiles() == original_files
    assert collect_sorted_tuples(warehouse.captures.read(), "file_name", "content") == [
        ("2024-11-06.csv", binary_payload)
    ]

    vendor.validate_captures(warehouse.captures.read(), warehouse)
    assert run_capture(make.sighting(19, "2024-11-06 19:00", csv_payload)) == [
        (19, "replaced", True)
    ]
    assert collect_sorted_tuples(
        warehouse.store("quarantine/vendor_files").read(), "content"
    ) == [(binary_payload,)]


def test_mail_recovery_applies_custom_filter_and_saves_am_and_pm_files(
    spark, warehouse
):
    # Synthetic emails.
    matching_headers = {"subject": "Temps today", "sender": "Feeds@Example"}
    deliveries = [
        make.delivery(1, "2024-11-06 09:00", b"early", **matching_headers),
        make.delivery(2, "2024-11-06 11:59:59", b"resent", **matching_headers),
        make.delivery(3, "2024-11-06 12:00", b"noon", **matching_headers),
        make.delivery(4, "2024-11-06 13:00", b"other"),
    ]
    deliveries_df = create_df(spark, "vendor_deliveries", deliveries)
    for _ in range(2):
        result = vendor.recover_vendor_mail(
            deliveries_df, warehouse, MailFilter("Temps", "FEEDS")
        )
        assert result.outcomes == {"other_subject": 1, "saved_am": 2, "saved_pm": 1}
        assert collect_sorted_tuples(
            warehouse.store("vendor_mail").read(), "file_name", "content"
        ) == [
            ("2024-11-06.csv", b"resent"),
            ("2024-11-06_pm.csv", b"noon"),
        ]
