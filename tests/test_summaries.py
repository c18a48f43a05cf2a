"""Summaries are correct regardless of refresh timing and let the latest forecast query prune old history partitions."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from hindscore.operators.history import last_snapshots_by_date, get_latest_rows
from hindscore.plans.latest import read_latest_rows
from hindscore.sources.buckets import ALL_BUCKETS_MASK
from hindscore.sources.store import ADOPTED, PARQUET_OPTIONS, Version
from hindscore.sources.summaries import diff_versions
from hindscore.sources.warehouse import Warehouse
from tests import builders as make
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    count_scanned_rows,
    collect_sorted_tuples,
)


def snapshot_rows(*snapshots):
    """Build two hourly forecast rows for each (location, day, hour) snapshot."""
    return [
        make.forecast(
            name,
            f"2024-01-0{day} 0{hour}:00",
            f"2024-01-09 0{valid_hour}:00",
            float(hour),
        )
        for name, day, hour in snapshots
        for valid_hour in (1, 2)
    ]


def create_snapshots_df(spark, *snapshots):
    return create_df(spark, "forecast_hourly", snapshot_rows(*snapshots))


def test_diff_versions_returns_buckets_whose_source_folders_differ():
    day1, day2, day3, day4 = (f"2024-01-0{day}" for day in range(1, 5))
    before = Version(writes={day1: ["a"], day2: ["a"]})
    after = Version(
        writes={day1: ["a"], day2: ["a", "b"]},
        visible={
            day2: {"a": ALL_BUCKETS_MASK - 6, "b": 2},
            day3: {ADOPTED: ALL_BUCKETS_MASK - 1},
        },
        replaced_dates=[day4],
    )
    assert diff_versions(after, after) == {}
    assert {str(day): mask for day, mask in diff_versions(before, after).items()} == {
        day2: 6,
        day3: 1,
        day4: ALL_BUCKETS_MASK,
    }


def test_summary_is_correct_before_and_after_refresh_for_each_change_type(
    spark, tmp_path, stop_at_commit
):
    adopted_table = arrow_table(
        "forecast_hourly",
        snapshot_rows(("A", 1, 1), ("A", 2, 1), ("B", 2, 2), ("C", 3, 1)),
    )
    pq.write_table(adopted_table, tmp_path / "old.parquet")
    warehouse = Warehouse.create(
        spark, str(tmp_path / "new"), {"forecast_hourly": str(tmp_path / "old.parquet")}
    )
    history = warehouse.history
    summary = warehouse.last_snapshots

    def interrupt_refresh():
        stop_at_commit(1)
        with pytest.raises(InterruptedError):
            summary.refresh()

    steps = [
        (interrupt_refresh, [1, 2, 3]),
        (
            lambda: history.append(
                create_snapshots_df(spark, ("A", 2, 5), ("B", 2, 1), ("D", 4, 1))
            ),
            [2, 4],
        ),
        (
            lambda: history.replace_scope(
                create_snapshots_df(spark),
                history.scope_of(create_snapshots_df(spark, ("A", 2, 0))),
            ),
            [2],
        ),
        (
            lambda: history.replace_dates(
                create_snapshots_df(spark), also_clear=[date(2024, 1, 3)]
            ),
            [3],
        ),
        (
            lambda: history.replace_all(
                create_snapshots_df(spark, ("B", 2, 0), ("E", 5, 1))
            ),
            [1, 2, 4, 5],
        ),
    ]
    for apply_change, expected_days in steps:
        apply_change()
        expected = (
            last_snapshots_by_date(history.read())
            .select(*summary.store.layout.schema.names)
            .toArrow()
        )
        assert_same_rows(summary.read(), expected)
        assert_same_rows(read_latest_rows(warehouse), get_latest_rows(history.read()))
        assert [
            day.day for day in summary.refresh()
        ] == expected_days and summary.refresh() == []
        assert_same_rows(summary.store.read(), expected)


def test_read_latest_rows_prunes_partitions_and_skips_pages_in_older_partition(
    spark, warehouse, monkeypatch
):
    monkeypatch.setitem(PARQUET_OPTIONS, "parquet.page.row.count.limit", 100)
    daily_snapshots = [
        (f"Z{number}", day, 1) for number in range(1000) for day in range(1, 7)
    ]
    warehouse.history.append(
        create_snapshots_df(
            spark,
            *daily_snapshots,
            ("stalled", 1, 1),
            ("stalled", 2, 1),
            ("stalled", 2, 3),
        )
    )
    warehouse.last_snapshots.refresh()
    assert not any(
        "forecast_hourly" in uri for uri in warehouse.last_snapshots.read().inputFiles()
    )
    latest_df = read_latest_rows(warehouse)
    assert set(
        re.findall("snapshot_date=2024-01-0(.)", " ".join(latest_df.inputFiles()))
    ) == {"2", "6"}
    assert count_scanned_rows(latest_df, "forecast_hourly") <= 2200
    assert collect_sorted_tuples(latest_df.groupBy("temp_f").count()) == [
        (1, 2000),
        (3, 2),
    ]


def test_empty_warehouse_has_no_latest_rows_and_refresh_is_noop(warehouse):
    assert (
        read_latest_rows(warehouse).isEmpty()
        and warehouse.last_snapshots.refresh() == []
    )
    assert not warehouse.last_snapshots.store.folder.exists()
