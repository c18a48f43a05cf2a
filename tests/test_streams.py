"""Streams end with their batch results, though rows come shuffled and the stream keeps stopping."""

import inspect
import shutil
from datetime import date
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hindscore.operators import scoring
from hindscore.operators.history import get_latest_rows
from hindscore.operators.zones import get_active_zones
from hindscore.plans.backfill import plan_backfill
from hindscore.plans.truth import reconcile_live_truth
from hindscore.queries.history import FORECAST_STABILITY_SQL
from hindscore.queries.scoring import (
    DAILY_BUCKET_SCORES_SQL,
    FORECAST_ERRORS_SQL,
    upserted_scores_sql,
)
from hindscore.queries.truth import LIVE_TRUTH_SQL
from hindscore.queries.vendor import DEDUPLICATED_FILES_SQL
from hindscore.schemas import ZONE_HOUR_KEY
from hindscore.sources.tables import Tables, stream_table
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming import alarms, errors, feeds, history, truth
from tests import builders as make
from tests.support import (
    run_duckdb_query,
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
    utc,
)


@pytest.fixture
def tables(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture
def arrive(spark, tmp_path):
    """Put batches of a table's rows into its inbox, and give the stream that follows the inbox."""
    numbers = count()

    def deliver(name, *batches):
        (tmp_path / name).mkdir(exist_ok=True)
        for batch in batches:
            pq.write_table(batch, tmp_path / name / f"{next(numbers)}.parquet")
        return stream_table(spark, name, str(tmp_path / name), files_per_batch=1)

    return deliver


@pytest.fixture
def shuffled(tables, arrive):
    """A table as a stream of three random batches, which split its dates, snapshots and copies."""

    def stream(name):
        rows = pq.read_table(tables.path(name))
        order = np.random.default_rng(0).permutation(rows.num_rows)
        return arrive(name, *(rows.take(part) for part in np.array_split(order, 3)))

    return stream


@pytest.fixture
def run_with_stops(stop_at_commit):
    """Run a stream to its end, stopping each run but the last at the given change of a store."""

    def run(start, *stops):
        for commit in stops:
            stop_at_commit(commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start().awaitTermination()
        start().awaitTermination()

    return run


def test_vendor_capture(tables, warehouse, shuffled, run_with_stops):
    sightings = shuffled("vendor_files")
    run_with_stops(lambda: feeds.stream_vendor_capture(sightings, warehouse), 4)
    assert_same_rows(
        warehouse.captures.read(),
        run_duckdb_query(tables.folder, DEDUPLICATED_FILES_SQL),
    )


def test_incremental_scores(tables, shuffled, run_with_stops):
    warehouse = Warehouse.temporary(
        tables, "forecast_hourly", "vendor_raw", "daily_scores"
    )
    observed = shuffled("observed_hourly")
    run_with_stops(
        lambda: feeds.stream_incremental_scores(observed, tables.zones, warehouse), 9
    )
    assert_same_rows(
        warehouse.scores.read(),
        run_duckdb_query(tables.folder, upserted_scores_sql(DAILY_BUCKET_SCORES_SQL)),
    )
    assert_same_rows(
        warehouse.detail.read(), run_duckdb_query(tables.folder, FORECAST_ERRORS_SQL)
    )


def test_hourly_truth(tables, warehouse, shuffled, run_with_stops):
    observations = shuffled("observations")
    run_with_stops(
        lambda: truth.stream_hourly_truth(observations, tables.zones, warehouse), 3, 4
    )
    expected = run_duckdb_query(tables.folder, LIVE_TRUTH_SQL)
    assert_same_rows(
        warehouse.live_truth.read().select(*expected.column_names), expected
    )


def test_live_readings_fill_gaps_but_never_touch_archive_truth(
    spark, warehouse, arrive
):
    zones = get_active_zones(create_df(spark, "zones", [make.zone(1, "A")]))
    archive = [
        make.observed("A", f"2024-01-01 {hour:02}:00", 50.0) for hour in range(24)
    ]
    warehouse.truth.append(
        create_df(
            spark,
            "observed_hourly",
            [*archive, make.observed("A", "2024-01-02 05:00", None)],
        )
    )
    before = warehouse.truth.read().toArrow()
    readings = [make.reading("KA", f"2024-01-0{day} 05:02", "53") for day in (1, 2, 3)]
    live = arrive("observations", arrow_table("observations", readings))
    truth.stream_hourly_truth(live, zones, warehouse).awaitTermination()
    assert_same_rows(warehouse.truth.read(), before)

    for _ in range(2):
        combined = reconcile_live_truth(warehouse)
        assert [tuple(day)[1:] for day in combined.by_date] == [
            (24, 0, 0, 3.0),
            (0, 1, 23, None),
            (0, 1, 23, None),
        ]
    chosen = collect_sorted_tuples(
        combined.rows.filter("live_tmpf = 53"),
        "origin",
        "tmpf_observed",
        "obs_minute_offset",
        "difference",
    )
    assert chosen == [
        ("archive", 50, None, 3),
        ("live", 53, 2, None),
        ("live", 53, 2, None),
    ]
    assert collect_sorted_tuples(
        plan_backfill(warehouse, date(2024, 1, 3), date(2024, 1, 3)), "needs_truth"
    ) == [(True,)]


def test_a_new_checkpoint_over_used_stores_fails_instead_of_losing_input(
    spark, warehouse, arrive, tmp_path
):
    zones = get_active_zones(create_df(spark, "zones", [make.zone(1, "A")]))

    def send(day, into):
        live = arrive(
            "observations",
            arrow_table("observations", [make.reading("KA", f"{day} 05:00", "53")]),
        )
        truth.stream_hourly_truth(live, zones, into).awaitTermination()

    send("2024-01-01", warehouse)
    copy = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        send("2024-01-02", Warehouse(spark, str(copy)))
    assert_same_rows(
        Warehouse(spark, str(copy)).live_truth.read(), warehouse.live_truth.read()
    )


def test_latest_forecast(tables, warehouse, shuffled, run_with_stops):
    rows = shuffled("forecast_hourly")
    run_with_stops(lambda: history.stream_latest_forecast(rows, warehouse), 2)
    assert_same_rows(
        history.read_current_forecasts(warehouse).drop("snapshot_date"),
        get_latest_rows(tables.history).distinct(),
    )


def test_a_newer_snapshot_replaces_all_hours_and_an_older_one_none(warehouse, arrive):
    for taken, hours in (
        ("2024-01-02", (1, 2)),
        ("2024-01-03", (2,)),
        ("2024-01-04", ()),
        ("2024-01-01", (1, 3)),
    ):
        rows = [
            make.forecast("A", taken, f"2024-01-05 0{hour}:00", hour) for hour in hours
        ]
        stream = arrive("forecast_hourly", arrow_table("forecast_hourly", rows))
        history.stream_latest_forecast(stream, warehouse).awaitTermination()
    assert collect_sorted_tuples(
        history.read_current_forecasts(warehouse), "snapshot_ts_utc", "temp_f"
    ) == [(utc("2024-01-03"), 2)]


def test_forecast_stability(tables, warehouse, shuffled, run_with_stops):
    rows = shuffled("forecast_hourly")
    run_with_stops(lambda: history.stream_forecast_stability(rows, warehouse), 2, 2)
    assert_same_rows(
        history.read_current_stability(warehouse),
        run_duckdb_query(tables.folder, FORECAST_STABILITY_SQL),
    )


def test_feed_uptime(tables, warehouse, shuffled, run_with_stops):
    rows = shuffled("forecast_hourly")
    run_with_stops(lambda: history.stream_feed_uptime(rows, warehouse), 2)
    expected, before = [], (None, None)
    for name, taken in collect_sorted_tuples(
        tables.history.select("location_name", "snapshot_ts_utc").distinct()
    ):
        gap = (taken - before[1]).total_seconds() / 60 if name == before[0] else None
        if gap is None or gap > 90:
            expected.append([name, taken, taken, 0, gap])
        expected[-1][2:4], before = [taken, expected[-1][3] + 1], (name, taken)
    assert collect_sorted_tuples(history.read_current_sessions(warehouse)) == list(
        map(tuple, expected)
    )


def test_a_late_snapshot_joins_two_sessions_across_midnight(warehouse, arrive):
    def sessions_after(*times):
        rows = arrow_table(
            "forecast_hourly",
            [make.forecast("A", taken, "2024-01-05", 50) for taken in times],
        )
        history.stream_feed_uptime(
            arrive("forecast_hourly", rows), warehouse
        ).awaitTermination()
        return collect_sorted_tuples(
            history.read_current_sessions(warehouse), "n_snapshots", "outage_before_min"
        )

    assert sessions_after("2024-01-01 23:00", "2024-01-02 02:00") == [
        (1, 180),
        (1, None),
    ]
    assert sessions_after("2024-01-02 00:30") == [(3, None)]


def test_live_errors(tables, warehouse, shuffled, arrive, run_with_stops):
    rows = shuffled("forecast_hourly")
    observed = shuffled("observed_hourly")

    def start():
        return errors.stream_live_errors(rows, observed, tables.zones, warehouse)

    run_with_stops(start, 5, 2)
    arrive("observed_hourly", pq.read_table(tables.path("observed_hourly")))
    start().awaitTermination()
    assert_same_rows(
        errors.read_current_errors(warehouse),
        scoring.filter_bucketed(tables.pairs()).filter("source = 'public'"),
    )
    waiting = warehouse.store("live/early_forecasts").read()
    assert not waiting.isEmpty()
    assert waiting.join(tables.scorable_truth, ZONE_HOUR_KEY).isEmpty()
    assert waiting.join(tables.zones, "zone", "left_anti").isEmpty()


def test_alarms_follow_the_clock_whatever_the_order_of_delivery(
    warehouse, arrive, run_with_stops
):
    def deliver(*arrivals, stops=()):
        rows = [
            {"icao": icao, "arrived_ts": utc(f"2024-01-0{moment}")}
            for icao, moment in arrivals
        ]
        stream = arrive("observations", arrow_table("observations", rows))
        run_with_stops(lambda: alarms.stream_station_silence(stream, warehouse), *stops)

    def raised(moment):
        return collect_sorted_tuples(
            alarms.detect_station_outages(warehouse, utc(f"2024-01-0{moment}")),
            "icao",
            "n_rows",
            "silent_min",
        )

    deliver(("KA", "1 22:00"), ("KA", "1 23:30"), ("KA", "2 02:00"), ("KB", "2 02:01"))
    assert raised("2 03:30") == [("KA", 2, 150)]
    deliver(
        ("KA", "2 00:45"),
        ("KA", "1 22:05"),
        ("KA", "1 22:05"),
        ("KC", "1 03:30"),
        stops=[1],
    )
    assert raised("2 03:30") == [("KC", 1, 1440)]
    assert raised("2 03:31") == [("KA", 6, 91), ("KC", 1, 1441)]
    assert [alarm[0] for alarm in raised("2 03:32")] == ["KA", "KB", "KC"]


MANY_ZONES = [f"Z{number}" for number in range(40)]

# Each stream, its table, and that table's row for a zone at an hour.
ROW_FACTORIES = {
    feeds.stream_incremental_scores: (
        "observed_hourly",
        lambda zone, at: make.observed(zone, at, 50.0),
    ),
    truth.stream_hourly_truth: (
        "observations",
        lambda zone, at: make.reading(f"K{zone}", at, "50"),
    ),
    feeds.stream_vendor_capture: (
        "vendor_files",
        lambda z, at: make.sighting(1, at, at.encode(), feed=int(z[1:])),
    ),
    **dict.fromkeys(
        [
            history.stream_latest_forecast,
            history.stream_forecast_stability,
            history.stream_feed_uptime,
        ],
        (
            "forecast_hourly",
            lambda zone, at: make.forecast(zone, at, "2024-01-02", 50.0),
        ),
    ),
}


@pytest.mark.parametrize("stream", ROW_FACTORIES, ids=lambda stream: stream.__name__)
def test_one_late_row_writes_nothing_of_the_other_zones(
    spark, warehouse, arrive, stream
):
    def files():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root).rglob("*.parquet")
        }

    (table, row), hours = ROW_FACTORIES[stream], [
        "2024-01-01 04:00",
        "2024-01-01 05:00",
    ]
    zones = get_active_zones(
        create_df(
            spark, "zones", [make.zone(n, name) for n, name in enumerate(MANY_ZONES, 1)]
        )
    )
    forecasts = [
        make.forecast(name, "2024-01-01", hour, 52.0)
        for name in MANY_ZONES
        for hour in hours
    ]
    warehouse.history.append(create_df(spark, "forecast_hourly", forecasts))
    arguments = (
        [zones, warehouse]
        if "zones" in inspect.signature(stream).parameters
        else [warehouse]
    )
    for names, hour in zip([MANY_ZONES, ["Z7"]], hours):
        before = files()
        stream(
            arrive(table, arrow_table(table, [row(name, hour) for name in names])),
            *arguments,
        ).awaitTermination()

    assert before.items() < files().items()
    for written in map(pq.read_table, files().keys() - before.keys()):
        key = next(
            name
            for name in ("zone", "location_name", "icao", "feed_id")
            if name in written.column_names
        )
        assert set(written[key].to_pylist()) <= {"Z7", "KZ7", 7}
    if stream is feeds.stream_incremental_scores:
        assert dict(
            collect_sorted_tuples(warehouse.scores.read(), "zone", "n")
        ) == dict.fromkeys(MANY_ZONES, 1) | {"Z7": 2}
