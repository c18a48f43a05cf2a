"""Test the public forecast in vendor format: hand-computed cutoffs and a round trip through the vendor reader."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hindscore.operators.replacement import build_replacement_feed
from hindscore.operators.vendor import in_horizon, get_vendor_forecasts
from hindscore.operators.vendor_csv import parse_file_lines, detect_schema_drift
from hindscore.operators.zones import get_active_zones
from hindscore.plans.replacement import get_feed_folders, write_replacement_feed
from hindscore.schemas import ZONE_HOUR_KEY
from hindscore.sources.tables import Tables
from tests import builders as make
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

SATURDAY = date(2024, 11, 2)
SUNDAY = date(2024, 11, 3)


@pytest.fixture
def zones(spark):
    """Return active zones where A owns region 1 (overriding B's earlier line) and C owns region 3."""
    return get_active_zones(
        create_df(
            spark,
            "zones",
            [make.zone(1, "B"), make.zone(2, "A", region=1), make.zone(3, "C")],
        )
    )


def read_feed_files(spark, output_dir) -> list[tuple[date, bytes]]:
    folders = get_feed_folders(spark, str(output_dir)).items()
    return [
        (day, path.read_bytes())
        for day, folder in folders
        for path in Path(folder).glob("*.csv")
    ]


def test_feed_uses_latest_temperature_per_hour_as_of_cutoff(spark, zones):
    rows = [
        ("2024-09-01 00:00:00", "2024-11-02 14:00", 41.0),
        ("2024-11-02 13:00:00", "2024-11-02 13:00", 0.0),
        ("2024-11-02 13:00:00", "2024-11-02 14:00", None),
        ("2024-11-02 13:00:00", "2024-11-02 14:30", 0.0),
        ("2024-11-02 13:00:00", "2024-11-03 04:00", 0.0),
        ("2024-11-02 14:00:00", "2024-11-03 04:00", 50.0),
        ("2024-11-02 14:00:00", "2024-11-03 05:00", 59.0),
        ("2024-11-02 14:00:00", "2024-11-03 06:00", 68.0),
        ("2024-11-02 14:00:00", "2024-11-03 15:00", 77.0),
        ("2024-11-02 14:00:01", "2024-11-03 15:00", 86.0),
    ]
    history = create_df(
        spark,
        "forecast_hourly",
        [make.forecast(name, *row) for row in rows * 2 for name in "ABa"],
    )
    feed = build_replacement_feed(history, zones, [SATURDAY, SUNDAY, date(2024, 12, 1)])
    assert collect_sorted_tuples(
        feed, "capture_date", "zone", "c_region", "d_temp", "h_temp", "q_temp"
    ) == [
        (SATURDAY, "A", 1, SATURDAY, 10, 5),
        (SATURDAY, "A", 1, SATURDAY, 24, 10),
        (SATURDAY, "A", 1, SUNDAY, 1, 15),
        (SATURDAY, "A", 1, SUNDAY, 1, 20),
        (SATURDAY, "A", 1, SUNDAY, 10, 25),
        (SUNDAY, "A", 1, SUNDAY, 10, 30),
    ]


def test_public_temperatures_round_trip_through_vendor_reader(
    spark, sample, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    tables = Tables(spark, sample)
    feed = write_replacement_feed(tables.history, tables.zones, str(tmp_path)).rows
    file_rows = [
        (feed_id, *file)
        for feed_id, file in enumerate(read_feed_files(spark, tmp_path))
    ]
    files = spark.createDataFrame(
        file_rows, "feed_id long, capture_date date, content binary"
    )
    assert collect_sorted_tuples(
        detect_schema_drift(files).select("status").distinct()
    ) == [("expected",)]
    scorable_feed = feed.filter(
        in_horizon() & ~((F.col("d_temp") == SUNDAY) & (F.col("h_temp") == 1))
    )
    history = tables.history.withColumnRenamed("location_name", "zone").distinct()
    expected = scorable_feed.join(
        history, [*ZONE_HOUR_KEY, "snapshot_ts_utc"]
    ).selectExpr(*ZONE_HOUR_KEY, "temp_f AS forecast_tmpf")
    assert expected.count() > 1000
    assert_same_rows(
        get_vendor_forecasts(parse_file_lines(files), tables.zones).select(
            *expected.columns
        ),
        expected,
    )


def test_daily_writes_are_incremental_idempotent_and_atomic(
    spark, zones, tmp_path, stop_at_commit
):
    def write_feed(temp_f, *dates):
        history = create_df(
            spark,
            "forecast_hourly",
            [make.forecast("A", "2024-11-02", "2024-11-05 05:00", temp_f)],
        )
        return write_replacement_feed(history, zones, str(tmp_path), dates)

    for dates in ([], [SATURDAY], [SUNDAY], [SUNDAY]):
        result = write_feed(50.0, *dates)
    assert collect_sorted_tuples(result.unserved) == [
        (SUNDAY, "C", 3)
    ] and result.unserved_counts == {SUNDAY: 1}
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        write_feed(0.0, SUNDAY)
    content = f"{make.VENDOR_HEADER}\n11/4/2024,24,10.0,,,,1,4\n".encode()
    assert read_feed_files(spark, tmp_path) == [(SATURDAY, content), (SUNDAY, content)]
    assert write_feed(None, SUNDAY).unserved_counts == {SUNDAY: 2} and read_feed_files(
        spark, tmp_path
    ) == [(SATURDAY, content)]


def test_write_rejects_output_folder_containing_other_data(spark, zones, tmp_path):
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "2024-11-02.csv").write_bytes(make.vendor_csv())
    with pytest.raises(ValueError, match="folder of its own"):
        write_replacement_feed(
            create_df(spark, "forecast_hourly", []), zones, str(tmp_path)
        )
