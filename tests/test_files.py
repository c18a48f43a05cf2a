"""Tests for reading landed files and writing exports."""

import csv
import gzip
import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hindscore.operators.zones import get_zone_statuses
from hindscore.plans.views import run_sql
from hindscore.queries import history
from hindscore.sources import landed, task_files
from hindscore.sources.tables import Tables
from tests import builders as make
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
    utc,
)

# Maps each report series to its SQL query and sort columns.
SERIES_SQL = {
    "latest": (history.LATEST_ROWS_SQL, "valid_ts_utc"),
    "spaghetti": (history.SPAGHETTI_SERIES_SQL, "snapshot_ts_utc, valid_ts_utc"),
    "heatmap": (history.DRIFT_VS_LATEST_SQL, "valid_ts_utc, snapshot_ts_utc"),
    "stability": (history.FORECAST_STABILITY_SQL, "max_leadtime, valid_ts_utc"),
    "stability_bucketed": (history.STABILITY_CURVE_SQL, "leadtime_bucket"),
}


def write_file(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def read_json_lines(
    folder: str, pattern: str = "*.json", decompress=bytes
) -> list[dict]:
    files = Path(folder).rglob(pattern)
    documents = [
        json.loads(line)
        for file in files
        for line in decompress(file.read_bytes()).splitlines()
    ]
    return sorted(documents, key=lambda document: document["part"])


def to_json_value(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%dT%H:%M:%SZ}"
    return value.isoformat() if isinstance(value, date) else value


def test_read_zone_file_maps_columns_by_name_and_preserves_line_order(spark, tmp_path):
    text = 'icao,zone,lat,lon,c_region\r\nKA," A, north ",40,-75,1\r\nKB,B,x,-75,2\r\nKC,"A, north",41,-75,1\r\n'
    zones_df = landed.read_zone_file(
        spark, str(write_file(tmp_path / "zones.csv", text.encode("utf-8-sig")))
    )
    assert collect_sorted_tuples(
        get_zone_statuses(zones_df), "line_no", "zone", "icao", "wban", "status"
    ) == [
        (1, "A, north", "KA", None, "superseded"),
        (2, "B", "KB", None, "bad_coordinates"),
        (3, "A, north", "KC", None, "active"),
    ]


def test_documents_round_trip_with_any_location_name(spark, tmp_path):
    names = [
        "plain",
        "a b+c/d%20=e:f*?[x]{y}~",
        "_hidden",
        "..",
        "",
        "cañada\n𝒵",
        "é" * 300,
    ]
    rows = [
        make.document(name, "2024-11-03 06:07:08", f"<a>\r\n{name}°\n\n")
        for name in names
    ]
    invalid_rows = [
        make.document("failed", "2024-11-03", "<a/>", 503),
        make.document("empty", "2024-11-03", ""),
    ]
    folder = str(tmp_path / "landed files")
    for _ in range(2):
        assert landed.land_documents(
            create_df(spark, "forecast_documents", rows * 2 + invalid_rows), folder
        ) == len(rows)
    write_file(Path(folder) / "stray.xml", b"<a/>")
    assert_same_rows(
        landed.read_documents(spark, folder),
        create_df(spark, "forecast_documents", rows),
    )


@pytest.mark.parametrize("found_by", ["manifest", "executors", "driver"])
def test_read_documents_lists_only_requested_dates(
    spark, tmp_path, monkeypatch, found_by
):
    rows = [
        make.document(name, f"2024-11-0{day} 06:00", "<a/>")
        for name in ("a,{b}", "é" * 300)
        for day in (3, 4, 5)
    ]
    landed.land_documents(create_df(spark, "forecast_documents", rows), str(tmp_path))
    if found_by == "executors":
        monkeypatch.setattr("hindscore.sources.manifest.MANIFEST", "absent")
    monkeypatch.setattr(landed, "tasks_can_open", lambda *_: found_by != "driver")
    documents_df = landed.read_documents(
        spark, str(tmp_path), [date(2024, 11, 3), date(2024, 11, 5), date(2024, 11, 9)]
    )
    assert sum(uri.endswith(".xml") for uri in documents_df.inputFiles()) == (
        4 if found_by == "driver" else 0
    )
    assert_same_rows(
        documents_df,
        create_df(spark, "forecast_documents", [rows[index] for index in (0, 2, 3, 5)]),
    )
    assert landed.read_documents(spark, str(tmp_path), [date(2024, 11, 9)]).isEmpty()


def test_registered_date_reads_only_files_in_manifest(spark, tmp_path, monkeypatch):
    def land_locations(*names):
        rows = [make.document(name, "2024-11-03 06:00", "<a/>") for name in names]
        landed.land_documents(
            create_df(spark, "forecast_documents", rows), str(tmp_path)
        )

    def read_location_names(dates=(date(2024, 11, 3),)):
        return [
            name
            for (name,) in collect_sorted_tuples(
                landed.read_documents(spark, str(tmp_path), dates), "location_name"
            )
        ]

    monkeypatch.delattr("hindscore.sources.folder.Folder.has_match")
    write_file(
        tmp_path / "location=before/date=2024-11-03/snapshot_010000Z.xml", b"<a/>"
    )
    land_locations("one", "two")
    land_locations("two", "three")
    write_file(
        tmp_path / "location=after/date=2024-11-03/snapshot_010000Z.xml", b"<a/>"
    )
    assert read_location_names() == ["before", "one", "three", "two"]
    assert read_location_names(None) == ["after", "before", "one", "three", "two"]
    landed.register_documents(spark, str(tmp_path))
    assert read_location_names() == read_location_names(None)


def test_selecting_only_document_keys_does_not_open_files(spark, tmp_path, capsys):
    landed.land_documents(
        create_df(
            spark, "forecast_documents", [make.document("A", "2024-11-03", "<a/>")]
        ),
        str(tmp_path),
    )
    landed.read_documents(spark, str(tmp_path), [date(2024, 11, 3)]).drop(
        "xml"
    ).explain()
    assert "Python" not in capsys.readouterr().out


def test_land_documents_uses_spark_storage_config_and_fails_fast(
    spark, settings, monkeypatch
):
    def raise_connection_error(**options):
        raise ConnectionError(sorted(options.items()))

    # Dummy endpoint and credentials.
    settings(
        {
            "fs.s3a.endpoint": "store.example",
            "fs.s3a.access.key": "any",
            "fs.s3a.bucket.ours.access.key": "own",
        }
    )
    monkeypatch.setattr(task_files, "S3FileSystem", raise_connection_error)
    with pytest.raises(
        ConnectionError,
        match="'access_key', 'own'.*'endpoint_override', 'store.example'",
    ):
        landed.land_documents(
            create_df(spark, "forecast_documents", []), "s3a://ours/landed"
        )
    with pytest.raises(ValueError, match="viewfs://store/landed"):
        landed.land_documents(
            create_df(spark, "forecast_documents", []), "viewfs://store/landed"
        )


def test_read_station_files_parses_station_and_date_from_path(spark, tmp_path):
    write_file(tmp_path / "KA" / "2024-11-05.csv", b"station,valid,tmpf\n")
    write_file(tmp_path / "KA" / "2024-11-05_retry.csv", b"Slow down.")
    write_file(tmp_path / "KA" / "notes.csv", b"x")
    assert collect_sorted_tuples(
        landed.read_station_files(spark, str(tmp_path)), "icao", "obs_date", "body"
    ) == [
        ("KA", date(2024, 11, 5), "Slow down."),
        ("KA", date(2024, 11, 5), "station,valid,tmpf\n"),
    ]


def test_date_filter_prunes_station_files(spark, tmp_path, settings):
    write_file(tmp_path / "KA" / "2024-11-05.csv", b"short")
    write_file(tmp_path / "KA" / "2024-11-06.csv", b"so long that reading it fails")
    settings({"spark.sql.sources.binaryFile.maxLength": "10"})
    files_df = landed.read_station_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        files_df.filter("obs_date = '2024-11-05'"), "body"
    ) == [("short",)]


def test_reads_captures_and_exports_from_vendor_folders(spark, tmp_path):
    modified_ts = utc("2024-11-06 13:00")
    for name in ("2024-11-05.csv", "2024-11-05_pm.csv", "2024-13-05.csv"):
        os.utime(
            write_file(tmp_path / "7" / name, name.encode()),
            (0, modified_ts.timestamp()),
        )
    assert collect_sorted_tuples(
        landed.read_captures(spark, str(tmp_path)), "feed_id", "capture_date", "content"
    ) == [(7, date(2024, 11, 5), b"2024-11-05.csv")]
    assert (
        collect_sorted_tuples(
            landed.read_exports(spark, str(tmp_path)), "feed_id", "modified_ts"
        )
        == [(7, modified_ts)] * 3
    )


def test_read_history_folder_matches_columns_by_name_and_skips_other_tables(
    spark, tmp_path
):
    root = tmp_path / "scores" / "my data"
    rows = [
        make.forecast(name, "2024-01-01", "2024-01-02", 50, wind_dir_deg=90)
        for name in ("old", "new")
    ]
    table = arrow_table("forecast_hourly", rows)
    pq.write_table(
        table.slice(0, 1).drop_columns("wind_dir_deg"),
        write_file(root / "old" / "asos" / "1.parquet", b""),
    )
    pq.write_table(
        table.slice(1).select(table.column_names[::-1]),
        write_file(root / "scores2" / "2.parquet", b""),
    )
    # Deliberately invalid Parquet, to verify that these files are never opened.
    for name in ("asos/1.parquet", "scores/2024/1.parquet", "vendor/2024-01-01.csv"):
        write_file(root / name, b"not Parquet")
    history_df = landed.read_history_folder(spark, str(root))
    assert history_df.columns == table.column_names
    assert collect_sorted_tuples(
        history_df, "location_name", "temp_f", "wind_dir_deg"
    ) == [("new", 50, 90), ("old", 50, None)]


def test_run_sql_binds_parameters_and_handles_missing_score_store(
    spark, awkward, tmp_path
):
    query = """
        SELECT count(*) AS n_snapshots, (SELECT max(mae) FROM scores) AS worst
        FROM snapshots WHERE location_name = :name
    """
    empty_scores_df = Tables(spark, str(tmp_path)).scores
    assert collect_sorted_tuples(
        run_sql(
            Tables(spark, awkward).history, empty_scores_df, query, {"name": "once"}
        )
    ) == [(1, None)]


def test_path_in_storage_converts_uris_to_filesystem_paths():
    uris = [
        "file:/a b/c%20#d",
        "file:///a/b",
        "hdfs://names:8020/a/b",
        "s3a://bucket/a/b",
    ]
    assert list(map(task_files.path_in_storage, uris)) == [
        "/a b/c%20#d",
        "/a/b",
        "/a/b",
        "bucket/a/b",
    ]
