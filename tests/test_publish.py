"""A published warehouse is a self-contained copy of the current data from which jobs can resume."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hindscore.operators.zones import get_active_zones
from hindscore.plans import maintenance, publish
from hindscore.plans.cycle import run_cycle
from hindscore.plans.publish import publish_warehouse
from hindscore.plans.scoring import score_day
from hindscore.sources.store import DatePartitionedStore
from hindscore.sources.tables import Tables, stream_table
from hindscore.sources.warehouse import ADOPTABLE_TABLES, STORE_LAYOUTS, Warehouse
from hindscore.streaming.truth import stream_hourly_truth
from tests import builders as make
from tests.awkward_tables import write_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
)


def read_folder_contents(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def count_parquet_rows(folder) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def store_score(warehouse, zone="A"):
    warehouse.scores.upsert(
        create_df(
            warehouse.spark,
            "daily_scores",
            [make.score("2024-01-01", zone, "public", 1, 1.0)],
        )
    )


def test_published_copy_matches_current_rows_and_is_self_contained(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "old"
    source_dir.mkdir()
    tables = Tables(spark, write_tables(source_dir))
    zones = spark.createDataFrame(tables.zones.toArrow())
    source = Warehouse.create(
        spark,
        str(source_dir / "warehouse"),
        {name: tables.path(name) for name in ADOPTABLE_TABLES},
    )
    source.bucket_edges = [0, 12, 200]
    run_cycle(
        source,
        zones,
        *map(tables.read, ["forecast_documents", "vendor_files", "station_files"]),
    )
    maintenance.retire_zones(source, zones)
    maintenance.refresh_summaries(source)
    for zone in "ABA":
        store_score(source, zone)

    monkeypatch.setattr("hindscore.sources.folder._claimed", {})
    contents_before = read_folder_contents(source_dir)
    report = {
        entry.store: entry
        for entry in publish_warehouse(
            Warehouse(spark, source.root), str(tmp_path / "copy")
        )
    }
    copy = Warehouse(spark, str(tmp_path / "copy"))
    assert read_folder_contents(source_dir) == contents_before
    assert report.keys() >= {
        *ADOPTABLE_TABLES,
        "vendor_captures",
        "quarantine/documents",
        "quarantine/station_files",
    }
    for name, stats in report.items():
        assert (
            stats.n_rows == count_parquet_rows(tmp_path / "copy" / name)
            and stats.source_bytes
            and stats.copy_bytes
        )
        if name in STORE_LAYOUTS:
            assert_same_rows(copy.store(name).read(), source.store(name).read())
    assert [summary.split()[1] for summary in copy.summaries] == [{}, {}]

    score_day(source, zones, "2024-10-27")
    expected = source.scores.read().toArrow()
    # Deliberately truncate the source and its adopted tables to verify that the copy does not depend on them.
    for path in read_folder_contents(source_dir):
        path.write_bytes(b"")
    second_report = publish_warehouse(copy, str(tmp_path / "again"))
    assert [entry[:2] for entry in second_report] == [
        entry[:2] for entry in report.values()
    ]
    second_copy = Warehouse(spark, str(tmp_path / "again"))
    assert set(
        collect_sorted_tuples(
            score_day(second_copy, zones, "2024-10-27").scores, "source"
        )
    ) == {("public",), ("vendor",)}
    assert_same_rows(second_copy.scores.read(), expected)


def test_stream_interrupted_mid_batch_resumes_in_published_copy(
    spark, warehouse, tmp_path, stop_at_commit
):
    zones = get_active_zones(create_df(spark, "zones", [make.zone(1, "A")]))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_reading(minute, target):
        readings = arrow_table(
            "observations", [make.reading("KA", f"2024-01-01 05:{minute}", "53")]
        )
        pq.write_table(readings, input_dir / f"{minute}.parquet")
        stream_hourly_truth(
            stream_table(spark, "observations", str(input_dir)), zones, target
        ).awaitTermination()

    stop_at_commit(1, "live/truth")
    with pytest.raises(Exception, match="stopped by the test"):
        ingest_reading(20, warehouse)
    publish_warehouse(warehouse, str(tmp_path / "copy"))
    copy = Warehouse(spark, str(tmp_path / "copy"))
    ingest_reading(10, copy)
    assert collect_sorted_tuples(
        copy.live_truth.read().dropna(), "obs_minute_offset", "n_obs_in_window"
    ) == [(10, 2)]


def test_publish_rejects_empty_source_and_nonempty_or_nested_destination(
    warehouse, tmp_path
):
    with pytest.raises(ValueError, match="no warehouse"):
        publish_warehouse(warehouse, str(tmp_path / "copy"))
    store_score(warehouse)
    (tmp_path / "used").mkdir()
    (tmp_path / "used" / "notes.txt").write_text("someone else's")
    contents_before = read_folder_contents(tmp_path)
    for destination in (
        tmp_path / "used",
        tmp_path,
        warehouse.root,
        f"file:{warehouse.root}/../warehouse/inner",
    ):
        with pytest.raises(ValueError, match="not empty|within"):
            publish_warehouse(warehouse, str(destination))
    assert read_folder_contents(tmp_path) == contents_before


@pytest.mark.parametrize("mishap", ["a stop", "a lost row", "a job in the source"])
def test_incomplete_copy_cannot_be_opened(
    spark, warehouse, tmp_path, monkeypatch, stop_at_commit, mishap
):
    store_score(warehouse)
    original_append = DatePartitionedStore.append
    original_copy = publish._copy
    if mishap == "a stop":
        stop_at_commit(2, "daily_scores")
    elif mishap == "a lost row":
        monkeypatch.setattr(
            DatePartitionedStore,
            "append",
            lambda store, df: original_append(store, df.limit(0)),
        )
    else:
        monkeypatch.setattr(
            publish,
            "_copy",
            lambda *args: (original_copy(*args), store_score(warehouse, "B"))[0],
        )
    with pytest.raises((InterruptedError, RuntimeError)):
        publish_warehouse(warehouse, str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="unfinished"):
        Warehouse(spark, str(tmp_path / "copy"))
    assert warehouse.scores.dates() == [date(2024, 1, 1)]
