"""Data skipping tests: jobs on a subset of zones prune unrelated data and still return complete results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hindscore.config import BUCKET_EDGES
from hindscore.operators import scoring
from hindscore.operators.frames import few_values, prefilter_by_values
from hindscore.operators.zones import get_active_zones
from hindscore.plans.scoring import score_dates, read_affected_forecasts
from hindscore.sources import store
from hindscore.sources.tables import Tables, stream_table
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming import feeds, history
from tests import builders as make
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    count_scanned_rows,
    collect_sorted_tuples,
)

DAY = date(2024, 1, 5)
N_ZONES, N_SNAPSHOTS = 2000, 96


@pytest.fixture
def small_pages(monkeypatch):
    """Scale down Parquet row groups and pages in proportion to the small test tables."""
    monkeypatch.setitem(store.PARQUET_OPTIONS, "parquet.block.row.count.limit", 5000)
    monkeypatch.setitem(store.PARQUET_OPTIONS, "parquet.page.row.count.limit", 8)
    monkeypatch.setitem(store.PARQUET_OPTIONS, "parquet.page.size.row.check.min", 8)


def replicate_for_all_zones(spark, table, rows, name_column):
    """Return a DataFrame with one copy of each row per zone."""
    zone_ids = F.explode(F.sequence(F.lit(1), F.lit(N_ZONES)))
    replicated_df = create_df(spark, table, rows).withColumn("number", zone_ids)
    return replicated_df.withColumn(name_column, F.format_string("Z%d", "number")).drop(
        "number"
    )


@pytest.fixture
def zones(spark):
    return get_active_zones(
        create_df(
            spark, "zones", [make.zone(n, f"Z{n}") for n in range(1, N_ZONES + 1)]
        )
    )


@pytest.fixture
def snapshots(spark):
    """Return four days of hourly snapshots that all forecast the same hour."""
    snapshot_times = [
        f"2024-01-0{1 + hour // 24} {hour % 24:02}:00" for hour in range(N_SNAPSHOTS)
    ]
    rows = [
        make.forecast("", snapshot_ts, f"{DAY} 18:00", 50.0 + index % 7)
        for index, snapshot_ts in enumerate(snapshot_times)
    ]
    return replicate_for_all_zones(spark, "forecast_hourly", rows, "location_name")


def captures(spark, regions_by_feed):
    rows = [
        (
            feed,
            DAY,
            f"{DAY}.csv",
            0,
            "",
            make.vendor_csv(*(("1/5/2024", 13, 10, region, 4) for region in regions)),
        )
        for feed, regions in regions_by_feed.items()
    ]
    schema = "feed_id long, capture_date date, file_name string, n_bytes long, sha256 string, content binary"
    return spark.createDataFrame(rows, schema)


def make_truth_rows(zone_ids):
    return [make.observed(f"Z{zone_id}", f"{DAY} 18:00", 48.0) for zone_id in zone_ids]


def get_touched_forecasts(warehouse, zones, n_affected_zones):
    batch_df = create_df(
        warehouse.spark,
        "observed_hourly",
        make_truth_rows(range(1, n_affected_zones + 1)),
    )
    return read_affected_forecasts(
        warehouse, zones, batch_df, warehouse.truth.scope_of(batch_df)
    )


def test_bucket_pruning_alone_limits_history_and_vendor_scans(
    spark, warehouse, zones, snapshots, small_pages, monkeypatch
):
    monkeypatch.setattr("hindscore.plans.scoring.few_values", lambda *_: None)
    warehouse.history.append(snapshots)
    warehouse.captures.append(captures(spark, {-n: [n] for n in range(1, N_ZONES + 1)}))
    warehouse.capture_regions.refresh()
    for n_affected_zones, max_history_fraction, max_vendor_fraction in [
        (1, 0.005, 0.01),
        (51, 0.1, 0.3),
    ]:
        forecasts_df = get_touched_forecasts(warehouse, zones, n_affected_zones)
        assert (
            count_scanned_rows(forecasts_df, "forecast_hourly")
            <= max_history_fraction * N_ZONES * N_SNAPSHOTS
        )
        assert (
            count_scanned_rows(
                forecasts_df.filter("source = 'vendor'"), "vendor_captures"
            )
            <= max_vendor_fraction * N_ZONES
        )
        counts = dict(forecasts_df.groupBy("zone").count().collect())
        assert {counts[f"Z{n}"] for n in range(1, n_affected_zones + 1)} == {
            N_SNAPSHOTS + 1
        }


def test_batch_with_hundreds_of_buckets_still_skips_pages(
    spark, warehouse, zones, snapshots, small_pages
):
    warehouse.history.append(snapshots)
    for n_affected_zones, max_scan_fraction in [(350, 0.5), (1000, 0.9)]:
        forecasts_df = get_touched_forecasts(warehouse, zones, n_affected_zones)
        assert (
            count_scanned_rows(forecasts_df, "forecast_hourly")
            <= max_scan_fraction * N_ZONES * N_SNAPSHOTS
        )
        counts = dict(forecasts_df.groupBy("zone").count().collect())
        assert {counts[f"Z{n}"] for n in range(1, n_affected_zones + 1)} == {
            N_SNAPSHOTS
        }


def test_incremental_scoring_matches_daily_job_for_any_batch_size(
    spark, zones, snapshots, small_pages, tmp_path
):
    streamed, daily = (
        Warehouse(spark, str(tmp_path / name)) for name in ("streamed", "daily")
    )
    for warehouse in (streamed, daily):
        warehouse.history.append(snapshots)
        warehouse.captures.append(
            captures(spark, {feed: range(feed, 400, 40) for feed in range(1, 41)})
        )
        warehouse.capture_regions.refresh()
        # After refreshing the region summary, move a region to another feed and add a new feed.
        warehouse.captures.upsert(captures(spark, {1: [41], 2: [1, 2], 77: [3]}))
    batches = [
        make_truth_rows([1]),
        make_truth_rows(range(2, 53)),
        make_truth_rows(range(40, 700)),
    ]
    (tmp_path / "inbox").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            arrow_table("observed_hourly", batch),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
    stream_df = stream_table(
        spark, "observed_hourly", str(tmp_path / "inbox"), files_per_batch=1
    )
    feeds.stream_incremental_scores(stream_df, zones, streamed).awaitTermination()
    daily.truth.append(
        create_df(spark, "observed_hourly", make_truth_rows(range(1, 700)))
    )
    assert (
        score_dates(daily, zones, [DAY]).detail_rows
        == daily.detail.read().count()
        > 699 * N_SNAPSHOTS
    )
    assert_same_rows(streamed.detail.read(), daily.detail.read())
    assert_same_rows(streamed.scores.read(), daily.scores.read())


def test_sorted_adopted_history_is_pruned_by_location_name(
    spark, zones, snapshots, tmp_path
):
    pq.write_table(
        snapshots.toArrow().sort_by("location_name"),
        tmp_path / "old.parquet",
        row_group_size=N_SNAPSHOTS,
    )
    warehouse = Warehouse.create(
        spark, str(tmp_path / "new"), {"forecast_hourly": str(tmp_path / "old.parquet")}
    )
    assert (
        count_scanned_rows(get_touched_forecasts(warehouse, zones, 51), "old.parquet")
        < 0.1 * N_ZONES * N_SNAPSHOTS
    )


def test_location_name_pruning_scales_to_hundreds_of_zones(
    spark, zones, snapshots, tmp_path
):
    pq.write_table(
        snapshots.toArrow().sort_by("location_name"),
        tmp_path / "old.parquet",
        row_group_size=N_SNAPSHOTS,
    )
    warehouse = Warehouse.create(
        spark, str(tmp_path / "new"), {"forecast_hourly": str(tmp_path / "old.parquet")}
    )
    for n_affected_zones in (257, 900):
        forecasts_df = get_touched_forecasts(warehouse, zones, n_affected_zones)
        assert (
            count_scanned_rows(forecasts_df, "old.parquet")
            == forecasts_df.count()
            == n_affected_zones * N_SNAPSHOTS
        )


def test_location_filter_skips_pages_when_batch_spans_nearly_all_buckets(
    spark, warehouse, small_pages
):
    template_df = create_df(
        spark,
        "forecast_hourly",
        [make.forecast("", f"{DAY} 01:00", f"{DAY} 18:00", 50.0)] * 8,
    )
    replicated_df = template_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    )
    warehouse.history.append(
        replicated_df.withColumn("location_name", F.format_string("Z%d", "number"))
    )
    forecasts_df = get_touched_forecasts(
        warehouse, get_active_zones(create_df(spark, "zones", [])), 3000
    )
    assert (
        count_scanned_rows(forecasts_df, "forecast_hourly") < 0.15 * 60_000 * 8
        and forecasts_df.count() == 3000 * 8
    )


def test_prefilter_by_values_matches_special_characters_exactly(spark):
    names = [
        "O'Hare",
        'a"b',
        "back\\slash",
        "Zürich",
        " padded ",
        "",
        "${x}",
        "line\nbreak",
        "%",
        "\0",
    ]
    df = spark.createDataFrame(
        [(name,) for name in [*names, "padded", "zürich", "O", None]], "name string"
    )
    assert collect_sorted_tuples(
        prefilter_by_values(df, "name", [*names, None])
    ) == sorted((name,) for name in names)
    assert (
        prefilter_by_values(df, "name", []).isEmpty()
        and prefilter_by_values(df, "name", [None]).isEmpty()
    )
    assert (
        few_values(df, "name", limit=13) is None
        and prefilter_by_values(df, "name", None).count() == 14
    )


def test_latest_forecast_stream_reads_only_affected_buckets(
    spark, warehouse, snapshots, small_pages, tmp_path, monkeypatch
):
    warehouse.store("live/latest_forecast").append(
        snapshots.filter("snapshot_ts_utc = '2024-01-01 00:00:00Z'")
    )
    rows = [
        make.forecast(f"Z{zone_id}", "2024-01-02", "2024-01-03", 60.0)
        for zone_id in range(1, 52)
    ]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table("forecast_hourly", rows), tmp_path / "inbox" / "0.parquet"
    )
    read_dfs = []
    original_read = store.DatePartitionedStore.read
    monkeypatch.setattr(
        store.DatePartitionedStore,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    stream_df = stream_table(spark, "forecast_hourly", str(tmp_path / "inbox"))
    history.stream_latest_forecast(stream_df, warehouse).awaitTermination()
    assert (
        max(count_scanned_rows(df, "latest_forecast") for df in read_dfs)
        < 0.3 * N_ZONES
    )
    assert collect_sorted_tuples(
        history.read_current_forecasts(warehouse).groupBy("temp_f").count()
    ) == [(50, N_ZONES - 51), (60, 51)]


def test_single_key_upsert_scans_small_fraction_of_date_partition(spark, warehouse):
    literal_columns = {
        name: F.lit(value)
        for name, value in make.score(DAY, "", "public", 1, 1.0).items()
    }
    warehouse.scores.append(
        spark.range(400_000).withColumns(
            literal_columns | {"zone": F.col("id").cast("string")}
        )
    )
    updates_df = create_df(
        spark, "daily_scores", [make.score(DAY, "7", "public", 2, 1.0)]
    )
    assert (
        0
        < count_scanned_rows(
            warehouse.scores.merged(updates_df, warehouse.scores.scope_of(updates_df)),
            "daily_scores",
        )
        <= 4096
    )
    warehouse.scores.upsert(updates_df)
    assert collect_sorted_tuples(warehouse.scores.read().groupBy("n").count()) == [
        (1, 399_999),
        (2, 1),
    ]


def test_files_are_sorted_by_bucket_across_row_groups(
    warehouse, snapshots, small_pages
):
    for uri in warehouse.history.append(snapshots).rows.inputFiles():
        parquet_file = pq.ParquetFile(uri.removeprefix("file://"))
        buckets = parquet_file.read(["_bucket"])["_bucket"].to_pylist()
        assert parquet_file.num_row_groups > 1 and buckets == sorted(buckets)


@pytest.mark.parametrize(("n_partitions", "n_dates"), [(1, 30), (8, 1), (300, 1)])
def test_partitioned_errors_match_plain_join(
    spark, awkward, settings, n_partitions, n_dates
):
    tables = Tables(spark, awkward)
    expected = tables.pairs().toArrow()
    settings({"spark.sql.shuffle.partitions": str(n_partitions)})
    errors_df = scoring.compute_partitioned_errors(
        tables.forecasts(), tables.scorable_truth, BUCKET_EDGES, n_dates
    )
    assert_same_rows(errors_df.drop("_bucket"), expected)


def test_skewed_zone_is_distributed_across_partitions(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.enabled": "false"}
    )
    forecasts_df = spark.range(90_000).selectExpr(
        "timestamp_seconds(-id) AS snapshot_ts_utc",
        "timestamp_seconds(id DIV 3 % 24 * 3600) AS valid_ts_utc",
        "string(if(id % 3 = 0, -1, id % 1000)) AS zone",
        "50.0D AS forecast_tmpf",
        "'public' AS source",
    )
    truth_df = forecasts_df.selectExpr(
        "zone", "valid_ts_utc", "49.0D AS tmpf_observed"
    ).distinct()
    errors_df = scoring.compute_partitioned_errors(
        forecasts_df, truth_df, BUCKET_EDGES, 1
    )
    partition_sizes = [
        size for _, size in errors_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.06 * 90_000


def test_scoring_shuffles_and_sorts_once_without_intermediate_writes(
    spark, sample, written_plans
):
    tables = Tables(spark, sample)
    warehouse = Warehouse.temporary(
        tables, "forecast_hourly", "observed_hourly", "vendor_raw"
    )
    score_dates(warehouse, tables.zones, [date(2024, 10, 27), date(2024, 10, 28)])
    assert [path.split("/")[-2] for path in written_plans] == [
        "score_detail",
        "daily_scores",
    ]
    plan_above_scan = next(iter(written_plans.values())).partition(
        "FileScan parquet [snapshot_ts_utc"
    )[0]
    assert (plan_above_scan.count("Exchange"), plan_above_scan.count("Sort [")) == (
        1,
        1,
    )
