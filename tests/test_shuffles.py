"""Plans over large tables minimize shuffles, keep a compressible row order, and never buffer them in hash tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hindscore import session
from hindscore.config import BUCKET_EDGES
from hindscore.operators import error_model, frames
from hindscore.operators.scoring import compute_partitioned_errors
from hindscore.queries import audits, history, models, scoring, upkeep
from hindscore.sources import store
from hindscore.sources.tables import Tables, stream_table
from hindscore.streaming import errors
from tests import builders as make
from tests.support import (
    run_duckdb_query,
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_hourly_matches_equi_join_on_zone_and_hour(spark, how):
    hours = [
        "1969-12-31 23:00",
        "1970-01-01",
        "2024-01-01 05:00",
        "2024-01-01 05:00:00.000001",
        "2024-01-01 23:00",
    ]
    rows = [
        make.forecast(name, "2024-01-01", hour, 50.0)
        for name in ("A", "A", "B", None)
        for hour in hours
    ]
    observations = [
        ("A", 0, 1.0),
        ("A", 2, 2.0),
        ("A", 4, None),
        ("A", 2, 2.0),
        ("A", 2, 3.0),
        (None, 1, 4.0),
        ("C", 1, 5.0),
    ]
    truth = create_df(
        spark,
        "observed_hourly",
        [make.observed(name, hours[n], value) for name, n, value in observations],
    )
    truth = truth.select("zone", "valid_ts_utc", "tmpf_observed", "icao")
    forecasts = create_df(spark, "forecast_hourly", [*rows, {"location_name": "A"}])
    forecasts = forecasts.selectExpr("location_name AS zone", "valid_ts_utc", "temp_f")
    expected = forecasts.join(truth, ["zone", "valid_ts_utc"], how)
    assert_same_rows(
        frames.join_hourly(forecasts, truth, how=how).drop("asos_date"), expected
    )


@pytest.fixture
def plans_of(spark, awkward, settings, written_plans, capsys):
    """Return a helper that captures the plans of a query and its writes, with broadcasts off to simulate large tables."""

    def capture_plans(query):
        settings(
            dict.fromkeys(session.BROADCAST_THRESHOLDS, "-1")
            | {"spark.sql.maxMetadataStringLength": "1000"}
        )
        query(spark, awkward).explain()
        return "\n".join([*written_plans.values(), capsys.readouterr().out])

    return capture_plans


MATCHING_QUERIES = [
    models.decaying_bias_correction,
    scoring.scoring_run_summary,
    models.learned_forecast_correction,
    audits.stale_scores,
    scoring.daily_bucket_scores,
    scoring.forecast_errors,
    scoring.daily_scores_upsert,
    audits.unscored_forecasts,
]


@pytest.mark.parametrize("query", MATCHING_QUERIES)
def test_truth_join_shuffles_forecasts_by_zone_and_date(plans_of, query):
    *plans_above_scan, _ = plans_of(query).split("forecast_hourly.parquet")
    shuffle_keys = {
        re.sub(r"#\d+", "", re.findall(r"hashpartitioning\((.*), \d+\)", plan)[-1])
        for plan in plans_above_scan
    }
    assert shuffle_keys == {"zone, asos_date"}


def test_decaying_bias_correction_scans_history_once(plans_of):
    assert (
        plans_of(models.decaying_bias_correction).count("forecast_hourly.parquet") == 1
    )


def test_date_clustered_rows_are_loaded_retired_and_copied_without_shuffle(
    spark, awkward, written_plans, monkeypatch
):
    monkeypatch.setattr(store, "MIN_FILE_ROWS", 1)
    assert_same_rows(
        upkeep.publish_warehouse(spark, awkward),
        run_duckdb_query(awkward, upkeep.PUBLISH_WAREHOUSE_SQL),
    )
    plans = [
        plan
        for path, plan in written_plans.items()
        if "/forecast_hourly/" in path or "hindscore-copy-" in path
    ]
    # Expect two history writes, plus four stores and the station file quarantine in the copy.
    assert len(plans) == 7 and not any(
        "Exchange" in plan.partition("FileScan")[0] for plan in plans
    )


@pytest.mark.parametrize(
    ("min_file", "max_task", "stays"), [(2, 4, True), (3, 4, False), (2, 3, False)]
)
def test_rows_are_shuffled_to_avoid_small_files_or_large_tasks(
    warehouse, monkeypatch, min_file, max_task, stays
):
    monkeypatch.setattr(store, "MIN_FILE_ROWS", min_file)
    monkeypatch.setattr(store, "MAX_TASK_ROWS", max_task)
    rows = [
        make.forecast(name, f"2024-01-0{day}", "2024-01-09", 50.0)
        for name in "AB"
        for day in (1, 2)
    ]
    prepared_df = warehouse.history.in_place(
        create_df(warehouse.spark, "forecast_hourly", rows).coalesce(1)
    )
    assert ("_bucket" in prepared_df.columns) == stays


def test_semi_join_returns_same_rows_with_and_without_broadcast(spark, monkeypatch):
    df = create_df(
        spark,
        "zones",
        [
            {"line_no": n, "zone": name}
            for n, name in enumerate(["A", "A", "a", "B", None])
        ],
    )
    keys_df = df.filter("line_no IN (0, 1, 4)").select("zone")
    for limit in (frames.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
        assert_same_rows(frames.semi_join(df, keys_df), df.filter("line_no < 2"))


def test_partitioning_colocates_consecutive_snapshot_hours(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    hours = spark.range(24).selectExpr(
        "'A' AS zone", "timestamp_seconds(id * 3600) AS valid_ts_utc"
    )
    columns = {
        "snapshot_ts_utc": F.timestamp_seconds(F.lit(0)),
        "forecast_tmpf": F.lit(50.0),
        "source": F.lit("public"),
    }
    pairs = compute_partitioned_errors(
        hours.withColumns(columns),
        hours.withColumn("tmpf_observed", F.lit(49.0)),
        BUCKET_EDGES,
        1,
    )
    partition_sizes = [
        size for _, size in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24 and min(partition_sizes) >= 6


def test_compaction_shuffles_and_sorts_history_once(spark, awkward, written_plans):
    history.history_compaction(spark, awkward)
    (plan,) = written_plans.values()
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def test_live_errors_join_and_write_share_a_shuffle(
    spark, warehouse, tmp_path, written_plans
):
    rows_by_table = {
        "forecast_hourly": [
            make.forecast(name, "2024-01-01", f"2024-01-0{n}", 50.0)
            for name in "AB"
            for n in (2, 3)
        ],
        "observed_hourly": [make.observed(name, "2024-01-02", 48.0) for name in "AB"],
    }
    for name, rows in rows_by_table.items():
        (tmp_path / name).mkdir()
        pq.write_table(arrow_table(name, rows), tmp_path / name / "0.parquet")
    streams = (
        stream_table(spark, name, str(tmp_path / name)) for name in rows_by_table
    )
    errors.stream_live_errors(
        *streams, create_df(spark, "zones", [make.zone(1, "A")]), warehouse
    ).awaitTermination()
    assert collect_sorted_tuples(
        errors.read_current_errors(warehouse), "zone", "error"
    ) == [("A", 2.0)]
    assert collect_sorted_tuples(
        warehouse.store("live/early_forecasts").read(), "zone"
    ) == [("A",)]
    plans = [plan for path, plan in written_plans.items() if "/truth_seen/" not in path]
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)


def test_error_model_deduplicates_pairs_without_aggregation(spark, awkward, capsys):
    tables = Tables(spark, awkward)
    pairs = error_model.build_model_pairs(
        tables.history.union(tables.history), tables.scorable_truth
    )
    pairs.explain()
    assert not re.search(r"Aggregate\(keys?=.*snapshot_ts_utc", capsys.readouterr().out)
    expected = (
        tables.pairs()
        .filter("source = 'public' AND bucket IS NOT NULL")
        .select(*error_model.PAIR_KEY)
    )
    assert_same_rows(pairs.select(*error_model.PAIR_KEY), expected.distinct())


INGESTING_QUERIES = [scoring.raw_feeds_to_scores]


@pytest.mark.parametrize("query", INGESTING_QUERIES)
def test_documents_are_decoded_without_aggregating_by_hour(
    spark, awkward, written_plans, query
):
    query(spark, awkward)
    (plan,) = (
        plan for path, plan in written_plans.items() if "/forecast_hourly/" in path
    )
    assert not re.search(r"Aggregate\(keys?=.*valid_ts_utc", plan)


def test_latest_forecast_does_not_sort_or_shuffle_history(plans_of):
    assert not re.search(
        "Exchange|Sort", plans_of(history.latest_forecast).partition("FileScan")[0]
    )


def test_hidden_rows_are_dropped_without_shuffle(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(store, "MIN_FILE_ROWS", 1)
    for names, n in (("ABC", 1), ("A", 2)):
        rows = [make.score("2024-01-01", name, "public", n, 1.0) for name in names]
        warehouse.scores.upsert(create_df(spark, "daily_scores", rows))
    assert warehouse.scores.drop_hidden_rows()
    assert "Exchange" not in list(written_plans.values())[-1]
    assert collect_sorted_tuples(warehouse.scores.read(), "zone", "n") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
    ]
