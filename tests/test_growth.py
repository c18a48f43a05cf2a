"""Scalability tests: shuffle volume scales with job input, while per-task data stays bounded."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hindscore import session
from hindscore.operators import frames, revisions
from hindscore.operators.scoring import compute_forecast_errors
from hindscore.plans.scoring import score_dates
from hindscore.queries import audits, models, scoring
from hindscore.sources import buckets
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse
from tests import builders as make
from tests.support import (
    run_duckdb_query,
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
)

NO_BROADCAST = dict.fromkeys(session.BROADCAST_THRESHOLDS, "-1")


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the partition keys, columns and row count of each shuffle."""

    def find_shuffles(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from find_shuffles(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        if name == "Exchange":
            keys = re.findall(r"(\w+)#", node.outputPartitioning().toString())
            yield keys, list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for index in range(node.children().size()):
            yield from find_shuffles(node.children().apply(index))

    df.collect()
    return list(find_shuffles(df._jdf.queryExecution().executedPlan()))


def make_snapshot_history(spark, location_name, n_snapshots, n_hours):
    """Build one location's history, with snapshots one second apart that all forecast the same hours."""
    template_df = create_df(
        spark,
        "forecast_hourly",
        [make.forecast(location_name, "2024-01-01", "2024-01-02", 50.0)],
    )
    timestamp_columns = {
        "snapshot_ts_utc": F.expr(
            f"timestampadd(SECOND, id DIV {n_hours}, snapshot_ts_utc)"
        ),
        "valid_ts_utc": F.expr(f"timestampadd(HOUR, id % {n_hours}, valid_ts_utc)"),
    }
    return (
        template_df.selectExpr(
            "*", f"explode(sequence(0, {n_snapshots * n_hours - 1})) id"
        )
        .withColumns(timestamp_columns)
        .drop("id")
    )


def test_repartition_packed_preserves_duplicates_and_nulls(spark):
    rows = [
        ("A", 1, 1.0),
        ("A", 1, None),
        ("A", 1, 1.0),
        ("A", None, 2.0),
        (None, 1, 3.0),
        (None, 1, 3.0),
    ] * 3
    df = spark.createDataFrame(rows, "name string, day int, value double").coalesce(2)
    assert collect_sorted_tuples(
        frames.repartition_packed(df, "name", "day")
    ) == collect_sorted_tuples(df)


def test_summarize_hours_shuffles_one_row_per_snapshot_and_date(spark):
    shuffles = collect_shuffle_metrics(
        revisions.summarize_hours(make_snapshot_history(spark, "A", 3, 48))
    )
    assert [
        n_rows for keys, _, n_rows in shuffles if keys == ["location_name", "day"]
    ] == [6]


def test_forecast_correction_partitions_by_zone_and_date(spark, awkward, settings):
    settings(NO_BROADCAST)
    shuffles = collect_shuffle_metrics(
        models.learned_forecast_correction(spark, awkward)
    )
    assert [keys for keys, columns, _ in shuffles if "forecast_tmpf" in columns] == [
        ["zone", "asos_date"]
    ]


@pytest.fixture
def one_observed_date(tmp_path):
    """Write tables with two forecasts and a stored score for each of five dates; only one date has observations."""
    days = [f"2024-01-0{day}" for day in range(2, 7)]
    tables = {
        "zones": [make.zone(1, "A")],
        "forecast_hourly": [
            make.forecast("A", "2024-01-01", day, 50.0) for day in days * 2
        ],
        "observed_hourly": [make.observed("A", days[0], 48.0)],
        "daily_scores": [make.score(day, "A", "public", 1, 1.0) for day in days],
        "vendor_raw": [],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def get_shuffled_row_counts(shuffles, column):
    return [n_rows for _, columns, n_rows in shuffles if column in columns]


def test_stale_scores_shuffle_only_observed_dates(spark, one_observed_date):
    shuffles = collect_shuffle_metrics(audits.stale_scores(spark, one_observed_date))
    assert (
        get_shuffled_row_counts(shuffles, "forecast_tmpf"),
        get_shuffled_row_counts(shuffles, "old"),
    ) == ([2], [1])


@pytest.fixture(params=["1g", "-1"])
def any_size(request, settings):
    """Run the test with every table under the broadcast threshold, then with auto-broadcast disabled."""
    settings(dict.fromkeys(session.BROADCAST_THRESHOLDS, request.param))


def test_daily_scores_shuffle_only_forecasts_for_observed_dates(
    spark, one_observed_date, any_size
):
    assert get_shuffled_row_counts(
        collect_shuffle_metrics(scoring.daily_bucket_scores(spark, one_observed_date)),
        "forecast_tmpf",
    ) == [2]


def get_write_task_and_row_counts(spark, written_plans, store_name):
    """Return the task count and row count of the single write to a store."""
    ((path, plan),) = (
        (path, plan)
        for path, plan in written_plans.items()
        if f"/{store_name}/" in path
    )
    return (
        int(re.search(r"_lane#\d+L?, (\d+)\)", plan)[1]),
        spark.read.parquet(path).count(),
    )


def test_forecast_errors_shuffle_only_forecasts_for_observed_dates(
    spark, one_observed_date, any_size
):
    errors_df = scoring.forecast_errors(spark, one_observed_date)
    assert get_shuffled_row_counts(
        collect_shuffle_metrics(errors_df), "forecast_tmpf"
    ) == [2]
    assert collect_sorted_tuples(errors_df, "error") == [(2.0,), (2.0,)]


def test_scoring_task_count_scales_with_forecast_count(
    spark, one_observed_date, settings, written_plans, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(buckets, "ROWS_PER_TASK", 1)
    tables = Tables(spark, one_observed_date)
    warehouse = Warehouse.temporary(tables, "forecast_hourly", "observed_hourly")
    score_dates(warehouse, tables.zones, warehouse.truth.dates())
    assert get_write_task_and_row_counts(spark, written_plans, "score_detail") == (2, 2)


def test_upsert_joins_only_observed_dates_without_broadcasting_truth(
    spark, one_observed_date, written_plans
):
    scores_df = scoring.daily_scores_upsert(spark, one_observed_date)
    plan = next(iter(written_plans.values()))
    assert (
        re.search(r"SortMergeJoin \[zone#\d+, asos_date", plan) and "2024-01-02" in plan
    )
    assert collect_sorted_tuples(scores_df.filter("change <> 'kept'"), "n", "mae") == [
        (2, 2.0)
    ]


def get_date_join_strategy(df):
    """Return the strategy and build side (if any) of the join on zone and date."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(
        r"(\w+Join) \[zone#\d+, asos_date#\d+\], \[.*?\], \w+(?:, (Build\w+))?", plan
    ).groups()


def test_daily_scores_use_hash_join_for_large_partitions(
    spark, awkward, any_size, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_SORTED_HOURS", 0)
    scores_df = scoring.daily_bucket_scores(spark, awkward)
    assert get_date_join_strategy(scores_df) == ("ShuffledHashJoin", "BuildRight")
    assert_same_rows(
        scores_df, run_duckdb_query(awkward, scoring.DAILY_BUCKET_SCORES_SQL)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_hourly_uses_hash_join_while_build_side_fits_in_memory(
    spark, settings, monkeypatch, how
):
    settings({"spark.sql.shuffle.partitions": "1"})
    key_exprs = (
        "string(nullif(id % 500, 7)) AS zone",
        "timestamp_seconds(nullif(id DIV 1000, 3) * 3600) AS valid_ts_utc",
    )
    left_df = spark.range(40_000).selectExpr(*key_exprs, "id")
    hourly_df = spark.range(30_000).selectExpr(*key_exprs, "id AS figure")
    joined_df = frames.join_hourly(left_df, hourly_df, how=how)
    assert get_date_join_strategy(joined_df) == ("ShuffledHashJoin", "BuildRight")
    assert_same_rows(
        joined_df.drop("asos_date"),
        left_df.join(hourly_df, ["zone", "valid_ts_utc"], how),
    )
    monkeypatch.setattr(frames, "MAX_HASHED_BYTES", 100_000)
    assert get_date_join_strategy(frames.join_hourly(left_df, hourly_df, how=how)) == (
        "SortMergeJoin",
        None,
    )


def test_skewed_hour_is_split_across_tasks_without_sorting(
    spark, settings, monkeypatch
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "4k" for name in size_settings})
    monkeypatch.setattr(frames, "MAX_SORTED_HOURS", 0)
    key_exprs = (
        "string(id DIV 20000) AS zone",
        "timestamp_seconds(id DIV 20000) AS valid_ts_utc",
    )
    value_exprs = (
        "timestamp_seconds(-id) AS snapshot_ts_utc",
        "double(id) AS forecast_tmpf",
        "'public' AS source",
    )
    forecasts_df = spark.range(20_000, numPartitions=4).selectExpr(
        *key_exprs, *value_exprs
    )
    errors_df = compute_forecast_errors(
        forecasts_df, spark.range(1).selectExpr(*key_exprs, "1D AS tmpf_observed")
    )
    assert sorted(errors_df.toArrow()["error"].to_pylist()) == list(range(-1, 19_999))
    plan = errors_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort [" not in plan


def test_upsert_does_not_shuffle_stored_scores_for_other_dates(
    spark, one_observed_date, settings
):
    settings(NO_BROADCAST)
    scores_df = scoring.daily_scores_upsert(spark, one_observed_date)
    assert (
        max(n_rows for *_, n_rows in collect_shuffle_metrics(scores_df))
        == scores_df.filter("asos_date = '2024-01-02'").count()
    )
    assert (
        collect_sorted_tuples(
            scores_df.filter("asos_date > '2024-01-02'"), "n", "mae", "change"
        )
        == [(1, 1.0, "kept")] * 4
    )
