"""Queries with reference SQL return the same results as that SQL run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from hindscore.queries import (
    audits,
    history,
    scoring,
    truth,
    vendor,
    zones,
)
from tests.support import run_duckdb_query, assert_same_rows


@pytest.fixture(scope="module")
def results(request, spark, awkward, sample):
    """Yield a future for each selected case. Cases run concurrently because small queries leave most cores idle."""
    folders = {"awkward": awkward, "sample": sample}
    sessions = {folder: spark.newSession() for folder in folders.values()}
    selected_cases = [
        (item.callspec.params["query"], folders[item.callspec.params["folder"]])
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(query, folder):
        return query(sessions[folder], folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (history.latest_forecast_table, ["location_name", "valid_ts_utc"]),
        (history.zone_list, ["location_name"]),
    ],
)
def test_listing_queries_return_sorted_rows(spark, folder, query, order):
    actual = query(spark, folder).toArrow().select(order)
    assert (
        actual.to_pylist()
        == actual.sort_by([(name, "ascending") for name in order]).to_pylist()
    )


def test_compaction_counts_match_reference_sql(spark, folder):
    counts = history.history_compaction(spark, folder).toArrow()
    assert min(counts["n_files"].to_pylist()) >= 1
    assert_same_rows(
        counts.drop_columns("n_files"),
        run_duckdb_query(folder, history.COMPACTED_COUNTS_SQL),
    )


def test_audit_counts_match_operator_output(spark, awkward):
    def sum_where(df, column, condition):
        return df.filter(condition).groupBy().sum(column).first()[0]

    scored_count = sum_where(
        scoring.daily_bucket_scores(spark, awkward), "n", "source = 'public'"
    )
    assert (
        sum_where(
            audits.unscored_forecasts(spark, awkward), "n_rows", "outcome = 'scored'"
        )
        == scored_count
    )
    used_count = vendor.vendor_normalize(spark, awkward).count()
    assert (
        sum_where(
            audits.vendor_line_audit(spark, awkward), "n_lines", "outcome = 'used'"
        )
        == used_count
    )
