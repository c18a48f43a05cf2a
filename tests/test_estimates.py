"""Test sketches, confidence intervals and models against exact values, reference solutions and holdout data."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hindscore.functions.times import timestamp_literal
from hindscore.operators import error_model, inference
from hindscore.operators.truth import filter_non_null_truth
from hindscore.queries import history, models
from hindscore.queries.scoring import BUCKETED_PAIRS_SQL
from hindscore.sources.tables import Tables
from tests import builders as make
from tests.support import (
    run_duckdb_query,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
)

PUBLIC_PAIRS_SQL = (
    f"SELECT DISTINCT * FROM ({BUCKETED_PAIRS_SQL}) WHERE source = 'public'"
)


def query_rows(folder, sql):
    return [tuple(row.values()) for row in run_duckdb_query(folder, sql).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts_sql = """
        SELECT d, count(*), count(DISTINCT location_name), count(DISTINCT (location_name, snapshot_ts_utc)),
               count(DISTINCT (location_name, valid_ts_utc)),
               (SELECT count(DISTINCT (location_name, valid_ts_utc)) FROM forecast_hourly
                WHERE snapshot_ts_utc::DATE <= d)
        FROM (SELECT *, snapshot_ts_utc::DATE AS d FROM forecast_hourly) GROUP BY d ORDER BY d
    """
    for actual, expected in zip(
        collect_sorted_tuples(history.history_counts_approx(spark, folder)),
        query_rows(folder, exact_counts_sql),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def compute_mae_differences(daily_scores, sample_indices):
    public_n, public_mae, vendor_n, vendor_mae = np.array(daily_scores)[
        sample_indices
    ].transpose(2, 0, 1)
    return np.average(public_mae, axis=1, weights=public_n) - np.average(
        vendor_mae, axis=1, weights=vendor_n
    )


def test_confidence_intervals_match_bootstrap_quantiles(spark, folder):
    shared_days_sql = """
        SELECT zone, list([p.n, p.mae, v.n, v.mae])
        FROM daily_scores p JOIN daily_scores v USING (asos_date, zone, bucket)
        WHERE bucket = '24-48h' AND p.source = 'public' AND v.source = 'vendor' GROUP BY ALL HAVING count(*) >= 5
    """
    scores_by_zone = dict(query_rows(folder, shared_days_sql))
    actual = collect_sorted_tuples(models.mae_gap_bootstrap(spark, folder))
    assert [row[0] for row in actual] == sorted(scores_by_zone)
    for zone, n_days, difference, low, high in actual:
        assert (n_days, difference) == (
            len(scores_by_zone[zone]),
            pytest.approx(
                compute_mae_differences(scores_by_zone[zone], [range(n_days)])[0]
            ),
        )
        resampled = compute_mae_differences(
            scores_by_zone[zone],
            np.random.default_rng(1).integers(n_days, size=(40_000, n_days)),
        )
        quantiles = np.quantile(resampled, [0.005, 0.06, 0.94, 0.995])
        assert (
            quantiles[0] <= low <= quantiles[1] and quantiles[2] <= high <= quantiles[3]
        )


def test_intervals_do_not_depend_on_row_order_or_partitioning(spark, awkward, settings):
    scores_df = Tables(spark, awkward).scores
    expected = inference.bootstrap_mae_gap(scores_df).toArrow()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert_same_rows(
        inference.bootstrap_mae_gap(scores_df.repartition(5, "mae", "n")), expected
    )


def test_date_adjusted_mae_matches_least_squares_solution(spark, folder):
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(models.date_adjusted_mae(spark, folder))
    }
    scores_pdf = run_duckdb_query(
        folder, "FROM daily_scores WHERE mae < 40"
    ).to_pandas()
    expected = {}
    for bucket, bucket_pdf in scores_pdf.groupby("bucket"):
        by_series = bucket_pdf.groupby(["zone", "source"])
        by_date = bucket_pdf.groupby("asos_date")
        series_dummies = np.eye(by_series.ngroups)[by_series.ngroup()]
        date_dummies = np.eye(by_date.ngroups)[by_date.ngroup()]
        design = np.block(
            [
                [series_dummies, date_dummies],
                [0 * series_dummies, math.sqrt(0.1) * date_dummies],
            ]
        )
        weights = np.sqrt(np.tile(bucket_pdf.n, 2))
        coefficients = np.linalg.lstsq(
            design * weights[:, None],
            np.append(bucket_pdf.mae, 0 * bucket_pdf.mae) * weights,
        )[0]
        for (key, group), adjusted_mae in zip(by_series, coefficients):
            expected[*key, bucket] = pytest.approx(
                (group.n.sum(), np.average(group.mae, weights=group.n), adjusted_mae),
                abs=1e-9,
            )
    assert actual == expected


def test_mae_is_adjusted_down_for_zone_scored_only_on_high_error_date(spark):
    rows = [make.score("2024-01-01", zone, "public", 10, 1.0) for zone in "AB"]
    rows += [make.score("2024-01-02", zone, "public", 10, 5.0) for zone in "ABC"]
    adjusted_mae = dict(
        collect_sorted_tuples(
            inference.compute_date_adjusted_mae(create_df(spark, "daily_scores", rows)),
            "zone",
            "adjusted_mae",
        )
    )
    assert adjusted_mae["A"] < adjusted_mae["C"] < adjusted_mae["A"] + 0.5
    assert inference.compute_date_adjusted_mae(
        create_df(spark, "daily_scores", [])
    ).isEmpty()


def test_models_learn_injected_bias_despite_outliers_duplicates_and_nulls(spark):
    def compute_injected_bias(zone, valid_ts):
        return {"warm": 6.0, "even": 0.0, "cold": -6.0, "new": 0.0}[zone] + math.sin(
            valid_ts.hour * math.pi / 12
        )

    history_rows, observed_rows = [], []
    for zone, hour in product(("warm", "even", "cold", "new"), range(-480, 24)):
        valid_ts = models.CUTOFF + timedelta(hours=hour)
        if hour >= 0 or zone != "new":
            history_rows += [
                make.forecast(
                    zone, valid_ts, valid_ts, 50 + compute_injected_bias(zone, valid_ts)
                )
            ] * (500 if hour == -9 else 1)
            observed_rows.append(
                make.observed(zone, valid_ts, {-9: 999, -8: None}.get(hour, 50))
            )
    truth_df = filter_non_null_truth(create_df(spark, "observed_hourly", observed_rows))
    pairs_df = error_model.build_model_pairs(
        create_df(spark, "forecast_hourly", history_rows), truth_df
    )

    corrected = collect_sorted_tuples(
        error_model.corrected_forecasts(pairs_df, models.CUTOFF), "corrected_tmpf"
    )
    assert corrected == [(pytest.approx(50, abs=0.5),)] * 96
    risks = dict(
        collect_sorted_tuples(
            error_model.bust_risk(pairs_df, models.CUTOFF)
            .groupBy("zone")
            .avg("bust_probability")
        )
    )
    assert (
        max(risks["even"], risks["new"]) < 0.1
        and min(risks["warm"], risks["cold"]) > 0.5
    )


def test_correction_learns_large_constant_bias_and_ignores_single_outlier(spark):
    timestamps = [models.CUTOFF + timedelta(hours=hour) for hour in range(-480, 24)]
    forecasts_df = create_df(
        spark,
        "forecast_hourly",
        [make.forecast("A", valid_ts, valid_ts, 80) for valid_ts in timestamps],
    )
    observed_rows = [
        make.observed("A", valid_ts, 999 if valid_ts == timestamps[7] else 50)
        for valid_ts in timestamps
    ]
    pairs_df = error_model.build_model_pairs(
        forecasts_df,
        filter_non_null_truth(create_df(spark, "observed_hourly", observed_rows)),
    )
    corrected = collect_sorted_tuples(
        error_model.corrected_forecasts(pairs_df, models.CUTOFF), "corrected_tmpf"
    )
    assert corrected == [(pytest.approx(50, abs=0.5),)] * 24


def filter_well_trained(predictions, folder):
    training_sql = f"FROM ({PUBLIC_PAIRS_SQL}) WHERE valid_ts_utc < '{models.CUTOFF}'"
    zones_sql = f"SELECT zone {training_sql} GROUP BY ALL HAVING count(*) >= 100"
    pdf = predictions.to_pandas().merge(run_duckdb_query(folder, zones_sql).to_pandas())
    assert len(pdf) >= 5000
    return pdf


def query_holdout_rows(folder, columns):
    holdout_sql = (
        f"FROM ({PUBLIC_PAIRS_SQL}) WHERE snapshot_ts_utc >= '{models.CUTOFF}'"
    )
    return run_duckdb_query(
        folder, f"SELECT zone, snapshot_ts_utc, valid_ts_utc, {columns} {holdout_sql}"
    )


def test_correction_reduces_holdout_mae_by_at_least_ten_percent(spark, sample):
    actual = models.learned_forecast_correction(spark, sample).toArrow()
    assert_same_rows(
        actual.drop_columns("corrected_tmpf"),
        query_holdout_rows(sample, "forecast_tmpf, tmpf_observed"),
    )
    pdf = filter_well_trained(actual, sample)
    corrected_mae, raw_mae = (
        (pdf[name] - pdf.tmpf_observed).abs().mean()
        for name in ("corrected_tmpf", "forecast_tmpf")
    )
    assert corrected_mae <= 0.9 * raw_mae


def test_bust_risk_meets_holdout_auc_and_calibration_thresholds(spark, sample):
    actual = models.bust_risk_model(spark, sample).toArrow()
    assert_same_rows(
        actual.drop_columns("bust_probability"),
        query_holdout_rows(sample, "round(abs_error, 6) >= 5 AS is_bust"),
    )
    pdf = filter_well_trained(actual, sample)
    n_positive = pdf.is_bust.sum()
    n_negative = (~pdf.is_bust).sum()
    auc = (
        pdf.bust_probability.rank()[pdf.is_bust].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.65
    assert pdf.bust_probability.between(0, 1).all()
    assert pdf.bust_probability.mean() == pytest.approx(pdf.is_bust.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("predict", "column"),
    [
        (error_model.corrected_forecasts, "corrected_tmpf"),
        (error_model.bust_risk, "bust_probability"),
    ],
)
def test_predictions_avoid_label_leakage_and_handle_empty_training_set(
    spark, awkward, predict, column
):
    tables = Tables(spark, awkward)

    def collect_predictions(truth_df):
        pairs_df = error_model.build_model_pairs(tables.history, truth_df)
        return collect_sorted_tuples(
            predict(pairs_df, models.CUTOFF), *error_model.PAIR_KEY, column
        )

    is_holdout = F.col("valid_ts_utc") >= timestamp_literal(models.CUTOFF)
    truth_df = tables.scorable_truth
    corrupted_df = truth_df.withColumn(
        "tmpf_observed", F.when(is_holdout, 0.0).otherwise(F.col("tmpf_observed"))
    )
    expected = collect_predictions(truth_df)
    assert collect_predictions(corrupted_df) == expected
    assert [
        math.isfinite(row[-1])
        for row in collect_predictions(truth_df.where(is_holdout))
    ] == [True] * len(expected)
