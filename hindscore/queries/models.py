"""Calibration, risk and statistical adjustment models fitted on scored forecast-observation pairs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hindscore.operators import calibration, error_model, inference
from hindscore.operators.comparisons import match_forecasts_as_of
from hindscore.queries.diagnostics import MATCHED_FORECASTS_SQL
from hindscore.queries.scoring import BUCKETED_PAIRS_SQL, DAILY_BUCKET_SCORES_SQL
from hindscore.sources.tables import Tables

# Default train/test cutoff: models train on earlier ground truth and are tested on later snapshots.
CUTOFF = datetime(2024, 11, 1, tzinfo=UTC)


def _train_test_split_sql(pairs_sql: str) -> str:
    return f"""
    SELECT *, valid_ts_utc < '{CUTOFF}' AS trains, snapshot_ts_utc >= '{CUTOFF}' AS tests
    FROM ({pairs_sql}) WHERE trains OR tests
    """


def linear_calibration(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit a linear calibration per zone, source and bucket, and evaluate it on the test period."""
    return calibration.fit_linear_calibration(Tables(spark, folder).pairs(), cutoff)


LINEAR_CALIBRATION_SQL = f"""
WITH pairs AS ({_train_test_split_sql(BUCKETED_PAIRS_SQL)}), fits AS (
    SELECT zone, source, bucket, count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
           n_train >= 30 AND count(DISTINCT forecast_tmpf) FILTER (trains) > 1 AS fitted,
           if(fitted, regr_intercept(tmpf_observed, forecast_tmpf) FILTER (trains), 0) AS intercept,
           if(fitted, regr_slope(tmpf_observed, forecast_tmpf) FILTER (trains), 1) AS slope
    FROM pairs GROUP BY zone, source, bucket
)
SELECT fits.*, avg(abs_error) FILTER (tests) AS raw_mae,
       avg(abs(intercept + slope * forecast_tmpf - tmpf_observed)) FILTER (tests) AS calibrated_mae
FROM fits JOIN pairs USING (zone, source, bucket)
GROUP BY ALL
"""


def source_blend(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit the optimal blend of public and vendor forecasts per zone to measure the paid feed's added value."""
    tables = Tables(spark, folder)
    return calibration.fit_source_blend(
        match_forecasts_as_of(tables.forecasts(), tables.scorable_truth), cutoff
    )


SOURCE_BLEND_SQL = f"""
WITH matches AS (SELECT *, public_tmpf - vendor_tmpf AS gap FROM ({_train_test_split_sql(MATCHED_FORECASTS_SQL)})),
fits AS (
    SELECT zone, count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
           if(n_train >= 30 AND max(abs(gap)) FILTER (trains) > 1e-9,
              least(1, greatest(0, sum(gap * (tmpf_observed - vendor_tmpf)) FILTER (trains)
                                   / sum(gap * gap) FILTER (trains))),
              0.5) AS public_weight
    FROM matches GROUP BY zone
)
SELECT fits.*, avg(public_miss) FILTER (tests) AS public_mae, avg(vendor_miss) FILTER (tests) AS vendor_mae,
       avg(abs(vendor_tmpf + public_weight * gap - tmpf_observed)) FILTER (tests) AS blend_mae
FROM fits JOIN matches USING (zone)
GROUP BY ALL
"""


def decaying_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily MAE before and after an exponentially weighted bias correction that uses only earlier dates."""
    return calibration.evaluate_decaying_bias_correction(Tables(spark, folder).pairs())


DECAYING_BIAS_CORRECTION_SQL = f"""
WITH scores AS (
    SELECT *, row_number() OVER (PARTITION BY zone, source, bucket ORDER BY asos_date) AS step
    FROM ({DAILY_BUCKET_SCORES_SQL})
), estimates AS (
    SELECT s.asos_date, zone, source, bucket, s.n, s.mae,
           sum(0.2 * e.bias * pow(0.8, s.step - e.step)) AS estimate_after
    FROM scores s JOIN scores e USING (zone, source, bucket)
    WHERE e.step <= s.step GROUP BY ALL
), corrected AS (
    SELECT p.asos_date, p.zone, p.source, p.bucket, avg(abs("error" - coalesce(estimate_after, 0))) AS corrected_mae
    FROM ({BUCKETED_PAIRS_SQL}) p ASOF LEFT JOIN estimates e
      ON p.zone = e.zone AND p.source = e.source AND p.bucket = e.bucket AND p.snapshot_ts_utc::DATE > e.asos_date
    GROUP BY ALL
)
FROM estimates JOIN corrected USING (asos_date, zone, source, bucket)
"""


def learned_forecast_correction(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Correct test-period public forecasts using errors learned by zone, hour and lead time."""
    tables = Tables(spark, folder)
    return error_model.corrected_forecasts(
        error_model.build_model_pairs(tables.history, tables.scorable_truth), cutoff
    )


def bust_risk_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each test-period public forecast is off by at least five degrees."""
    tables = Tables(spark, folder)
    return error_model.bust_risk(
        error_model.build_model_pairs(tables.history, tables.scorable_truth), cutoff
    )


def mae_gap_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each zone's next-day MAE difference between sources."""
    return inference.bootstrap_mae_gap(Tables(spark, folder).scores)


def date_adjusted_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust MAE so that zones and sources scored on different dates are comparable."""
    return inference.compute_date_adjusted_mae(Tables(spark, folder).scores)
