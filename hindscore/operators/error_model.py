"""Model the public feed's forecast error by zone, local hour and lead time.

The expected error is the sum of effects shared by all zones and each zone's own offset, daily cycle
and lead-time trend. Zone terms shrink towards zero when data is sparse, so an unseen zone falls
back to the shared effects. The residual variance is modelled in the same way.

Training scans the pairs once and aggregates them to at most 168 cells per zone, one for each local
hour and lead day. All later steps operate on those cells.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.operators.calibration import get_holdout_rows, get_training_rows
from hindscore.operators.frames import adaptive_lookup_join, deduplicate_sorted
from hindscore.operators.scoring import (
    filter_bucketed,
    compute_forecast_errors,
    get_public_forecasts,
)
from hindscore.session import materialize

# An absolute error of at least this many degrees counts as a forecast bust.
BUST_THRESHOLD_F = 5.0

# Hours whose errors deviate from the zone's median error by more than this are progressively
# downweighted. This keeps faulty readings from biasing the fit, while a steady bias of any size is learned.
TRUSTED_DISTANCE_F = 15.0

# Default standard deviation of the error in degrees, used when there is no training data.
DEFAULT_SCATTER_F = 2.5

# Prior strengths: the number of observed hours at which an estimate is shrunk halfway to its prior.
SHARED_HOUR_PRIOR = 20.0
SHARED_LEAD_PRIOR = 2000.0
ZONE_PRIORS = {
    "offset": 8.0,
    "daily_sine": 60.0,
    "daily_cosine": 60.0,
    "lead_trend": 600.0,
}
SCATTER_PRIOR = 60.0

PAIR_KEY = ["zone", "snapshot_ts_utc", "valid_ts_utc"]


def _build_zone_features() -> dict[str, Column]:
    angle = F.col("local_hour") * (2 * math.pi / 24)
    return {
        "offset": F.lit(1.0),
        "daily_sine": F.sin(angle),
        "daily_cosine": F.cos(angle),
        "lead_trend": F.col("lead_day") / 3 - 1,
    }


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("hours") * value)


def build_model_pairs(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Return deduplicated, scored public forecast pairs with the ``local_hour`` and ``lead_day`` features."""
    time_cols = ["valid_ts_local"]
    pairs = filter_bucketed(
        compute_forecast_errors(
            get_public_forecasts(history, keep=time_cols), observations, keep=time_cols
        )
    ).select(
        "asos_date",
        *PAIR_KEY,
        "forecast_tmpf",
        "tmpf_observed",
        F.hour("valid_ts_local").alias("local_hour"),
        F.floor(F.col("leadtime_h") / 24).alias("lead_day"),
    )
    return deduplicate_sorted(pairs, ["asos_date", *PAIR_KEY])


def _cells(pairs: DataFrame) -> DataFrame:
    """Compute the error mean and variance per zone, local hour and lead day.

    Forecasts for the same hour are correlated, so cells are weighted by observed hours, not by pairs.
    Each window partition has one row per hour and lead day, so its size is bounded by the date range.
    """
    cell_key = ["zone", "local_hour", "lead_day"]
    error = F.col("forecast_tmpf") - F.col("tmpf_observed")
    median_error = F.median("mean").over(Window.partitionBy("zone"))
    squared_distance = (
        F.col("mean_square")
        - 2 * median_error * F.col("mean")
        + median_error * median_error
    )
    weight = F.greatest(squared_distance / TRUSTED_DISTANCE_F**2, F.lit(1.0)) ** -1.5
    mean, mean_square = (
        _weighted_sum(F.col(name)) / F.sum("hours") for name in ("mean", "mean_square")
    )
    return (
        pairs.groupBy(*cell_key, "asos_date", "valid_ts_utc")
        .agg(F.avg(error).alias("mean"), F.avg(error * error).alias("mean_square"))
        .withColumn("hours", weight)
        .groupBy(*cell_key)
        .agg(
            mean.alias("residual"),
            (mean_square - mean * mean).alias("variance"),
            F.sum("hours").alias("hours"),
        )
    )


@dataclass(frozen=True)
class ErrorModel:
    """Fitted model coefficients. ``by_hour`` has at most 24 rows and ``by_lead`` 7, so both are broadcast."""

    by_hour: DataFrame
    by_lead: DataFrame
    by_zone: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> "ErrorModel":
        """Fit the terms sequentially, each on the residuals of the previous ones."""
        residual = F.col("residual")
        cells = materialize(_cells(pairs))
        shared_effects = {}
        for key, prior in (
            ("local_hour", SHARED_HOUR_PRIOR),
            ("lead_day", SHARED_LEAD_PRIOR),
        ):
            effect_col = f"{key}_effect"
            shared_effects[key] = cells.groupBy(key).agg(
                (_weighted_sum(residual) / (F.sum("hours") + prior)).alias(effect_col)
            )
            cells = cells.join(F.broadcast(shared_effects[key]), key).withColumn(
                "residual", residual - F.col(effect_col)
            )

        zone_window = Window.partitionBy("zone")
        for name, feature in _build_zone_features().items():
            precision = (
                _weighted_sum(feature * feature).over(zone_window) + ZONE_PRIORS[name]
            )
            cells = cells.withColumn(
                name, _weighted_sum(feature * residual).over(zone_window) / precision
            )
            cells = cells.withColumn("residual", residual - F.col(name) * feature)
        cells = materialize(
            cells.withColumn("unexplained", F.col("variance") + residual * residual)
        )

        def shrink_to_prior(value: Column, prior_mean: float) -> Column:
            return (_weighted_sum(value) + SCATTER_PRIOR * prior_mean) / (
                F.sum("hours") + SCATTER_PRIOR
            )

        by_lead = cells.groupBy("lead_day").agg(
            F.max("lead_day_effect").alias("lead_day_effect"),
            shrink_to_prior(F.col("unexplained"), DEFAULT_SCATTER_F**2).alias(
                "lead_variance"
            ),
        )
        by_zone = (
            cells.join(
                F.broadcast(by_lead.select("lead_day", "lead_variance")), "lead_day"
            )
            .groupBy("zone")
            .agg(
                *(F.max(name).alias(name) for name in ZONE_PRIORS),
                shrink_to_prior(
                    F.col("unexplained") / F.col("lead_variance"), 1.0
                ).alias("variance_ratio"),
            )
        )
        return cls(shared_effects["local_hour"], by_lead, by_zone)

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add ``expected_error`` and ``scatter`` (the error's standard deviation). Both are non-null."""
        features = _build_zone_features()
        default_coefficients = dict.fromkeys(
            ["local_hour_effect", "lead_day_effect", *features], 0.0
        )
        joined = (
            adaptive_lookup_join(forecasts, self.by_zone, ["zone"], "left")
            .join(F.broadcast(self.by_hour), "local_hour", "left")
            .join(F.broadcast(self.by_lead), "lead_day", "left")
            .fillna(
                {
                    **default_coefficients,
                    "lead_variance": DEFAULT_SCATTER_F**2,
                    "variance_ratio": 1.0,
                }
            )
        )
        zone_effect = sum(F.col(name) * feature for name, feature in features.items())
        return joined.select(
            *forecasts.columns,
            (F.col("local_hour_effect") + F.col("lead_day_effect") + zone_effect).alias(
                "expected_error"
            ),
            F.sqrt(F.col("lead_variance") * F.col("variance_ratio")).alias("scatter"),
        )


def _fit_and_predict(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    return ErrorModel.fit(get_training_rows(pairs, cutoff)).predict(
        get_holdout_rows(pairs, cutoff)
    )


def _round_for_determinism(value: Column) -> Column:
    """Round to six decimals to remove floating-point noise that depends on partition summation order."""
    return F.rint(value * 1e6) / 1e6


def corrected_forecasts(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Bias-correct forecasts issued at or after the cutoff, using a model trained on earlier observations."""
    corrected = _round_for_determinism(F.col("forecast_tmpf") - F.col("expected_error"))
    return _fit_and_predict(pairs, cutoff).select(
        *PAIR_KEY, "forecast_tmpf", "tmpf_observed", corrected.alias("corrected_tmpf")
    )


def bust_risk(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the bust probability and actual outcome for forecasts issued at or after the cutoff.

    The probability is the mass beyond both thresholds of a logistic distribution centred on the expected error.
    """
    scale = F.col("scatter") * (math.sqrt(3) / math.pi)
    p_too_warm, p_too_cold = (
        1 / (1 + F.exp((BUST_THRESHOLD_F - sign * F.col("expected_error")) / scale))
        for sign in (1, -1)
    )
    abs_error = F.round(F.abs(F.col("forecast_tmpf") - F.col("tmpf_observed")), 6)
    return _fit_and_predict(pairs, cutoff).select(
        *PAIR_KEY,
        (abs_error >= BUST_THRESHOLD_F).alias("is_bust"),
        _round_for_determinism(p_too_warm + p_too_cold).alias("bust_probability"),
    )
