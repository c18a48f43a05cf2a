"""Simple calibration models, trained on earlier forecasts and evaluated on later ones.

Training uses valid times before a cutoff and evaluation uses snapshots at or after it. This prevents
data leakage: no holdout forecast is corrected with observations made after it was issued.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import SNAPSHOT_DAYS_BEFORE, TIE_TOLERANCE, MIN_PAIRS_USABLE
from hindscore.functions.times import timestamp_literal, utc_date
from hindscore.operators.scoring import filter_bucketed, compute_daily_bucket_scores
from hindscore.schemas import SCORE_KEY, SERIES_KEY
from hindscore.session import materialize

# Smoothing factor: the weight of each new day in the exponential moving average of bias.
DAILY_WEIGHT = 0.2

DEFAULT_LINEAR_FIT = {"fitted": False, "intercept": 0.0, "slope": 1.0}
DEFAULT_BLEND = {"public_weight": 0.5}


def get_training_rows(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the forecast-observation pairs with a valid time before the cutoff."""
    return pairs.filter(F.col("valid_ts_utc") < timestamp_literal(cutoff))


def get_holdout_rows(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the forecast-observation pairs whose forecast was issued at or after the cutoff."""
    return pairs.filter(F.col("snapshot_ts_utc") >= timestamp_literal(cutoff))


def _evaluate_fits(
    fits: DataFrame,
    holdout: DataFrame,
    keys: list[str],
    default_params: dict,
    **predictions: Column
) -> DataFrame:
    """Return each group's fitted parameters (or ``default_params``) with the holdout MAE of each prediction."""
    fits = materialize(fits)
    mae_exprs = [
        F.avg(F.abs(value - F.col("tmpf_observed"))).alias(name)
        for name, value in predictions.items()
    ]
    holdout_metrics = (
        holdout.join(fits, keys, "left")
        .fillna(default_params)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_test"), *mae_exprs)
    )
    return (
        fits.join(holdout_metrics, keys, "full")
        .fillna({"n_train": 0, "n_test": 0, **default_params})
        .select(*keys, "n_train", "n_test", *default_params, *predictions)
    )


def fit_linear_calibration(pairs: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit and evaluate a least-squares regression of observations on forecasts per zone, source and bucket."""
    pairs = filter_bucketed(pairs)
    forecast = F.col("forecast_tmpf")
    can_fit = (F.count("*") >= MIN_PAIRS_USABLE) & (F.min(forecast) < F.max(forecast))
    fits = (
        get_training_rows(pairs, cutoff)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_train"),
            can_fit.alias("fitted"),
            F.when(can_fit, F.regr_intercept("tmpf_observed", forecast)).alias(
                "intercept"
            ),
            F.when(can_fit, F.regr_slope("tmpf_observed", forecast)).alias("slope"),
        )
    )
    return _evaluate_fits(
        fits,
        get_holdout_rows(pairs, cutoff),
        SERIES_KEY,
        DEFAULT_LINEAR_FIT,
        raw_mae=forecast,
        calibrated_mae=F.col("intercept") + F.col("slope") * forecast,
    )


def fit_source_blend(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit and evaluate a least-squares blend of the public and vendor forecasts per zone."""
    public = F.col("public_tmpf")
    vendor = F.col("vendor_tmpf")
    weight = F.col("public_weight")
    diff = public - vendor
    unclipped_weight = F.try_divide(
        F.sum(diff * (F.col("tmpf_observed") - vendor)), F.sum(diff * diff)
    )
    can_fit = (F.count("*") >= MIN_PAIRS_USABLE) & (F.max(F.abs(diff)) > TIE_TOLERANCE)
    fits = (
        get_training_rows(matches, cutoff)
        .groupBy("zone")
        .agg(
            F.count("*").alias("n_train"),
            F.when(
                can_fit, F.greatest(F.lit(0.0), F.least(F.lit(1.0), unclipped_weight))
            ).alias("public_weight"),
        )
    )
    return _evaluate_fits(
        fits,
        get_holdout_rows(matches, cutoff),
        ["zone"],
        DEFAULT_BLEND,
        public_mae=public,
        vendor_mae=vendor,
        blend_mae=weight * public + (1 - weight) * vendor,
    )


def with_running_bias(scores: DataFrame, weight: float = DAILY_WEIGHT) -> DataFrame:
    """Add the series' exponential moving average of bias before and after each score, and ``previous_date``."""

    def append_estimate(estimates: Column, day: Column) -> Column:
        return F.array_append(
            estimates, (1 - weight) * F.element_at(estimates, -1) + weight * day["bias"]
        )

    index = F.col("index")
    return (
        scores.groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("asos_date", "n", "mae", "bias"))
            ).alias("days")
        )
        .withColumn("dates", F.col("days.asos_date"))
        .withColumn(
            "estimates", F.aggregate("days", F.array(F.lit(0.0)), append_estimate)
        )
        .select(
            *SERIES_KEY,
            "dates",
            "estimates",
            F.posexplode("days").alias("index", "day"),
        )
        .select(
            *SERIES_KEY,
            "day.*",
            F.get("dates", index - 1).alias("previous_date"),
            F.get("estimates", index).alias("estimate_before"),
            F.get("estimates", index + 1).alias("estimate_after"),
        )
    )


def evaluate_decaying_bias_correction(
    pairs: DataFrame, weight: float = DAILY_WEIGHT
) -> DataFrame:
    """Return daily scores with their MAE after subtracting the bias estimated before each snapshot date."""
    dated_pairs = filter_bucketed(pairs).withColumn(
        "snapshot_date", utc_date("snapshot_ts_utc")
    )
    # Materializing the errors takes a few bytes per row, far cheaper than repeating the ground truth join.
    errors = materialize(dated_pairs.select(*SCORE_KEY, "snapshot_date", "error"))
    estimates = materialize(
        with_running_bias(
            compute_daily_bucket_scores(errors.withColumn("abs_error", F.abs("error"))),
            weight,
        )
    )
    # A date's prior estimate applies to snapshots taken after the previous scored date. Exploding
    # that date range turns the as-of lookup into an equi-join.
    start_date = F.greatest(
        F.date_add("previous_date", 1), F.date_sub("asos_date", SNAPSHOT_DAYS_BEFORE)
    )
    corrections = estimates.select(
        *SERIES_KEY,
        F.explode(F.sequence(start_date, F.col("asos_date"))).alias("snapshot_date"),
        "estimate_before",
    )
    corrected_scores = (
        errors.join(corrections, [*SERIES_KEY, "snapshot_date"])
        .groupBy(*SCORE_KEY)
        .agg(
            F.avg(F.abs(F.col("error") - F.col("estimate_before"))).alias(
                "corrected_mae"
            )
        )
    )
    return estimates.join(corrected_scores, SCORE_KEY).select(
        *SCORE_KEY, "n", "mae", "estimate_after", "corrected_mae"
    )
