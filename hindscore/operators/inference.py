"""Statistical inference on daily scores: confidence intervals and adjustment for date effects."""

import json
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import NEXT_DAY_BUCKET, UNIT_ERROR_MAE_THRESHOLD
from hindscore.functions.metrics import weighted_mean
from hindscore.operators.reports import source_totals
from hindscore.schemas import SERIES_KEY
from hindscore.session import materialize

MIN_BOOTSTRAP_DAYS = 5
RESAMPLES = 2000

# Ridge penalty that shrinks date effects towards zero and makes the solution unique.
DATE_PENALTY = 0.1

# The fit has converged when no date effect would change by more than this many degrees.
FIT_TOLERANCE = 1e-12


def _make_gap_interval_fn(resamples: int, seed: int) -> Callable[[Column], Column]:
    """Build a pandas UDF that maps a zone's flattened daily totals (four per day) to a 95% confidence interval."""

    @F.pandas_udf("array<double>")
    def bootstrap_interval(zone_totals: pd.Series) -> pd.Series:
        intervals = [None] * len(zone_totals)
        # Samples depend only on the seed and the number of days, so they are deterministic across runs
        # and batches, and resampling a zone takes a single matrix multiplication.
        for n_days, indices in zone_totals.groupby(
            zone_totals.map(len).to_numpy() // 4
        ).indices.items():
            sample_counts = np.random.default_rng([seed, n_days]).multinomial(
                n_days, [1 / n_days] * n_days, resamples
            )
            sample_counts = sample_counts.astype(float)
            for index in indices:
                public_n, vendor_n, public_error, vendor_error = (
                    sample_counts @ zone_totals.iat[index].reshape(-1, 4)
                ).T
                gaps = public_error / public_n - vendor_error / vendor_n
                intervals[index] = np.quantile(
                    gaps, [0.025, 0.975], method="inverted_cdf"
                )
        return pd.Series(intervals)

    return bootstrap_interval


def bootstrap_mae_gap(
    scores: DataFrame,
    bucket: str = NEXT_DAY_BUCKET,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute public minus vendor MAE per zone, with a 95% bootstrap interval over dates both sources cover."""
    totals = F.array("public_n", "vendor_n", "public_error", "vendor_error")
    difference = F.sum("public_error") / F.sum("public_n") - F.sum(
        "vendor_error"
    ) / F.sum("vendor_n")
    return (
        scores.where(F.col("bucket") == bucket)
        .groupBy("zone", "asos_date")
        .agg(*source_totals())
        .where(F.least("public_n", "vendor_n") > 0)
        .groupBy("zone")
        .agg(
            F.count("*").alias("days"),
            difference.alias("difference"),
            F.sort_array(
                F.collect_list(F.struct("asos_date", totals.alias("totals")))
            ).alias("daily"),
        )
        .where(F.col("days") >= MIN_BOOTSTRAP_DAYS)
        .withColumn(
            "interval",
            _make_gap_interval_fn(resamples, seed)(F.flatten("daily.totals")),
        )
        .withColumns({"ci_low": F.col("interval")[0], "ci_high": F.col("interval")[1]})
        .drop("daily", "interval")
    )


class _DateGrid:
    """Converts values keyed by bucket and date between Spark and a small NumPy matrix."""

    def __init__(self, buckets: list[str], start_date: date, end_date: date):
        self._buckets, self._first = buckets, start_date
        self._shape = (len(buckets), (end_date - start_date).days + 1)

    def matrix(self, rows: list, name: str) -> np.ndarray:
        values = np.zeros(self._shape)
        for row in rows:
            values[
                self._buckets.index(row.bucket), (row.asos_date - self._first).days
            ] = row[name]
        return values

    def series_mean(self, values: np.ndarray) -> Column:
        """Return the mean of ``values`` over a series' days, weighted by pair count."""
        values_json = json.dumps(dict(zip(self._buckets, values.tolist())))
        bucket_values = F.from_json(F.lit(values_json), "map<string, array<double>>")[
            F.col("bucket")
        ]

        def accumulate(acc: Column, day: Column) -> Column:
            return (
                acc
                + day["n"]
                * bucket_values[F.datediff(day["asos_date"], F.lit(self._first))]
            )

        return F.aggregate("days", F.lit(0.0), accumulate) / F.col("total_obs")


def _sum_by_date(series: DataFrame, **values: Column) -> list:
    """Collect pair-weighted sums per bucket and date. The result is bounded by the date range, not the zone count."""
    sums = [F.sum(F.col("n") * value).alias(name) for name, value in values.items()]
    return (
        series.select("*", F.inline("days"))
        .groupBy("bucket", "asos_date")
        .agg(*sums)
        .collect()
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for each matrix row, using ``weights`` as a diagonal preconditioner."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
        )

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=1, keepdims=True)

    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = safe_divide(residual, weights)
    while np.abs(preconditioned).max() > FIT_TOLERANCE:
        squared_norm = dot(residual, preconditioned)
        product = matvec(direction)
        step = safe_divide(squared_norm, dot(direction, product))
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = safe_divide(residual, weights)
        direction = (
            preconditioned
            + safe_divide(dot(residual, preconditioned), squared_norm) * direction
        )
    return solution


def compute_date_adjusted_mae(scores: DataFrame) -> DataFrame:
    """Compute MAE per zone, source and bucket, adjusted for each date's forecast difficulty.

    Within a bucket, daily MAE is modelled as a series baseline plus a date effect. Given the effects,
    each baseline is a weighted mean, so only the effects are solved for. Each solver iteration is one
    pass over the series, and the penalty keeps the iteration count low regardless of data size.
    """
    series = materialize(
        scores.where(F.col("mae") < UNIT_ERROR_MAE_THRESHOLD)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n").alias("total_obs"),
            weighted_mean("mae").alias("weighted_mae"),
            F.collect_list(F.struct("asos_date", "n", "mae")).alias("days"),
        )
    )
    date_totals = _sum_by_date(
        series, pairs=F.lit(1), excess=F.col("mae") - F.col("weighted_mae")
    )
    if not date_totals:
        return series.withColumn("adjusted_mae", F.col("weighted_mae")).drop("days")
    dates = [row.asos_date for row in date_totals]
    grid = _DateGrid(
        sorted({row.bucket for row in date_totals}), min(dates), max(dates)
    )
    pair_counts = grid.matrix(date_totals, "pairs")

    def matvec(effects: np.ndarray) -> np.ndarray:
        absorbed = _sum_by_date(
            series.withColumn("mean", grid.series_mean(effects)), absorbed=F.col("mean")
        )
        return (1 + DATE_PENALTY) * pair_counts * effects - grid.matrix(
            absorbed, "absorbed"
        )

    effects = _solve_conjugate_gradient(
        matvec, grid.matrix(date_totals, "excess"), pair_counts
    )
    return series.withColumn(
        "adjusted_mae", F.col("weighted_mae") - grid.series_mean(effects)
    ).drop("days")
