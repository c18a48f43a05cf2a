"""Lead-time buckets, error metrics and the rules for comparing them."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from hindscore.config import (
    BUCKET_EDGES,
    MIN_PAIRS_CONCLUSIVE,
    PUBLIC,
    MIN_PAIRS_RELIABLE,
    TIE_TOLERANCE,
    MIN_PAIRS_USABLE,
    VENDOR,
)
from hindscore.functions.reuse import as_column, built_once


def bucket_ranges(edges: Sequence[float]) -> dict[str, tuple[float, float]]:
    """Map the label of each bucket defined by ``edges`` to its lead-time range in hours."""
    ranges = list(pairwise(edges))
    if not ranges or any(low >= high for low, high in ranges):
        raise ValueError(
            f"bucket edges must be two or more rising numbers, not {list(edges)}"
        )
    return {f"{low:g}-{high:g}h": (low, high) for low, high in ranges}


def resolve_bucket(edges: Sequence[float], label: str | None = None) -> str:
    """Return ``label``, defaulting to the bucket containing hour 24. Raise ``ValueError`` if no such bucket exists."""
    ranges = bucket_ranges(edges)
    label = label or next(
        (name for name, (low, high) in ranges.items() if low <= 24 < high), None
    )
    if label not in ranges:
        raise ValueError(f"choose a bucket that the scores have: {', '.join(ranges)}")
    return label


@built_once
def leadtime_bucket(
    leadtime_h: Column | str, edges: Sequence[float] = BUCKET_EDGES
) -> Column:
    """Label a lead time with its ``[low, high)`` bucket, such as ``6-24h``, or null if out of range."""
    ranges = bucket_ranges(edges)
    leadtime_h = as_column(leadtime_h)
    label = F.when(leadtime_h < edges[0], F.lit(None).cast("string"))
    for name, (_, high) in ranges.items():
        label = label.when(leadtime_h < high, name)
    return label


@built_once
def error_metrics() -> list[Column]:
    """Return the aggregate expressions that score a group of forecast-observation pairs."""
    error = F.col("error")
    return [
        F.count("*").alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.max("abs_error").alias("max_abs_error"),
    ]


def weighted_mean(metric: str) -> Column:
    """Average daily means weighted by ``n``, giving the mean over all underlying pairs."""
    return F.try_divide(F.sum(F.col(metric) * F.col("n")), F.sum("n"))


def sample_tier(pairs: Column) -> Column:
    """Classify a score's reliability by its sample size."""
    return (
        F.when(pairs >= MIN_PAIRS_CONCLUSIVE, "decisive")
        .when(pairs >= MIN_PAIRS_RELIABLE, "solid")
        .when(pairs >= MIN_PAIRS_USABLE, "usable")
        .otherwise("insufficient")
    )


def better_source(public_mae: Column, vendor_mae: Column) -> Column:
    """Return the source with the lower MAE, or ``tie``."""
    return (
        F.when(F.abs(public_mae - vendor_mae) < TIE_TOLERANCE, "tie")
        .when(public_mae < vendor_mae, PUBLIC)
        .when(vendor_mae < public_mae, VENDOR)
    )
