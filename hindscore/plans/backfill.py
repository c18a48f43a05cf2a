"""Backfill a date range: build missing truth, then score every date."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.config import (
    SNAPSHOT_DAYS_AFTER,
    SNAPSHOT_DAYS_BEFORE,
    VENDOR_DAYS_AHEAD,
)
from hindscore.functions.times import is_in_dates, date_range, utc_date
from hindscore.operators.frames import create_date_range
from hindscore.operators.history import get_snapshots
from hindscore.operators.scoring import (
    capture_dates_for,
    compute_date_totals,
    snapshot_dates_for,
)
from hindscore.plans.scoring import MISSING_TRUTH, NO_OVERLAP, SCORED, score_dates
from hindscore.plans.truth import build_truth
from hindscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NOT_SCORED = "not_scored"


@dataclass(frozen=True)
class BackfillResult:
    """A ``report`` with one row per date, and the dates still missing truth after the run."""

    report: DataFrame
    failed_dates: list[date]


def _count_by_offset_date(
    df: DataFrame, date_col: Column, offsets: Iterable[int], output_col: str
) -> DataFrame:
    """Count rows per ``asos_date``, where each row counts towards ``date_col`` plus each offset in days."""
    return (
        df.groupBy(date_col.alias("day"))
        .count()
        .withColumn("offset", F.explode(F.lit(list(offsets))))
        .groupBy(F.date_add("day", "offset").alias("asos_date"))
        .agg(F.sum("count").alias(output_col))
    )


def plan_backfill(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Report missing truth and available forecast counts for each date in the range, without writing anything."""
    dates = date_range(first, last)
    truth_counts = (
        warehouse.truth.read(dates)
        .groupBy("asos_date")
        .agg(F.count_distinct("zone").alias("truth_zones"))
    )
    snapshot_counts = _count_by_offset_date(
        get_snapshots(warehouse.history.read(snapshot_dates_for(dates))),
        utc_date("snapshot_ts_utc"),
        range(-SNAPSHOT_DAYS_AFTER, SNAPSHOT_DAYS_BEFORE + 1),
        "public_snapshots",
    )
    capture_counts = _count_by_offset_date(
        warehouse.captured_days(capture_dates_for(dates)),
        F.col("capture_date"),
        range(VENDOR_DAYS_AHEAD + 1),
        "vendor_captures",
    )
    return (
        create_date_range(warehouse.spark, first, last, "asos_date")
        .join(truth_counts, "asos_date", "left")
        .withColumn("needs_truth", F.isnull("truth_zones"))
        .join(snapshot_counts, "asos_date", "left")
        .join(capture_counts, "asos_date", "left")
        .fillna(0)
    )


def backfill(
    warehouse: Warehouse,
    zones: DataFrame,
    station_files: DataFrame,
    first: date,
    last: date,
    *,
    dry_run: bool = False,
    truth_only: bool = False,
) -> BackfillResult:
    """Build truth for dates in the range that have none, then score every date that has truth.

    Existing truth is kept even if incomplete, so a restart resumes where the last run stopped. A date that
    gets no truth does not fail the others. ``dry_run`` returns the ``plan_backfill`` report without writing.
    """
    dates = date_range(first, last)
    if dry_run:
        return BackfillResult(plan_backfill(warehouse, first, last), failed_dates=[])

    existing_dates = warehouse.truth.dates(dates)
    missing_dates = set(dates).difference(existing_dates)
    built_dates = (
        build_truth(station_files, zones, warehouse, missing_dates).dates
        if missing_dates
        else []
    )
    failed_dates = sorted(missing_dates.difference(built_dates))
    log.info(
        "truth kept for %d dates, built for %d and missing for %d",
        len(existing_dates),
        len(built_dates),
        len(failed_dates),
    )
    if failed_dates:
        log.info("dates without truth: %s", ", ".join(map(str, failed_dates)))
    scoring_result = score_dates(
        warehouse, zones, [] if truth_only else [*existing_dates, *built_dates]
    )

    date_col = "asos_date"
    action = (
        F.when(is_in_dates(date_col, existing_dates), "kept")
        .when(is_in_dates(date_col, built_dates), "built")
        .otherwise("failed")
    )
    status = (
        F.when(action == "failed", MISSING_TRUTH)
        .when(F.isnull("detail_rows"), NOT_SCORED if truth_only else NO_OVERLAP)
        .otherwise(SCORED)
    )
    count_cols = ["truth_rows", "detail_rows", "bucket_rows"]
    truth_counts = (
        warehouse.truth.read(dates)
        .groupBy(date_col)
        .agg(F.count("tmpf_observed").alias("truth_rows"))
    )
    report = (
        create_date_range(warehouse.spark, first, last, "asos_date")
        .join(truth_counts, "asos_date", "left")
        .join(compute_date_totals(scoring_result.groups), "asos_date", "left")
        .select(
            date_col,
            action.alias("truth_action"),
            status.alias("status"),
            *count_cols,
            "mae",
        )
        .fillna(0, count_cols)
    )
    return BackfillResult(report, failed_dates)
