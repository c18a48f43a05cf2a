"""Jobs that build hourly ground truth from the station archive and the live feed, and merge the two."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from hindscore.functions.times import is_in_dates, utc_date
from hindscore.operators import stations, truth
from hindscore.operators.frames import count_by
from hindscore.session import cached, run_concurrently
from hindscore.sources.buckets import scope_of
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TruthResult:
    """The overwritten dates, their stored rows, and successful and failed zone counts per requested date."""

    dates: list[date]
    rows: DataFrame
    outcomes: list[Row]

    @property
    def failed(self) -> bool:
        """Whether no truth was written or any zone's station had no valid file."""
        return not self.dates or any(outcome.zones_failed for outcome in self.outcomes)


@dataclass(frozen=True)
class ReconciliationResult:
    """The merged truth as stored, with hour counts by origin and the mean absolute difference per date."""

    rows: DataFrame
    by_date: list[Row]


def scan_readings(files: DataFrame) -> DataFrame:
    """Parse readings from the latest valid file per station and date, logging counts of rejected files and lines."""
    log.info(
        "unusable files and dropped lines: %s",
        count_by(stations.find_scan_problems(files), "problem"),
    )
    return stations.parse_archive_readings(stations.get_latest_valid_files(files))


def build_truth(
    files: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
) -> TruthResult:
    """Overwrite the truth for each date with at least one valid station file, optionally limited to ``dates``.

    Each date partition is fully overwritten, so old and new rows never mix. A date on which every fetch
    failed is left unchanged. Invalid files are quarantined and do not block other stations.
    """
    if dates is not None:
        files = files.filter(is_in_dates("obs_date", dates))
    write_result, _, outcomes = run_concurrently(
        warehouse.spark,
        lambda: warehouse.truth.replace_dates(truth.build_archive_truth(files, zones)),
        lambda: warehouse.store("quarantine/station_files").upsert(
            stations.find_invalid_files(files)
        ),
        lambda: sorted(truth.summarize_fetch_outcomes(files, zones).collect()),
    )
    for outcome in outcomes:
        log.info("truth for %s: %d zones ok, %d failed", *outcome)
    return TruthResult(write_result.dates, write_result.rows, outcomes)


def merge_live_readings(
    observations: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    batch: MicroBatch | None = None,
) -> None:
    """Merge new live observations into ``warehouse.live_truth``, with all 24 hours of each observed date.

    Stored hours are ranked together with the new readings, so late-arriving data can correct them.
    As in the archive, a reading only matches hours on its own UTC date. The archive truth store is never
    modified. Resubmitted readings are counted again unless ``batch`` identifies a replay.
    """
    station_hours = warehouse.store("live/station_hours")
    date_col = utc_date("reading_ts")
    with cached(stations.parse_live_readings(observations)) as readings:
        scope = scope_of(readings, date_col, "icao")
        affected_keys = truth.get_station_days(readings)
        candidates = (
            truth.build_hour_candidates(readings, within_date=date_col)
            .unionByName(truth.build_placeholder_hours(affected_keys))
            .unionByName(station_hours.read(scope).drop("obs_date"))
        )
        station_hours.replace_scope(
            truth.select_nearest_per_hour(candidates), scope, batch=batch
        )
        updated_hours = station_hours.read(scope).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        warehouse.live_truth.upsert(
            truth.map_stations_to_zones(updated_hours, zones, truth.LIVE_LABEL)
        )


def reconcile_live_truth(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> ReconciliationResult:
    """Fill gaps in archive truth from live truth and store the result, optionally limited to ``dates``.

    Neither input is modified, so their arrival order does not matter, and a backfill still fetches
    the archive for a date that has only live truth.
    """
    merged = truth.merge_truth(
        warehouse.truth.read(dates), warehouse.live_truth.read(dates)
    )
    stored_truth = (
        warehouse.store("live/combined_truth")
        .replace_dates(merged)
        .rows.select(*merged.columns)
    )
    daily_summaries = sorted(truth.summarize_origins_by_date(stored_truth).collect())
    for summary in daily_summaries:
        log.info(
            "truth for %s: %d hours from the archive, %d live, %d empty; mean difference %s",
            *summary
        )
    return ReconciliationResult(stored_truth, daily_summaries)
