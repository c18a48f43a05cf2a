"""Maintenance jobs for the zone table and the snapshot history."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.operators.frames import (
    semi_join,
    count_by,
    collect_distinct_dates,
    lookup_join,
)
from hindscore.operators.history import get_snapshots
from hindscore.operators.zones import as_locations, get_zone_statuses
from hindscore.schemas import SNAPSHOT_KEY
from hindscore.session import materialize
from hindscore.sources.store import WriteResult
from hindscore.sources.warehouse import STORE_LAYOUTS, Warehouse

log = logging.getLogger(__name__)


def check_zones(lines: DataFrame) -> DataFrame:
    """Return every zone table line with its status, and log counts by status, including rejection reasons."""
    statuses = get_zone_statuses(lines)
    log.info("zone lines by status: %s", count_by(statuses, "status"))
    return statuses


def import_history(history: DataFrame, warehouse: Warehouse) -> WriteResult:
    """Append the snapshots in ``history`` that are not already stored."""
    existing_snapshots = get_snapshots(warehouse.history.read())
    write_result = warehouse.history.append(
        lookup_join(history, existing_snapshots, SNAPSHOT_KEY, "left_anti")
    )
    log.info("imported snapshots of %d dates", len(write_result.dates))
    return write_result


def retire_zones(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Delete locations that are not active zones from the history, leaving truth and scores unchanged.

    Only date partitions containing such locations are rewritten. Returns row counts before and after
    for each location and date.
    """
    key_cols = ["location_name", "snapshot_date"]
    history = warehouse.history
    active_locations = as_locations(zones)
    counts_before = materialize(
        history.read().groupBy(*key_cols).agg(F.count("*").alias("rows_before"))
    )
    dates = collect_distinct_dates(
        counts_before.join(active_locations, "location_name", "left_anti"),
        "snapshot_date",
    )
    if dates:
        active_rows = history.in_place(semi_join(history.read(dates), active_locations))
        history.replace_dates(active_rows, also_clear=dates)
    log.info("retired locations were taken out of %d dates", len(dates))
    counts_after = (
        history.read().groupBy(*key_cols).agg(F.count("*").alias("rows_after"))
    )
    return (
        counts_before.join(counts_after, key_cols, "left")
        .withColumn("removed", F.isnull("rows_after"))
        .fillna(0)
    )


def compact_history(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate the history, or only ``dates``, and compact it into a few files sorted by location.

    Returns each date's original row count and its row, snapshot, location and file counts after compaction.
    """
    history = warehouse.history.read(dates)
    write_result = warehouse.history.replace_dates(warehouse.history.compacted(history))
    log.info("compacted %d dates", len(write_result.dates))
    counts_after = (
        write_result.rows.withColumn("file", F.input_file_name())
        .groupBy("snapshot_date", *SNAPSHOT_KEY, "file")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias("rows_after"),
            F.count_distinct(*SNAPSHOT_KEY).alias("n_snapshots"),
            F.count_distinct("location_name").alias("n_locations"),
            F.count_distinct("file").alias("n_files"),
        )
    )
    return (
        history.groupBy("snapshot_date")
        .agg(F.count("*").alias("rows_before"))
        .join(counts_after, "snapshot_date")
    )


def drop_hidden_rows(warehouse: Warehouse) -> None:
    """Rewrite every partially overwritten date partition so that its old folders can expire."""
    for name in STORE_LAYOUTS:
        if dates := warehouse.store(name).drop_hidden_rows():
            log.info("rewrote %d dates of %s", len(dates), name)


def refresh_summaries(warehouse: Warehouse) -> None:
    """Incrementally refresh the history and capture summaries that later jobs use for data skipping."""
    for summary in warehouse.summaries:
        if dates := summary.refresh():
            log.info(
                "summarised %d dates of %s", len(dates), summary.source.folder.path
            )
