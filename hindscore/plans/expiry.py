"""Reclaim storage used by unreferenced data. Expiry never runs automatically.

The library only deletes data written by the current application, which covers a long-running stream
or a job that rewrites its own stores. Folders from earlier runs are reported as ``expirable`` for the
storage system's retention tools to remove. ``plans.publish`` creates a copy that excludes them.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from hindscore.schemas import DATE, LONG, STRING, columns
from hindscore.sources.folder import Folder, VersionLog
from hindscore.sources.warehouse import STORE_LAYOUTS, Warehouse

log = logging.getLogger(__name__)

REMOVED, EXPIRABLE = "removed", "expirable"

REPORT_SCHEMA = columns(
    store=STRING, data_date=DATE, folder=STRING, n_bytes=LONG, outcome=STRING
)


def _find_unreferenced_folders(
    warehouse: Warehouse, exports: Sequence[str], cutoff: datetime
) -> Iterator[tuple]:
    """Yield (store, date, parent, folder, last commit time) for folders no version has referenced since ``cutoff``.

    The commit time is read before listing, so a write that finishes concurrently is newer and is not expired.
    """
    for name in STORE_LAYOUTS:
        store = warehouse.store(name)
        published_at = store.versions.last_published()
        manifests = [
            version["writes"] for version in store.versions.current_since(cutoff)
        ]
        for child, (day, write_id) in store.folders_on_disk().items():
            if not any(write_id in manifest.get(day, ()) for manifest in manifests):
                yield name, date.fromisoformat(day), store.folder, child, published_at
    for path in exports:
        parent, versions = Folder(warehouse.spark, path), VersionLog(
            warehouse.spark, path
        )
        published_at = versions.last_published()
        referenced_builds = {
            build
            for version in versions.current_since(cutoff)
            for build in version.values()
        }
        for child in sorted(
            set(parent.unique_subfolders("build=")) - referenced_builds
        ):
            yield parent.path, None, parent, child, published_at


def expire_unused_folders(
    warehouse: Warehouse,
    retention: timedelta,
    dry_run: bool = False,
    exports: Sequence[str] = (),
) -> DataFrame:
    """Delete data folders, and old builds under ``exports``, that have been unreferenced for ``retention``.

    The retention period should exceed the longest-running read. Adopted tables, unmanaged files and writes that may
    be in progress are never deleted. Versions are not modified, so an interruption loses no data. A rerun in the
    same application finishes the cleanup; a new application reports the remaining folders as ``expirable``.
    Returns each eligible folder with its size and ``outcome``. A dry run deletes nothing.
    """
    if retention < timedelta(0):
        raise ValueError("the retention period must not be negative")
    cutoff, report = datetime.now(UTC) - retention, []
    for store, day, parent, child, published_at in _find_unreferenced_folders(
        warehouse, exports, cutoff
    ):
        files, claimed_at = parent.files(child), parent.claimed_at(child)
        may_be_in_progress = published_at is None or (
            claimed_at and claimed_at > published_at
        )
        if may_be_in_progress or any(
            file.modified > min(cutoff, published_at) for file in files
        ):
            continue
        should_delete = claimed_at and not dry_run
        if should_delete:
            parent.release(child)
        if files:
            n_bytes = sum(file.n_bytes for file in files)
            report.append(
                (
                    store,
                    day,
                    f"{parent.path}/{child}",
                    n_bytes,
                    REMOVED if should_delete else EXPIRABLE,
                )
            )
    removed_sizes = [row[3] for row in report if row[4] == REMOVED]
    log.info(
        "removed %d of %d expirable folders, %d bytes",
        len(removed_sizes),
        len(report),
        sum(removed_sizes),
    )
    return warehouse.spark.createDataFrame(report, REPORT_SCHEMA)
