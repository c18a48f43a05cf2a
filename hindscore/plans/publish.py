"""Copy a warehouse's current data to a new location so that the original and its obsolete files can be deleted.

Scheduled runs only add files and cannot delete those written by earlier runs. Copying reclaims that space
in one easily verified step: the copy is self-contained, has no replaced or retired rows, and each of its
stores can be read as a plain Parquet directory until a job next writes to it.
"""

import logging
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from hindscore.session import run_concurrently
from hindscore.sources.folder import Folder
from hindscore.sources.layouts import SUMMARY_LAYOUTS
from hindscore.sources.store import Version
from hindscore.sources.tables import read_table
from hindscore.sources.warehouse import (
    COPY_BEGUN_FILE,
    COPY_DONE_FILE,
    STORE_LAYOUTS,
    STREAMS_FOLDER,
    Warehouse,
)

log = logging.getLogger(__name__)


class CopyResult(NamedTuple):
    """A store's current row count and its total size in the source (including adopted files) and in the copy."""

    store: str
    n_rows: int
    source_bytes: int
    copy_bytes: int


def _versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the version number of each existing store and adopted table, excluding summaries."""
    versions = {
        name: warehouse.store(name).versions.latest()[0]
        for name in STORE_LAYOUTS
        if name not in SUMMARY_LAYOUTS
    }
    return dict.fromkeys(warehouse.adopted_paths, 0) | {
        name: version for name, version in versions.items() if version
    }


def _copy_store(
    source: Warehouse, copy: Warehouse, name: str
) -> tuple[DataFrame, DataFrame]:
    """Copy a store's current rows and micro-batch progress. Return the source and copied DataFrames."""
    source_store = source.store(name)
    target_store = copy.store(name)
    version = Version(**source_store.versions.latest()[1])
    source_df = source_store.read()
    target_store.versions.publish(
        0, asdict(Version(batches=version.batches, checkpoints=version.checkpoints))
    )
    return source_df, target_store.append(target_store.in_place(source_df)).rows


def _copy_table(
    source: Warehouse, copy: Warehouse, name: str
) -> tuple[DataFrame, DataFrame]:
    """Copy an adopted table that does not seed a store. Return the source and copied DataFrames."""
    source_df = read_table(source.spark, name, source.adopted_paths[name])
    target_path = f"{copy.root}/{name}"
    source_df.write.parquet(target_path)
    return source_df, read_table(source.spark, name, target_path)


def _copy(source: Warehouse, copy: Warehouse, name: str) -> CopyResult:
    copy_fn = _copy_store if name in STORE_LAYOUTS else _copy_table
    n_current, n_copied = (df.count() for df in copy_fn(source, copy, name))
    if n_copied != n_current:
        raise RuntimeError(
            f"{name} has {n_current} current rows, but its copy has {n_copied}"
        )
    source_paths = filter(
        None, [f"{source.root}/{name}", source.adopted_paths.get(name)]
    )
    source_bytes = sum(Folder(source.spark, path).size() for path in source_paths)
    result = CopyResult(
        name, n_copied, source_bytes, Folder(source.spark, f"{copy.root}/{name}").size()
    )
    log.info("copied %s: %d rows, from %d bytes to %d", *result)
    return result


def publish_warehouse(source: Warehouse, target_path: str) -> list[CopyResult]:
    """Copy the stores, adopted tables, settings and streaming progress of ``source`` to ``target_path``.

    The source is not modified. Raises ``ValueError`` if it has no data, or if the target is inside it or is not
    empty. The copy cannot be opened as a warehouse until every store's row count matches the source and the
    source is verified not to have changed during the copy, so stop its jobs first. After an interruption or
    failure, publish to a different, new path.
    """
    source_dir = Folder(source.spark, source.root)
    target_dir = Folder(source.spark, target_path)
    initial_versions = _versions(source)
    if not initial_versions:
        raise ValueError(f"{source.root} holds no warehouse")
    if source_dir.holds(target_dir):
        raise ValueError(f"{target_path} lies within the warehouse to be copied")
    if not target_dir.is_empty():
        raise ValueError(f"{target_path} is not empty")
    copy = Warehouse(source.spark, target_path)
    target_dir.publish_json(COPY_BEGUN_FILE, {"source": source_dir.uri})
    source_dir.copy_to(STREAMS_FOLDER, target_dir)
    copy.bucket_edges = source.bucket_edges
    report = sorted(
        run_concurrently(
            source.spark,
            *(partial(_copy, source, copy, name) for name in initial_versions),
        )
    )
    for source_summary, target_summary in zip(source.summaries, copy.summaries):
        if source_summary.store.dates():
            target_summary.refresh()
    if _versions(source) != initial_versions:
        raise RuntimeError(f"a job wrote to {source.root} while it was being copied")
    target_dir.publish_json(
        COPY_DONE_FILE,
        {"tables": sorted(initial_versions.keys() - STORE_LAYOUTS.keys())},
    )
    return report
