"""Small summary tables that let jobs prune their reads of a large store.

A summary is partitioned by the same dates and buckets as its source and records the source version it was
built from. Changes since then are found by diffing the two version files. Reads recompute the stale buckets
from the source, so results are correct even if the summary is out of date or has never been refreshed.
Refreshing is only an optimization for later reads, so jobs need not coordinate it with their own writes.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hindscore.sources.buckets import ALL_BUCKETS_MASK, Scope, in_buckets
from hindscore.sources.store import ADOPTED, MicroBatch, DatePartitionedStore, Version

# Stream name under which a summary records source version numbers as micro-batch IDs.
SOURCE = "source"


def _get_visible_buckets(version: Version, day: str) -> dict[str, int]:
    """Return the mask of buckets that each write, and the adopted table, contributes to a date."""
    names = [
        *version.writes.get(day, ()),
        *([] if day in version.replaced_dates else [ADOPTED]),
    ]
    return {name: version.buckets(day, name) for name in names}


def diff_versions(before: Version, after: Version) -> Scope:
    """Return, per date, the buckets whose backing folders differ between two versions."""
    changed = {}
    for day in {
        day
        for version in (before, after)
        for day in (*version.writes, *version.visible, *version.replaced_dates)
    }:
        old = _get_visible_buckets(before, day)
        new = _get_visible_buckets(after, day)
        for name in old | new:
            changed[day] = changed.get(day, 0) | (old.get(name, 0) ^ new.get(name, 0))
    return {
        date.fromisoformat(day): buckets for day, buckets in changed.items() if buckets
    }


@dataclass(frozen=True)
class MaterializedSummary:
    """The result of applying ``derive`` to ``source``, materialized in ``store``.

    ``derive`` must process each date and key independently.
    """

    source: DatePartitionedStore
    store: DatePartitionedStore
    derive: Callable[[DataFrame], DataFrame]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the up-to-date summary for ``dates`` (default: all) without writing anything."""
        fresh_df, stale_scope = self.split(dates)
        if not stale_scope:
            return fresh_df
        return fresh_df.unionByName(
            self.store.layout.conform(self.derive(self.source.read(stale_scope)))
        )

    def split(self, dates: Collection[date] | None = None) -> tuple[DataFrame, Scope]:
        """Return the stored rows that are still valid and the source scope that must be recomputed."""
        layout, (_, stale_scope), stored_df = (
            self.store.layout,
            self._outdated(dates),
            self.store.read(dates),
        )
        if stale_scope:
            stored_df = stored_df.filter(
                ~in_buckets(layout.key[0], stale_scope, layout.date_column).eqNullSafe(
                    True
                )
            )
        return stored_df, stale_scope

    def refresh(self) -> list[date]:
        """Recompute and overwrite the stale buckets, and return the affected dates."""
        version, scope = self._outdated(None)
        if scope:
            self.store.replace_scope(
                self.derive(self.source.read(scope)),
                scope,
                batch=MicroBatch(SOURCE, version),
            )
        return sorted(scope)

    def _outdated(self, dates: Collection[date] | None) -> tuple[int, Scope]:
        """Return the source version number and the scope within ``dates`` that changed since the last refresh."""
        refreshed_version = Version(**self.store.versions.latest()[1]).batches.get(
            SOURCE
        )
        version, content = self.source.versions.latest()
        before = Version(**self.source.versions.read(refreshed_version or 0))
        after = Version(**content)
        if refreshed_version is None or before.replaced_all != after.replaced_all:
            return version, dict.fromkeys(
                [*self.source.dates(dates), *self.store.dates(dates)], ALL_BUCKETS_MASK
            )
        changed = diff_versions(before, after)
        return version, (
            changed
            if dates is None
            else {day: changed[day] for day in dates if day in changed}
        )
