"""Read the latest forecasts without a full scan of the stored history."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame

from hindscore.operators.history import get_latest_snapshots
from hindscore.schemas import SNAPSHOT_KEY
from hindscore.session import materialize
from hindscore.sources.buckets import Scope
from hindscore.sources.warehouse import Warehouse


def _split_scope_by_density(scope: Scope) -> list[Scope]:
    """Group dates with similar bucket counts, since a scan can only prune buckets that none of its dates need."""
    groups = defaultdict(dict)
    for day, bucket_mask in scope.items():
        groups[bucket_mask.bit_count().bit_length() // 4][day] = bucket_mask
    return list(groups.values()) or [{}]


def read_latest_rows(warehouse: Warehouse) -> DataFrame:
    """Read all rows of the latest snapshot for each location.

    The last-snapshots summary determines which date partitions to scan. For an old partition needed by only a few
    stale locations, only their buckets are read.
    """
    latest_snapshots = materialize(
        get_latest_snapshots(warehouse.last_snapshots.read())
    )
    scans = map(
        warehouse.history.read,
        _split_scope_by_density(warehouse.history.scope_of(latest_snapshots)),
    )
    history = reduce(DataFrame.unionByName, scans)
    return history.join(latest_snapshots, SNAPSHOT_KEY, "left_semi").select(
        *history.columns
    )
