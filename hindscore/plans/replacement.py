"""Export the public forecast in the vendor's file format as a drop-in replacement for a scheduling model's paid feed.

Each run writes a new build to ``<output>/build=<id>/capture_date=<date>/part-*.csv``, then commits it as the
current build for its dates. A daily run leaves earlier dates unchanged, and a rerun never produces duplicates.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hindscore.functions.times import utc_date
from hindscore.operators import replacement
from hindscore.operators.frames import count_by, collect_distinct_dates
from hindscore.plans.exports import CSV_OPTIONS
from hindscore.session import materialize
from hindscore.sources.buckets import rebalance_for_write
from hindscore.sources.folder import Folder, VersionLog

log = logging.getLogger(__name__)

# Marks a folder as a replacement feed, so public forecasts are never mixed with vendor captures.
FEED_MANIFEST_FILE = "replacement_feed.json"


@dataclass(frozen=True)
class FeedResult:
    """The rows written, the region-owning zones with no forecast on each date, and their count per date."""

    rows: DataFrame
    unserved: DataFrame
    unserved_counts: dict[date, int]


def get_feed_folders(spark: SparkSession, output: str) -> dict[date, str]:
    """Return the current CSV folder for each capture date that has data."""
    folder, (_, builds) = Folder(spark, output), VersionLog(spark, output).latest()
    partition_paths = {
        date.fromisoformat(day): f"{build}/capture_date={day}"
        for day, build in builds.items()
    }
    return {
        day: f"{folder.path}/{path}"
        for day, path in partition_paths.items()
        if folder.exists(path)
    }


def write_replacement_feed(
    history: DataFrame,
    zones: DataFrame,
    output: str,
    dates: Collection[date] | None = None,
) -> FeedResult:
    """Write feed files for the given capture dates, defaulting to every UTC date that has a snapshot.

    A requested date with no public snapshots falls back to older ones.
    Raises ``ValueError`` if ``output`` is neither empty nor an existing replacement feed.
    """
    spark = history.sparkSession
    folder = Folder(spark, output)
    versions = VersionLog(spark, output)
    if folder.is_empty():
        folder.publish_json(FEED_MANIFEST_FILE, {})
    elif not folder.exists(FEED_MANIFEST_FILE):
        raise ValueError(
            f"{output} holds other data; the replacement feed needs a folder of its own"
        )
    dates = (
        collect_distinct_dates(history, utc_date("snapshot_ts_utc"))
        if dates is None
        else set(dates)
    )
    (version, builds), build = versions.latest(), folder.claim("build=")
    feed = materialize(replacement.build_replacement_feed(history, zones, dates))
    sorted_feed = rebalance_for_write(
        feed, "capture_date", "zone"
    ).sortWithinPartitions("capture_date", "c_region", "valid_ts_utc")
    replacement.to_export_lines(sorted_feed).write.partitionBy("capture_date").csv(
        f"{folder.path}/{build}", **CSV_OPTIONS
    )
    versions.publish(version, builds | dict.fromkeys(map(date.isoformat, dates), build))

    unserved = replacement.find_unserved_zones(feed, zones, dates)
    counts = count_by(unserved, "capture_date")
    for day, count in counts.items():
        log.warning("%d zones have no forecast in the feed of %s", count, day)
    return FeedResult(feed, unserved, counts)
