"""Capture one file per feed and date from an export that the vendor overwrites in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.config import VENDOR_TIME_ZONE
from hindscore.functions.times import local_date
from hindscore.operators.frames import last_by
from hindscore.operators.ordering import with_position
from hindscore.operators.vendor_csv import capture_file_name
from hindscore.schemas import CAPTURE_KEY
from hindscore.session import materialize

SIGHTING_ORDER = ["seen_ts", "sighting_id"]


def with_capture_metadata(sightings: DataFrame) -> DataFrame:
    """Add the capture date, file name, content hash and size to each sighting of the export.

    The capture date is the file's local modification date, so a stale export that the vendor failed
    to refresh is never assigned to the date it was observed.
    """
    return sightings.withColumn(
        "capture_date", local_date("modified_ts", VENDOR_TIME_ZONE)
    ).select(
        *CAPTURE_KEY,
        *SIGHTING_ORDER,
        capture_file_name(F.col("capture_date")).alias("file_name"),
        F.sha2("content", 256).alias("sha256"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        "content",
    )


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting for each feed and date."""
    return last_by(sightings, CAPTURE_KEY, *SIGHTING_ORDER)


def filter_new_sightings(sightings: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return the sightings newer than the last one applied for their feed and date."""
    high_water_marks = last_seen.select(
        *CAPTURE_KEY, F.struct(*SIGHTING_ORDER).alias("applied")
    )
    return (
        sightings.join(high_water_marks, CAPTURE_KEY, "left")
        .filter(F.isnull("applied") | (F.struct(*SIGHTING_ORDER) > F.col("applied")))
        .drop("applied")
    )


def build_capture_log(
    sightings: DataFrame, last_seen: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build the change log from applying dated sightings, in order, to the ``stored`` captures.

    ``action`` is ``new``, ``replaced`` or ``skipped``, and ``kept`` flags the latest non-skipped sighting
    per feed and date. Only hashes are shuffled, never file contents. The previous sighting is found by
    a self-join on position, which avoids a large window partition for a frequently polled export.
    """
    sightings = materialize(sightings.drop("content"))
    numbered = with_position(
        filter_new_sightings(sightings, last_seen), *CAPTURE_KEY, *SIGHTING_ORDER
    )
    predecessors = numbered.select(
        *CAPTURE_KEY,
        (F.col("position") + 1).alias("position"),
        F.col("sha256").alias("previous"),
    )
    stored_hashes = stored.select(*CAPTURE_KEY, F.col("sha256").alias("in_store"))
    prior_hash = F.coalesce("previous", "in_store")
    changes = (
        numbered.join(predecessors, [*CAPTURE_KEY, "position"], "left")
        .join(stored_hashes, CAPTURE_KEY, "left")
        .filter(~prior_hash.eqNullSafe(F.col("sha256")))
        .select(
            *CAPTURE_KEY,
            *SIGHTING_ORDER,
            F.nvl2(prior_hash, F.lit("replaced"), F.lit("new")).alias("action"),
        )
    )
    latest_changes = get_latest_sightings(changes).select(
        "sighting_id", F.lit(True).alias("kept")
    )
    return (
        sightings.select("sighting_id", *CAPTURE_KEY, "file_name", "sha256")
        .join(changes.select("sighting_id", "action"), "sighting_id", "left")
        .join(latest_changes, "sighting_id", "left")
        .fillna({"action": "skipped", "kept": False})
    )
