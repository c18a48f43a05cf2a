"""Jobs that archive vendor exports from the shared file and the mailbox."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hindscore.operators import captures, mail, vendor_csv
from hindscore.operators.frames import count_by, collect_distinct_dates
from hindscore.schemas import CAPTURE_KEY
from hindscore.session import cached, materialize
from hindscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CaptureResult:
    """The capture dates seen and changed, plus the pre-run state needed to build an audit log on demand."""

    seen_dates: list[date]
    changed_dates: list[date]
    sightings: DataFrame
    last_seen_before: DataFrame
    stored_before: DataFrame

    def actions(self) -> DataFrame:
        """Return the action applied to the store for each sighting."""
        return captures.build_capture_log(
            self.sightings, self.last_seen_before, self.stored_before
        )


@dataclass(frozen=True)
class MailResult:
    """Mailbox item counts by outcome, and the saved files."""

    outcomes: dict[str, int]
    files: DataFrame


def capture_vendor_files(sightings: DataFrame, warehouse: Warehouse) -> CaptureResult:
    """Upsert the latest raw content for each feed and date, byte for byte, even if it is not valid CSV.

    Last-seen timestamps are stored separately from the content, so unchanged content is not
    rewritten and late or duplicate sightings never overwrite newer data.
    """
    sightings = captures.with_capture_metadata(sightings)
    dates = collect_distinct_dates(sightings, "capture_date")
    last_seen_store = warehouse.store("vendor_last_seen")
    last_seen = last_seen_store.read(dates)
    existing_captures = warehouse.captures.read(dates)
    with cached(
        captures.filter_new_sightings(
            captures.get_latest_sightings(sightings), last_seen
        )
    ) as new_sightings:
        changed_dates = warehouse.captures.upsert(
            new_sightings.join(existing_captures, [*CAPTURE_KEY, "sha256"], "left_anti")
        )
        # Update the timestamps last so that a retry after an interruption still treats these sightings as new.
        last_seen_store.upsert(new_sightings)
    log.info("captures changed on %d of %d dates seen", len(changed_dates), len(dates))
    return CaptureResult(dates, changed_dates, sightings, last_seen, existing_captures)


def validate_captures(files: DataFrame, warehouse: Warehouse) -> None:
    """Copy captured files that are missing a required column to quarantine, with the rejection reason."""
    dates = warehouse.store("quarantine/vendor_files").upsert(
        vendor_csv.find_invalid_files(files)
    )
    if dates:
        log.info("unusable vendor files on %s", ", ".join(map(str, dates)))


def recover_vendor_mail(
    deliveries: DataFrame,
    warehouse: Warehouse,
    mail_filter: mail.MailFilter = mail.EXPORT_MAIL_FILTER,
) -> MailResult:
    """Upsert each feed's morning and afternoon exports from its mailbox."""
    files = materialize(mail.extract_mail_attachments(deliveries, mail_filter))
    warehouse.store("vendor_mail").upsert(files)
    outcomes = count_by(mail.with_outcome(deliveries, mail_filter), "outcome")
    log.info("mailbox items by outcome: %s", outcomes)
    return MailResult(outcomes, files)
