"""The end-to-end scheduled pipeline, from the three raw feeds to daily scores."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hindscore.plans.ingest import IngestResult, ingest_forecasts
from hindscore.plans.scoring import score_dates
from hindscore.plans.truth import TruthResult, build_truth
from hindscore.plans.vendor import (
    CaptureResult,
    capture_vendor_files,
    validate_captures,
)
from hindscore.session import run_concurrently
from hindscore.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CycleResult:
    """The result of each stage of the cycle."""

    forecasts: IngestResult
    captures: CaptureResult
    truth: TruthResult
    scored_dates: list[date]

    @property
    def failed(self) -> bool:
        """Whether a document was rejected or truth is missing. All other inputs were still processed."""
        return self.forecasts.failed > 0 or self.truth.failed


def run_cycle(
    warehouse: Warehouse,
    zones: DataFrame,
    documents: DataFrame,
    sightings: DataFrame,
    station_files: DataFrame,
) -> CycleResult:
    """Ingest forecasts, capture vendor files and build truth, then score the dates for which truth was built.

    Invalid inputs are quarantined and do not abort the run. Every stage is idempotent, so an
    interrupted cycle can safely be rerun.
    """

    def capture_and_validate() -> CaptureResult:
        result = capture_vendor_files(sightings, warehouse)
        validate_captures(warehouse.captures.read(result.seen_dates), warehouse)
        return result

    forecasts, captures, truth = run_concurrently(
        warehouse.spark,
        lambda: ingest_forecasts(documents, zones, warehouse),
        capture_and_validate,
        lambda: build_truth(station_files, zones, warehouse),
    )
    return CycleResult(
        forecasts, captures, truth, score_dates(warehouse, zones, truth.dates).dates
    )
