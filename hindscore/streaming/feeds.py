"""Streaming wrappers that run idempotent batch jobs directly on each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hindscore.plans.ingest import ingest_forecasts
from hindscore.plans.scoring import score_zone_days
from hindscore.plans.vendor import capture_vendor_files
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming.runner import start


def stream_forecast_ingest(
    documents: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each document's snapshot exactly once, even for late or duplicate deliveries."""
    return start(
        documents,
        warehouse,
        "ingest",
        lambda df, _: ingest_forecasts(df, zones, warehouse),
        every,
    )


def stream_vendor_capture(
    sightings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store the most recently seen file per feed and date, regardless of arrival order."""
    return start(
        sightings,
        warehouse,
        "capture",
        lambda df, _: capture_vendor_files(df, warehouse),
        every,
    )


def stream_incremental_scores(
    truth: DataFrame, zones: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming ground truth and rescore the affected zones and dates.

    Each zone-day is rescored from all its stored truth, since scoring only the micro-batch would overwrite
    complete scores with partial ones. A micro-batch reads and writes only the affected buckets of each store.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        scope = warehouse.truth.scope_of(batch_df)
        if scope:
            warehouse.truth.upsert(batch_df, scope)
            score_zone_days(
                warehouse, zones, warehouse.truth.layout.conform(batch_df), scope
            )

    return start(truth, warehouse, "scores", process_batch, every)
