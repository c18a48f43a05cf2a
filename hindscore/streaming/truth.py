"""Compute provisional hourly ground truth from the live feed of individual readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hindscore.plans.truth import merge_live_readings
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming.runner import start


def stream_hourly_truth(
    observations: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Merge readings into ``warehouse.live_truth``, regardless of lateness. Archive truth is not modified."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        merge_live_readings(batch_df, zones, warehouse, batch)

    return start(
        observations,
        warehouse,
        "truth",
        process_batch,
        every,
        counting=[warehouse.store("live/station_hours")],
    )
