"""Run a function on each micro-batch, with checkpoints saved alongside the stores it writes to."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hindscore.sources.folder import Folder
from hindscore.sources.store import MicroBatch, DatePartitionedStore
from hindscore.sources.warehouse import STREAMS_FOLDER, Warehouse


def start(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    every: str | None = None,
    counting: Sequence[DatePartitionedStore] = (),
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If omitted, the query processes all available
    data and stops. On restart, Spark replays any unfinished batch to ``process_batch`` with the same batch ID.
    ``counting`` lists the stores where reprocessed rows would be double-counted. If any was written under
    a different checkpoint, the stream fails before writing anything.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/{STREAMS_FOLDER}/{name}")

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(name, batch_id, checkpoint.read_json("metadata")["id"])
        for store in counting:
            store.check_checkpoint(batch)
        process_batch(batch_df, batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
