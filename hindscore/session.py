"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hindscore.sources.folder import Folder

# Maximum IN-list size (e.g. of bucket IDs) for which predicate pushdown can skip the pages between values.
MAX_PUSHDOWN_VALUES = 256

# Default settings that the jobs are tuned for. User-provided values take precedence.
DEFAULTS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
    # Unlike INT96, microsecond timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a high-volume station's session windows locally before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Let adaptive query execution (AQE) size the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A row may hold a whole document of a few hundred kilobytes, so use smaller read batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A forecast row compresses to about three bytes, so even small inputs are expensive to process.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The same row takes over 100 bytes in a sort, so with Spark's defaults a task would hold gigabytes and spill.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# High compression also makes file size a poor estimate of in-memory size. Broadcast a join side
# on that estimate only if it is tiny; otherwise let AQE decide from runtime shuffle statistics.
BROADCAST_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# For writes whose completion is tracked elsewhere, where a _SUCCESS marker would only add overhead.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def build_session(
    app_name: str = "hindscore",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A job generates more classes than the default cache size of 100, forcing recompilation every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding user-provided values."""

    def is_unset(key: str) -> bool:
        return spark.conf.get(key, None) is None

    defaults = DEFAULTS | (
        BROADCAST_THRESHOLDS if all(map(is_unset, BROADCAST_THRESHOLDS)) else {}
    )
    for key in filter(is_unset, defaults):
        spark.conf.set(key, defaults[key])
    return spark


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    Only local mode, which runs on a single machine, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hindscore-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared root. It is deleted when the application exits."""
    folder = Folder(
        spark, f"{get_shared_root(spark)}/hindscore-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table has accurate size statistics, which the optimizer needs to plan later joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Waits for all steps to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
