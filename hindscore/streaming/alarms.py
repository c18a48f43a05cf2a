"""Raise alarms for stations that stop reporting while there is still time to fetch their archived data."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hindscore.functions.times import timestamp_literal, minutes_between, utc_date
from hindscore.operators.health import MAX_SILENCE_MIN
from hindscore.operators.ordering import merge_runs
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming.runner import start


def stream_station_silence(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize observations by arrival time into activity runs per station and date.

    Rows may be delivered out of order. A late row can extend a run or merge two runs, retracting an alarm.
    """
    run_store = warehouse.store("live/station_runs")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        arrivals = batch_df.groupBy("icao", F.col("arrived_ts").alias("run_start")).agg(
            F.count("*").alias("n_rows")
        )
        new_runs = run_store.layout.conform(
            arrivals.withColumn("run_end", F.col("run_start"))
        )
        scope = run_store.scope_of(new_runs)
        merged_runs = merge_runs(
            run_store.read(scope).unionByName(new_runs),
            ["icao", "arrival_date"],
            MAX_SILENCE_MIN,
        )
        run_store.replace_scope(merged_runs, scope, batch=batch)

    return start(
        observations, warehouse, "silence", process_batch, every, counting=[run_store]
    )


def detect_station_outages(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one alarm for each gap of more than 90 minutes in a station's reports.

    For an ongoing outage, ``heard_again`` is null and ``silent_min`` is measured up to ``as_of``. Because
    the caller supplies the current time, a feed-wide outage raises an alarm for every station.
    """
    sessions = merge_runs(
        warehouse.store("live/station_runs").read().drop("arrival_date"),
        ["icao"],
        MAX_SILENCE_MIN,
    )
    next_run_start = F.lead("run_start").over(
        Window.partitionBy("icao").orderBy("run_start")
    )
    return sessions.select(
        "icao",
        F.col("run_start").alias("active_since"),
        F.col("run_end").alias("last_heard"),
        "n_rows",
        utc_date("run_end").alias("silent_date"),
        next_run_start.alias("heard_again"),
        minutes_between(
            "run_end", F.coalesce(next_run_start, timestamp_literal(as_of))
        ).alias("silent_min"),
    ).filter(F.col("silent_min") > MAX_SILENCE_MIN)
