"""Incrementally maintained views of the snapshot history: latest forecast, stability and uptime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hindscore.functions.times import utc_date
from hindscore.operators import health, spread_state
from hindscore.operators.history import get_latest_snapshots, get_snapshots
from hindscore.schemas import SNAPSHOT_KEY
from hindscore.session import cached
from hindscore.sources.buckets import collect_bucket_mask, scope_of
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming.runner import start


def stream_latest_forecast(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest snapshot per location. A snapshot's rows may span several micro-batches."""
    latest_store = warehouse.store("live/latest_forecast")

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        stored_df = latest_store.read(
            dict.fromkeys(
                latest_store.dates(), collect_bucket_mask(batch_df, "location_name")
            )
        )
        stored_snapshots = get_latest_snapshots(stored_df).withColumnRenamed(
            "snapshot_ts_utc", "held"
        )
        is_current = F.isnull("held") | (F.col("snapshot_ts_utc") >= F.col("held"))
        with cached(
            get_latest_snapshots(batch_df)
            .join(stored_snapshots, "location_name", "left")
            .filter(is_current)
        ) as latest_df:
            affected_dates = F.explode(
                F.array(utc_date("held"), utc_date("snapshot_ts_utc"))
            )
            scope = scope_of(latest_df, affected_dates, "location_name")
            newer_df = latest_df.filter(F.col("snapshot_ts_utc") > F.col("held"))
            retained_df = (
                latest_store.read(scope)
                .drop("snapshot_date")
                .join(newer_df, "location_name", "left_anti")
            )
            incoming_df = batch_df.join(latest_df, SNAPSHOT_KEY, "left_semi")
            latest_store.replace_scope(
                retained_df.unionByName(incoming_df).distinct(), scope
            )

    return start(history, warehouse, "latest", process_batch, every)


def read_current_forecasts(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``stream_latest_forecast``."""
    return warehouse.store("live/latest_forecast").read()


def stream_forecast_stability(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming rows into running ranges and moments for each hour.

    Each snapshot's hours are tracked for deduplication, so a late duplicate is not counted as another
    snapshot. This state is partitioned by snapshot date, and a micro-batch reads only its own dates.
    """
    spread_store = warehouse.store("live/spreads")
    seen_store = warehouse.store("live/hours_seen")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        scope = spread_store.scope_of(batch_df)
        with cached(
            spread_state.find_new_hours(
                batch_df, seen_store.read(seen_store.scope_of(batch_df))
            )
        ) as new_hours:
            spread_store.replace_scope(
                spread_state.merge_summaries(
                    spread_store.read(scope), batch_df, new_hours
                ),
                scope,
                batch=batch,
            )
            # Write the deduplication state last, so a batch replayed after a restart still treats its rows as new.
            seen_store.append(new_hours, batch=batch)

    return start(
        history,
        warehouse,
        "stability",
        process_batch,
        every,
        counting=[spread_store, seen_store],
    )


def read_current_stability(warehouse: Warehouse) -> DataFrame:
    """Return the forecast spread for each hour covered by at least two snapshots so far."""
    return spread_state.to_forecast_stability(warehouse.store("live/spreads").read())


def stream_feed_uptime(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each location's poll times and recompute polling runs for the affected locations and dates."""
    poll_store = warehouse.store("live/polls")
    run_store = warehouse.store("live/polling_runs")

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        scope = poll_store.scope_of(batch_df)
        poll_store.upsert(get_snapshots(batch_df), scope)
        run_store.replace_scope(
            health.daily_polling_runs(poll_store.read(scope)), scope
        )

    return start(history, warehouse, "uptime", process_batch, every)


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each location's continuous polling sessions so far. The last session may still be open."""
    return health.polling_sessions(
        warehouse.store("live/polling_runs").read().drop("snapshot_date")
    )
