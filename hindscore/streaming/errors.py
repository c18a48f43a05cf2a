"""Score public forecasts as soon as both a forecast and its ground truth have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hindscore.config import BUCKET_EDGES
from hindscore.operators import scoring
from hindscore.operators.frames import semi_join
from hindscore.operators.truth import filter_non_null_truth
from hindscore.schemas import ZONE_HOUR_KEY
from hindscore.session import cached
from hindscore.sources.store import MicroBatch
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming.runner import start

FORECAST_COLUMNS = [*ZONE_HOUR_KEY, "snapshot_ts_utc", "forecast_tmpf", "source"]


def stream_live_errors(
    history: DataFrame,
    truth: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join public forecasts to ground truth and append the errors, regardless of arrival order or lateness.

    Each micro-batch joins new forecasts to all truth seen so far, and new truth to the pending forecasts.
    Only forecasts for active zones are buffered, and only until they are matched. The first temperature
    received for an hour is final, so no forecast is scored twice. Each write needs one shuffle and one
    sort, which serve both the join and the output layout.
    """
    error_store, pending_store, seen_store = map(
        warehouse.store, ["live/errors", "live/early_forecasts", "live/truth_seen"]
    )
    forecasts = scoring.filter_bucketed(
        scoring.with_lead_time(scoring.get_public_forecasts(history))
    ).select(*FORECAST_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        scope = seen_store.scope_of(batch_df)
        existing_truth = filter_non_null_truth(seen_store.read(scope))
        new_forecasts = semi_join(
            batch_df.filter(F.isnotnull("forecast_tmpf")).select(*FORECAST_COLUMNS),
            zones.select("zone"),
        )
        unseen_truth = (
            scoring.scorable_truth(batch_df, zones)
            .groupBy(*ZONE_HOUR_KEY)
            .agg(F.min("tmpf_observed").alias("tmpf_observed"))
            .join(existing_truth, ZONE_HOUR_KEY, "left_anti")
        )
        with cached(unseen_truth) as new_truth:
            all_truth, pending_scope = existing_truth.unionByName(
                new_truth
            ), seen_store.scope_of(new_truth)
            pending_scope = {
                day: pending_scope[day] for day in pending_store.dates(pending_scope)
            }
            pending_df = pending_store.read(pending_scope).select(*FORECAST_COLUMNS)
            errors_df = scoring.compute_partitioned_errors(
                new_forecasts.unionByName(pending_df),
                all_truth,
                BUCKET_EDGES,
                len(scope),
            )
            unmatched_df = scoring.get_partitioned_unmatched_forecasts(
                new_forecasts, all_truth, len(scope)
            )
            # This write order ensures that each step of a replayed batch reads the same state as the first attempt.
            error_store.append(errors_df, batch=batch)
            pending_store.replace_scope(
                scoring.get_partitioned_unmatched_forecasts(
                    pending_df, new_truth, len(pending_scope)
                ),
                pending_scope,
            )
            pending_store.append(unmatched_df, batch=batch)
            seen_store.append(new_truth, batch=batch)

    combined_df = forecasts.unionByName(
        filter_non_null_truth(truth), allowMissingColumns=True
    )
    return start(
        combined_df,
        warehouse,
        "errors",
        process_batch,
        every,
        counting=[error_store, pending_store, seen_store],
    )


def read_current_errors(warehouse: Warehouse) -> DataFrame:
    """Read the forecast errors appended so far by ``stream_live_errors``."""
    return warehouse.store("live/errors").read()
