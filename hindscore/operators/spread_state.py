"""Maintain forecast stability incrementally as a fixed-size, mergeable summary per hour.

The summary stores the temperature's count, mean and sum of squared deviations. Unlike a sum of squares, these
merge without catastrophic cancellation, so the standard deviation stays accurate for nearly equal temperatures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.operators.revisions import SPREADS
from hindscore.schemas import (
    DOUBLE,
    TIMESTAMP,
    LOCATION_HOUR_KEY,
    LONG,
    SNAPSHOT_KEY,
    STRING,
    columns,
)

MIN_COLUMNS = {f"min_{measure}": measure for measure in SPREADS.values()}
MAX_COLUMNS = {f"max_{measure}": measure for measure in SPREADS.values()}

SCHEMA = columns(
    location_name=STRING,
    valid_ts_utc=TIMESTAMP,
    n_snaps=LONG,
    max_leadtime=LONG,
    **dict.fromkeys([*MIN_COLUMNS, *MAX_COLUMNS], DOUBLE),
    temp_count=LONG,
    temp_mean=DOUBLE,
    temp_deviations=DOUBLE,
)


def find_new_hours(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Return, for each snapshot in a history ``batch``, the ``hours`` not yet recorded for it in ``seen``."""
    seen_hours = seen.groupBy(*SNAPSHOT_KEY).agg(
        F.flatten(F.collect_list("hours")).alias("known")
    )
    return (
        batch.groupBy(*SNAPSHOT_KEY)
        .agg(F.collect_set("valid_ts_utc").alias("hours"))
        .join(seen_hours, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            F.array_except("hours", F.coalesce("known", F.array())).alias("hours"),
        )
    )


def merge_summaries(
    stored: DataFrame, batch: DataFrame, new_hours: DataFrame
) -> DataFrame:
    """Merge a ``batch`` of history rows into the ``stored`` summaries.

    Only ``new_hours``, as returned by ``find_new_hours``, increment the snapshot count.
    """
    batch_summaries = batch.groupBy(*LOCATION_HOUR_KEY).agg(
        F.max("hour_offset").alias("max_leadtime"),
        *(F.min(measure).alias(name) for name, measure in MIN_COLUMNS.items()),
        *(F.max(measure).alias(name) for name, measure in MAX_COLUMNS.items()),
        F.count("temp_f").alias("temp_count"),
        F.avg("temp_f").alias("temp_mean"),
        (F.var_pop("temp_f") * F.count("temp_f")).alias("temp_deviations"),
    )
    increments = new_hours.select(
        "location_name",
        F.explode("hours").alias("valid_ts_utc"),
        F.lit(1).alias("n_snaps"),
    )
    partials = (
        stored.select(*SCHEMA.names)
        .unionByName(batch_summaries, allowMissingColumns=True)
        .unionByName(increments, allowMissingColumns=True)
    )
    # At most two partial aggregates per hour have temperatures, so their means differ by max - min.
    count = F.sum("temp_count")
    max_count = F.max("temp_count")
    mean_delta = F.max("temp_mean") - F.min("temp_mean")
    between_group_ss = F.try_divide(
        mean_delta * mean_delta * max_count * (count - max_count), count
    )
    return partials.groupBy(*LOCATION_HOUR_KEY).agg(
        F.sum("n_snaps").alias("n_snaps"),
        *(F.min(name).alias(name) for name in MIN_COLUMNS),
        *(F.max(name).alias(name) for name in ("max_leadtime", *MAX_COLUMNS)),
        count.alias("temp_count"),
        F.try_divide(F.sum(F.col("temp_count") * F.col("temp_mean")), count).alias(
            "temp_mean"
        ),
        (F.sum("temp_deviations") + between_group_ss).alias("temp_deviations"),
    )


def to_forecast_stability(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the ``compute_forecast_stability`` schema, keeping hours with at least two snapshots."""
    count = F.col("temp_count")
    return summaries.filter(F.col("n_snaps") >= 2).select(
        *LOCATION_HOUR_KEY,
        "max_leadtime",
        *(
            (F.col(f"max_{measure}") - F.col(f"min_{measure}")).alias(name)
            for name, measure in SPREADS.items()
        ),
        F.when(count > 1, F.sqrt(F.col("temp_deviations") / (count - 1))).alias(
            "temp_std"
        ),
        "n_snaps",
    )
