"""Measure how the forecast for each hour changes across snapshots.

Spreads and counts need only a few aggregates per location and hour. Versions and revisions collect each
hour's predictions into an array whose size is bounded by the forecast horizon, regardless of the length
of the history or the number of duplicate rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.functions.times import (
    HOUR_S,
    timestamp_at_hour,
    hours_between,
    add_hours,
    utc_date,
)
from hindscore.operators.frames import lookup_join, repartition_packed
from hindscore.schemas import LOCATION_HOUR_KEY, SNAPSHOT_KEY

# Maps each spread column to the measure it is computed from.
SPREADS = {
    "temp_spread": "temp_f",
    "precip_spread": "precip_prob_pct",
    "wind_spread": "wind_speed_mph",
}

CURVE_BIN_H = 6
HOURS_PER_BITMAP = 64

# The UTC hour at which the next day's schedule is committed.
COMMIT_HOUR = 14


def _collect_timelines(history: DataFrame, *fields: str) -> DataFrame:
    """Collect the distinct ``predictions`` for each location and hour, oldest first.

    ``collect_set`` deduplicates before the shuffle. A window would need an extra shuffle to deduplicate.
    """
    predictions = F.sort_array(F.collect_set(F.struct("snapshot_ts_utc", *fields)))
    return history.groupBy(*LOCATION_HOUR_KEY).agg(predictions.alias("predictions"))


def _is_revised() -> Column:
    """Build an aggregate that checks for at least two distinct snapshots without a distinct count."""
    return (F.min("snapshot_ts_utc") < F.max("snapshot_ts_utc")).alias("is_revised")


def _build_spread_aggregates() -> list[Column]:
    spreads = [
        (F.max(measure) - F.min(measure)).alias(name)
        for name, measure in SPREADS.items()
    ]
    return [F.max("hour_offset").alias("max_leadtime"), *spreads]


def compute_drift_vs_latest(history: DataFrame) -> DataFrame:
    """Compute each predicted temperature minus the hour's latest one, for hours with at least two snapshots."""
    latest = (
        history.groupBy(*LOCATION_HOUR_KEY)
        .agg(
            _is_revised(), F.max_by("temp_f", "snapshot_ts_utc").alias("latest_temp_f")
        )
        .filter("is_revised")
    )
    joined = lookup_join(history, latest.drop("is_revised"), LOCATION_HOUR_KEY)
    return joined.select(
        "location_name",
        *(expr.alias(name) for name, expr in build_drift_columns(F.col).items()),
    )


def build_drift_columns(get_col: Callable[[str], Column]) -> dict[str, Column]:
    """Build the output columns of ``compute_drift_vs_latest``.

    ``get_col`` resolves the fields of a history row, and its hour's ``latest_temp_f``, by name.
    """
    passthrough = ("valid_ts_utc", "snapshot_ts_utc", "temp_f", "latest_temp_f")
    return {
        **{name: get_col(name) for name in passthrough},
        "delta_f": get_col("temp_f") - get_col("latest_temp_f"),
    }


def count_snapshots_per_hour(history: DataFrame) -> DataFrame:
    """Compute ``n_snaps``, the exact distinct snapshot count for each location and hour.

    Snapshot timestamps are arbitrary, but the hours within a snapshot are dense. Each row therefore sets its
    hour's bit in a per-snapshot bitmap, which also deduplicates. About 168 rows are shuffled as four 64-bit words,
    whose bits are then summed by hour. Timestamps not aligned to the hour get a separate bitmap.
    """
    bit = F.pmod(
        F.floor(F.unix_seconds("valid_ts_utc") / HOUR_S), F.lit(HOURS_PER_BITMAP)
    ).cast("int")
    counts_sql = ", ".join(
        f"sum(shiftright(hours, {position}) & 1)"
        for position in range(HOURS_PER_BITMAP)
    )
    return (
        history.select(
            *SNAPSHOT_KEY,
            bit.alias("bit"),
            add_hours("valid_ts_utc", -bit).alias("start"),
        )
        .groupBy(*SNAPSHOT_KEY, "start")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("hours"))
        .groupBy("location_name", "start")
        .agg(F.expr(f"array({counts_sql})").alias("counts"))
        .select(
            "location_name", "start", F.posexplode("counts").alias("bit", "n_snaps")
        )
        .filter("n_snaps > 0")
        .select(
            "location_name",
            add_hours("start", F.col("bit")).alias("valid_ts_utc"),
            "n_snaps",
        )
    )


def summarize_hours(history: DataFrame) -> DataFrame:
    """Compute the spreads, snapshot and row counts, and latest temperature per location and hour.

    With many locations, each file holds few snapshots per location. Map-side aggregation would then produce
    as many rows as the input, each several times larger, so the rows are repartitioned first.
    """
    day = utc_date("valid_ts_utc").alias("day")
    projected = history.select(
        *LOCATION_HOUR_KEY, day, "snapshot_ts_utc", "hour_offset", *SPREADS.values()
    )
    hourly_stats = (
        repartition_packed(projected, "location_name", "day")
        .groupBy(*LOCATION_HOUR_KEY, "day")
        .agg(
            *_build_spread_aggregates(),
            F.stddev_samp("temp_f").alias("temp_std"),
            F.count("*").alias("n_rows"),
            F.max_by("temp_f", "snapshot_ts_utc").alias("latest_temp_f"),
        )
    )
    return hourly_stats.drop("day").join(
        count_snapshots_per_hour(history), LOCATION_HOUR_KEY
    )


def compute_forecast_stability(history: DataFrame) -> DataFrame:
    """Compute the spread of each hour's predictions, for hours with at least two snapshots."""
    return (
        summarize_hours(history)
        .filter(F.col("n_snaps") >= 2)
        .drop("n_rows", "latest_temp_f")
    )


def stability_curve(history: DataFrame) -> DataFrame:
    """Compute each location's mean spreads, bucketed by the maximum lead time of each hour."""
    return aggregate_spreads_by_lead(
        history.groupBy(*LOCATION_HOUR_KEY)
        .agg(_is_revised(), *_build_spread_aggregates())
        .filter("is_revised")
    )


def aggregate_spreads_by_lead(spreads: DataFrame) -> DataFrame:
    """Compute ``stability_curve`` from the precomputed spreads of revised hours."""
    bin_start = F.floor(F.col("max_leadtime") / CURVE_BIN_H) * CURVE_BIN_H
    return (
        spreads.filter(F.col("max_leadtime") >= 0)
        .groupBy("location_name", bin_start.alias("leadtime_bucket"))
        .agg(
            *(F.avg(name).alias(f"avg_{name}") for name in SPREADS),
            F.count("*").alias("n"),
        )
    )


def get_forecast_as_of(history: DataFrame, commit_hour: int = COMMIT_HOUR) -> DataFrame:
    """Return each hour's latest temperature forecast as of ``commit_hour`` UTC on the previous day."""
    cutoff = timestamp_at_hour(F.date_sub(utc_date("valid_ts_utc"), 1), commit_hour)
    return (
        history.filter(F.isnotnull("temp_f") & (F.col("snapshot_ts_utc") <= cutoff))
        .groupBy(*LOCATION_HOUR_KEY)
        .agg(
            cutoff.alias("cutoff_ts"),
            F.max("snapshot_ts_utc").alias("snapshot_ts_utc"),
            F.max_by("temp_f", "snapshot_ts_utc").alias("temp_f"),
        )
        .withColumn("age_h", hours_between("snapshot_ts_utc", "cutoff_ts"))
    )


def build_forecast_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hour's predicted temperature, treating null as a distinct value."""
    predictions = F.col("predictions")
    start = F.col("start")

    def is_version_start(index: Column) -> Column:
        return (index == 0) | ~predictions[index]["temp_f"].eqNullSafe(
            F.get(predictions, index - 1)["temp_f"]
        )

    end = F.coalesce(F.get("starts", F.col("index") + 1), F.size(predictions))
    return (
        _collect_timelines(history, "temp_f")
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), F.size(predictions) - 1), is_version_start),
        )
        .select("*", F.posexplode_outer("starts").alias("index", "start"))
        .select(
            *LOCATION_HOUR_KEY,
            (F.col("index") + 1).cast("bigint").alias("version_no"),
            predictions[start]["temp_f"].alias("temp_f"),
            predictions[start]["snapshot_ts_utc"].alias("known_from"),
            F.get(predictions, end)["snapshot_ts_utc"].alias("known_until"),
            (end - start).cast("bigint").alias("n_snapshots"),
        )
    )


def summarize_forecast_revisions(history: DataFrame) -> DataFrame:
    """Summarize the frequency, direction and size of temperature revisions per location and lead day.

    A reversal has the opposite sign to the hour's previous revision; a continuation has the same sign.
    """
    predictions = F.col("predictions")
    change = F.col("step.change")

    def build_step(prediction: Column, previous_index: Column) -> Column:
        difference = prediction["temp_f"] - predictions[previous_index]["temp_f"]
        return F.struct(
            prediction["hour_offset"].alias("hour_offset"), difference.alias("change")
        )

    # Move unchanged steps to the end so that consecutive revisions are adjacent.
    revisions_first = F.concat(
        F.filter("steps", lambda step: step["change"] != 0),
        F.filter("steps", lambda step: step["change"] == 0),
    )
    sign_product = F.signum(change) * F.signum(
        F.get("steps", F.col("index") - 1)["change"]
    )
    return (
        _collect_timelines(
            history.filter(F.isnotnull("temp_f")), "hour_offset", "temp_f"
        )
        .filter(F.size(predictions) > 1)
        .withColumn(
            "steps",
            F.transform(F.slice(predictions, 2, F.size(predictions)), build_step),
        )
        .withColumn("steps", revisions_first)
        .select(
            "location_name", "steps", F.posexplode_outer("steps").alias("index", "step")
        )
        .groupBy(
            "location_name", F.floor(F.col("step.hour_offset") / 24).alias("lead_day")
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(change != 0).alias("n_revisions"),
            F.count_if(sign_product < 0).alias("n_reversals"),
            F.count_if(sign_product > 0).alias("n_continuations"),
            F.avg(F.abs(change)).alias("mean_abs_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )
