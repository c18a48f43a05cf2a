"""Join forecasts to observed truth and aggregate the errors into daily scores."""

import math
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.config import (
    BUCKET_EDGES,
    PUBLIC,
    SNAPSHOT_DAYS_AFTER,
    SNAPSHOT_DAYS_BEFORE,
    VENDOR_DAYS_AHEAD,
)
from hindscore.functions.metrics import error_metrics, leadtime_bucket
from hindscore.functions.reuse import built_once
from hindscore.functions.times import (
    HOUR_S,
    hours_between,
    is_timestamp_on_dates,
    utc_date,
)
from hindscore.operators.frames import lookup_join, join_hourly
from hindscore.operators.truth import filter_non_null_truth
from hindscore.operators.vendor import get_vendor_forecasts
from hindscore.schemas import SCORE_DETAIL, SCORE_KEY, ZONE_HOUR_KEY
from hindscore.sources.buckets import (
    BUCKET_COLUMN,
    Scope,
    repartition_with_salt,
    get_salts_per_date,
)

ALL = "ALL"
# Each hour has on the order of 100 forecasts, so replicating its truth this many times adds little shuffle volume.
MAX_SALTS = 16
# Number of consecutive hours of a snapshot kept in the same partition, so that they compress well in the shuffle.
HOURS_PER_RUN = 6


def snapshot_dates_for(dates: Collection[date]) -> set[date]:
    """Return the snapshot dates needed to score ``dates``."""
    offsets = range(-SNAPSHOT_DAYS_BEFORE, SNAPSHOT_DAYS_AFTER + 1)
    return {day + timedelta(days=offset) for day in dates for offset in offsets}


def snapshot_scope_for(scope: Scope) -> Scope:
    """Return the history dates and buckets needed to score ``scope``. A zone has the same bucket in every store."""
    snapshot_scope = {}
    for day, buckets in scope.items():
        for snapshot_date in snapshot_dates_for([day]):
            snapshot_scope[snapshot_date] = (
                snapshot_scope.get(snapshot_date, 0) | buckets
            )
    return snapshot_scope


def capture_dates_for(dates: Collection[date]) -> set[date]:
    """Return the vendor capture dates needed to score ``dates``."""
    return {
        day - timedelta(days=offset)
        for day in dates
        for offset in range(VENDOR_DAYS_AHEAD + 1)
    }


def score_dates_for(capture_dates: Collection[date]) -> set[date]:
    """Return the dates whose scores depend on the vendor captures of ``capture_dates``."""
    return {
        day + timedelta(days=offset)
        for day in capture_dates
        for offset in range(VENDOR_DAYS_AHEAD + 1)
    }


def filter_by_active_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the rows whose ``zone`` is active."""
    return lookup_join(df, zones.select("zone"), ["zone"], "left_semi").select(
        *df.columns
    )


@built_once
def in_snapshot_window() -> Column:
    """Check whether a history row's snapshot date is within the scoring window of its forecast hour."""
    days_before = F.datediff(utc_date("valid_ts_utc"), utc_date("snapshot_ts_utc"))
    return days_before.between(-SNAPSHOT_DAYS_AFTER, SNAPSHOT_DAYS_BEFORE)


def get_public_forecasts(
    history: DataFrame, dates: Collection[date] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the scorable temperature forecasts in ``history``, plus any extra columns in ``keep``.

    ``dates`` filters the forecast hours and prunes the scan to the snapshots they need.
    """
    if dates is not None:
        history = history.filter(
            is_timestamp_on_dates("valid_ts_utc", dates)
            & is_timestamp_on_dates("snapshot_ts_utc", snapshot_dates_for(dates))
        )
    return history.filter(F.isnotnull("temp_f") & in_snapshot_window()).select(
        "snapshot_ts_utc",
        "valid_ts_utc",
        F.col("location_name").alias("zone"),
        F.col("temp_f").alias("forecast_tmpf"),
        F.lit(PUBLIC).alias("source"),
        *keep,
    )


def get_all_forecasts(
    history: DataFrame,
    vendor_lines: DataFrame,
    zones: DataFrame,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Union the public and vendor forecasts. Either source may be empty.

    Public forecasts for inactive locations are not filtered here. The join with ``scorable_truth``
    drops them later, which avoids shuffling the largest table by zone.
    """
    vendor = get_vendor_forecasts(vendor_lines, zones)
    if dates is not None:
        vendor = vendor.filter(is_timestamp_on_dates("valid_ts_utc", dates))
    return get_public_forecasts(history, dates).unionByName(vendor)


def scorable_truth(truth: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the non-null observed temperatures for active zones."""
    return filter_by_active_zones(filter_non_null_truth(truth), zones)


def _with_bucket(forecasts: DataFrame, edges: Sequence[float]) -> DataFrame:
    with_lead = forecasts.withColumn(
        "leadtime_h", hours_between("snapshot_ts_utc", "valid_ts_utc")
    )
    return with_lead.withColumn("bucket", leadtime_bucket("leadtime_h", tuple(edges)))


def with_lead_time(
    forecasts: DataFrame, edges: Sequence[float] = BUCKET_EDGES
) -> DataFrame:
    """Add ``asos_date`` (the UTC date being forecast), the unrounded ``leadtime_h`` and its ``bucket``."""
    return _with_bucket(
        forecasts.withColumn("asos_date", utc_date("valid_ts_utc")), edges
    )


def _with_errors(matched: DataFrame, keep: Sequence[str]) -> DataFrame:
    error = F.col("forecast_tmpf") - F.col("tmpf_observed")
    return matched.withColumns({"error": error, "abs_error": F.abs(error)}).select(
        *SCORE_DETAIL.names, *keep
    )


def compute_forecast_errors(
    forecasts: DataFrame,
    truth: DataFrame,
    edges: Sequence[float] = BUCKET_EDGES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join forecasts to ``truth`` on zone and hour, and compute each pair's error and lead time.

    Including the date in the join key distributes a skewed zone, and AQE splits any date that is still too large.
    Each forecast is shuffled at most once. Large partitions are not sorted, so row order is not guaranteed.
    """
    return _with_errors(_with_bucket(join_hourly(forecasts, truth), edges), keep)


def compute_partitioned_errors(
    forecasts: DataFrame,
    truth: DataFrame,
    edges: Sequence[float],
    n_dates: int,
    retained_pairs: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Return the ``compute_forecast_errors`` rows plus any ``retained_pairs``, partitioned for writing to a store.

    A join would shuffle and sort the forecasts, and the write would repeat both on the wider joined rows. Instead,
    forecasts and truth share one shuffle and one sort, and a window fills in each forecast's observed temperature.
    When a date has more salted partitions than hours, each hour is also salted to distribute skewed zones.
    ``n_dates`` and ``n_rows``, the approximate date and forecast counts, scale the number of partitions and tasks
    to keep each sort small.
    """
    matched = _partition_with_truth(
        forecasts, truth, n_dates, retained_pairs, n_rows
    ).dropna(subset=["tmpf_observed"])
    return _with_errors(_with_bucket(matched, edges), [BUCKET_COLUMN])


def get_partitioned_unmatched_forecasts(
    forecasts: DataFrame, truth: DataFrame, n_dates: int
) -> DataFrame:
    """Return the forecasts with no matching truth, partitioned as in ``compute_partitioned_errors``."""
    return _partition_with_truth(forecasts, truth, n_dates).filter(
        F.isnull("tmpf_observed")
    )


def _partition_with_truth(
    forecasts: DataFrame,
    truth: DataFrame,
    n_dates: int,
    retained_pairs: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Salt and repartition forecasts and ``retained_pairs``, filling in ``tmpf_observed`` where available."""
    n_salts = min(
        math.ceil(get_salts_per_date(truth.sparkSession, n_dates, n_rows) / 24),
        MAX_SALTS,
    )
    pending = forecasts.selectExpr("*", "double(NULL) AS tmpf_observed")
    if retained_pairs is not None:
        pending = pending.unionByName(retained_pairs.select(*pending.columns))
    salted = pending.selectExpr("*", f"pmod(hash(snapshot_ts_utc), {n_salts}) AS salt")
    replicated = truth.selectExpr(
        *ZONE_HOUR_KEY,
        "tmpf_observed AS truth",
        f"explode(sequence(0, {n_salts - 1})) AS salt",
    )
    unioned = salted.unionByName(replicated, allowMissingColumns=True).withColumn(
        "asos_date", utc_date("valid_ts_utc")
    )
    hour_block = f"unix_seconds(valid_ts_utc) DIV {HOURS_PER_RUN * HOUR_S}"
    partitioned, window_keys = repartition_with_salt(
        unioned,
        "asos_date",
        [*ZONE_HOUR_KEY, "salt"],
        n_dates,
        ["zone", hour_block, "salt"],
        n_rows,
    )
    observed = F.coalesce(
        "tmpf_observed", F.max("truth").over(Window.partitionBy(*window_keys))
    )
    return partitioned.withColumn("tmpf_observed", observed).dropna(
        subset=["forecast_tmpf"]
    )


def filter_bucketed(pairs: DataFrame) -> DataFrame:
    """Keep the rows whose lead time falls in a bucket. Only these count towards a score."""
    return pairs.filter(F.isnotnull("bucket"))


def aggregate_errors(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per date, zone, source and bucket, including the null bucket."""
    return pairs.groupBy(*SCORE_KEY).agg(*error_metrics())


def compute_daily_bucket_scores(pairs: DataFrame) -> DataFrame:
    """Compute pair count, MAE, bias, RMSE and maximum error per date, zone, source and bucket."""
    return aggregate_errors(filter_bucketed(pairs))


def compute_date_totals(bucket_metrics: DataFrame) -> DataFrame:
    """Roll up ``aggregate_errors`` output to each date's pair count, score count and MAE over bucketed pairs."""
    n_scored_pairs = F.when(F.isnotnull("bucket"), F.col("n"))
    return bucket_metrics.groupBy("asos_date").agg(
        F.sum("n").alias("detail_rows"),
        F.count("bucket").alias("bucket_rows"),
        (F.sum(n_scored_pairs * F.col("mae")) / F.sum(n_scored_pairs)).alias("mae"),
    )


def summarize_run(
    forecasts: DataFrame, truth: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count the forecasts, pairs and scores for every date with truth, with subtotals by source and zone."""
    group_cols = ["asos_date", "source", "zone"]
    truth_totals = truth.groupBy(utc_date("valid_ts_utc").alias("asos_date")).agg(
        F.count("tmpf_observed").alias("truth_rows"),
        F.count_distinct(F.when(F.isnotnull("tmpf_observed"), F.col("zone"))).alias(
            "truth_zones"
        ),
    )
    per_snapshot = (
        _with_bucket(
            join_hourly(forecasts, filter_non_null_truth(truth), how="left"),
            BUCKET_EDGES,
        )
        .withColumn("bucket", F.when(F.isnotnull("tmpf_observed"), F.col("bucket")))
        .groupBy(*group_cols, "snapshot_ts_utc", "bucket")
        .agg(F.count("*").alias("forecasts"), F.count("tmpf_observed").alias("pairs"))
    )
    # Add a placeholder row per date so that dates without forecasts still get a total.
    subtotals = (
        filter_by_active_zones(per_snapshot, zones)
        .unionByName(truth_totals.select("asos_date"), allowMissingColumns=True)
        .withColumns({"scored_source": F.col("source"), "scored_zone": F.col("zone")})
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            (F.grouping("source") == 1).alias("is_date_row"),
            F.coalesce(F.sum("forecasts"), F.lit(0)).alias("forecast_rows"),
            F.count_distinct("snapshot_ts_utc").alias("n_snapshots"),
            F.coalesce(F.sum("pairs"), F.lit(0)).alias("detail_rows"),
            F.count_distinct("scored_source", "scored_zone", "bucket").alias(
                "bucket_rows"
            ),
        )
    )
    is_date_row = F.col("is_date_row")
    return lookup_join(
        subtotals.filter(is_date_row | F.isnotnull("source")),
        truth_totals,
        ["asos_date"],
    ).select(
        "asos_date",
        F.when(is_date_row, "date")
        .when(F.isnull("zone"), "source")
        .otherwise("zone")
        .alias("level"),
        F.coalesce("source", F.lit(ALL)).alias("source"),
        F.coalesce("zone", F.lit(ALL)).alias("zone"),
        "forecast_rows",
        "n_snapshots",
        "detail_rows",
        "bucket_rows",
        F.when(is_date_row, F.col("truth_rows")).alias("truth_rows"),
        F.when(is_date_row, F.col("truth_zones")).alias("truth_zones"),
    )
