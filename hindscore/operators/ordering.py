"""Row numbering, lag and gaps-and-islands operators that avoid processing a whole group in one task.

A window sorts each group in a single task. These operators split a group into ordered blocks, such
as dates, process the blocks in parallel, and combine them using one summary row per block.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.functions.times import minutes_between, utc_date
from hindscore.session import materialize


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a global 1-based row number in the given order.

    Each range partition is numbered independently, then offset by the sizes of the preceding ones.
    Range boundaries come from sampling, so the partitions are materialized before being counted.
    """
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, next_position = [], 1
    for partition_id, first_id, n_rows in sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [next_position - first_id]
        next_position += n_rows
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    return partitioned.select(*df.columns, (F.col("_id") + offset).alias("position"))


def with_sequence_number(df: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """Add each row's 1-based ``number`` within its group and the ``previous`` row's timestamp.

    ``ts_col`` must hold whole seconds and be unique within a group, which bounds each daily block. Nulls are
    dropped first, so the optimizer infers no filter from the join and both sides share one scan of ``df``.
    """
    for name in (*keys, ts_col):
        df = df.filter(F.isnotnull(name))
    dated = df.withColumn("_day", F.coalesce(F.unix_date(utc_date(ts_col)), F.lit(0)))
    block_keys = [*keys, "_day"]
    day_window = Window.partitionBy(*block_keys).orderBy(ts_col)
    group_window = Window.partitionBy(*keys).orderBy("_day")
    day_offsets = (
        dated.groupBy(*block_keys)
        .agg(F.count("*").alias("_size"), F.max(ts_col).alias("_last"))
        .select(
            *block_keys,
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_rows_before"),
            F.lag("_last").over(group_window).alias("_last_before"),
        )
    )
    return (
        dated.withColumns(
            {
                "_number": F.row_number().over(day_window),
                "_previous": F.lag(ts_col).over(day_window),
            }
        )
        .join(day_offsets, block_keys)
        .select(
            *df.columns,
            (F.col("_rows_before") + F.col("_number")).alias("number"),
            F.coalesce(
                "_previous", F.when(F.col("_rows_before") > 0, F.col("_last_before"))
            ).alias("previous"),
        )
    )


def merge_runs(
    intervals: DataFrame, keys: Sequence[str], max_gap_min: float
) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most ``max_gap_min`` minutes apart.

    Intervals span ``run_start`` to ``run_end``. All other non-key columns are counts and are summed.
    """
    count_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, "run_start", "run_end")
    ]
    window = Window.partitionBy(*keys).orderBy("run_start")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = minutes_between(max_previous_end, "run_start") > max_gap_min
    return (
        intervals.withColumn("_break", is_new_run)
        .withColumn("_run", F.count_if("_break").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("_run")
    )


def find_daily_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_gap_min: float,
    **counts: Column
) -> DataFrame:
    """Find runs of distinct timestamps within each UTC date. Use ``merge_runs`` to merge them across midnight."""
    intervals = df.select(
        *keys,
        utc_date(ts_col).alias("_day"),
        F.col(ts_col).alias("run_start"),
        F.col(ts_col).alias("run_end"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    return merge_runs(intervals, [*keys, "_day"], max_gap_min).drop("_day")
