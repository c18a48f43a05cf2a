"""Hash bucketing by key, used to track which part of a date's data a change affects.

A set of buckets is an integer bitmask, so it stays small regardless of key cardinality. The bucket is
stored as a column rather than a partition directory, so it adds no files. Files are sorted by that
column, so a scan filtered by bucket skips the row groups and pages of all other buckets.
"""

import math
import struct
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.operators.frames import build_in_predicate

N_BUCKETS = 1024
ALL_BUCKETS_MASK = (1 << N_BUCKETS) - 1
BUCKET_COLUMN = "_bucket"
SALT_COLUMN = "_lane"
# Salt values are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
# Sorting this many forecast rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 1_000_000

# Maps each date to its bucket bitmask.
Scope = Mapping[date, int]


def _bucket(key: str) -> str:
    return f"int(pmod(xxhash64(`{key}`), {N_BUCKETS}))"


def _to_sql_literal(value: Mapping | int | date | str) -> str:
    if isinstance(value, Mapping):
        return f"map({', '.join(f'{_to_sql_literal(key)}, {_to_sql_literal(item)}' for key, item in value.items())})"
    if isinstance(value, int):
        words = struct.iter_unpack("<q", value.to_bytes(N_BUCKETS // 8, "little"))
        return f"array({', '.join(f'{word}L' for (word,) in words)})"
    return f"DATE '{value}'" if isinstance(value, date) else f"'{value}'"


def in_buckets(key: str, masks: Mapping | int, *lookup_cols: str) -> Column:
    """Test a row's bucket against a bitmask, looked up by ``lookup_cols`` if nested. Null if no mask is found."""
    mask_expr = _to_sql_literal(masks)
    for column in lookup_cols:
        mask_expr = f"try_element_at({mask_expr}, `{column}`)"
    return F.expr(
        f"getbit(get({mask_expr}, shiftright({_bucket(key)}, 6)), {_bucket(key)} & 63) = 1"
    )


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket column that is stored with each row."""
    return df.selectExpr("*", f"{_bucket(key)} AS {BUCKET_COLUMN}")


def build_bucket_filter(scope: Scope) -> Column:
    """Build a pushdown filter on the stored bucket column to skip row groups and pages outside ``scope``."""
    combined_mask = reduce(or_, scope.values())
    if combined_mask == ALL_BUCKETS_MASK:
        return F.lit(True)
    buckets = (bucket for bucket in range(N_BUCKETS) if combined_mask >> bucket & 1)
    return F.isnull(BUCKET_COLUMN) | build_in_predicate(BUCKET_COLUMN, buckets)


def collect_bucket_mask(df: DataFrame, key: str) -> int:
    """Return a bitmask of the buckets present in ``df``."""
    return sum(
        1 << bucket for (bucket,) in df.selectExpr(_bucket(key)).distinct().collect()
    )


def scope_of(df: DataFrame, day: Column | str, key: str) -> Scope:
    """Collect the bucket bitmask for each date in ``df``. Result size is bounded by date count, not row count."""
    date_buckets_df = (
        df.select(day, F.expr(_bucket(key)))
        .toDF("day", "bucket")
        .filter(F.isnotnull("day"))
    )
    buckets_by_date = (
        date_buckets_df.groupBy("day").agg(F.collect_set("bucket")).collect()
    )
    return {
        day: sum(1 << bucket for bucket in buckets) for day, buckets in buckets_by_date
    }


def rebalance_for_write(df: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by ``partition_col``.

    Each partition is salted by bucket range, with the number of salts scaled to the cluster size, so that
    even a single date is written in parallel and each file holds few buckets. AQE coalesces small
    shuffle partitions and splits large ones.
    """
    n_salts = math.ceil(df.sparkSession.sparkContext.defaultParallelism / 4)
    salted_df = df.selectExpr(
        "*", f"{_bucket(key)} * {n_salts} DIV {N_BUCKETS} AS {SALT_COLUMN}"
    )
    return salted_df.hint("rebalance", partition_col, SALT_COLUMN).drop(SALT_COLUMN)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    return max(_get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def get_salts_per_date(spark: SparkSession, n_dates: int, n_rows: int = 0) -> int:
    """Return the number of salt values that ``repartition_with_salt`` uses per date."""
    return math.ceil(
        SALTS_PER_TASK * _estimate_task_count(spark, n_rows) / max(n_dates, 1)
    )


def repartition_with_salt(
    df: DataFrame,
    day: str,
    key: Sequence[str],
    n_dates: int,
    salt_by: Sequence[str] = (),
    n_rows: int = 0,
) -> tuple[DataFrame, list[str]]:
    """Repartition by date and salt so one shuffle serves both processing by date and ``key`` and the store write.

    Returns the DataFrame and the columns that a window or aggregation can group by without another shuffle.
    The columns match the store's file sort order, so the write reuses a window's sort. The salt is a hash of
    the full key, which mitigates skew from hot zones. More dates mean fewer salts and files per date.
    ``salt_by`` lists SQL expressions over the key to hash instead, to co-locate rows that compress well.
    ``n_rows`` estimates the number of rows to sort, and raises the partition count if the session's is too low.
    """
    spark = df.sparkSession
    salt = f"pmod(hash({', '.join(salt_by or key)}), {get_salts_per_date(spark, n_dates, n_rows)}) AS {SALT_COLUMN}"
    # AQE coalesces small partitions only if no explicit partition count is given.
    n_tasks = _estimate_task_count(spark, n_rows)
    n_partitions_arg = [n_tasks] if n_tasks > _get_shuffle_partitions(spark) else []
    salted_df = (
        with_bucket(df, key[0])
        .selectExpr("*", salt)
        .repartition(*n_partitions_arg, day, SALT_COLUMN)
    )
    return salted_df, [day, BUCKET_COLUMN, *key, SALT_COLUMN]
