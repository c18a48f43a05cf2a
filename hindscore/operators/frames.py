"""General DataFrame helpers that keep query plans efficient and robust to data skew."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hindscore.functions.times import is_in_dates, date_range, utc_date
from hindscore.session import MAX_PUSHDOWN_VALUES

# A scan checks every IN-list value against each row group, so longer lists cancel out the benefit of pushdown.
MAX_IN_LIST_VALUES = 4096
# Broadcast threshold for lookup tables, and the estimated bytes per entry excluding its string key.
MAX_BROADCAST_BYTES = 64 << 20
ENTRY_BYTES = 80
# Maximum hours per task whose forecasts (up to a few hundred per hour) can still be sorted in memory.
MAX_SORTED_HOURS = 10_000
# Maximum size of a task's hash table of hourly data, and the estimated bytes per field.
MAX_HASHED_BYTES = 256 << 20
FIELD_BYTES = 10


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer can prune from unions and joins."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).limit(0).selectExpr(*null_exprs)


def create_date_range(
    spark: SparkSession, first: date, last: date, name: str
) -> DataFrame:
    """Create one row per date from ``first`` to ``last`` inclusive. A reversed range raises an error."""
    offsets = spark.range(0, len(date_range(first, last)), numPartitions=1)
    return offsets.select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def collect_distinct_dates(df: DataFrame, day: Column | str) -> list[date]:
    """Collect the sorted, distinct non-null dates. The result is bounded by the date range, not the row count."""
    return sorted(
        row[0] for row in df.select(day).distinct().collect() if row[0] is not None
    )


def few_values(
    df: DataFrame, column: str, limit: int = MAX_IN_LIST_VALUES
) -> list | None:
    """Collect a column's distinct values, or return ``None`` if there are more than ``limit``."""
    values = [row[0] for row in df.select(column).distinct().take(limit + 1)]
    return values if len(values) <= limit else None


def _to_sql_literal(value: int | str) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded, so quotes and parser settings cannot alter them."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
    )


def build_in_predicate(column: str, values: Iterable[int | str | None]) -> Column:
    """Build an IN predicate over integers or strings that supports Parquet page skipping.

    A long IN list is pushed down only as a min/max range, so the values are split into batches
    small enough to be pushed down value by value. Nulls never match.
    """
    literals = map(
        _to_sql_literal, sorted(value for value in values if value is not None)
    )
    in_clauses = (
        f"`{column}` IN ({', '.join(batch)})"
        for batch in batched(literals, MAX_PUSHDOWN_VALUES)
    )
    return F.expr(" OR ".join(in_clauses) or "false")


def prefilter_by_values(df: DataFrame, column: str, values: list | None) -> DataFrame:
    """Filter on ``few_values`` output so the scan skips rows a later join would drop. No-op for ``None``."""
    return df if values is None else df.filter(build_in_predicate(column, values))


def select_once(df: DataFrame, *keep: str, **computed: Column) -> DataFrame:
    """Select the ``keep`` and ``computed`` columns, evaluating each computed column once per row.

    Spark inlines a plain projection into every downstream filter on its result, which repeats string
    parsing many times. Wrapping the results in a single-row generator acts as an optimization barrier.
    """
    generator = f"inline(array(struct({', '.join(_quote_identifiers(computed))})))"
    return df.withColumns(computed).selectExpr(*_quote_identifiers(keep), generator)


def last_by(df: DataFrame, keys: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Return the last row of each group, ordered by ``order_by``.

    Partial aggregation reduces each group within its partition first, so a hot key shuffles only one
    row per partition. A window would send all of its rows to a single task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return last_rows.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in df.columns)
    )


def deduplicate_sorted(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate rows by sorting on ``keys`` and ``order_by``. Input partitioned by ``keys`` is not shuffled.

    Duplicates are adjacent after sorting, whereas ``distinct`` would hold every row in two hash tables.
    """
    sort_cols = [*order_by, *df.drop(*keys, *order_by).columns]
    previous = F.lag(F.struct(*sort_cols)).over(
        Window.partitionBy(*keys).orderBy(*sort_cols)
    )
    return (
        df.withColumn("_is_copy", F.struct(*sort_cols).eqNullSafe(previous))
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )


def repartition_packed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, packing adjacent rows with equal keys into column arrays for shuffle compression."""
    value_schema = df.drop(*keys).schema
    names = value_schema.names
    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in value_schema
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.asarray(
                    pc.not_equal(batch[key][1:], batch[key][:-1]).fill_null(True)
                )
                for key in keys
            ]
            offsets = pa.array(
                np.flatnonzero(np.r_[True, np.any(key_changes, axis=0), True]),
                pa.int32(),
            )
            arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name]) for name in names
            }
            yield pa.record_batch(
                {key: batch[key].take(offsets[:-1]) for key in keys} | arrays
            )

    packed = df.mapInArrow(pack, StructType([*df.select(*keys).schema, *array_fields]))
    return packed.repartition(*keys).select(*keys, F.inline(F.arrays_zip(*names)))


def lookup_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``summary`` aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate is already partitioned by its keys and would skip that shuffle, leaving
    the hot key in one task, so its keys are projected as new columns to force one.
    """
    value_cols = [name for name in summary.columns if name not in keys]
    return df.join(
        select_once(summary, *value_cols, **{key: F.col(key) for key in keys}),
        list(keys),
        how,
    )


def adaptive_lookup_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_entries: Column | int = 1,
) -> DataFrame:
    """Broadcast-join ``summary`` if its estimated size is small enough, otherwise use ``lookup_join``.

    The first key must be a string column, and ``n_entries`` is the number of entries per ``summary`` row.
    Estimating the size up front avoids shuffling ``df``; AQE would switch to a broadcast only after the shuffle.
    """
    n_bytes = (
        summary.agg(F.sum(F.octet_length(keys[0]) + ENTRY_BYTES * n_entries)).first()[0]
        or 0
    )
    if n_bytes > MAX_BROADCAST_BYTES:
        return lookup_join(df, summary, keys, how)
    return df.join(F.broadcast(summary), list(keys), how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns. Its first column must be a string."""
    return adaptive_lookup_join(df, keys_df, keys_df.columns, "left_semi").select(
        *df.columns
    )


def _choose_join_hint(hours: DataFrame, n_hours: int) -> str:
    """Choose the hint for joining a large table to ``n_hours`` hourly rows. Both strategies shuffle the same data.

    A sort-merge join spills to disk if a partition exceeds its task's memory. Large partitions therefore use
    a shuffled hash join, unless the hash table, which cannot spill, would itself be too large.
    """
    hours_per_task = n_hours / int(
        hours.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits_in_memory = (
        hours_per_task * len(hours.columns) * FIELD_BYTES <= MAX_HASHED_BYTES
    )
    return (
        "shuffle_hash"
        if hours_per_task > MAX_SORTED_HOURS and fits_in_memory
        else "merge"
    )


def join_hourly(
    df: DataFrame, hours: DataFrame, location_col: str = "zone", how: str = "inner"
) -> DataFrame:
    """Join ``df`` to hourly data on ``location_col`` and ``valid_ts_utc``, adding the UTC date as ``asos_date``.

    Shuffling by hour scatters a snapshot's rows, which then compress poorly. Rows are instead shuffled by
    location and date, and each looks up its hour in that day's array. ``how`` is ``inner`` or ``left``.

    A first pass counts hourly rows per date, so an inner join can drop dates without any before the shuffle. The
    hourly data is never broadcast: it grows with ``df`` and takes many times its on-disk size in driver memory.
    """
    valid_ts = F.col("valid_ts_utc")
    join_keys = [location_col, "asos_date"]
    df, hours = (
        side.withColumn("asos_date", utc_date("valid_ts_utc")) for side in (df, hours)
    )
    counts_by_date = count_by(hours.filter(F.isnotnull("asos_date")), "asos_date")
    if how == "inner":
        df = df.filter(is_in_dates("asos_date", counts_by_date))
    entry = F.struct(
        valid_ts.alias("_hour"), *hours.drop(*join_keys, "valid_ts_utc").columns
    )
    daily_entries = (
        hours.groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .withColumns(
            {
                "_rising": F.col("_entries._hour"),
                "_falling": F.reverse("_entries._hour"),
            }
        )
        .hint(_choose_join_hint(hours, sum(counts_by_date.values())))
    )
    first_position = F.array_position("_rising", valid_ts)
    n_matches = (
        F.size("_rising") + 2 - F.array_position("_falling", valid_ts) - first_position
    )
    matches = F.when(
        first_position > 0,
        F.slice("_entries", first_position.cast("int"), n_matches.cast("int")),
    )
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
    return (
        lookup_join(df, daily_entries, join_keys, how)
        .select(*df.columns, inline_fn(matches))
        .drop("_hour")
    )


def count_by(df: DataFrame, label: str) -> dict[str | date, int]:
    """Collect row counts grouped by a low-cardinality column, such as a status or a date."""
    return dict(sorted(df.groupBy(label).count().collect()))
