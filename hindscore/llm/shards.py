"""Apply vectorized functions to a DataFrame of texts, in size-bounded shards of whole rows."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing a shard takes tens of times its text size in memory.
SHARD_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_text(name: str) -> Column:
    """Cast a column to string, including an all-null column that was stored without a type."""
    return named(name).cast("string")


def pack_columns(df: DataFrame, text_col: str) -> DataFrame:
    """Rename ``text_col`` to ``text`` and the other columns by position, to avoid collisions with operator columns."""
    return df.toDF(
        *("text" if name == text_col else f"_{i}" for i, name in enumerate(df.columns))
    )


def unpack_columns(df: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """Select the original ``columns``, restoring the names they had before ``pack_columns``."""
    return df.select(
        *("text" if name == text_col else f"_{i}" for i, name in enumerate(columns))
    ).toDF(*columns)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few shards, unless the user has already configured it."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 4 * SHARD_BYTES)
    return df


def shards(
    batches: Iterator[pa.RecordBatch], text_col: str | int, max_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly, on row boundaries, into shards of at most ``max_bytes`` of text plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(text_col))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        shard_ids = (
            (np.cumsum(sizes) - sizes)
            * math.ceil(sizes.sum() / max_bytes)
            // sizes.sum()
        )
        for start, length in zip(
            *np.unique(shard_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, length)


def with_computed_columns(
    df: DataFrame, input_cols: list[str], schema: str, compute: Callable[..., Mapping]
) -> DataFrame:
    """Replace ``input_cols`` with the computed columns in ``schema``, without a shuffle.

    ``compute`` receives a shard's input arrays, the first of which is the text, and returns the new
    columns by name. Other columns pass through, unless a new column has the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    replaced_cols = {name.lower() for name in (*input_cols, *computed_schema.names)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_cols
    ]
    output_schema = StructType([*passthrough_fields, *computed_schema])
    arrow_fields = list(to_arrow_schema(computed_schema))
    output_cols = output_schema.names
    n_inputs = len(input_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, 0):
            computed = compute(*shard.columns[:n_inputs])
            arrays = [
                pa.array(computed[field.name], field.type) for field in arrow_fields
            ]
            yield pa.record_batch(
                [*shard.columns[n_inputs:], *arrays], names=output_cols
            )

    columns = [
        as_text(input_cols[0]),
        *map(named, input_cols[1:]),
        *(named(field.name) for field in passthrough_fields),
    ]
    input_df = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    return limit_arrow_batch_size(input_df).mapInArrow(process_batches, output_schema)


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
