"""Quantise embeddings to integer vectors, so sums and products are exact regardless of aggregation order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hindscore.llm.shards import named

# The difference between two entries below this magnitude cannot overflow int64.
MAX_ENTRY = 2.0**62


def as_vector(df: DataFrame, name: str) -> Column:
    """Cast a column to ``array<double>``, also accepting an all-null column that was stored without a type."""
    column = named(name)
    if not isinstance(df.select(column).schema[0].dataType, ArrayType):
        column = F.when(column.isNotNull(), F.raise_error(f"{name} is not an array"))
    return column.cast("array<double>")


def is_valid_vector(vector: Column, scale: float, offset: int = 0) -> Column:
    """Check that a vector is non-null and every entry is non-null, finite and small enough to ``quantise``."""
    return F.coalesce(
        F.forall(vector, lambda entry: F.abs(entry * scale + offset) < MAX_ENTRY),
        F.lit(False),
    )


def quantise(vector: Column, scale: float, offset: int = 0) -> Column:
    """Map each entry c of a valid vector to the integer ``floor(scale * c) + offset``."""
    return F.transform(vector, lambda entry: F.floor(entry * scale) + offset)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dimensions: int, fill_value: int = 0
) -> np.ndarray:
    """Stack integer vectors as matrix rows, right-padded with ``fill_value``. Raise ``ValueError`` if any is too long."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"a vector has {lengths.max()} entries, but at most {n_dimensions} were expected"
        )
    matrix = np.full((len(vectors), n_dimensions), fill_value, np.int64)
    matrix[np.arange(n_dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
