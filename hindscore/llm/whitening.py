"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Embeddings often lie in a narrow cone far from the origin, where computing covariance from floating-point
sums causes catastrophic cancellation. Instead, vectors are quantised, each task computes exact cross-products
using ``to_bit_planes``, and the total is centred in integer arithmetic. Rounding first occurs in the division
just before ``eigh``, so the model is bit-identical regardless of partitioning or task retries.

Vectors are deduplicated before fitting so that duplicates cannot bias the components. This is the only
shuffle. Only matrices sized by the embedding dimension are tree-reduced and returned to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hindscore.llm.bit_planes import compute_moments
from hindscore.llm.shards import limit_arrow_batch_size, named
from hindscore.llm.vectors import as_matrix, as_vector, is_valid_vector, quantise
from hindscore.session import materialize
from hindscore.sources.folder import VersionLog

N_COMPONENTS = 16
SCALE = 64
# Limits the size of the square matrices held in task and driver memory.
MAX_DIMENSIONS = 2048
# Approximate number of partial matrices merged at each node of the tree reduction.
MERGE_FAN_IN = 32
# Variances below this fraction of the largest are indistinguishable from rounding error.
RANK_TOLERANCE = 1e-14

_OUTPUT_COLUMNS_DDL = "whitened array<double>, deviation decimal(38, 0)"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening projection.

    Fitted on ``n`` distinct quantised vectors with exact per-dimension ``sums``. The columns of ``axes`` are
    unit eigenvectors of the population covariance (divisor ``n``), sorted by descending eigenvalue (``variances``).
    """

    scale: float
    offset: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def matrix_of(self, vectors: pa.Array) -> np.ndarray:
        """Stack quantised vectors as matrix rows, padded to the model's input dimension."""
        return as_matrix(vectors, len(self.sums), self.offset)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Whiten quantised rows. The integer part of the mean is subtracted before any rounding occurs."""
        deltas, remainders = self._from_mean(matrix)
        return (deltas - remainders / self.n) @ self.axes / np.sqrt(self.variances)

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Return the exact sum of ``(n * x - sums) ** 2`` per quantised row, or null if it exceeds 38 digits."""
        deltas, remainders = self._from_mean(matrix)
        upper_bound = (int(np.abs(deltas).max(initial=0)) + 1) * self.n
        if upper_bound**2 * len(self.sums) < 1 << 63:
            return pa.array(np.square(deltas * self.n - remainders).sum(axis=1)).cast(
                pa.decimal128(38)
            )
        exact_sums = (
            (deltas.astype(object) * self.n - remainders.astype(object)) ** 2
        ).sum(axis=1)
        return pa.array(
            [value if value < 10**38 else None for value in exact_sums],
            pa.decimal128(38),
        )

    def _from_mean(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return matrix - (self.sums // self.n).astype(np.int64), (
            self.sums % self.n
        ).astype(np.int64)


@dataclass(frozen=True)
class FitResult:
    """A fitted ``model`` and the maximum absolute difference between its whitened training covariance and the identity."""

    model: WhiteningModel
    identity_error: float


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of vectors and sum the results. The DataFrame must not be empty."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "total": [
                    pickle.dumps(
                        sum(batch_fn(batch[0]) for batch in batches if len(batch))
                    )
                ]
            }
        )

    totals = (
        limit_arrow_batch_size(vectors)
        .mapInArrow(sum_partition, "total binary")
        .rdd.map(lambda row: pickle.loads(row.total))
    )
    return totals.treeReduce(
        add, max(1, math.ceil(math.log(totals.getNumPartitions(), MERGE_FAN_IN)))
    )


def _fit_pca(
    moments: np.ndarray, n_components: int, scale: float, offset: int
) -> WhiteningModel:
    """Fit PCA from exact ``compute_moments`` output, orienting each axis so its largest-magnitude entry is positive."""
    n = moments[0, 0]
    sums = moments[0, 1:]
    products = moments[1:, 1:]
    scatter = n * products - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((scatter / n**2).astype(np.float64))
    rank = min(
        n - 1, np.count_nonzero(variances > RANK_TOLERANCE * variances.max(initial=0))
    )
    top_indices = np.argsort(-variances, kind="stable")[: min(rank, n_components)]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        scale,
        offset,
        n,
        sums,
        axes[:, top_indices] * signs,
        variances[top_indices],
        sum(scatter.diagonal()) / n**2,
    )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = N_COMPONENTS,
    scale: float = SCALE,
    offset: int = 0,
    vector_col: str = "embedding",
) -> FitResult:
    """Fit up to ``n_components`` on the distinct vectors, quantising each entry c as ``floor(scale * c) + offset``.

    Null vectors and vectors with an entry that is null, non-finite or over 62 bits are excluded. Shorter vectors
    are zero-padded to the longest. Zero-variance directions are dropped, so low-rank input yields fewer
    components, and a single distinct vector or empty input yields none. Tied eigenvalues get arbitrary
    but deterministic orthonormal axes. The ``identity_error`` is computed in a second pass.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    vector = as_vector(embeddings, vector_col)
    valid_df = embeddings.filter(is_valid_vector(vector, scale, offset))
    n_dimensions = valid_df.agg(F.max(F.size(vector))).first()[0]
    if n_dimensions is None:
        return FitResult(
            WhiteningModel(
                scale,
                offset,
                0,
                np.empty(0, object),
                np.empty((0, 0)),
                np.empty(0),
                0.0,
            ),
            0.0,
        )
    if n_dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} entries, but one has {n_dimensions}"
        )
    padding = F.array_repeat(F.lit(offset).cast("long"), n_dimensions - F.size(vector))
    train_df = materialize(
        valid_df.select(
            F.concat(quantise(vector, scale, offset), padding).alias("x")
        ).distinct()
    )
    moments = _sum_over_batches(
        train_df, lambda vectors: compute_moments(as_matrix(vectors, n_dimensions))
    )
    model = _fit_pca(moments, n_components, scale, offset)

    def compute_whitened_moments(vectors: pa.Array) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(vectors)), model.project(model.matrix_of(vectors))]
        )
        return augmented.T @ augmented

    means = _sum_over_batches(train_df, compute_whitened_moments) / model.n
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return FitResult(
        model, float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Replace each valid vector with its ``whitened`` coordinates and its ``deviation``, without a shuffle.

    The deviation is an exact outlier score: ``n ** 2`` times the squared distance from the mean. Rows that
    ``fit_whitening`` treats as invalid are dropped, and a model fitted on no vectors drops all rows. Duplicate
    rows are kept. A vector longer than the model's input dimension raises an error. Other columns pass through,
    including nulls, unless an output column has the same name.
    """
    added_fields = StructType.fromDDL(_OUTPUT_COLUMNS_DDL)
    passthrough = [
        field
        for field in embeddings.schema
        if field.name.lower() not in (vector_col.lower(), *added_fields.names)
    ]
    output_schema = StructType([*passthrough, *added_fields])
    names = output_schema.names
    vector = as_vector(embeddings, vector_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = model.matrix_of(batch.columns[-1])
            list_offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(
                model.variances
            )
            whitened = pa.ListArray.from_arrays(
                list_offsets, model.project(matrix).ravel()
            )
            yield pa.record_batch(
                [*batch.columns[:-1], whitened, model.deviations(matrix)], names=names
            )

    valid_df = embeddings.filter(
        is_valid_vector(vector, model.scale, model.offset) & F.lit(model.n > 0)
    )
    inputs = valid_df.select(
        *(named(field.name) for field in passthrough),
        quantise(vector, model.scale, model.offset),
    )
    return limit_arrow_batch_size(
        inputs.toDF(*(f"_{i}" for i in range(len(passthrough) + 1)))
    ).mapInArrow(project, output_schema)


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> int:
    """Atomically save a model as JSON in the directory ``path`` and return its version number.

    Earlier versions are preserved because vectors are only comparable when whitened by the same model.
    """
    version_log = VersionLog(spark, path)
    latest_version, _ = version_log.latest()
    version_log.publish(
        latest_version,
        {name: np.asarray(value).tolist() for name, value in asdict(model).items()},
    )
    return latest_version + 1


def load_whitening(
    spark: SparkSession, path: str, version: int | None = None
) -> WhiteningModel:
    """Load a saved model losslessly, defaulting to the latest version. Raise ``FileNotFoundError`` if it is missing."""
    version_log = VersionLog(spark, path)
    latest_version, _ = version_log.latest()
    target_version = latest_version if version is None else version
    if not 1 <= target_version <= latest_version:
        raise FileNotFoundError(
            f"{path} has {latest_version} saved models, and not the one asked for"
        )
    saved = version_log.read(target_version)
    sums = np.array(saved["sums"], object)
    variances = np.array(saved["variances"], np.float64)
    axes = np.array(saved["axes"], np.float64).reshape(len(sums), len(variances))
    return WhiteningModel(
        **saved | {"sums": sums, "axes": axes, "variances": variances}
    )
