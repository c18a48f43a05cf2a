"""Test bit-sliced moments against Python integer arithmetic, and whitening against an SVD reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hindscore.llm import queries
from hindscore.llm.bit_planes import to_bit_planes, compute_moments
from hindscore.llm.whitening import (
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf],
    [1e30, 0.0],
]


def generate_correlated_vectors(
    n_rows: int, n_dimensions: int, centre: float = 0.0
) -> list[list[float]]:
    rng = np.random.default_rng(n_rows)
    return (
        rng.normal(size=(n_rows, n_dimensions))
        @ rng.normal(size=(n_dimensions, n_dimensions))
        + centre
    ).tolist()


def whiten_with_svd(
    vectors: list[list[float]], n_components: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return each vector's deviation and whitened coordinates, and the explained variance ratios, using SVD."""
    points = np.array(
        [[math.floor(64 * entry) for entry in vector] for vector in vectors], object
    )
    distinct = np.array(sorted(set(map(tuple, points))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    _, singular_values, axes = np.linalg.svd(
        ((n * distinct - sums) / n).astype(float), full_matrices=False
    )
    variances = singular_values**2 / n
    whitened = (
        ((n * points - sums) / n).astype(float)
        @ axes[:n_components].T
        / np.sqrt(variances[:n_components])
    )
    return (
        ((n * points - sums) ** 2).sum(axis=1).tolist(),
        whitened,
        (variances / variances.sum())[:n_components],
    )


def assert_equal_up_to_signs(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


@settings(deadline=None, max_examples=40)
@given(
    st.data(),
    st.integers(1, 130),
    st.integers(0, 4),
    st.sampled_from([0, 1, 7, 27, 28, 29, 40, 61]),
)
def test_moments_from_bit_planes_are_exact(data, n_rows, n_dimensions, n_bits):
    matrix = data.draw(
        arrays(
            np.int64,
            (n_rows, n_dimensions),
            elements=st.integers(-(2**n_bits), 2**n_bits),
        )
    )
    augmented = np.column_stack([np.ones(n_rows, np.int64), matrix]).astype(object)
    assert compute_moments(matrix).tolist() == (augmented.T @ augmented).tolist()


def test_bit_planes_pack_64_rows_per_word():
    assert to_bit_planes(np.array([[1, 2, 3, *[0] * 61, 2]])).tolist() == [
        [[0b101, 0]],
        [[0b110, 1]],
    ]


@pytest.mark.parametrize(("centre", "spread"), [(0, 1), (1e12, 1), (0, 1e9)])
def test_whitening_matches_svd_across_offsets_and_scales(spark, centre, spread):
    vectors = (np.array(generate_correlated_vectors(300, 7, centre)) * spread).tolist()
    vectors += [vectors[0]] * 150
    df = create_df(spark, list(enumerate(vectors + INVALID_VECTORS)), EMBEDDING_SCHEMA)
    fit = fit_whitening(df, 4, offset=1_000_000)
    actual = sorted(whiten(df, fit.model).collect())
    deviations, whitened, explained = whiten_with_svd(vectors, 4)
    assert [(row.vec_id, row.deviation) for row in actual] == list(
        enumerate(deviations)
    )
    assert_equal_up_to_signs(np.array([row.whitened for row in actual]), whitened)
    assert (
        fit.model.n == 300
        and fit.model.explained == pytest.approx(explained)
        and fit.identity_error < 1e-10
    )


def test_model_is_identical_across_partitioning_and_batch_sizes(spark, settings):
    df = create_df(
        spark,
        list(enumerate(generate_correlated_vectors(500, 5, 1e6))),
        EMBEDDING_SCHEMA,
    )
    expected = fit_whitening(df.coalesce(1)).model
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.files.minPartitionNum": "80",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    actual = fit_whitening(df).model
    assert (expected.axes.tolist(), expected.variances.tolist()) == (
        actual.axes.tolist(),
        actual.variances.tolist(),
    )


def test_model_whitens_held_out_vectors(spark):
    vectors = list(enumerate(generate_correlated_vectors(8000, 6)))
    model = fit_whitening(create_df(spark, vectors[:4000], EMBEDDING_SCHEMA)).model
    held_out = np.array(
        [
            row.whitened
            for row in whiten(
                create_df(spark, vectors[4000:], EMBEDDING_SCHEMA), model
            ).collect()
        ]
    )
    np.testing.assert_allclose(np.cov(held_out.T), np.eye(6), atol=0.1)
    with pytest.raises(Exception, match="7 entries"):
        whiten(create_df(spark, [(1, [0.0] * 7)], EMBEDDING_SCHEMA), model).collect()


@pytest.mark.parametrize(
    ("vectors", "n_fitted", "n_components"),
    [
        ([], 0, 0),
        ([[]], 1, 0),
        ([[1.0, 2.0]] * 3, 1, 0),
        ([[1.0], [1.0, 0.0], [], [0.0, 0.001]], 2, 1),
        ([[step, 2.0 * step, 5.0] for step in range(9)], 9, 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 4, 2),
    ],
    ids=["no rows", "no entries", "copies", "ragged", "a line", "tied variances"],
)
def test_zero_variance_components_are_dropped(spark, vectors, n_fitted, n_components):
    df = with_conflicting_columns(
        create_df(
            spark,
            [(None, vector) for vector in vectors + INVALID_VECTORS * bool(vectors)],
            EMBEDDING_SCHEMA,
        )
    )
    fit = fit_whitening(df, offset=7)
    whitened_df = whiten(df.withColumn("Deviation", df["id"]), fit.model)
    assert whitened_df.columns == [
        "vec_id",
        *CONFLICTING_COLUMNS,
        "whitened",
        "deviation",
    ]
    assert [len(row.whitened) for row in whitened_df.collect()] == [n_components] * len(
        vectors
    )
    assert fit.model.n == n_fitted and fit.identity_error < 1e-12


def test_saved_models_round_trip_exactly_and_retain_earlier_versions(spark, tmp_path):
    df = create_df(
        spark,
        list(enumerate(generate_correlated_vectors(400, 3, 1e15))),
        EMBEDDING_SCHEMA,
    )
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, path)
    fitted_model = fit_whitening(df, 2, offset=7).model
    empty_model = fit_whitening(df.limit(0)).model
    assert max(fitted_model.sums) > 2**64
    assert [
        save_whitening(spark, model, path) for model in (fitted_model, empty_model)
    ] == [1, 2]
    first_model = load_whitening(spark, path, 1)
    latest_model = load_whitening(spark, path)
    for loaded, model in [(first_model, fitted_model), (latest_model, empty_model)]:
        assert all(
            np.array_equal(value, getattr(model, name))
            for name, value in vars(loaded).items()
        )
    before, after = (
        sorted(whiten(df, model).collect()) for model in (fitted_model, first_model)
    )
    assert [row.deviation for row in after] == [row.deviation for row in before]
    np.testing.assert_allclose(
        [row.whitened for row in after], [row.whitened for row in before], atol=1e-12
    )
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, path, 3)


def test_query_returns_16_components_per_sample_vector(spark, sample):
    ids, vectors = zip(
        *sorted(read_table_rows(sample, "embeddings", "vec_id", "embedding"))
    )
    actual = (
        queries.whitened_embeddings(spark, sample)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    deviations, whitened, explained = whiten_with_svd(vectors, 16)
    columns = {
        name: actual[name].to_numpy().reshape(len(ids), 16)
        for name in actual.column_names
    }
    assert (columns["vec_id"].T == ids).all() and (
        columns["component"] == range(1, 17)
    ).all()
    assert (columns["deviation"].T == deviations).all() and (
        columns["n"] == len(ids)
    ).all()
    assert_equal_up_to_signs(columns["whitened"], whitened)
    assert (
        np.allclose(columns["explained"], explained)
        and columns["identity_error"].max() < 1e-10
    )


def test_query_returns_no_rows_for_all_null_embeddings(spark, tmp_path):
    pq.write_table(
        pa.table({"vec_id": [1, 2], "embedding": pa.nulls(2)}),
        tmp_path / "embeddings.parquet",
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
