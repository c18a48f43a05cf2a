"""Test hard negative mining against a brute-force reference that sorts all pairs for each anchor."""

import math
import random
from itertools import count, islice, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hindscore.llm import hard_negatives
from hindscore.llm.hard_negatives import (
    MiningConfig,
    emit_negatives,
    mine_hard_negatives,
    pack,
    unpack_key,
)
from tests.llm.corpus import create_df, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)
LONGS = st.integers(-(2**63), 2**63 - 1)


def expected_rows_for_anchor(
    anchor_id: int, pairs: list[tuple[int, int, bool]], mining: MiningConfig
) -> list[tuple]:
    """Return the expected rows for an anchor, given all of its (score, id, same_label) candidates."""
    ranked = sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
    expected = []
    for positive_score, positive_id, _ in [pair for pair in ranked if pair[2]][
        : mining.n_positives
    ]:
        low, high = (
            mining.low_percent * positive_score,
            mining.high_percent * positive_score,
        )
        negatives = [
            (vec_id, score)
            for score, vec_id, same_label in ranked
            if not same_label and low <= 100 * score <= high
        ]
        for rank, (negative_id, score) in enumerate(negatives[: mining.n_negatives], 1):
            expected.append(
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
            )
    return expected


def brute_force_negatives(
    rows: list[tuple], anchor_stride: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    points = [
        (vec_id, label, [math.floor(256 * value) for value in vector])
        for vec_id, label, vector in rows
    ]
    expected = []
    for anchor_id, anchor_label, x in (
        point for point in points if point[0] % anchor_stride == 0
    ):
        candidates = (point for point in points if point[0] != anchor_id)
        pairs = [
            (sum(a * b for a, b in zip(x, y)), vec_id, label == anchor_label)
            for vec_id, label, y in candidates
        ]
        expected += expected_rows_for_anchor(anchor_id, pairs, mining)
    return sorted(expected)


def collect_hard_negatives(
    spark, rows: list[tuple], anchor_stride: int, *args, **kwargs
) -> list[tuple]:
    df = with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA)).withColumns(
        dict.fromkeys(["x", "tile", "score"], F.lit(0))
    )
    return collect_sorted_tuples(
        mine_hard_negatives(df, F.col("vec_id") % anchor_stride == 0, *args, **kwargs)
    )


@given(st.lists(st.tuples(LONGS, LONGS, LONGS) | st.tuples(*[st.integers(-1, 1)] * 3)))
def test_keys_sort_by_anchor_then_descending_score_then_id(triples):
    expected = sorted(triples, key=lambda triple: (triple[0], -triple[1], triple[2]))
    assert [
        unpack_key(key) for key in sorted(pack(*triple) for triple in triples)
    ] == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(-3, 12), st.booleans()), max_size=60
    ),
    st.sampled_from(
        [
            MiningConfig(),
            MiningConfig(2, 1, 50, 90),
            MiningConfig(3, 2, 100, 100),
            MiningConfig(1, 9, 0, 100),
        ]
    ),
)
def test_emit_negatives_matches_reference_on_unpruned_pairs(pairs, mining):
    keys = sorted(
        (pack(anchor_id, score, row_id), same_label)
        for row_id, (anchor_id, score, same_label) in enumerate(pairs)
    )
    expected = []
    for anchor_id in (0, 1):
        anchor_pairs = [
            (score, row_id, same_label)
            for row_id, (pair_anchor, score, same_label) in enumerate(pairs)
            if pair_anchor == anchor_id
        ]
        expected += expected_rows_for_anchor(anchor_id, anchor_pairs, mining)
    assert sorted(emit_negatives(keys, mining)) == sorted(expected)


def test_emit_negatives_yields_before_consuming_all_anchor_pairs():
    infinite_pairs = ((pack(1, 10**9 - step, step), step == 0) for step in count())
    assert [
        row[3] for row in islice(emit_negatives(infinite_pairs, MiningConfig()), 5)
    ] == [1, 2, 3, 4, 5]


def test_score_window_is_inclusive_and_keeps_ties_sorted_before_the_positive(spark):
    candidates = [
        (1, 1, 101),
        (2, 1, 100),
        (3, 0, 100),
        (4, 2, 100),
        (5, 1, 80),
        (6, 1, 79),
        (7, 0, -10),
        (8, 1, -9),
    ]
    rows = [
        (0, 0, [1 / 256]),
        *((vec_id, label, [score / 256]) for vec_id, label, score in candidates),
    ]
    assert collect_hard_negatives(spark, rows, 100) == [
        (0, 3, 1, 2, 100, 100),
        (0, 3, 2, 4, 100, 100),
        (0, 3, 3, 5, 100, 80),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "mining"),
    [(1 << 20, MiningConfig()), (4000, MiningConfig(3, 2, 50, 95))],
)
def test_tiling_matches_brute_force_with_ties_label_skew_and_duplicate_vectors(
    spark, block_bytes, mining
):
    rng = random.Random(block_bytes)
    vectors = [
        [rng.randint(-3, 4) / 256 for _ in range(rng.choice([0, 3, 4, 4, 4]))]
        for _ in range(160)
    ]
    vectors += [[2 / 256] * 4] * 80
    ids = rng.sample(range(-300, 300), len(vectors))
    rows = [
        (vec_id, rng.choice([0, 0, 0, 1, 2, vec_id]), vector)
        for vec_id, vector in zip(ids, vectors)
    ]
    expected = brute_force_negatives(rows, 3, mining)
    assert (
        len(expected) > 200
        and collect_hard_negatives(spark, rows, 3, mining, block_bytes=block_bytes)
        == expected
    )


def generate_similar_embeddings(n_rows: int) -> list[tuple]:
    """Generate embeddings whose scores are all within a few percent of each other; a third are identical."""
    rng = random.Random(0)
    return [
        (n, n % 4, [1 + rng.random() / 8 if n % 3 else 1.125 for _ in range(8)])
        for n in range(n_rows)
    ]


def test_similar_and_duplicate_embeddings_match_brute_force(spark):
    assert (
        collect_hard_negatives(spark, generate_similar_embeddings(900), 25)
        == brute_force_negatives(generate_similar_embeddings(900), 25)
        != []
    )


def test_tile_prunes_dense_score_windows_before_sorting(monkeypatch):
    sort_sizes = []
    original_in_order = hard_negatives._in_order
    monkeypatch.setattr(
        hard_negatives,
        "_in_order",
        lambda *args: sort_sizes.append(args[3].sum()) or original_in_order(*args),
    )
    ids, labels, vectors = zip(*generate_similar_embeddings(3000))
    quantized = [[int(256 * value) for value in vector] for vector in vectors]
    table = pa.table(
        {
            "id": ids,
            "label": labels,
            "x": quantized,
            "tops": [[288 * sum(x)] for x in quantized],
        }
    )
    for select_top in (hard_negatives._top_positives, hard_negatives._top_negatives):
        assert select_top(
            *hard_negatives._blocks((table[:10], table), 8, MiningConfig()),
            MiningConfig()
        ).shape == (3, 50)
    assert max(sort_sizes) <= 200


@pytest.mark.parametrize("size", [2040, 2050, 4100])
def test_scores_are_exact_around_float32_precision_limit(spark, size):
    rows = [
        (i, i % 2, [(size + a) / 256, (size - b) / 256])
        for i, (a, b) in enumerate(product(range(4), repeat=2))
    ]
    assert collect_hard_negatives(spark, rows, 5) == brute_force_negatives(rows, 5)


def test_scores_are_exact_beyond_float64_precision_and_overflow_raises(spark):
    offsets = enumerate(product(range(4), repeat=2))
    rows = [(i, i % 2, [(2**29 + a) / 256, (2**29 - b) / 256]) for i, (a, b) in offsets]
    assert collect_hard_negatives(spark, rows, 5) == brute_force_negatives(rows, 5)
    with pytest.raises(Exception, match="smaller scale"):
        collect_hard_negatives(spark, rows, 5, scale=2**20)


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    rows = [(vec_id, vec_id % 2, [1.0, 1 - vec_id / 64]) for vec_id in range(12)]
    invalid_rows = [
        (None, 1, [1.0, 1.0]),
        (20, None, [1.0, 1.0]),
        (24, 1, None),
        (28, 1, [1.0, None]),
    ]
    invalid_rows += [(32, 1, [math.nan, 1.0]), (36, 0, [math.inf, 1.0])]
    assert collect_hard_negatives(
        spark, [*rows, *rows, (3, 7, [1.0, 1.0]), *invalid_rows], 4
    ) == brute_force_negatives(rows, 4)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, [1.0]), (3, 1, [1.0])],
        [(0, 0, [1.0]), (1, 1, [1.0])],
        [(0, 0, [1.0]), (1, 0, [1.0])],
    ],
    ids=["no rows", "no anchor", "no positive", "no negative"],
)
def test_returns_no_rows_without_anchor_positive_or_negative(spark, rows):
    assert collect_hard_negatives(spark, rows, 2) == []


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = read_table_rows(sample, "embeddings", "vec_id", "label", "embedding")
    assert (
        collect_hard_negatives(spark, rows, 25) == brute_force_negatives(rows, 25) != []
    )


def test_config_rejects_high_percent_above_100():
    with pytest.raises(ValueError, match="percents"):
        MiningConfig(high_percent=101)
