"""Tests for the FM-index and the benchmark decontamination built on it."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hindscore.llm import queries
from hindscore.llm.decontamination import BLOCK_BYTES, decontaminate, find_contamination
from hindscore.llm.fm_index import FmIndex, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    create_df,
    edge_case_texts,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
TEN_WORDS = "one two three four five six seven eight nine ten"


@given(st.lists(st.integers(1, 5), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_fm_index_matches_naive_search(symbols, data):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols))
    (first,), (count,) = index.search(np.array([pattern + [0] * (4 - len(pattern))]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(0)
    items = [(n, generate_text(rng, rng.randrange(8, 40), 3)) for n in range(15)]
    items += [
        (20, "Ünï, çödé"),
        (21, "ONE"),
        (22, "?!"),
        (23, None),
        (None, "again again"),
    ]
    items += [(100, items[0][1]), items[1]]
    contaminated_texts = [
        f"{generate_text(rng, 5)} {text.upper().replace(' ', ', ')}-{generate_text(rng, 300, 3)}"
        for _, text in items[:15]
    ]
    rows = list(enumerate(edge_case_texts() + contaminated_texts))
    documents_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    result_df = find_contamination(documents_df, benchmark_df, block_bytes=block_bytes)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(rows, items)


def test_overlapping_matches_are_merged_into_one_span_and_removed(spark):
    benchmark_df = create_df(
        spark, [(1, f"{TEN_WORDS} eleven"), (2, "eleven twelve")], ITEM_SCHEMA
    )
    contaminated_text = f"é😀 {TEN_WORDS}, Eleven twelve! Rest."
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (2, TEN_WORDS[:-4]),
        (3, "ten"),
        (4, TEN_WORDS),
        (None, None),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    spans = [
        spans
        for _, spans in collect_sorted_tuples(
            find_contamination(documents_df, benchmark_df), "doc_id", "spans"
        )
    ]
    assert spans[1:4] == [[{"start": 3, "end": len(contaminated_text) - 7}], [], []]
    cleaned_df = decontaminate(documents_df, benchmark_df)
    assert cleaned_df.columns == documents_df.columns
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "é😀 ! Rest.")
    ] * 2 + [rows[2], rows[3], rows[5]]
    assert collect_sorted_tuples(
        decontaminate(documents_df, benchmark_df, drop_from_share=0), "doc_id"
    ) == [(2,), (3,), (None,)]


def test_empty_inputs_produce_no_matches(spark):
    documents_df = create_df(spark, [(1, TEN_WORDS)])
    benchmark_df = create_df(spark, [(1, TEN_WORDS)], ITEM_SCHEMA)
    assert collect_sorted_tuples(
        find_contamination(documents_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(10, 0)]
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0


def test_sample_corpus_matches_brute_force_without_shuffle(spark, sample):
    rows = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    matches = brute_force.contamination(
        rows, read_table_rows(sample, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(ids), brute_force.sha256(",".join(ids)), bool(ids))
        for *counts, ids in matches
    ]
    result_df = queries.benchmark_overlap(spark, sample).drop("spans")
    assert collect_sorted_tuples(result_df) == expected and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
