"""Test the array utilities shared by all text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hindscore.llm.shards import shards
from hindscore.llm.words import TokenizedShard, compute_window_hashes
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text(" \n\tabé😀\x00"), max_size=20)


@given(TEXTS, st.integers(1, 30))
def test_shards_preserve_row_contents_and_order(texts, max_bytes):
    shard_texts = [
        shard[0].to_pylist()
        for shard in shards(
            [pa.record_batch({"t": pa.array(texts, "string")})], 0, max_bytes
        )
    ]
    assert sum(shard_texts, []) == texts
    assert all(
        shard and sum(len((text or "").encode()) for text in shard[:-1]) <= max_bytes
        for shard in shard_texts
    )


@given(TEXTS)
def test_tokenizes_sliced_batch_with_code_point_offsets(texts):
    tokens = TokenizedShard(pa.array(["before", *texts, "after"])[1:-1])
    starts, ends = tokens.char_spans(np.arange(len(tokens)), np.arange(len(tokens)) + 1)
    expected = [word for text in texts for word in brute_force.split_words(text)]
    assert [
        texts[row][start:end] for row, start, end in zip(tokens.text_of, starts, ends)
    ] == expected
    assert [
        word.decode() for word in tokens.vocabulary.take(tokens.ids).to_pylist()
    ] == expected


@given(st.lists(st.sampled_from("ab"), min_size=1, max_size=300), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(letters, window_size):
    windows = brute_force.sliding_windows(letters, window_size)
    hashes = compute_window_hashes(
        TokenizedShard(pa.array([" ".join(letters)])).hashes, window_size
    )[: len(windows)]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
