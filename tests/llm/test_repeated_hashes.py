"""Test multi-level hash merging against an in-memory dictionary of all hashes."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hindscore.llm.repeated_hashes import (
    MAX_BUCKETS_PER_TASK,
    MAX_FAN_OUT,
    BUCKET_ROWS_SCHEMA,
    SHARDS_PER_BUCKET,
    Hashes,
    Levels,
    DeduplicationPolicy,
    repeated_offsets,
)
from hindscore.llm.shards import SHARD_BYTES

N_SHARDS = 100


def collect_offers(spark, levels, policy, hashes, ids):
    """Build the bucket rows for all shards. Keys are reused across buckets, so a key alone does not identify a hash."""
    offsets = np.arange(hashes.shape[1])
    keys, buckets = np.divmod(hashes, levels.n_buckets)
    shards = (
        Hashes(buckets[n], keys[n], ids[n], np.full_like(offsets, n), offsets)
        for n in range(len(hashes))
    )
    return spark.createDataFrame(
        pa.concat_tables(levels.offered(policy, shard) for shard in shards).to_pylist(),
        BUCKET_ROWS_SCHEMA,
    )


@pytest.mark.parametrize(
    "max_fan_out, n_levels, spare_first", [(5, 2, False), (3, 3, True)]
)
def test_multi_level_merge_finds_expected_duplicates(
    spark, max_fan_out, n_levels, spare_first
):
    rng = np.random.default_rng(0)
    levels = Levels.of(spark, N_SHARDS, max_fan_out)
    policy = DeduplicationPolicy(np.uint32, spare_first)
    hashes = rng.integers(0, 6000, (N_SHARDS, 40))
    ids = rng.integers(-2, 2, (N_SHARDS, 40))
    hashes[:, :13] = 7
    occurrences = defaultdict(list)
    for position in np.ndindex(hashes.shape):
        occurrences[hashes[position]].append((ids[position], *position))
    expected = {
        occurrence[1:]
        for group in occurrences.values()
        if len(group) > 1
        for occurrence in sorted(group)[spare_first:]
    }

    def build_offsets_table(key, shard_results):
        offsets = repeated_offsets(shard_results)
        return pa.table({"shard": np.full_like(offsets, key[0].as_py()), "at": offsets})

    duplicates_df = levels.repeats(
        collect_offers(spark, levels, policy, hashes, ids), policy
    ).applyInArrow(build_offsets_table, "shard long, at long")
    assert (
        levels.n_levels == n_levels
        and set(map(tuple, duplicates_df.collect())) == expected
    )


def test_hash_shared_by_all_shards_is_forwarded_once_per_cell(spark):
    levels = Levels.of(spark, N_SHARDS, 5)
    policy = DeduplicationPolicy(np.uint64, True)
    hashes = np.full((N_SHARDS, 1), 7)
    merged_df = levels._after_level(
        collect_offers(spark, levels, policy, hashes, hashes), 1, policy
    )
    assert (
        merged_df.filter("level = 2").agg(F.sum(F.length("shards") / 4)).first()[0]
        == levels.fan_out
        == 5
    )


@pytest.mark.parametrize(
    "n_bytes, n_levels",
    [(SHARD_BYTES, 1), (32 << 30, 1), (33 << 30, 2), (128 << 40, 2)],
)
def test_fan_out_and_buckets_per_task_stay_bounded_as_corpus_grows(
    spark, n_bytes, n_levels
):
    levels = Levels.of(spark, n_bytes // SHARD_BYTES)
    assert levels.n_levels == n_levels and levels.fan_out <= MAX_FAN_OUT
    assert SHARDS_PER_BUCKET * levels.fan_out**n_levels >= n_bytes // SHARD_BYTES
    assert levels.n_buckets <= MAX_BUCKETS_PER_TASK * levels.n_tasks
