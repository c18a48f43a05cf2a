"""Compute MinHash signatures and generate candidate pairs by sorting them.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a sorted sequence of keys built
from MinHash values. Adjacent keys have the longest common prefixes, and two sets with Jaccard
similarity s share a prefix of d values with probability s ** d. A *region* is a bucket of keys that
share their first ``MIN_DEPTH`` values. With 32 trees, two sets at similarity 0.75 fail to collide in
any region in only 5 cases per million, and the miss rate is lower for more similar sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.words import combine_hashes, sizes_to_offsets, mark_run_starts, mix64

N_TREES = 32
MIN_DEPTH, MAX_DEPTH = 4, 8
# A region's search depth increases until it averages at most this many keys per leaf.
LEAF_SIZE = 4

KEYS_SCHEMA = "array<struct<region long, tail int>>"


def forest_keys(
    shingles: np.ndarray, offsets: np.ndarray, n_trees: int
) -> pa.ListArray:
    """Compute one key per tree for each shingle set. Empty sets get no keys.

    ``region`` hashes the tree index and the leading MinHash values. ``tail`` packs one byte per remaining value.
    """
    non_empty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_trees * MAX_DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, offsets[:-1][non_empty])
            for multiplier in multipliers
        ],
        1,
    )
    levels = np.moveaxis(
        minhashes.astype(np.uint64).reshape(-1, n_trees, MAX_DEPTH), 2, 0
    )
    regions = np.arange(n_trees, dtype=np.uint64)
    tails = np.uint64(0)
    for level in levels[:MIN_DEPTH]:
        regions = combine_hashes(regions, level)
    for level in levels[MIN_DEPTH:]:
        tails = tails << 8 | mix64(level) >> 56
    keys = pa.record_batch(
        {
            "region": regions.ravel().view(np.int64),
            "tail": tails.ravel().astype(np.int32),
        }
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(non_empty * n_trees).astype(np.int32), keys.to_struct_array()
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, regions, tails = (
            batch[name].to_numpy() for name in ("id", "region", "tail")
        )
        is_region_start = mark_run_starts(regions)
        tail_xor = (tails ^ np.roll(tails, 1)).view(np.uint32)
        prefix_len = ~is_region_start * (
            MIN_DEPTH
            + sum(tail_xor >> (8 * n) == 0 for n in range(MAX_DEPTH - MIN_DEPTH))
        )

        region_idx = np.cumsum(is_region_start) - 1
        sizes = np.bincount(region_idx)
        exceeds_leaf_size = (
            sizes > LEAF_SIZE * np.bincount(region_idx, prefix_len < depth)
            for depth in range(MIN_DEPTH, MAX_DEPTH)
        )
        depth = MIN_DEPTH + sum(exceeds_leaf_size)[region_idx]

        # Always keep the first and last keys, since their regions may span an adjacent batch or partition.
        keep_mask = sizes[region_idx] > 1
        keep_mask[[0, -1]] = True
        neighbour = pa.array(np.roll(ids, 1), mask=prefix_len < depth)
        result = pa.record_batch(
            {"id": ids, "region": regions, "neighbour": neighbour, "depth": prefix_len}
        )
        yield result.filter(keep_mask)


def find_neighbours(keyed_df: DataFrame) -> DataFrame:
    """Return the ``id``, ``region`` and ``neighbour`` (if any) of every key that may share its region.

    The neighbour is the preceding key, provided their common prefix length (``depth``) meets the region's
    threshold: sparse regions accept short prefixes, while dense ones require long ones. All trees are
    sorted in a single range shuffle, which can split a hot region across partitions to avoid skew.
    """
    sort_cols = ["region", "tail", "id"]
    sorted_df = (
        keyed_df.select("id", F.inline("keys"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_df.mapInArrow(
        _scan, "id long, region long, neighbour long, depth long"
    )


def select_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Pair each id with its best lower-id and higher-id neighbours, by total common prefix length across trees."""
    symmetric_pairs_expr = "stack(2, id, neighbour, neighbour, id) AS (one, other)"
    return (
        neighbours.filter(F.isnotnull("neighbour"))
        .selectExpr(symmetric_pairs_expr, "depth")
        .groupBy("one", "other")
        .agg(F.sum("depth").alias("depth"))
        .groupBy("one", F.col("other") < F.col("one"))
        .agg(F.max_by("other", F.struct("depth", "other")).alias("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )
