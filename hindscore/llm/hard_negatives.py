"""Mine hard negatives for contrastive training using a secondary sort of scored pairs.

A hard negative has a different label from its anchor but scores almost as high as one of the anchor's
positives. Each scored pair is encoded as a composite key of (anchor, descending score, id). The shuffle
partitions by anchor and sorts by the full key, so each anchor's pairs are streamed in descending score
order: a positive opens a score window, and a negative is emitted for each open window it falls in. An
anchor's pairs are never buffered in full.

Scores are computed in *tiles*, each pairing a bounded block of anchors with a bounded block of rows, so
nothing is broadcast or collected and a hot label causes no skew. The search is exact, but each tile emits
only the pairs it cannot prune. The first pass finds the positives. The second keeps the tile's top N
negatives in each positive's window, since lower-ranked ones cannot be in the global top N. For the same
reason, a tile scores only the first few of any identical rows, which keeps heavily duplicated data cheap.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.llm.shards import as_text, named
from hindscore.llm.vectors import as_matrix, as_vector, is_valid_vector, quantise
from hindscore.session import materialize

QUANTISATION_SCALE = 256
# Target size of a block of vectors. A tile holds two blocks and scores PAIRS_PER_CHUNK pairs at a time.
BLOCK_BYTES = 32 << 20
PAIRS_PER_CHUNK = 1 << 21
KEYS_PER_PARTITION = 1_000_000

RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_PAIRS_SCHEMA = "anchor long, score long, id long"
_KEY, _BIAS = ">QQQ", 1 << 63


@dataclass(frozen=True)
class MiningConfig:
    """Select ``n_positives`` per anchor, each with up to ``n_negatives`` within a percentage range of its score."""

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "counts must be at least 1, and the percents must rise from 0 to at most 100"
            )

    def window(self, score: int | np.ndarray) -> tuple:
        """Return the inclusive score bounds for a positive's negatives, computed without overflow."""
        quotient, remainder = divmod(score, 100)
        lower_bound = quotient * self.low_percent - (
            -remainder * self.low_percent // 100
        )
        return (
            lower_bound,
            quotient * self.high_percent + remainder * self.high_percent // 100,
        )


def pack(anchor_id: int, score: int, row_id: int) -> bytes:
    """Encode a binary key that sorts by anchor ascending, score descending, then id ascending."""
    return struct.pack(_KEY, anchor_id + _BIAS, ~score + _BIAS, row_id + _BIAS)


def unpack_key(key: bytes) -> tuple[int, int, int]:
    """Decode a packed key into its anchor id, score and row id."""
    anchor_id, score, row_id = struct.unpack(_KEY, key)
    return anchor_id - _BIAS, ~(score - _BIAS), row_id - _BIAS


@dataclass
class _OpenWindow:
    positive: int
    score: int
    lowest: int
    highest: int
    n_taken: int = 0


def emit_negatives(
    pairs: Iterable[tuple[bytes, bool]], mining: MiningConfig
) -> Iterator[tuple]:
    """Yield result rows from ``(key, same_label)`` pairs sorted by key.

    A negative that ties with a positive may sort before it, so the first few negatives at the current score
    are buffered for windows that open later. This buffer and the open windows are the only state.
    """
    unpacked = ((*unpack_key(key), same_label) for key, same_label in pairs)
    for anchor_id, anchor_group in groupby(unpacked, itemgetter(0)):
        windows = []
        for score, score_group in groupby(anchor_group, itemgetter(1)):
            tied_negatives = []
            for _, _, row_id, same_label in score_group:
                if same_label and len(windows) < mining.n_positives:
                    windows.append(_OpenWindow(row_id, score, *mining.window(score)))
                    candidates = [
                        (windows[-1], negative_id) for negative_id in tied_negatives
                    ]
                elif not same_label and len(tied_negatives) < mining.n_negatives:
                    tied_negatives.append(row_id)
                    candidates = [(window, row_id) for window in windows]
                else:
                    continue
                for window, negative_id in candidates:
                    if (
                        window.lowest <= score <= window.highest
                        and window.n_taken < mining.n_negatives
                    ):
                        window.n_taken += 1
                        yield anchor_id, window.positive, window.n_taken, negative_id, window.score, score


class _Block(NamedTuple):
    """One side of a tile, sorted by label. ``tops`` holds each anchor's positive scores, padded with the last."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tops: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(*(column[rows] for column in self))


def _limit_duplicates(
    ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` smallest ids for each distinct (label, vector)."""
    rows = np.column_stack([labels, matrix])
    group_ids = np.unique_inverse(
        rows.view(f"V{rows[0].nbytes}").ravel()
    ).inverse_indices
    order = np.lexsort((ids, group_ids))
    return order[_first_n_mask(group_ids[order], np.ones(len(order), bool), limit)]


def _blocks(
    tables: tuple[pa.Table, pa.Table], n_dimensions: int, mining: MiningConfig
) -> Iterator[_Block]:
    """Yield a tile's anchor block and row block, dropping duplicate rows that can never be selected.

    Vectors are cast to the fastest dtype that represents every score in the tile exactly.
    """
    matrices = [as_matrix(table["x"], n_dimensions) for table in tables]
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    if score_bound >= 2.0**62:
        raise OverflowError(
            "inner products may not fit 64 bits; choose a smaller scale"
        )
    dtype = (
        np.float32
        if score_bound < 2.0**23
        else np.float64 if score_bound < 2.0**52 else np.int64
    )
    # Allow one extra positive, since one of the duplicates may be the anchor itself.
    anchor_labels = pc.unique(tables[0]["label"])
    max_duplicates = max(mining.n_positives + 1, mining.n_negatives)
    for table, matrix, is_anchor_block in zip(tables, matrices, (True, False)):
        ids = table["id"].to_numpy()
        labels = pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy()
        top_scores = np.minimum.accumulate(
            as_matrix(table["tops"], mining.n_positives, np.iinfo(np.int64).max), axis=1
        )
        indices = (
            np.arange(len(ids))
            if is_anchor_block
            else _limit_duplicates(ids, labels, matrix, max_duplicates)
        )
        yield _Block(ids, labels, matrix.astype(dtype), top_scores).part(
            indices[labels[indices].argsort()]
        )


def _nth_best_score(scores: np.ndarray, mask: np.ndarray, n: int) -> np.ndarray:
    """Return each anchor's n-th highest score within ``mask``, or a lower bound on all scores if it has fewer."""
    min_score = scores.min(initial=0)
    return (
        min_score
        if scores.shape[1] < n
        else np.partition(np.where(mask, scores, min_score), -n, axis=1)[:, [-n]]
    )


def _in_order(
    anchors: _Block, rows: _Block, scores: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor indices and stacked (anchor, score, id) arrays of the ``wanted`` pairs, ranked per anchor."""
    anchor_idx, row_idx = np.unravel_index(np.flatnonzero(wanted), wanted.shape)
    pairs = np.stack(
        [
            anchors.ids[anchor_idx],
            scores[anchor_idx, row_idx].astype(np.int64),
            rows.ids[row_idx],
        ]
    )
    return anchor_idx, pairs[:, np.lexsort((pairs[2], -pairs[1], anchor_idx))]


def _first_n_mask(group_ids: np.ndarray, mask: np.ndarray, limit: int) -> np.ndarray:
    """Restrict ``mask`` to its first ``limit`` true entries per group. ``group_ids`` must be sorted."""
    n_preceding = np.cumsum(mask) - mask
    return mask & (
        n_preceding - n_preceding[np.searchsorted(group_ids, group_ids)] < limit
    )


def _top_positives(anchors: _Block, rows: _Block, mining: MiningConfig) -> np.ndarray:
    rows = rows.part(
        slice(
            *np.searchsorted(rows.labels, [anchors.labels[0], anchors.labels[-1] + 1])
        )
    )
    scores = anchors.vectors @ rows.vectors.T
    is_positive = (anchors.labels[:, None] == rows.labels) & (
        anchors.ids[:, None] != rows.ids
    )
    anchor_idx, pairs = _in_order(
        anchors,
        rows,
        scores,
        is_positive
        & (scores >= _nth_best_score(scores, is_positive, mining.n_positives)),
    )
    return pairs[
        :, _first_n_mask(anchor_idx, np.ones(len(anchor_idx), bool), mining.n_positives)
    ]


def _top_negatives(anchors: _Block, rows: _Block, mining: MiningConfig) -> np.ndarray:
    """Return the top negatives in each score window, pruning scores too low for any top N before sorting."""
    scores = anchors.vectors @ rows.vectors.T
    is_negative = anchors.labels[:, None] != rows.labels
    lower_bounds, upper_bounds = mining.window(anchors.tops)
    max_scores = upper_bounds.astype(scores.dtype)
    min_score = lower_bounds[:, -1:].astype(scores.dtype)
    cutoff = np.maximum(
        min_score,
        _nth_best_score(
            scores, is_negative & (scores <= max_scores[:, -1:]), mining.n_negatives
        ),
    )
    anchor_idx, pairs = _in_order(
        anchors,
        rows,
        scores,
        is_negative & (scores >= cutoff) & (scores <= max_scores[:, :1]),
    )
    keep_mask = np.zeros(len(anchor_idx), bool)
    for low, high in zip(lower_bounds.T, upper_bounds.T):
        keep_mask |= _first_n_mask(
            anchor_idx,
            (low[anchor_idx] <= pairs[1]) & (pairs[1] <= high[anchor_idx]),
            mining.n_negatives,
        )
    return pairs[:, keep_mask]


class _Tiling(NamedTuple):
    """Tile grid layout: the number of blocks that anchors and rows are hash-partitioned into by id."""

    n_anchor_blocks: int
    n_row_blocks: int
    n_dimensions: int

    def pairs(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        select_pairs: Callable,
        mining: MiningConfig,
    ) -> DataFrame:
        """Apply ``select_pairs`` to each tile, one chunk of anchors at a time, and return the selected pairs."""
        n_anchor_blocks, n_row_blocks, n_dimensions = self

        def process_tile(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
            selected = [np.empty((3, 0), np.int64)]
            if len(anchor_table) and len(row_table):
                anchor_block, row_block = _blocks(
                    (anchor_table, row_table), n_dimensions, mining
                )
                step = max(1, PAIRS_PER_CHUNK // len(row_table))
                for start in range(0, len(anchor_table), step):
                    selected.append(
                        select_pairs(
                            anchor_block.part(slice(start, start + step)),
                            row_block,
                            mining,
                        )
                    )
            return pa.table(list(np.hstack(selected)), ["anchor", "score", "id"])

        def group_by_tile(
            df: DataFrame,
            n_blocks: int,
            stride: int,
            n_replicas: int,
            replica_stride: int,
        ):
            first_tile = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int") * stride
            tiles = F.explode(
                F.sequence(
                    first_tile,
                    first_tile + (n_replicas - 1) * replica_stride,
                    F.lit(replica_stride),
                )
            )
            # Tiles are compute-heavy for their size, so each gets its own partition, which is never coalesced.
            return (
                df.withColumn("tile", tiles)
                .repartitionById(n_blocks * n_replicas, "tile")
                .groupBy("tile")
            )

        anchor_blocks = group_by_tile(
            anchors, n_anchor_blocks, n_row_blocks, n_row_blocks, 1
        )
        empty_scores = F.array().cast("array<long>")
        row_blocks = group_by_tile(
            rows.withColumn("tops", empty_scores),
            n_row_blocks,
            1,
            n_anchor_blocks,
            n_row_blocks,
        )
        return anchor_blocks.cogroup(row_blocks).applyInArrow(
            process_tile, _PAIRS_SCHEMA
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    scale: float = QUANTISATION_SCALE,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the hard negatives, ranked from 1, for each positive of each row matching ``is_anchor``.

    A row's score is its exact inner product with the anchor, with each element c quantised to ``floor(scale * c)``.
    Rows are ranked by descending score, with ties broken by the smaller integer id. Positives are other rows with
    the anchor's label; negatives have a different label. A positive with no negative in its window produces no
    output, which is always the case for scores below zero unless both percentages are equal. The search is exact,
    so its cost is O(anchors * rows).

    A row is dropped if its id, label or vector is null, or if an element is null, non-finite or exceeds 62 bits.
    An error is raised if inner products could overflow 64 bits. Shorter vectors are zero-padded to the longest.
    Rows are deduplicated by id, keeping the smallest label (as a string) and then the smallest vector; identical
    vectors with different ids are all kept. Other columns are ignored. The result is empty if there are no
    anchors or no rows.
    """
    spark = embeddings.sparkSession
    vector = as_vector(embeddings, vector_col)
    row = F.struct(
        as_text(label_col).alias("label"), quantise(vector, scale).alias("x")
    )
    rows = materialize(
        embeddings.filter(
            named(id_col).isNotNull()
            & named(label_col).isNotNull()
            & is_valid_vector(vector, scale)
        )
        .select(
            named(id_col).cast("long").alias("id"),
            row.alias("row"),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor"))
        .select("id", "row.*", "is_anchor")
    )
    n_rows, n_anchors, n_dimensions = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("x"))
    ).first()
    if not n_anchors:
        return spark.createDataFrame([], RESULT_SCHEMA)
    rows_per_block = max(1, block_bytes // (8 * n_dimensions + 64))
    n_cores = spark.sparkContext.defaultParallelism
    n_anchor_blocks = math.ceil(n_anchors / rows_per_block)
    tiling = _Tiling(
        n_anchor_blocks,
        math.ceil(max(n_rows / rows_per_block, n_cores / n_anchor_blocks)),
        n_dimensions,
    )
    anchors = rows.filter("is_anchor").select(
        *(F.col(name).alias(name) for name in ("id", "label", "x"))
    )

    rank = F.row_number().over(
        Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    )
    candidates = tiling.pairs(
        anchors.withColumn("tops", F.array().cast("array<long>")),
        rows,
        _top_positives,
        mining,
    )
    positives = materialize(
        candidates.withColumn("place", rank).filter(
            F.col("place") <= mining.n_positives
        )
    )
    scores_desc = F.sort_array(F.collect_list("score"), asc=False)
    top_scores = positives.groupBy(F.col("anchor").alias("id")).agg(
        scores_desc.alias("tops")
    )
    negatives = tiling.pairs(
        anchors.join(top_scores, "id"), rows, _top_negatives, mining
    )

    pairs = (
        positives.drop("place")
        .withColumn("same", F.lit(True))
        .union(negatives.withColumn("same", F.lit(False)))
    )
    max_keys = (
        n_anchors * mining.n_positives * (1 + mining.n_negatives * tiling.n_row_blocks)
    )
    sorted_rdd = pairs.rdd.map(
        lambda pair: (pack(*pair[:3]), pair.same)
    ).repartitionAndSortWithinPartitions(
        max(n_cores, math.ceil(max_keys / KEYS_PER_PARTITION)),
        lambda key: zlib.crc32(key[:8]),
    )
    return spark.createDataFrame(
        sorted_rdd.mapPartitions(partial(emit_negatives, mining=mining)), RESULT_SCHEMA
    )
