"""Prune candidate pairs in large groups of similar sets without materializing or shuffling the pairs.

Each shingle of a set flips one bit of a small bitmap. Shared shingles cancel out, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes,
Teodoro and Melo, "Bitmap Filter", 2020). The filter never drops a pair that meets the threshold.
Each group is split into tiles of bounded size, which are distributed across tasks.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.llm.words import to_utf8_buffer
from hindscore.operators.frames import lookup_join

BITS_PER_SHINGLE = 4
# Each side of a tile holds about TILE_SETS sets, or fewer if they would exceed TILE_SHINGLES shingles.
TILE_SETS, TILE_SHINGLES = 8192, 1 << 22

_PAIRS_SCHEMA = "left long, left_class long, right long, right_class long"


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a set's bitmap. Its length is a power of two, so it can be XOR-folded to match a shorter one."""
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1).tobytes()


def _build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = pa.array(
            (bitmap(shingles.values.to_numpy()) for shingles in batch["shingles"]),
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": pc.list_value_length(batch["shingles"]),
                "bitmap": bitmaps,
            }
        )


def _group_by_length(table: pa.Table) -> list[tuple[int, pa.Table]]:
    lengths = pc.binary_length(table["bitmap"])
    return [
        (length, table.filter(pc.equal(lengths, length)))
        for length in pc.unique(lengths).to_pylist()
    ]


def _fold_bitmaps(table: pa.Table, n_bytes: int) -> np.ndarray:
    """XOR-fold equal-length bitmaps to ``n_bytes``, returning one row of 64-bit words per bitmap."""
    words = np.frombuffer(
        to_utf8_buffer(table["bitmap"].combine_chunks())[0], np.uint64
    )
    return np.bitwise_xor.reduce(words.reshape(len(table), -1, n_bytes // 8), axis=1)


def _filter_pairs_by_bitmap(
    probes: pa.Table, candidates: pa.Table, n_bytes: int, threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's bitmap matches among candidates in the largest class (sorted first) or with a lower class id."""
    ids, classes, sizes, outside_largest = (
        candidates[name].to_numpy() for name in ("id", "class", "size", "outside")
    )
    bitmaps_by_word = np.ascontiguousarray(_fold_bitmaps(candidates, n_bytes).T)
    n_in_largest = np.count_nonzero(~outside_largest)
    for probe, probe_bitmap in zip(
        probes.drop_columns("bitmap").to_pylist(), _fold_bitmaps(probes, n_bytes)
    ):
        stop = n_in_largest + np.searchsorted(classes[n_in_largest:], probe["class"])
        distances = np.bitwise_count(
            bitmaps_by_word[:, :stop] ^ probe_bitmap[:, None]
        ).sum(axis=0, dtype=np.int32)
        matches = np.flatnonzero(
            distances
            <= (sizes[:stop] + probe["size"])
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        if len(matches):
            right = {
                "right": np.full(len(matches), probe["id"]),
                "right_class": np.full(len(matches), probe["class"]),
            }
            yield pa.record_batch(
                {"left": ids[matches], "left_class": classes[matches], **right}
            )


def find_candidate_pairs(
    postings: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return cross-class pairs that share a ``shingle`` and pass the bitmap filter at ``threshold_pct`` similarity.

    Each posting holds a set's ``id``, ``class`` and ``size``, and its shingle's ``largest`` class, whose members
    are never compared with one another. ``sets`` holds the ``shingles`` of each id. The result may contain duplicates.
    """

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by(
            [("outside", "ascending"), ("class", "ascending")]
        )
        sides = (
            _group_by_length(tile.filter(side))
            for side in (pc.field("is_probe"), ~pc.field("is_probe"))
        )
        for (probe_length, probes), (candidate_length, candidates) in product(*sides):
            yield from _filter_pairs_by_bitmap(
                probes, candidates, min(probe_length, candidate_length), threshold_pct
            )

    def hash_to_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), n_blocks_col)

    def explode_blocks(n_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))

    outside_largest = F.col("class") != F.col("largest")
    weight = F.greatest("size", F.lit(TILE_SHINGLES // TILE_SETS))
    grid = postings.groupBy("shingle").agg(
        F.ceil(F.sum(F.when(outside_largest, weight)) / TILE_SHINGLES).alias("n_rows"),
        F.ceil(F.sum(weight) / TILE_SHINGLES).alias("n_columns"),
    )
    bitmaps = sets.mapInArrow(_build_bitmaps, "id long, size int, bitmap binary")
    members = lookup_join(postings, grid, ["shingle"]).join(bitmaps, ["id", "size"])
    fields = [
        "shingle",
        "id",
        "class",
        F.col("size").cast("long"),
        outside_largest.alias("outside"),
        "bitmap",
    ]

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        return df.select(
            *fields,
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("is_probe")
        )

    tiled_probes = assign_tiles(
        members.filter(outside_largest),
        hash_to_block("n_rows"),
        explode_blocks("n_columns"),
        is_probe=True,
    )
    tiled = tiled_probes.union(
        assign_tiles(
            members,
            explode_blocks("n_rows"),
            hash_to_block("n_columns"),
            is_probe=False,
        )
    )
    return tiled.groupBy("shingle", "row", "column").applyInArrow(
        compare_tile, _PAIRS_SCHEMA
    )
