"""Find the hashes in each shard that also occur elsewhere in the corpus, using shuffle groups of bounded size.

Hashes are packed into one row per destination group. If they were shuffled directly to their buckets, a large
corpus would have more buckets than a shard has hashes, so each row would hold only one, and a very common
passage would skew its bucket with an entry from every shard. To avoid this, they are merged in *levels*.

A *cell* of a level covers a range of shards and a range of buckets. At each level the shard range widens and
the bucket range narrows by the same factor, until a cell covers one bucket across all shards. Every cell
thus holds a few shards' worth of hashes and has a bounded fan-out. It forwards only the first occurrence of
each hash, and duplicates are routed back to their shards through the same levels. One level handles 32 GB of
text, and two handle 128 TB. The result does not depend on the number of levels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from hindscore.llm.words import to_binary_array, mark_run_starts, to_utf8_buffer

SHARDS_PER_BUCKET = 4
# With a higher fan-out, a row would hold too few of a shard's hashes to justify the per-row overhead.
MAX_FAN_OUT = 4096
MAX_BUCKETS_PER_TASK = 32
# A cell flushes its duplicates whenever it has buffered this many new entries.
MERGE_ENTRIES = 1 << 20

# The level is positive for forwarded hashes and negative for duplicates being routed back. Level 0 is the shard.
BUCKET_ROWS_SCHEMA = "level int, cell int, buckets binary, keys binary, ids binary, shards binary, offsets binary"
MAX_ID = np.iinfo(np.int64).max


class DeduplicationPolicy(NamedTuple):
    """The key type used to compare hashes within a bucket, and whether the first occurrence is kept or also flagged."""

    key_type: type
    spare_first: bool

    @property
    def types(self) -> tuple[type, ...]:
        """The dtype of each column of ``Hashes``."""
        return np.uint32, self.key_type, np.int64, np.uint32, np.uint32


class Hashes(NamedTuple):
    """Hashes split into bucket and key, each with its document id and its position (shard and offset)."""

    buckets: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray

    def part(self, at: np.ndarray) -> "Hashes":
        """Return the entries at the given indexes."""
        return Hashes(*(column[at] for column in self))

    def firsts_and_repeats(
        self, rule: DeduplicationPolicy
    ) -> tuple["Hashes", "Hashes"]:
        """Return the first occurrence of each hash, by id and then by position, and the duplicates.

        To be routed back, a duplicate needs only its position and any one bucket of the current cell.
        """
        dedup_keys = self.buckets.astype(np.uint64) << 32 ^ self.keys
        order = np.argsort(dedup_keys)
        starts = np.flatnonzero(mark_run_starts(dedup_keys[order]))
        sizes = np.diff(starts, append=len(order))
        is_first = np.ones(len(order), bool)
        for column in (
            self.ids[order],
            (self.shards.astype(np.int64) << 32 | self.offsets)[order],
        ):
            is_first &= column == np.repeat(
                np.minimum.reduceat(np.where(is_first, column, MAX_ID), starts), sizes
            )
        duplicate_indices = np.sort(
            order[~is_first if rule.spare_first else np.repeat(sizes > 1, sizes)]
        )
        placeholders = (
            np.repeat(column[:1], len(duplicate_indices)) for column in self[:3]
        )
        return self.part(np.sort(order[is_first])), Hashes(
            *placeholders,
            self.shards[duplicate_indices],
            self.offsets[duplicate_indices]
        )


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive bounds as bytes. If every slice is constant, store one value per slice."""
    if np.array_equal(values, np.repeat(values[bounds[:-1]], np.diff(bounds))):
        values = values[bounds[:-1]]
        bounds = np.arange(len(bounds))
    return to_binary_array(values, bounds * values.itemsize).cast(pa.binary())


def unpack_hashes(batch: pa.RecordBatch, rule: DeduplicationPolicy) -> Hashes:
    """Unpack the hash entries from a batch of ``BUCKET_ROWS_SCHEMA`` rows."""
    buffers = [to_utf8_buffer(batch[name]) for name in Hashes._fields]
    sizes = [
        np.diff(bounds) // np.dtype(dtype).itemsize
        for (_, bounds), dtype in zip(buffers, rule.types)
    ]
    n_entries = np.maximum.reduce(sizes)
    columns = (
        np.frombuffer(data, dtype) for (data, _), dtype in zip(buffers, rule.types)
    )
    return Hashes(
        *(
            np.repeat(column, np.repeat(n_entries // size, size))
            for column, size in zip(columns, sizes)
        )
    )


def repeated_offsets(duplicates: pa.Table) -> np.ndarray:
    """Return the offsets in one shard's group of ``Levels.repeats``. An offset may appear more than once."""
    return np.frombuffer(
        to_utf8_buffer(duplicates["offsets"].combine_chunks())[0], np.uint32
    ).astype(np.int64)


@dataclass(frozen=True)
class Levels:
    """The merge plan for a corpus's hashes: ``n_levels`` levels of ``fan_out``-way merges, run by ``n_tasks`` tasks."""

    n_buckets: int
    n_levels: int
    fan_out: int
    n_tasks: int

    @classmethod
    def of(
        cls, spark: SparkSession, n_shards: int, max_fan_out: int = MAX_FAN_OUT
    ) -> "Levels":
        """Plan the fewest levels for ``n_shards``. Uses more tasks than shuffle partitions if those are too few."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        n_buckets = math.ceil(n_shards / SHARDS_PER_BUCKET)
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_buckets)
        n_tasks = max(
            min(n_shards, spark.sparkContext.defaultParallelism),
            min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            math.ceil(n_buckets / MAX_BUCKETS_PER_TASK),
        )
        return cls(
            n_buckets,
            n_levels,
            next(n for n in count(1) if n**n_levels >= n_buckets),
            n_tasks,
        )

    def grouped(self, df: DataFrame, group_col: str) -> GroupedData:
        """Group rows by shard or cell number. Groups are partitioned round-robin, as hashing would cause skew."""
        return df.repartitionById(self.n_tasks, group_col).groupBy(group_col)

    def offered(self, rule: DeduplicationPolicy, hashes: Hashes) -> pa.Table:
        """Pack one shard's hashes as ``BUCKET_ROWS_SCHEMA`` rows, resolving duplicates within the shard first."""
        typed_hashes = Hashes(
            *(column.astype(dtype) for column, dtype in zip(hashes, rule.types))
        )
        first_occurrences, duplicates = typed_hashes.firsts_and_repeats(rule)
        return pa.Table.from_batches(
            [self._addressed(first_occurrences, 1), self._addressed(duplicates, 0)]
        )

    def repeats(
        self, packed_hashes: DataFrame, rule: DeduplicationPolicy
    ) -> GroupedData:
        """Find the duplicates among all rows produced by ``offered``, grouped by their source shard."""
        for level in [*range(1, self.n_levels + 1), *range(1 - self.n_levels, 0)]:
            packed_hashes = self._after_level(packed_hashes, level, rule)
        return self.grouped(packed_hashes.select("cell", "offsets"), "cell")

    def _cells(self, hashes: Hashes, level: int) -> np.ndarray:
        if level == 0:
            return hashes.shards
        shards_per_cell = SHARDS_PER_BUCKET * self.fan_out**level
        buckets_per_cell = self.fan_out ** (self.n_levels - level)
        return (
            hashes.shards
            // shards_per_cell
            * math.ceil(self.n_buckets / buckets_per_cell)
            + hashes.buckets // buckets_per_cell
        )

    def _addressed(self, hashes: Hashes, level: int) -> pa.RecordBatch:
        """Pack the entries into one row per destination cell at ``level``."""
        sort_keys = np.sort(
            self._cells(hashes, abs(level)).astype(np.int64) << 32
            | np.arange(len(hashes.keys))
        )
        starts = np.flatnonzero(mark_run_starts(sort_keys >> 32))
        bounds = np.append(starts, len(sort_keys))
        cells = (sort_keys[starts] >> 32).astype(np.int32)
        packed_columns = (
            _pack_values(column, bounds)
            for column in hashes.part(sort_keys & 0xFFFFFFFF)
        )
        return pa.record_batch(
            [np.full_like(cells, level), cells, *packed_columns],
            ["level", "cell", *Hashes._fields],
        )

    def _after_level(
        self, df: DataFrame, level: int, rule: DeduplicationPolicy
    ) -> DataFrame:
        """Process the rows at ``level`` and route them to their next stage. Rows for later stages pass through."""

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered, n_new = [], 0

            def flush_duplicates() -> pa.RecordBatch:
                merged = Hashes(*map(np.concatenate, zip(*buffered)))
                first_occurrences, duplicates = (
                    merged.firsts_and_repeats(rule)
                    if level > 0
                    else (merged.part([]), merged)
                )
                buffered[:] = [first_occurrences]
                return self._addressed(duplicates, 1 - abs(level))

            for batch in batches:
                if n_new >= MERGE_ENTRIES:
                    yield flush_duplicates()
                    n_new = 0
                is_current_level = batch["level"].to_numpy() == level
                buffered.append(unpack_hashes(batch.filter(is_current_level), rule))
                n_new += len(buffered[-1].keys)
                yield batch.filter(~is_current_level)
            yield flush_duplicates()
            if 0 < level < self.n_levels:
                yield self._addressed(buffered[0], level + 1)

        return self.grouped(df, "cell").applyInArrow(process_cell, BUCKET_ROWS_SCHEMA)
