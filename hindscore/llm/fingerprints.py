"""Fingerprint texts with FracMinHash sketches, which keep every shingle hash below a fixed threshold.

All texts sample the same fraction of the hash space, so their sketches are directly comparable. A sketch
grows with its text. Unlike a fixed-length signature, it can therefore estimate the containment of a short
text in a much longer one, and the sketch of a collection is the union of its members' sketches.

A sketch is a struct of

- ``scale``: the inverse sampling rate, so about one in ``scale`` shingles is kept;
- ``hashes``: the sampled 63-bit hashes, deduplicated and sorted in ascending order;
- ``least``: the minimum hash, sampled or not, which distinguishes texts too short to have sampled hashes.

Only building sketches requires Python. Comparison, merging and serialization use native Spark expressions.
Sketches of different scales are compared at the coarser one, and a null sketch gives a null result.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hindscore.functions.reuse import as_column
from hindscore.llm.shards import (
    as_text,
    limit_arrow_batch_size,
    lists_by_row,
    named,
    shards,
)
from hindscore.llm.words import TokenizedShard, mark_run_starts, compute_window_hashes
from hindscore.operators.frames import lookup_join

SHINGLE_WORDS = 5
SCALE = 8
MAX_HASH = (1 << 63) - 1
SKETCH_SCHEMA = "scale long, least long, hashes array<long>"


def _shingle_hashes(words: TokenizedShard, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash, in text order. A text of 1 to ``width`` words is one shingle."""
    hashes = compute_window_hashes(words.hashes, width).copy()
    is_start = words.remaining >= width
    for length in range(1, width):
        text_starts = words.bounds[:-1][words.counts == length]
        hashes[text_starts] = compute_window_hashes(
            words.hashes[(text_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
        is_start[text_starts] = True
    return words.text_of[is_start], (hashes[is_start] >> 1).astype(np.int64)


def _compute_sketches(texts: pa.Array, scale: int, width: int) -> pa.StructArray:
    words = TokenizedShard(texts, fold_case=True)
    text_indices, hashes = _shingle_hashes(words, width)
    min_hashes = np.full(len(texts), MAX_HASH)
    np.minimum.at(min_hashes, text_indices, hashes)
    sampled = np.flatnonzero(hashes <= MAX_HASH // scale)
    sampled = sampled[np.lexsort((hashes[sampled], text_indices[sampled]))]
    sampled = sampled[mark_run_starts(text_indices[sampled], hashes[sampled])]
    fields = {
        "scale": pa.array(np.full(len(texts), scale, np.int64)),
        "least": pa.array(min_hashes, mask=words.counts == 0),
        "hashes": lists_by_row(text_indices[sampled], hashes[sampled], len(texts)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_sketches(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    scale: int = SCALE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Replace text columns with their sketches, without a shuffle. By default ``text`` becomes ``sketch``.

    Shingles are ``width`` words split on ASCII whitespace, with A to Z lowercased. Long texts are never
    truncated. Null, empty and blank texts have the same sketch, with no hashes and a null ``least``.
    All rows are preserved, duplicates get equal sketches, and empty input gives empty output. Other columns
    pass through unless a sketch column has the same name.
    """
    if scale < 1 or width < 1:
        raise ValueError("scale and width must be at least 1")
    columns = columns or {"text": "sketch"}
    replaced_names = {name.lower() for pair in columns.items() for name in pair}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_names
    ]
    output_schema = StructType(
        [
            *passthrough_fields,
            *(
                StructField(name, StructType.fromDDL(SKETCH_SCHEMA))
                for name in columns.values()
            ),
        ]
    )
    names = output_schema.names
    n_passthrough = len(passthrough_fields)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketch_arrays = (
                pa.concat_arrays(
                    [
                        _compute_sketches(shard.column(i), scale, width)
                        for shard in shards([batch], i)
                    ]
                )
                for i in range(n_passthrough, len(names))
            )
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *sketch_arrays], names=names
            )

    inputs = df.select(
        *(named(field.name) for field in passthrough_fields), *map(as_text, columns)
    )
    return limit_arrow_batch_size(
        inputs.toDF(*(f"_{i}" for i in range(len(names))))
    ).mapInArrow(sketch_batches, output_schema)


def _hash_threshold(scale: Column) -> Column:
    return F.call_function("div", F.lit(MAX_HASH), scale)


def _hashes_at_scale(sketch: Column, scale: Column) -> Column:
    """Return a sketch's hashes at ``scale``, which must be its own scale or a coarser one."""
    downsampled = F.filter(
        sketch["hashes"], lambda value: value <= _hash_threshold(scale)
    )
    return F.when(sketch["scale"] == scale, sketch["hashes"]).otherwise(downsampled)


def _build_sketch_struct(scale: Column, min_hash: Column, hashes: Column) -> Column:
    return F.when(
        hashes.isNotNull(),
        F.struct(scale.alias("scale"), min_hash.alias("least"), hashes.alias("hashes")),
    )


def _align_scales(
    first: Column | str, second: Column | str
) -> tuple[Column, Column, Column]:
    """Return the coarser of two sketches' scales and each sketch's hashes at that scale."""
    first = as_column(first)
    second = as_column(second)
    scale = F.greatest(first["scale"], second["scale"])
    return scale, _hashes_at_scale(first, scale), _hashes_at_scale(second, scale)


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a sketch to ``scale``. A sketch that is already coarser is unchanged."""
    sketch = as_column(sketch)
    scale = F.greatest(sketch["scale"], F.lit(scale))
    return _build_sketch_struct(scale, sketch["least"], _hashes_at_scale(sketch, scale))


def union(first: Column | str, second: Column | str) -> Column:
    """Return the sketch of the union of two texts' shingles. To merge many, use ``merge_sketches``."""
    scale, first_hashes, second_hashes = _align_scales(first, second)
    min_hash = F.least(as_column(first)["least"], as_column(second)["least"])
    return _build_sketch_struct(
        scale, min_hash, F.sort_array(F.array_union(first_hashes, second_hashes))
    )


def resemblance(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles, from 0 to 1.

    If neither has sampled hashes, their minimum hashes are compared instead. Two texts without words score 1.
    """
    _, first_hashes, second_hashes = _align_scales(first, second)
    n_shared = F.array_size(F.array_intersect(first_hashes, second_hashes))
    n_hashes = F.array_size(first_hashes) + F.array_size(second_hashes)
    same_min_hash = as_column(first)["least"].eqNullSafe(as_column(second)["least"])
    return F.when(n_hashes > 0, n_shared / (n_hashes - n_shared)).when(
        n_hashes == 0, same_min_hash.cast("double")
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of shingles in ``part`` that are also in ``whole``; null if ``part`` has no sampled hashes.

    With k sampled hashes, the standard error is at most ``0.5 / sqrt(k)``, regardless of the size of ``whole``.
    """
    _, part_hashes, whole_hashes = _align_scales(part, whole)
    return F.try_divide(
        F.array_size(F.array_intersect(part_hashes, whole_hashes)),
        F.array_size(part_hashes),
    )


def serialize_sketch(sketch: Column | str) -> Column:
    """Serialize a sketch as ``scale:least:hash,hash,...``, with the hashes in hexadecimal."""
    sketch = as_column(sketch)
    min_hash = F.coalesce(F.hex(sketch["least"]), F.lit(""))
    hashes = F.transform(sketch["hashes"], F.hex)
    return F.concat(
        sketch["scale"].cast("string"),
        F.lit(":"),
        min_hash,
        F.lit(":"),
        F.array_join(hashes, ","),
    )


def parse_sketch(text: Column | str) -> Column:
    """Parse a sketch from a string produced by ``serialize_sketch``."""

    def parse_hex(digits: Column) -> Column:
        return F.conv(digits, 16, 10).cast("long")

    fields = F.split(text, ":")
    hashes = F.transform(F.array_remove(F.split(fields[2], ","), ""), parse_hex)
    return _build_sketch_struct(fields[0].cast("long"), parse_hex(fields[1]), hashes)


def _max_scale(df: DataFrame, scale: Column) -> Column:
    return F.lit(df.agg(F.max(scale)).first()[0] or 1).cast("long")


def merge_sketches(
    sketches: DataFrame, *group_cols: str, sketch_col: str = "sketch"
) -> DataFrame:
    """Merge sketches, globally or per group, into rows of ``group_cols``, ``scale`` and one ``hash``.

    The result is exactly the sketch of the group's shingles at the coarsest input scale. It is partitioned
    by group and hash, so neither a large group nor a frequent shingle causes skew. Null keys form their
    own group, and groups without sampled hashes produce no rows.
    """
    sketch = named(sketch_col)
    scale = _max_scale(sketches, sketch["scale"])
    hashes = F.explode(_hashes_at_scale(sketch, scale)).alias("hash")
    return sketches.select(
        *map(named, group_cols), scale.alias("scale"), hashes
    ).distinct()


def estimate_containment(
    sketches: DataFrame,
    reference: DataFrame,
    id_col: str = "doc_id",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Estimate each document's containment in a ``merge_sketches`` result, e.g. a new crawl in an existing corpus.

    Returns per id the sampled hash count ``n_sampled``, the count ``n_shared`` found in ``reference``, and their
    ratio ``containment``, which is null if no hashes were sampled. Rows with the same id, including null, are
    merged, so using a source column as the id measures whole sources. Other columns are ignored.
    """
    sketch = named(sketch_col)
    scale = F.greatest(
        _max_scale(sketches, sketch["scale"]), _max_scale(reference, F.col("scale"))
    )
    sampled = sketches.select(
        named(id_col).alias("id"),
        F.explode_outer(_hashes_at_scale(sketch, scale)).alias("hash"),
    )
    reference_hashes = (
        reference.select("hash").distinct().withColumn("known", F.lit(True))
    )
    return (
        lookup_join(sampled.distinct(), reference_hashes, ["hash"], "left")
        .groupBy("id")
        .agg(
            F.count("hash"),
            F.count("known"),
            F.try_divide(F.count("known"), F.count("hash")),
        )
        .toDF(id_col, "n_sampled", "n_shared", "containment")
    )
