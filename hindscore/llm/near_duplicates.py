"""Cluster near-duplicate documents: an LSH forest generates candidate pairs, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Each set's best candidates in the forest are verified, which connects most of every cluster.
3. A forest region that still contains several clusters may have undetected matches. Instead of comparing
   all its pairs, an exact prefix filter selects the few cross-cluster pairs that could still reach the
   threshold, and those are verified too. No match within a region is missed, however large the region.
   Where many clusters share even their rarest shingles, an exact bitmap filter is applied as well.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.llm import bitmap_filter, lsh_forest
from hindscore.llm.joins import broadcast_if_small
from hindscore.llm.shards import named, with_computed_columns
from hindscore.llm.words import (
    TokenizedShard,
    sizes_to_offsets,
    mark_run_starts,
    compute_window_hashes,
)
from hindscore.operators.components import find_connected_components
from hindscore.operators.frames import lookup_join
from hindscore.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Maximum join fan-out per posting. If a shingle exceeds it, all its postings go through the bitmap filter.
MAX_DIRECT_JOIN_SIZE = 16

_POSTING_COLUMNS = ["id", "class", "size", "room"]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text of 1 to ``width`` words is one shingle."""
    words = TokenizedShard(texts, fold_case=True)
    # Pad each text with zeros so that its windows do not overlap the next text.
    hashes = compute_window_hashes(
        np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0), width
    )
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [shingles[mark_run_starts(shingles)] for shingles in sorted_hashes]


def _compute_sketches(width: int, n_trees: int, texts: pa.Array) -> dict:
    shingle_sets = _shingle_sets(texts, width)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    keys = lsh_forest.forest_keys(
        np.concatenate(shingle_sets), sizes_to_offsets(sizes), n_trees
    )
    return {
        "size": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "keys": keys,
    }


def _compute_shingle_column(width: int, texts: pa.Array) -> dict:
    return {
        "shingles": [
            shingles.view(np.int64) for shingles in _shingle_sets(texts, width)
        ]
    }


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is in ``ids``, a materialized single-column DataFrame."""
    return df.join(broadcast_if_small(ids.toDF("id")), "id", "left_semi")


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether two sets of these sizes that share ``overlap`` shingles meet the Jaccard threshold."""
    return 100 * overlap.cast("long") >= min_percent * (
        size.cast("long") + other_size - overlap
    )


def _merge_clusters(
    clusters: DataFrame, pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and merge ``left_class`` and ``right_class`` for each match."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return clusters
    left_sets = shingle_sets.toDF("left", "ours").join(
        broadcast_if_small(pairs), "left"
    )
    paired_sets = left_sets.join(
        _filter_by_ids(shingle_sets, pairs.select("right")).toDF("right", "theirs"),
        "right",
    )
    edges = paired_sets.filter(
        _meets_threshold(
            F.size(F.array_intersect("ours", "theirs")),
            F.size("ours"),
            F.size("theirs"),
            min_percent,
        )
    )
    endpoint_cols = ["left_class", "right_class"]
    edges = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("smaller"),
        )
    )
    if edges.isEmpty():
        return clusters
    joined = clusters.join(
        find_connected_components(edges).toDF("class", "smaller"), "class", "left"
    )
    return materialize(
        joined.select("id", F.coalesce("smaller", "class").alias("class"))
    )


def _filter_cross_cluster_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one cluster, with that key's aggregates."""
    key_stats = df.groupBy(key).agg(
        (F.min("class") < F.max("class")).alias("mixed"), *aggregates
    )
    return lookup_join(df, key_stats.filter("mixed").drop("mixed"), [key])


def _build_postings(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Build the inverted index for the prefix filter, ranking each set's shingles from rarest to most common.

    Only shingles that occur in several clusters can contribute to a match. A posting's ``room`` counts its
    shingle and those ranked after it, which bounds the overlap of any pair whose rarest common shingle it is.
    Postings with ``room`` below the threshold are dropped, which excludes common passages that make up
    only part of their documents.
    """
    tokens = shingle_sets.select(
        "id",
        "class",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ].alias("shared")
    ranked = (
        _filter_cross_cluster_keys(tokens, "shingle", F.count("*").alias("frequency"))
        .groupBy("id", "size")
        .agg(rarest_first)
    )
    n_shared = F.size("shared")
    min_overlap = F.ceil(F.col("size").cast("long") * min_percent / 100).cast("int")
    prefix = F.posexplode(
        F.slice("shared", 1, F.greatest(n_shared - min_overlap + 1, F.lit(0)))
    ).alias("rank", "shingle")
    postings = ranked.select("id", "size", n_shared.alias("n_shared"), prefix)
    return postings.select(
        "shingle", "id", "size", (F.col("n_shared") - F.col("rank")).alias("room")
    )


def _filter_candidate_pairs(joined_postings: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct cross-cluster pairs of a posting and its ``other`` whose overlap bound meets the threshold."""
    can_match = _meets_threshold(
        F.least("room", "other.room"), F.col("size"), F.col("other.size"), min_percent
    )
    pairs = joined_postings.filter((F.col("class") != F.col("other.class")) & can_match)
    pairs = pairs.select("id", "class", "other.id", "other.class")
    return pairs.toDF("left", "left_class", "right", "right_class").distinct()


def _pairs_with_centres(postings: DataFrame, min_percent: int) -> DataFrame:
    """Pair each posting with its shingle's highest-slack posting, to find the unmerged members of large clusters."""
    slack = (100 + min_percent) * F.col("room").cast("long") - min_percent * F.col(
        "size"
    ).cast("long")
    centre = F.max_by(F.struct(*_POSTING_COLUMNS), F.struct(slack, "id")).alias("other")
    return _filter_candidate_pairs(
        _filter_cross_cluster_keys(postings, "shingle", centre), min_percent
    )


def _remaining_pairs(
    postings: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return all remaining candidate pairs. Postings in a shingle's largest cluster are never joined to each other."""
    aggregates = [
        F.mode("class", True).alias("largest"),
        F.min("size").alias("least_size"),
    ]
    can_match = _meets_threshold(
        F.col("room"), F.col("size"), F.col("least_size"), min_percent
    )
    postings = materialize(
        _filter_cross_cluster_keys(postings, "shingle", *aggregates).filter(can_match)
    )
    minority_postings = postings.filter("class != largest").select(
        "shingle", F.struct(*_POSTING_COLUMNS).alias("other")
    )
    skewed_shingles = materialize(
        minority_postings.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_DIRECT_JOIN_SIZE)
        .select("shingle")
    )
    joined_postings = postings.join(
        minority_postings.join(skewed_shingles, "shingle", "left_anti"), "shingle"
    )
    pairs = _filter_candidate_pairs(
        joined_postings.filter("class = largest OR class < other.class"), min_percent
    )
    if skewed_shingles.isEmpty():
        return pairs
    skewed_postings = materialize(
        postings.join(broadcast_if_small(skewed_shingles), "shingle")
    )
    candidate_sets = _filter_by_ids(
        shingle_sets, materialize(skewed_postings.select("id").distinct())
    )
    return pairs.union(
        bitmap_filter.find_candidate_pairs(skewed_postings, candidate_sets, min_percent)
    ).distinct()


def _assign_clusters(
    texts: DataFrame, distinct_sketches: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Assign a ``class``, the smallest id in its cluster, to each distinct set that has a neighbour in the forest."""
    neighbours = materialize(lsh_forest.find_neighbours(distinct_sketches))
    clusters = materialize(neighbours.select("id").distinct()).withColumn(
        "class", F.col("id")
    )
    candidate_texts = _filter_by_ids(texts, clusters.select("id"))
    shingle_sets = materialize(
        with_computed_columns(
            candidate_texts,
            ["text"],
            "shingles array<long>",
            partial(_compute_shingle_column, width),
        )
    )

    pairs = lsh_forest.select_candidate_pairs(neighbours).withColumns(
        {"left_class": F.col("left"), "right_class": F.col("right")}
    )
    clusters = _merge_clusters(clusters, pairs, shingle_sets, min_percent)

    regions = neighbours.select("id", "region").join(clusters, "id")
    unresolved = materialize(
        _filter_cross_cluster_keys(regions, "region").select("id", "class").distinct()
    )
    postings = materialize(
        _build_postings(
            shingle_sets.join(broadcast_if_small(unresolved), "id"), min_percent
        )
    )
    clusters = _merge_clusters(
        clusters,
        _pairs_with_centres(postings.join(clusters, "id"), min_percent),
        shingle_sets,
        min_percent,
    )
    return _merge_clusters(
        clusters,
        _remaining_pairs(postings.join(clusters, "id"), shingle_sets, min_percent),
        shingle_sets,
        min_percent,
    )


def cluster_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    n_trees: int = lsh_forest.N_TREES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents match if their sets of word shingles, with A to Z lower-cased, have a Jaccard
    similarity of at least ``min_percent``. Each connected component is identified by its smallest id, and
    that document is kept. A threshold below the default needs more trees for the same recall.

    A null or empty text has no shingles and matches nothing; long texts are never truncated.
    A row with a null id matches nothing and is kept. Rows that share an id are treated as one document,
    which can match on any of their texts. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words at least 1"
        )
    texts = documents.select(
        named(id_col).cast("long").alias("id"), named(text_col).alias("text")
    )
    schema = f"size long, digest binary, keys {lsh_forest.KEYS_SCHEMA}"
    sketches = materialize(
        with_computed_columns(
            texts, ["text"], schema, partial(_compute_sketches, shingle_words, n_trees)
        )
    )
    is_matchable = F.isnotnull("id") & (F.col("size") > 0)
    by_digest = sketches.filter(is_matchable).groupBy("digest")
    distinct_sketches = materialize(
        by_digest.agg(F.min("id").alias("id"), F.first("keys").alias("keys"))
    )
    clusters = distinct_sketches.join(
        _assign_clusters(texts, distinct_sketches, shingle_words, min_percent),
        "id",
        "left",
    )
    cluster_by_digest = clusters.select(
        "digest", F.coalesce("class", "id").alias("class")
    )
    component = F.when(is_matchable, F.col("class")).otherwise(F.col("id"))
    return sketches.join(cluster_by_digest, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, with all its columns unchanged.

    If several rows share a kept id, the one with the smallest text is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(
        documents, id_col=id_col, text_col=text_col, **options
    )
    id_stats = clusters.groupBy(named(id_col).alias("id")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates = materialize(
        id_stats.filter("id IS NOT NULL AND (NOT kept OR n > 1)").select("id", "kept")
    )
    packed = documents.select(
        named(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduplicated = packed.join(
        broadcast_if_small(duplicates.select("id")), "id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("id")
    if not repeated_ids.isEmpty():
        min_text_row = F.min_by("row", F.struct(F.col("row")[text_col])).alias("row")
        deduplicated = deduplicated.union(
            _filter_by_ids(packed, repeated_ids).groupBy("id").agg(min_text_row)
        )
    return deduplicated.select("row.*")
