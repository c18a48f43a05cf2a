"""Remove duplicate passages from a corpus, using difference-cover sampling to find candidates.

A difference cover is a set of residues whose differences give every residue modulo its period. Any
two copies of a window, however they are shifted, therefore have a cover position at the same offset
within their first period. So it is enough to hash a short n-gram (an *anchor*) at cover positions,
under a third of all positions. Only duplicated anchors are extended to the full windows around
them, and only those windows are compared to find the first occurrence.

Texts are shuffled once, into shards. Each shard deduplicates locally and emits each distinct hash
once, and ``repeated_hashes`` merges those in groups of bounded size, even for a heavily skewed
passage. Duplicates are never enumerated pairwise.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.repeated_hashes import (
    MAX_ID,
    MAX_FAN_OUT,
    BUCKET_ROWS_SCHEMA,
    Hashes,
    Levels,
    DeduplicationPolicy,
    repeated_offsets,
)
from hindscore.llm.shards import SHARD_BYTES, as_text, named
from hindscore.llm.words import (
    TokenizedShard,
    ranges_to_mask,
    mix64,
    compute_window_hashes,
)

NGRAM_SIZE = 20
# Perfect difference covers, by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often repeat by chance.
MIN_ANCHOR_WORDS = 8

_RESULT_SCHEMA = "id long, n_words long, n_removed long, text string"
# An anchor hash collision only adds candidate windows, so 32-bit keys are enough for anchors.
_ANCHORS = DeduplicationPolicy(np.uint32, spare_first=False)
_WINDOWS = DeduplicationPolicy(np.uint64, spare_first=True)


def choose_period(width: int) -> int:
    """Return the longest period whose anchors have at least ``MIN_ANCHOR_WORDS`` words, or 1 if there is none."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or width - period + 1 >= MIN_ANCHOR_WORDS
    )


def _read_shard(table: pa.Table) -> tuple[pa.Table, TokenizedShard]:
    """Sort a shard into corpus order and tokenize it. Every pass must see the same row order."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    return table, TokenizedShard(table["text"].combine_chunks())


def remove_repeats(
    documents: DataFrame,
    width: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return each row's integer id, ``n_words``, ``n_removed``, and text with duplicate passages removed.

    A word is removed if it lies in a window of ``width`` words that also occurs earlier: in a document
    with a smaller id, or earlier in the same text. Windows are compared on the original input. Each run
    of removed words is deleted as one span, preserving the whitespace around it. Windows are treated as
    equal if their 64-bit hash and bucket match. The number of buckets grows with the corpus, so the
    false positive rate is about 1e-13 per window at any size.

    A null text stays null, and texts of fewer than ``width`` words are unchanged. Long texts are not
    truncated. Null ids sort last. Rows that share an id are separate documents in a deterministic order,
    so one row in each set of duplicates keeps its text. Other columns are ignored, and empty input
    returns no rows.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = documents.select(
        named(id_col).cast("long").alias("id"), as_text(text_col).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    levels = Levels.of(documents.sparkSession, n_shards, max_fan_out)
    period = choose_period(width)
    anchor_width = width - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, words = _read_shard(table)
        starts = np.flatnonzero(
            in_cover[words.position % period] & (words.remaining >= anchor_width)
        )
        hashes = compute_window_hashes(words.hashes, anchor_width)[starts]
        shard_ids = np.full_like(starts, key[0].as_py())
        return levels.offered(
            _ANCHORS,
            Hashes(
                (hashes >> 32) % levels.n_buckets,
                hashes,
                np.zeros_like(starts),
                shard_ids,
                starts,
            ),
        )

    def hash_candidate_windows(
        key: tuple, table: pa.Table, duplicate_anchors: pa.Table
    ) -> pa.Table:
        table, words = _read_shard(table)
        anchors = repeated_offsets(duplicate_anchors)
        is_candidate = ranges_to_mask(
            anchors - np.minimum(words.position[anchors], period - 1),
            anchors + 1,
            len(words),
        )
        starts = np.flatnonzero(is_candidate & (words.remaining >= width))
        keys, bucket_hashes = (
            compute_window_hashes(word_hashes, width)[starts]
            for word_hashes in (words.hashes, mix64(words.hashes))
        )
        doc_ids = table["id"].fill_null(MAX_ID).to_numpy()[words.text_of[starts]]
        shard_ids = np.full_like(starts, key[0].as_py())
        return levels.offered(
            _WINDOWS,
            Hashes(bucket_hashes % levels.n_buckets, keys, doc_ids, shard_ids, starts),
        )

    def remove_duplicate_windows(
        table: pa.Table, duplicate_windows: pa.Table
    ) -> pa.Table:
        table, words = _read_shard(table)
        starts = repeated_offsets(duplicate_windows)
        is_removed = ranges_to_mask(starts, starts + width, len(words))
        counts = {"n_words": words.counts, "n_removed": words.total(is_removed)}
        return pa.table(
            {"id": table["id"], **counts, "text": words.without(is_removed)}
        )

    shard_id = F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)).cast("int")
    shards = levels.grouped(texts.withColumn("shard", shard_id), "shard")
    duplicate_anchors = levels.repeats(
        shards.applyInArrow(hash_anchors, BUCKET_ROWS_SCHEMA), _ANCHORS
    )
    duplicate_windows = levels.repeats(
        shards.cogroup(duplicate_anchors).applyInArrow(
            hash_candidate_windows, BUCKET_ROWS_SCHEMA
        ),
        _WINDOWS,
    )
    result = shards.cogroup(duplicate_windows).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )
    return result.toDF(id_col, "n_words", "n_removed", text_col)
