"""Find and remove benchmark passages by searching an FM-index of each corpus shard.

Texts are compared as words: A to Z are lowercased, and non-alphanumeric ASCII characters are delimiters.
An item's *n-grams* are its runs of ``width`` words, or the whole item if it is shorter. The corpus is
never shuffled if the benchmark fits in one block: each task indexes and searches its own shards.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.fm_index import FmIndex
from hindscore.llm.shards import (
    as_text,
    lists_by_row,
    named,
    pack_columns,
    unpack_columns,
    with_computed_columns,
)
from hindscore.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    TokenizedShard,
    ranges_to_mask,
    sizes_to_offsets,
    concat_ranges,
)
from hindscore.session import materialize

NGRAM_SIZE = 10
# Maximum bytes of benchmark text per broadcast block, excluding the block's longest item.
BLOCK_BYTES = 8 << 20
SEPARATOR, FIRST_WORD_SYMBOL = 1, 2

CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>"


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into one or more blocks, checking the size limit before collecting any."""
    size, n_blocks = F.octet_length("text"), 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block).agg(
            (F.sum(size) - F.max(size)).alias("bytes")
        )
        largest_size = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= block_bytes:
            return (
                items.filter(block == block_id).toArrow()
                for block_id in range(n_blocks)
            )
        n_blocks = math.ceil(n_blocks * largest_size / block_bytes)


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Encode the distinct n-grams as rows of 1-based vocabulary ids and map each to its source items."""
    words = TokenizedShard(
        items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_TABLE, fold_case=True
    )
    starts = np.flatnonzero((words.remaining >= width) | (words.position == 0))
    in_bounds = np.arange(width) < words.remaining[starts, None]
    all_ngrams = (words.ids.astype(np.int32) + 1).take(
        starts[:, None] + np.arange(width), mode="clip"
    ) * in_bounds
    ngrams, ngram_ids = np.unique(all_ngrams, axis=0, return_inverse=True)
    ngram_ids, item_indices = np.divmod(
        np.unique(ngram_ids * len(items) + words.text_of[starts]), max(len(items), 1)
    )
    return {
        "vocabulary": words.vocabulary,
        "phrases": ngrams,
        "item_bounds": sizes_to_offsets(np.bincount(ngram_ids)),
        "items": item_indices,
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_ngram_matches(
    words: TokenizedShard, ngram_index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and starting word index of every match in a shard."""
    fm_index = FmIndex(
        np.insert(words.ids + FIRST_WORD_SYMBOL, words.bounds[1:], SEPARATOR)
    )
    shard_word_ids = pc.index_in(ngram_index["vocabulary"], words.vocabulary)
    ngrams = np.append(
        0, pc.add(shard_word_ids, FIRST_WORD_SYMBOL).fill_null(-1)
    ).astype(np.int32)[ngram_index["phrases"]]
    candidate_ids = np.flatnonzero((ngrams >= 0).all(axis=1))
    first_rows, counts = fm_index.search(ngrams[candidate_ids])
    positions = fm_index.locate(concat_ranges(first_rows, counts))
    separators = words.bounds[1:] + np.arange(len(words.counts))
    return np.repeat(candidate_ids, counts), positions - np.searchsorted(
        separators, positions
    )


def _search_shard(
    block: Broadcast, cut: bool, texts: pa.Array, earlier: pa.Array | None = None
) -> dict:
    words = TokenizedShard(texts, ALPHANUMERIC_TOKEN_TABLE, fold_case=True)
    ngram_index = block.value
    ngram_ids, match_starts = _find_ngram_matches(words, ngram_index)
    is_matched = ranges_to_mask(
        match_starts,
        match_starts + (ngram_index["phrases"][ngram_ids] > 0).sum(axis=1),
        len(words),
    )

    rows, ngram_ids = np.unique([words.text_of[match_starts], ngram_ids], axis=1)
    offsets = ngram_index["item_bounds"]
    n_items = offsets[ngram_ids + 1] - offsets[ngram_ids]
    matches = np.unique(
        [
            np.repeat(rows, n_items),
            ngram_index["items"][concat_ranges(offsets[ngram_ids], n_items)],
        ],
        axis=1,
    )
    item_ids = [set() for _ in range(len(texts))]
    for row, item in matches.T.tolist():
        item_ids[row].add(ngram_index["item_ids"][item])

    if earlier is not None:
        char_starts, _ = words.char_spans(
            np.arange(len(words)), np.arange(len(words)) + 1
        )
        for row, earlier_matches in enumerate(earlier.to_pylist()):
            row_slice = slice(*words.bounds[row : row + 2])
            for match in earlier_matches or []:
                item_ids[row].update(match["item_ids"])
                for span in match["spans"]:
                    is_matched[row_slice][
                        slice(
                            *np.searchsorted(
                                char_starts[row_slice], [span["start"], span["end"]]
                            )
                        )
                    ] = True

    run_starts, run_stops = words.runs(is_matched)
    spans = pa.StructArray.from_arrays(
        words.char_spans(run_starts, run_stops), ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_hit": words.total(is_matched),
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": lists_by_row(words.text_of[run_starts], spans, len(texts)),
        "text": words.without(is_matched) if cut else None,
    }


def _search_benchmark(
    texts: DataFrame,
    benchmark: DataFrame,
    width: int,
    block_bytes: int,
    item_col: str,
    text_col: str,
    cut: bool,
) -> DataFrame:
    """Search ``text`` in one pass per benchmark block. The last pass merges the matches from earlier passes."""
    if width < 1:
        raise ValueError("width must be at least 1")
    item_id = F.coalesce(as_text(item_col), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, as_text(text_col).alias("text")).distinct()
    sc = texts.sparkSession.sparkContext
    digest = F.md5("text").alias("digest")
    block, block_matches = None, []
    for table in _blocks(items, block_bytes):
        if block is not None:
            search = partial(_search_shard, block, False)
            results = with_computed_columns(
                texts.select(digest, "text"), ["text"], CONTAMINATION_SCHEMA, search
            )
            block_matches.append(
                materialize(
                    results.filter("n_hit > 0")
                    .select("digest", "item_ids", "spans")
                    .distinct()
                )
            )
            block.destroy()
        block = sc.broadcast(_build_ngram_index(table, width))
    input_cols = ["text"]
    if block_matches:
        matches_agg = F.collect_list(F.struct("item_ids", "spans")).alias("earlier")
        earlier = materialize(
            reduce(DataFrame.union, block_matches).groupBy("digest").agg(matches_agg)
        )
        texts = texts.select("*", digest).join(earlier, "digest", "left").drop("digest")
        input_cols = ["text", "earlier"]
    return with_computed_columns(
        texts,
        input_cols,
        CONTAMINATION_SCHEMA + ", text string" * cut,
        partial(_search_shard, block, cut),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, and overlap with the benchmark.

    ``n_hit`` counts the words covered by any matching n-gram, ``item_ids`` lists the matching items as
    sorted strings, and ``spans`` holds the merged runs of matched words as code point offsets.

    Null or empty texts and items have no words, and long texts are never truncated. A null item id
    becomes the empty string, and items are deduplicated. Rows with a null or duplicate id are each
    searched like any other. Other columns are ignored. An empty benchmark produces no matches.
    """
    texts = documents.select(named(id_col).alias("id"), named(text_col).alias("text"))
    return _search_benchmark(
        texts, benchmark, width, block_bytes, item_col, text_col, cut=False
    ).withColumnRenamed("id", id_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    drop_from_share: float = 1.0,
    width: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from the documents.

    A document is dropped if its spans cover at least ``drop_from_share`` of its words. The default drops
    only fully contaminated documents, and 0 drops any with a span. Documents without a span, including
    those with null text, are unchanged. Other columns are preserved regardless of their names.
    """
    results = _search_benchmark(
        pack_columns(documents, text_col),
        benchmark,
        width,
        block_bytes,
        item_col,
        text_col,
        cut=True,
    )
    should_keep = (F.col("n_hit") == 0) | (
        F.col("n_hit") < drop_from_share * F.col("n_words")
    )
    return unpack_columns(results.filter(should_keep), documents.columns, text_col)
