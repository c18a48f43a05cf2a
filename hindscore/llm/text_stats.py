"""Compute per-document counts and ratio features for quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.shards import with_computed_columns
from hindscore.llm.words import TokenizedShard, mark_run_starts

# The characters counted by each column.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
SHORT_WORD_BYTES = 3
REPEAT_NGRAM_SIZE = 3

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]

# Spark SQL expressions over the count columns. A ratio is 0 when its total count is 0.
FEATURES = {
    "log_words": "ln(1 + n_words)",
    "log_word_length": "ln(1 + word_chars / greatest(n_words, 1))",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "stop_share": "n_stops / greatest(word_chars, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "word_variety": "ln(1 + n_distinct_words) / ln(2 + n_words)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _dictionary_encode(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as dense integer ids, assigned in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_bytes(words: TokenizedShard, target_bytes: bytes) -> np.ndarray:
    is_match = np.frombuffer(
        words.data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), words.offsets))


def _count_word_repeats(words: TokenizedShard) -> dict[str, np.ndarray]:
    vocab_size = len(words.vocabulary)
    ngram_ids = _dictionary_encode(words.text_of * vocab_size + words.ids)
    is_first_occurrence = mark_run_starts(np.maximum.accumulate(ngram_ids))
    starts = np.flatnonzero(words.remaining >= REPEAT_NGRAM_SIZE)
    ngram_ids = ngram_ids[starts]
    for offset in range(1, REPEAT_NGRAM_SIZE):
        # Prune unique n-grams: a longer n-gram can only repeat if its prefix does.
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = _dictionary_encode(
            ngram_ids[is_duplicate] * vocab_size + words.ids[starts + offset]
        )
    in_repeated_ngram = np.zeros(len(words), bool)
    in_repeated_ngram[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return {
        "n_distinct_words": words.total(is_first_occurrence),
        "n_repeat_words": words.total(in_repeated_ngram),
    }


def _count_line_repeats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    row_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    distinct_line_rows = np.unique(
        _dictionary_encode(lines.filter(is_non_blank)) * len(texts) + row_indices
    ) % len(texts)
    n_lines = np.bincount(row_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_line_rows, minlength=len(texts)),
    }


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedShard(texts)
    word_bytes = words.ends - words.starts
    continuation_bytes = _count_bytes(words, bytes(range(0x80, 0xC0)))
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_bytes) - continuation_bytes,
        "n_short_words": words.total(word_bytes <= SHORT_WORD_BYTES),
        **{
            name: _count_bytes(words, chars.encode())
            for name, chars in CHARACTER_CLASSES.items()
        },
        **_count_word_repeats(words),
        **_count_line_repeats(texts),
    }


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with ``COUNT_COLUMNS`` and ``FEATURES``, without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    the words in any trigram that occurs more than once in the text. All counts are exact at any length,
    and 0 for a null or empty text. Other columns pass through, unless an output column has the same name.
    """
    counts_df = with_computed_columns(
        df,
        [text_col],
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        _compute_counts,
    )
    return counts_df.withColumns(
        {name: F.expr(formula) for name, formula in FEATURES.items()}
    )


def training_arrays(labelled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels from the statistics of a ``sample_labelled_texts`` sample, in its random order."""
    table = labelled_df.select("draw", "good", *FEATURES).toArrow().sort_by("draw")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return features, table["good"].to_numpy().astype(bool)
