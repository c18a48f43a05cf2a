"""A conditional random field (CRF) tagger for PII, trained on labelled spans with word-shape features.

A shape has ``X`` for a run of capitals, ``x`` for a run of other letters, ``d`` for each digit, and
punctuation unchanged. Each line is one CRF sequence. A word's features come from its own shape and
the shapes in its context window, plus lexical features for a small set of cue words.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hindscore.llm import crf
from hindscore.llm.words import (
    TokenizedShard,
    to_binary_array,
    sizes_to_offsets,
    mark_run_starts,
    to_utf8_buffer,
)

# Context words that indicate either PII or a number that is not PII.
CUE_WORDS = tuple(
    "mr mrs ms dr prof dear herr frau mme sr sra name signed "
    "phone tel call fax mobile at dot card visa ip host token api_key secret password bearer "
    "order invoice isbn version build commit year page total".split()
)
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 0x80),
)
_PUNCTUATION = string.punctuation.encode()
_REPEATED_BYTE_PATTERN = re.compile(rb"(.)\1+", re.DOTALL)


class Tagger(NamedTuple):
    """A trained model with BIO labels: 0 is outside any span; for kind ``k``, ``2k + 1`` is B and ``2k + 2`` is I."""

    kinds: list[str]
    cues: Sequence[str]
    features: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray


def _word_features(shape: bytes, cue: int) -> list[tuple]:
    """Extract a word's features. The core is the shape without leading and trailing punctuation."""
    core = shape.strip(_PUNCTUATION)
    short_shape = _REPEATED_BYTE_PATTERN.sub(rb"\1", core)
    n_digits = core.count(b"d")
    return [
        ("bias",),
        ("cue", cue),
        ("core", core if len(core) <= 24 else None),
        ("outline", short_shape if len(short_shape) <= 12 else None),
        ("digits", min(n_digits, 20), b"x" in core.lower()),
        (
            "marks",
            bytes(sorted(set(core.translate(None, b"Xxd")))),
            min(core.count(b":"), 3),
        ),
        ("at sign", b"@" in core),
        ("first", shape[:1]),
        ("last", shape[-1:]),
    ]


def _word_types(
    words: TokenizedShard, cues: Sequence[str]
) -> tuple[list[list[tuple]], np.ndarray]:
    """Return the features of each word type and the type id of each word. Type 0 is padding at line boundaries."""
    vocab_bytes, bounds = to_utf8_buffer(words.vocabulary)
    char_classes = np.frombuffer(vocab_bytes.translate(_SHAPE_OF_BYTE), np.uint8)
    keep_mask = mark_run_starts(char_classes) | (
        (char_classes != ord("x")) & (char_classes != ord("X"))
    )
    keep_mask[bounds[:-1]] = True
    shapes = to_binary_array(
        char_classes[keep_mask], sizes_to_offsets(keep_mask)[bounds]
    ).dictionary_encode()
    normalised = pc.ascii_lower(
        pc.ascii_trim(words.vocabulary.view(pa.large_string()), string.punctuation)
    )
    cue_ids = (
        pc.index_in(normalised, pa.array(cues, pa.large_string()))
        .fill_null(len(cues))
        .to_numpy()
    )
    type_keys, type_ids = np.unique(
        shapes.indices.to_numpy().astype(np.int64) * (len(cues) + 1) + cue_ids,
        return_inverse=True,
    )
    type_shape_ids, type_cue_ids = np.divmod(type_keys, len(cues) + 1)
    type_features = map(
        _word_features,
        shapes.dictionary.take(type_shape_ids).to_pylist(),
        type_cue_ids.tolist(),
    )
    return [_word_features(b"", -1), *type_features], (type_ids + 1)[words.ids]


def _line_lengths(words: TokenizedShard) -> np.ndarray:
    """Return the word count of each non-blank line."""
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    return np.diff(np.union1d(line_breaks, words.bounds))


def _context_types(type_ids: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each of ``CONTEXT_OFFSETS``, return the type ids of the words at that offset within the same line."""
    padding = max(map(abs, CONTEXT_OFFSETS))
    positions = np.arange(len(type_ids)) + padding * np.repeat(
        np.arange(len(lengths)) + 1, lengths
    )
    padded = np.zeros(len(type_ids) + padding * (len(lengths) + 1), np.int64)
    padded[positions] = type_ids
    return [padded[positions + offset] for offset in CONTEXT_OFFSETS]


def _emissions(
    weights: np.ndarray, feature_ids: np.ndarray, context_types: list[np.ndarray]
) -> np.ndarray:
    scores = np.zeros((len(context_types[0]), weights.shape[2]), weights.dtype)
    for offset_weights, type_ids in zip(weights, context_types):
        scores += offset_weights[feature_ids].sum(axis=1).take(type_ids, axis=0)
    return scores


def _spans_to_labels(
    words: TokenizedShard, spans: list[list[dict]], kinds: list[str]
) -> np.ndarray:
    """Convert spans to one BIO label per word. A word belongs to any span that it overlaps."""
    starts, ends = words.char_spans(np.arange(len(words)), np.arange(len(words)) + 1)
    labels = np.zeros(len(words), np.int64)
    for first, stop, row_spans in zip(words.bounds, words.bounds[1:], spans):
        for span in row_spans:
            word_indices = first + np.flatnonzero(
                (starts[first:stop] < span["end"]) & (ends[first:stop] > span["start"])
            )
            labels[word_indices] = 2 * kinds.index(span["kind"]) + 2
            labels[word_indices[:1]] -= 1
    return labels


def train(
    examples: pa.Table,
    cues: Sequence[str] = CUE_WORDS,
    steps: int = 80,
    l2_penalty: float = 0.05,
) -> Tagger:
    """Fit a tagger to a small table of ``text`` and ``spans``, using AdaGrad on the L2-regularised likelihood.

    Null texts and incomplete spans are skipped. A tagger trained without any spans predicts none.
    """
    raw_spans = examples["spans"].to_pylist()
    spans = [
        [span for span in row_spans or [] if span and None not in span.values()]
        for row_spans in raw_spans
    ]
    words = TokenizedShard(examples["text"].combine_chunks())
    kinds = sorted({span["kind"] for row_spans in spans for span in row_spans})
    (type_features, type_ids), lengths, labels = (
        _word_types(words, cues),
        _line_lengths(words),
        _spans_to_labels(words, spans, kinds),
    )
    # Feature id 0 has zero weight and is reserved for features not seen in training.
    feature_index = {}
    feature_ids = np.array(
        [
            [
                feature_index.setdefault(feature, len(feature_index) + 1)
                for feature in features
            ]
            for features in type_features
        ]
    )
    context_types = _context_types(type_ids, lengths)
    n_labels = 2 * len(kinds) + 1
    weights = np.zeros((len(CONTEXT_OFFSETS), len(feature_index) + 1, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    squared_grad_sums = [np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)]
    for _ in range(steps):
        emission_grads, transition_grads = crf.compute_gradients(
            _emissions(weights, feature_ids, context_types),
            transitions,
            lengths,
            labels,
        )
        weight_grads = np.zeros_like(weights)
        for grads, offset_types in zip(weight_grads, context_types):
            type_grads = np.column_stack(
                [
                    np.bincount(offset_types, column, len(type_features))
                    for column in emission_grads.T
                ]
            )
            np.add.at(grads, feature_ids, type_grads[:, None])
        for params, grads, squared_grad_sum in zip(
            (weights, transitions), (weight_grads, transition_grads), squared_grad_sums
        ):
            grads += l2_penalty * params
            squared_grad_sum += grads**2
            params -= 0.5 * grads / np.sqrt(squared_grad_sum)
    return Tagger(
        kinds,
        cues,
        feature_index,
        weights.astype(np.float32),
        transitions.astype(np.float32),
    )


def tag(tagger: Tagger, texts: pa.Array) -> list[tuple[int, str, int, int]]:
    """Return the row index, kind, and start and end in code points of every span that the tagger predicts."""
    words = TokenizedShard(texts)
    (type_features, type_ids), lengths = _word_types(words, tagger.cues), _line_lengths(
        words
    )
    feature_ids = np.array(
        [
            [tagger.features.get(feature, 0) for feature in features]
            for features in type_features
        ]
    )
    labels = crf.viterbi(
        _emissions(tagger.weights, feature_ids, _context_types(type_ids, lengths)),
        tagger.transitions,
        lengths,
    )
    kind_ids = (labels + 1) >> 1
    is_run_start = mark_run_starts(kind_ids) | (labels & 1 == 1)
    is_run_start[sizes_to_offsets(lengths)[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    span_starts = run_starts[kind_ids[run_starts] > 0]
    span_ends = np.append(run_starts, len(labels))[1:][kind_ids[run_starts] > 0]
    kind_names = [tagger.kinds[kind_id - 1] for kind_id in kind_ids[span_starts]]
    return list(
        zip(
            words.text_of[span_starts].tolist(),
            kind_names,
            *(offsets.tolist() for offsets in words.char_spans(span_starts, span_ends))
        )
    )
