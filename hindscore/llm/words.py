"""Vectorized tokenization of a shard of texts into flat arrays, with no per-token Python loop."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _build_word_byte_table(*separators: range) -> bytes:
    """Build a translation table that maps token bytes to 1 and separator bytes to 0."""
    return bytes(
        not any(byte in byte_range for byte_range in separators) for byte in range(256)
    )


# Tokens are delimited either by ASCII whitespace, or by any ASCII byte except digits and lowercase letters.
WHITESPACE_TOKEN_TABLE = _build_word_byte_table(range(0x09, 0x0E), range(0x20, 0x21))
ALPHANUMERIC_TOKEN_TABLE = _build_word_byte_table(
    range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)
)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-sensitive hash."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items by repeated doubling. Trailing windows wrap around."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        current_width = current_width + step
    return hashes


class TokenizedShard:
    """Tokens indexed across a whole shard. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` hold each token's byte range in ``data``, and ``offsets`` the text boundaries.
    With ``fold_case``, ASCII letters are lowercased before tokenization.
    """

    def __init__(
        self,
        texts: pa.Array,
        token_table: bytes = WHITESPACE_TOKEN_TABLE,
        fold_case: bool = False,
    ):
        self.data, self.offsets = to_utf8_buffer(texts)
        self._has_text = texts.is_valid()
        self._read = self.data.lower() if fold_case else self.data
        self.in_word = np.frombuffer(self._read.translate(token_table), bool)
        continues_token = np.zeros(len(self.data) + 1, bool)
        continues_token[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_token[self.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_token[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_token[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        token_bytes = np.frombuffer(self._read, np.uint8)[self.in_word]
        return to_binary_array(
            token_bytes, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct tokens, as bytes."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each token."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across shards."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.ids
        ]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integers or booleans for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def char_spans(
        self, token_starts: np.ndarray, token_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open token ranges to code point ranges within their texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.int8) < -0x40)
        byte_offsets = np.stack(
            [
                self.offsets[self.text_of[token_starts]],
                self.starts[token_starts],
                self.ends[token_ends - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open ranges of consecutive tokens selected by ``mask``, split at text boundaries."""
        run_starts = np.flatnonzero(mark_run_starts(mask, self.text_of))
        return (
            run_starts[mask[run_starts]],
            np.append(run_starts, len(self))[1:][mask[run_starts]],
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with each run of masked tokens removed, preserving other characters and nulls."""
        run_starts, run_ends = self.runs(mask)
        byte_starts = self.starts[run_starts]
        byte_ends = self.ends[run_ends - 1]
        retained_spans = zip(
            [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(self.data)]
        )
        shift = sizes_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(run_starts, self.bounds)
        ]
        filtered_texts = to_binary_array(
            b"".join(self.data[a:b] for a, b in retained_spans), self.offsets - shift
        )
        return pc.if_else(self._has_text, filtered_texts.cast(pa.string()), None)
