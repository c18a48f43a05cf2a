"""An FM-index over integer symbols with vectorized batch search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from hindscore.llm.words import sizes_to_offsets, mark_run_starts

# Suffix array sampling interval in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be the only 0.
    """
    n, prefix_length = len(symbols), 1
    order = np.arange(n)
    tied = np.arange(n)
    rank = symbols.astype(np.int64)
    base = max(n, int(rank.max()) + 1)
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank[np.minimum(suffixes + prefix_length, n - 1)]
        by_key = np.argsort(keys)
        order[tied] = suffixes = suffixes[by_key]
        is_run_start = mark_run_starts(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length = prefix_length * 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where all zeros precede all ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A symbol sequence that answers rank queries in one step per symbol bit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = {}
        for shift in reversed(range((n_symbols - 1).bit_length())):
            bits = (symbols & (1 << shift)) > 0
            self._levels[shift] = BitVector(bits)
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(mark_run_starts(symbols))
        self._leaf_start = np.zeros(n_symbols, np.int64)
        self._leaf_start[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Symbols must occur in the sequence."""
        for shift, level in self._levels.items():
            positions = level.descend(positions, symbols >> shift & 1)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            bits = level.at(positions)
            symbols = symbols * 2 + bits
            positions = level.descend(positions, bits)
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """An index that finds all occurrences of patterns in a sequence of positive symbols without storing the sequence."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._first_row = sizes_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1], len(self._first_row) - 1)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Each pattern is a row of symbols that occur in the sequence. Shorter patterns are padded with 0.
        """
        bounds = np.tile([[0], [self._first_row[-1]]], len(patterns))
        for column in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (column > 0))
            symbols = column[active]
            bounds[:, active] = self._first_row[symbols] + self._preceding.rank(
                symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
