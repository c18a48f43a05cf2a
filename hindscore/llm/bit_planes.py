"""Compute exact dot products between the columns of an integer matrix using bit planes.

A column of small non-negative integers is the weighted sum of a few *bit planes*, each holding one bit of
every row, packed 64 rows per word. The dot product of columns a and b is then

    sum over planes p and q of  2 ** (p + q) * popcount(plane p of a AND plane q of b)

Popcounts stay small regardless of the values, and the weights are applied as Python integers when 64 bits
might not be enough, so there is no rounding or overflow.
"""

from itertools import combinations_with_replacement

import numpy as np

WORD_BITS = 64
# Number of words compared per chunk, sized to keep the working set in the CPU cache.
CHUNK_WORDS = 1 << 17


def to_bit_planes(columns: np.ndarray) -> np.ndarray:
    """Pack non-negative ``columns[dimension, row]`` into ``planes[bit, dimension, word]``, padded with zeros."""
    n_dimensions, n_rows = columns.shape
    planes = np.zeros(
        (
            int(columns.max(initial=0)).bit_length(),
            n_dimensions,
            -(-n_rows // WORD_BITS),
        ),
        np.uint64,
    )
    for bit, plane in enumerate(planes):
        packed = np.packbits(
            (columns >> bit & 1).astype(np.uint8), axis=1, bitorder="little"
        )
        plane.view(np.uint8)[:, : packed.shape[1]] = packed
    return planes


def count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set for each pair of dimensions from two bit planes."""
    counts = np.zeros((len(left), len(right)), np.int64)
    left_dims = np.flatnonzero(left.any(axis=1))
    right_dims = np.flatnonzero(right.any(axis=1))
    right_nonzero = right[right_dims]
    chunk_size = max(1, CHUNK_WORDS // max(1, right_nonzero.size))
    for chunk in (
        left_dims[start : start + chunk_size]
        for start in range(0, len(left_dims), chunk_size)
    ):
        counts[np.ix_(chunk, right_dims)] = np.bitwise_count(
            left[chunk, None] & right_nonzero
        ).sum(axis=2, dtype=np.int64)
    return counts


def compute_moments(matrix: np.ndarray) -> np.ndarray:
    """Sum the outer product of ``[1, *x]`` with itself over all rows x, returning Python integers.

    Entry ``[0, 0]`` is the row count, the rest of the first row and column hold the column sums, and the other
    entries are cross-products, so moments from two batches can be merged by addition. Each dimension is shifted
    to a minimum of zero before bit slicing, so the number of planes depends on its range, not its magnitude.
    """
    offsets = np.append(0, matrix.min(axis=0))
    planes = to_bit_planes(
        np.vstack([np.ones(len(matrix), np.int64), matrix.T]) - offsets[:, None]
    )
    fits_int64 = 2 * len(planes) + len(matrix).bit_length() < WORD_BITS
    shifted_moments = np.zeros(
        (len(offsets), len(offsets)), np.int64 if fits_int64 else object
    )
    for low, high in combinations_with_replacement(range(len(planes)), 2):
        counts = count_shared_bits(planes[low], planes[high])
        shifted_moments += (counts if low == high else counts + counts.T).astype(
            shifted_moments.dtype
        ) << (low + high)
    shifted_moments = shifted_moments.astype(object)
    offsets = offsets.astype(object)
    cross_terms = np.outer(offsets, shifted_moments[0])
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(matrix) * np.outer(offsets, offsets)
    )
