"""Find word pairs at edit distance 1 by comparing dense blocks of their code points.

Two distinct words are one insertion, deletion or substitution apart if and only if the lengths of their
common prefix and common suffix sum to at least the longer word's length minus one. Both lengths are
computed from right-padded matrices with one word per column: one of the words and one of their reversals.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_WORDS = 96
# Maximum code point comparisons per tile. Blocks of very long words are narrowed to stay within it.
_TILE_CELLS = 1 << 22


def code_point_matrix(words: pa.Array, length: int) -> np.ndarray:
    """Encode each word as a column of `length` code points, offset by 1 to reserve 0 for padding."""
    code_points = (
        np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32) + 1
    )
    matrix = np.zeros(
        (len(words), length), np.min_scalar_type(code_points.max(initial=0))
    )
    matrix[np.arange(length) < pc.utf8_length(words).to_numpy()[:, None]] = code_points
    return np.ascontiguousarray(matrix.T)


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for every pair of a column in `left` and a column in `right`."""
    length = len(left)
    remaining_rows = np.arange(length, 0, -1, dtype=np.min_scalar_type(2 * length))[
        :, None, None
    ]
    mismatches = left[:, :, None] != right[:, None, :]
    return length - (mismatches.view(np.uint8) * remaining_rows).max(axis=0)


def find_single_edit_pairs(
    words: pa.Array, groups: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per tile, the indices of same-group word pairs at edit distance 1 and their first mismatch position.

    `groups` must be sorted ascending. `words` must be distinct within each group and have `length` or
    `length - 1` code points. Every pair includes at least one full-length word. Blocks with no group in
    common are not compared.
    """
    forward_matrix = code_point_matrix(words, length)
    reversed_matrix = code_point_matrix(pc.utf8_reverse(words), length)
    is_full_length = forward_matrix[-1] > 0
    group_ends = np.searchsorted(groups, groups, "right")
    block_size = max(1, min(BLOCK_WORDS, isqrt(_TILE_CELLS // length)))
    for left_start in range(0, len(words), block_size):
        left_block = slice(left_start, left_start + block_size)
        end = group_ends[left_block][-1]
        for right_start in range(left_start, end, block_size):
            right_block = slice(right_start, min(right_start + block_size, end))
            prefix_lengths = common_prefix_lengths(
                forward_matrix[:, left_block], forward_matrix[:, right_block]
            )
            suffix_lengths = common_prefix_lengths(
                reversed_matrix[:, left_block], reversed_matrix[:, right_block]
            )
            rows, columns = np.divmod(
                np.flatnonzero(prefix_lengths + suffix_lengths >= length - 1),
                prefix_lengths.shape[1],
            )
            left = rows + left_start
            right = columns + right_start
            is_pair = (
                (left < right)
                & (groups[left] == groups[right])
                & (is_full_length[left] | is_full_length[right])
            )
            yield left[is_pair], right[is_pair], prefix_lengths[rows, columns][is_pair]
