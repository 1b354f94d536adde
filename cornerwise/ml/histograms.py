"""Executor-side operations on blocks of binned rows: tree traversal and residual histogram aggregation."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row

from cornerwise.ml.binning import MAX_WORD_VALUES, PackedField

# Pickle these functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target block size. A task holds one block at a time.
BLOCK_BYTES = 4 << 20

# Packed feature words, labels encoded as -1 or 1, and margins (half the log odds).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Split conditions by node ID: word index, divisor, minimum remainder that goes right, and left child ID.
# The right child's ID is the left child's plus one.
Tests = dict[int, tuple[int, int, int, int]]
# A fitted tree's split conditions and each node's contribution to the margin.
BoostingStep = tuple[Tests, np.ndarray]


def blocks(steps: Sequence[BoostingStep], batches: Iterable[Row]) -> Iterator[Block]:
    """Concatenate batches from `bin_examples` into blocks, with margins computed from the given trees."""

    def build_block(block_batches: list[Row]) -> Block:
        words = np.hstack(
            [
                np.frombuffer(row.words, np.uint16).reshape(-1, len(row.labels))
                for row in block_batches
            ]
        )
        signed_labels = (
            2 * np.frombuffer(b"".join(row.labels for row in block_batches), np.int8)
            - 1
        )
        return (
            words,
            signed_labels,
            _advanced(np.zeros(len(signed_labels)), words, steps),
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += len(batch.words) + 8 * len(batch.labels)
        if buffered_bytes >= BLOCK_BYTES:
            yield build_block(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _route_to_nodes(words: np.ndarray, tests: Tests) -> np.ndarray:
    """Return each row's leaf node ID. Evaluating splits on whole columns is faster than filtering rows per node."""
    num_nodes = 2 * len(tests) + 1
    subtree_leaves = dict(
        enumerate(np.arange(num_nodes, dtype=np.min_scalar_type(num_nodes))[:, None])
    )
    for node_id, (word, divisor, threshold, left_child) in sorted(
        tests.items(), reverse=True
    ):
        left = subtree_leaves.pop(left_child)
        right = subtree_leaves.pop(left_child + 1)
        # Compute the remainder manually: NumPy uses SIMD for integer division but not for modulo.
        goes_right = words[word] - words[word] // divisor * divisor >= threshold
        subtree_leaves[node_id] = left + goes_right.view(np.uint8) * (right - left)
    return np.broadcast_to(subtree_leaves[0], words.shape[1])


def _advanced(
    margins: np.ndarray, words: np.ndarray, steps: Sequence[BoostingStep]
) -> np.ndarray:
    return sum(
        (
            node_values.take(_route_to_nodes(words, tests))
            for tests, node_values in steps
        ),
        margins,
    )


def renewed(steps: Sequence[BoostingStep], block: Block) -> Block:
    """Return the block with its margins updated by the given additional trees."""
    words, signed_labels, margins = block
    return words, signed_labels, _advanced(margins, words, steps)


def _pseudo_residuals(
    signed_labels: np.ndarray, margins: np.ndarray, is_first: bool
) -> np.ndarray:
    """Return a tree's targets. As in MLlib: the labels for the first tree, then the negative log loss gradient."""
    return (
        signed_labels.astype(float)
        if is_first
        else 2 * (signed_labels - np.tanh(margins))
    )


def bin_sums(
    fields: list[PackedField],
    unit: float,
    is_first: bool,
    steps: list[BoostingStep],
    tests: Tests,
    nodes: list[int],
    cached: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the concatenated histograms of all fields for each of `nodes`, after applying `steps` to the margins.

    Each bin is a complex number holding the residual sum (real) and row count (imaginary), so one addition updates
    both. Residuals are rounded to multiples of `unit`. All blocks in a partition accumulate into a single result.
    """
    node_offsets = np.full(2 * len(tests) + 1, -1)
    node_offsets[nodes] = np.arange(len(nodes)) * MAX_WORD_VALUES
    word_histograms = np.zeros(
        (max(fields)[0] + 1, len(nodes), MAX_WORD_VALUES), complex
    )
    for words, signed_labels, margins in cached:
        offsets = node_offsets.take(_route_to_nodes(words, tests))
        if tests:
            row_indices = np.flatnonzero(offsets >= 0)
            words, signed_labels, margins, offsets = (
                array.take(row_indices, axis=-1)
                for array in (words, signed_labels, margins, offsets)
            )
        increments = (
            np.rint(
                _pseudo_residuals(
                    signed_labels, _advanced(margins, words, steps), is_first
                )
                / unit
            )
            * unit
            + 1j
        )
        for histogram, word_values in zip(word_histograms, words):
            np.add.at(histogram.ravel(), offsets + word_values, increments)
    field_histograms = (
        word_histograms[
            word, :, : MAX_WORD_VALUES - MAX_WORD_VALUES % (num_bins * stride)
        ].reshape(len(nodes), -1, num_bins, stride)
        for word, stride, num_bins in fields
    )
    yield np.hstack(
        [np.einsum("nhbl->nb", histogram) for histogram in field_histograms]
    )


def leaf_squares(steps: Sequence[BoostingStep], block: Block) -> np.ndarray:
    """Return the sum of squared residuals per node, concatenated across trees. Internal nodes get 0."""
    (words, signed_labels, margins), squared_sums = block, []
    for tests, node_values in steps:
        leaves = _route_to_nodes(words, tests)
        squared_sums.append(
            np.bincount(
                leaves,
                _pseudo_residuals(signed_labels, margins, not squared_sums) ** 2,
                len(node_values),
            )
        )
        margins = margins + node_values.take(leaves)
    return np.concatenate(squared_sums)
