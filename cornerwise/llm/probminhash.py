"""ProbMinHash signatures of weighted word shingles (Ertl, 2020), and the exact similarity they estimate.

A document is modelled as a distribution over its shingles, weighted by frequency. The probability that
two signatures match in a register equals the documents' probability Jaccard similarity (Moulton and
Jiang, 2018). This reduces to ordinary Jaccard similarity when no shingle repeats within a document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cornerwise.llm.batches import run_starts, scramble

# The SplitMix64 increment: 2^64 divided by the golden ratio.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# Arrivals to sample per batch, which avoids one NumPy call per arrival when few shingles remain.
_ARRIVALS_PER_CALL = 20_000


class ShingleBag(NamedTuple):
    """A document's distinct shingle hashes in ascending order, and their weights, which sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on whitespace and return the 32-bit hashes of its lowercased words."""
    tokenized = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = tokenized.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary), "<u4", len(vocabulary)
    )
    return np.split(
        hashes[words.indices.to_numpy()], tokenized.offsets.to_numpy()[1:-1]
    )


def build_shingle_bag(words: np.ndarray, shingle_size: int) -> ShingleBag:
    """Build a weighted bag of `shingle_size`-word shingles. A shorter or empty text yields a single shingle."""
    shingle_size = min(shingle_size, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = np.ones(n_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * _SPLITMIX_INCREMENT + words[offset : offset + n_shingles]
    shingles = np.sort(scramble(shingles))
    starts = run_starts(shingles)
    return ShingleBag(
        shingles[starts], (np.append(starts[1:], n_shingles) - starts) / n_shingles
    )


def compute_signatures(bags: Sequence[ShingleBag], n_registers: int) -> np.ndarray:
    """Return one signature row per bag, holding the shingle with the earliest arrival in each register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random
    register. A shingle is pruned once its arrival time reaches its document's maximum register time, since it
    can no longer update any register. The cost thus scales with shingles plus registers, not their product.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    inv_weights = 1 / np.concatenate([bag.weights for bag in bags])
    rows = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    last_times = np.zeros(len(shingles))
    n_arrivals = 0
    min_times = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    while len(shingles):
        steps = max(1, min(_ARRIVALS_PER_CALL // len(shingles), n_arrivals))
        draws = scramble(
            np.arange(n_arrivals + 1, n_arrivals + steps + 1, dtype=np.uint64)[:, None]
            * _SPLITMIX_INCREMENT
            + shingles
        )
        times = -np.log(((draws >> 32) + 0.5) / (1 << 32)) * inv_weights
        times[0] += last_times
        if steps > 1:
            times = times.cumsum(axis=0)
        register_ids = ((draws & 0xFFFFFFFF) * np.uint64(n_registers) >> 32).view(
            np.int64
        ) + rows * n_registers
        np.minimum.at(min_times, register_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[register_ids] == times)
        signatures[register_ids.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[rows]
        )
        shingles = shingles[active]
        inv_weights = inv_weights[active]
        rows = rows[active]
        last_times = times[-1][active]
        n_arrivals += steps
    return signatures.reshape(-1, n_registers)


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one hash per equal-sized LSH band of each signature. Different bands collide only by chance."""
    salted_hashes = scramble(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return salted_hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def similarity_upper_bound(
    first_share: float | np.ndarray, second_share: float | np.ndarray
) -> float | np.ndarray:
    """Return the maximum similarity of two documents whose common shingles have at most these weight fractions."""
    product = first_share * second_share
    return product / np.maximum(
        first_share + second_share - product, np.finfo(float).tiny
    )


def probability_jaccard(first: ShingleBag, second: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    This is the sum over common shingles i of 1 / sum over all shingles j of max(x_j / x_i, y_j / y_i).
    With the common shingles sorted by x / y, the maximum switches arguments exactly at i, so cumulative
    sums replace the inner sum.
    """
    indices = np.searchsorted(second.shingles, first.shingles) % len(second.shingles)
    is_common = second.shingles[indices] == first.shingles
    x = first.weights[is_common]
    y = second.weights[indices[is_common]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)))
