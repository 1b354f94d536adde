"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cornerwise.session import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches

__all__ = [
    "BATCH_BYTES",
    "BATCH_BYTES_SETTING",
    "byte_slices",
    "run_starts",
    "scramble",
    "use_small_batches",
]


def byte_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about `size` bytes, to bound a task's memory usage."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014), a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
