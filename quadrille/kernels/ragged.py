"""Index arithmetic for ragged arrays stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into (range index, value) pairs."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - counts_to_offsets(counts)[:-1])[range_idx],
    )


def batch_slices(counts: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices that group consecutive lists into batches of about ``batch_size`` elements."""
    offsets = counts_to_offsets(counts)
    start = 0
    while start < len(counts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flags(length: int, indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the given length that is true at ``indices``."""
    mask = np.zeros(length, bool)
    mask[indices] = True
    return mask
