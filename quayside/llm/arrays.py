"""NumPy helpers for ragged and sorted arrays."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def window_coverage_mask(is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of positions covered by windows of ``width`` starting at ``is_start`` flags."""
    n_started = np.cumsum(is_start)
    n_ended = np.concatenate([np.zeros(width, n_started.dtype), n_started])[
        : len(n_started)
    ]
    return n_started > n_ended


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching ``query_keys`` and their positions in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    matched_indices = np.flatnonzero(sorted_keys[positions] == query_keys)
    return matched_indices, positions[matched_indices]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned keys, first-occurrence indices and inverse indices.

    ``sort`` is much faster than ``argsort``, so each key's high bits are packed with its index
    and sorted directly.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys << np.uint64(64 - int(keys.max(initial=1)).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        full_key_order = np.argsort(sorted_keys, kind="stable")
        order = order[full_key_order]
        sorted_keys = sorted_keys[full_key_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    run_starts = np.flatnonzero(is_first)
    inverse = np.empty(len(keys), np.int64)
    is_first[:1] = False
    inverse[order] = np.cumsum(is_first)
    return sorted_keys.take(run_starts), order.take(run_starts), inverse


def reduce_values_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the reduced value for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = run_bounds(keys)[:-1]
    return keys[run_starts], reducer.reduceat(values[order], run_starts)
