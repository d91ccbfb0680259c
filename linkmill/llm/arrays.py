"""NumPy utilities for ragged arrays, stored as flattened values plus ``offsets`` that mark the list boundaries."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_lists(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its parent list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive elements that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    sorted_keys = np.sort(keys)
    run_offsets = find_run_offsets(sorted_keys)
    return sorted_keys[run_offsets[:-1]], np.diff(run_offsets)


def ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    sort_indices = np.argsort(keys)
    dense_ranks = np.empty(len(keys), np.int64)
    dense_ranks[sort_indices] = owners(find_run_offsets(keys[sort_indices]))
    return dense_ranks


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the sliding windows of ``length`` elements that do not cross a list boundary.

    Return their start indices and the offsets that group the windows by list.
    """
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    window_offsets = lengths_to_offsets(window_counts)
    return (
        np.arange(window_offsets[-1])
        + np.repeat(offsets[:-1] - window_offsets[:-1], window_counts),
        window_offsets,
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``length`` values."""
    num_windows = max(len(values) - length + 1, 0)
    hashes = np.full(num_windows, length, np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)
