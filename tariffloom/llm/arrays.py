"""NumPy utilities shared by the operators. All of them accept empty arrays."""

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to start offsets, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers, returning the sorted keys and their original indices.

    When a key and its index fit in one 64-bit word, they are packed and sorted together, which is
    several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def lookup_values(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value for each query key, returning zero for missing keys."""
    if not len(sorted_keys):
        return np.zeros(query_keys.shape, values.dtype)
    indices = np.searchsorted(sorted_keys[:-1], query_keys)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)


def doubling_steps(width: int, target_width: int) -> Iterator[tuple[int, int]]:
    """Yield the (width, shift) prefix-doubling steps that grow a window to ``target_width``."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield width, shift
        width += shift


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given hashes of ``input_width``-item windows."""
    for current_width, shift in doubling_steps(input_width, width):
        shifted_hashes = hashes[shift:]
        hashes = hashes[:-shift] * pow(GOLDEN_GAMMA, current_width, 1 << 64)
        hashes += shifted_hashes
    return mix64(hashes)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    ``left`` and ``right`` hold the endpoints of each edge.
    """
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


class Tally:
    """Counter for 64-bit keys, with memory usage proportional to the number of distinct keys."""

    def __init__(self) -> None:
        self._keys = [np.empty(0, np.int64)]
        self._counts = [np.empty(0, np.int64)]
        self._unmerged = 0

    def __len__(self) -> int:
        return len(self._keys[0]) + self._unmerged

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> "Tally":
        """Increment each key's count by one per occurrence, or by ``counts`` if given."""
        if counts is None:
            keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        if len(keys):
            self._keys.append(keys.view(np.int64))
            self._counts.append(counts)
            self._unmerged += len(keys)
        if self._unmerged > len(self._keys[0]):
            self.totals()
        return self

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys as signed integers in ascending order, and their counts."""
        if self._unmerged:
            keys = np.concatenate(self._keys)
            counts = np.concatenate(self._counts)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = np.flatnonzero(flag_run_starts(keys))
            self._keys, self._counts = [keys[starts]], [
                np.add.reduceat(counts[order], starts)
            ]
            self._unmerged = 0
        return self._keys[0], self._counts[0]
