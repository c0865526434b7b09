"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

from collections.abc import Iterable, Iterator

import numpy as np

from tariffloom.llm.arrays import flag_run_starts, run_offsets, sort_with_indices
from tariffloom.llm.texts import uint64_windows

_INITIAL_PREFIX_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least the first ``depth`` bytes of each suffix.

    Uses the prefix doubling of Larsson and Sadakane (2007): each group of tied suffixes is refined
    by the ranks of the suffixes that follow the shared prefix, and suffixes with a unique rank are
    skipped in later iterations.
    """
    size = len(data)
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    prefixes = (
        uint64_windows(data, ">")[:size] >> 64 - 8 * _INITIAL_PREFIX_BYTES
    ).view(np.int64)
    keys = prefixes << 3 | np.minimum(size - suffixes, _INITIAL_PREFIX_BYTES)
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(slots):
        keys, sort_indices = sort_with_indices(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        if prefix_length >= depth:
            break
        is_group_start = flag_run_starts(keys)
        new_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        ranks[suffixes] = new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = new_ranks[tied] * (size + 1) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP of each suffix in ``order`` with its predecessor, capped at ``limit`` bytes.

    As in Kasai et al. (2001), suffixes are processed in text order, and each reuses the previous
    match length minus one. Bytes are compared only where that chain breaks.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_chain_start = np.ones(size, bool)
    is_chain_start[1:] = (np.diff(predecessors) != 1) | (
        data[:-1] != data.take(predecessors[:-1], mode="clip")
    )
    chain_offsets = run_offsets(is_chain_start)
    heads = chain_offsets[:-1]
    chain_lengths = np.diff(chain_offsets)
    max_lengths = np.minimum(
        limit + chain_lengths, size - np.maximum(heads, predecessors[heads])
    )
    head_lcp = _match_lengths(
        uint64_windows(data), heads, predecessors[heads], max_lengths
    )
    return np.minimum(np.repeat(heads + head_lcp, chain_lengths)[order] - order, limit)


def _match_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
):
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = windows[left[active] + offset] ^ windows[right[active] + offset]
        lengths[active] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        active = active[difference == 0]
        active = active[max_lengths[active] > offset]
    return np.minimum(lengths, max_lengths)


def merge_runs(runs: Iterable[np.ndarray], key: str) -> Iterator[np.ndarray]:
    """Merge record arrays, each sorted and unique by ``key``, and yield records with duplicate keys.

    Runs of similar size are merged first, so each record takes part in O(log n) merges. Each
    distinct key is held in memory only once or twice, regardless of how many runs contain it.
    """
    stack: list[np.ndarray] = []
    for run in filter(len, runs):
        while stack and len(stack[-1]) <= 2 * len(run):
            run = yield from _merge(stack.pop(), run, key)
        stack.append(run)
    while len(stack) > 1:
        stack.append((yield from _merge(stack.pop(-2), stack.pop(), key)))


def _merge(old: np.ndarray, new: np.ndarray, key: str):
    positions = np.searchsorted(old[key], new[key])
    is_duplicate = old[key].take(positions, mode="clip") == new[key]
    yield np.concatenate([old[positions[is_duplicate]], new[is_duplicate]])
    return np.insert(old, positions[~is_duplicate], new[~is_duplicate])
