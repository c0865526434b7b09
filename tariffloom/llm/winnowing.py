"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor (minimizer) is the minimum hash of the shorter seeds (k-grams) it contains. It
depends only on the window's content, so identical windows always share an anchor, and it stays
constant over a run of adjacent windows.
"""

from typing import NamedTuple

import numpy as np

from tariffloom.llm.arrays import (
    flag_run_starts,
    count_per_segment,
    doubling_steps,
    concat_ranges,
    run_offsets,
)

# Longer runs occur only in periodic text and are split into multiple runs.
MAX_RUN_LENGTH = 256


class Runs(NamedTuple):
    """Runs of windows sharing an anchor. Only ``periodic`` runs can contain duplicate windows."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the runs by a boolean mask."""
        return Runs(*(values[mask] for values in self))


def winnow(
    seed_hashes: np.ndarray, bounds: np.ndarray, window_size: int, seed_length: int
) -> Runs:
    """Assign every window of ``window_size`` items within a single text to exactly one run.

    ``seed_hashes`` holds the hash of the ``seed_length`` items starting at each position, and
    ``bounds`` holds the text boundaries.
    """
    seeds_per_window = window_size - seed_length + 1
    min_hashes = seed_hashes
    for _, shift in doubling_steps(1, seeds_per_window):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    is_start = flag_run_starts(min_hashes)
    edges = np.concatenate([bounds, bounds - window_size + 1])
    is_start[edges[(edges >= 0) & (edges < len(min_hashes))]] = True
    offsets = run_offsets(is_start)
    split_counts = (np.diff(offsets) - 1) // MAX_RUN_LENGTH
    split_indices = concat_ranges(np.ones_like(split_counts), split_counts)
    is_start[np.repeat(offsets[:-1], split_counts) + MAX_RUN_LENGTH * split_indices] = (
        True
    )

    offsets = run_offsets(is_start)
    starts = offsets[:-1]
    is_repeated_anchor = (seed_hashes[seeds_per_window - 1 :] == min_hashes) & ~is_start
    is_periodic = count_per_segment(is_repeated_anchor, offsets) > 0
    runs = Runs(min_hashes[starts], starts, np.diff(offsets), is_periodic)
    return runs.where(
        starts + window_size <= bounds[np.searchsorted(bounds, starts, side="right")]
    )
