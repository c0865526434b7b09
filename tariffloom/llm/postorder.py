"""A Merkle tree stored as a log of its nodes in postorder, the order in which appends complete them.

On each level, every group of ``arity`` consecutive nodes has a parent, as does a final partial
group. A node's position in the log can be computed from the leaf count alone, so subtrees can be
built independently, and a reader can locate a node's siblings without pointers.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """The shape of a tree with ``size`` leaves at level 0."""

    size: int
    arity: int

    def height(self) -> int:
        """Return the level of the root. A single leaf is its own root."""
        return next(level for level in count() if self.arity**level >= self.size)

    def position(self, level: np.ndarray | int, index: np.ndarray) -> np.ndarray:
        """Return the log position of the node at ``index`` on ``level``, all zero-based.

        A node comes ``level`` positions after its last leaf. Each digit of that leaf's index in
        base ``arity`` counts the complete subtrees of one size that precede it.
        """
        remaining = np.minimum((index + 1) * self.arity**level, self.size) - 1
        log_position = level + np.zeros_like(remaining)
        subtree_size = 1
        while remaining.any():
            remaining, digit = np.divmod(remaining, self.arity)
            log_position += digit * subtree_size
            subtree_size = subtree_size * self.arity + 1
        return log_position

    def append(
        self, digests: Sequence[str], first_index: int, levels: range
    ) -> tuple[list[int], list[str]]:
        """Return the positions and digests of a subtree's nodes in postorder, with its root last.

        ``digests`` holds all its nodes on the lowest of ``levels``, starting at ``first_index``.
        """
        starts = self.position(
            levels.start, first_index + np.arange(len(digests))
        ).tolist()
        pending_children: list[list[str]] = [[] for _ in levels]
        positions, log = [], []
        for start, digest in zip(starts, digests, strict=True):
            completed = [digest]
            for children in pending_children:
                children.append(completed[-1])
                if len(children) < self.arity and start != starts[-1]:
                    break
                completed.append(sha256("".join(children).encode()).hexdigest())
                children.clear()
            positions += range(start, start + len(completed))
            log += completed
        return positions, log

    def siblings(
        self, indices: np.ndarray, levels: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sibling groups on each node's path toward the root, one row per node and level.

        ``indices`` refers to the lowest of ``levels``. Each group member gets a position and a
        side: -1 left of the path, 1 right of it, and 0 for the path node itself and for nodes
        missing from a partial group.
        """
        level = np.arange(levels.start, levels.stop)[:, None]
        path_nodes = indices[:, None, None] // self.arity ** (level - levels.start)
        members = path_nodes - path_nodes % self.arity + np.arange(self.arity)
        sides = np.sign(members - path_nodes) * (
            members * self.arity**level < self.size
        )
        return self.position(level, members).reshape(-1, self.arity), sides.reshape(
            -1, self.arity
        )
