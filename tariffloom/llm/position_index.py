"""A bit-sliced index that finds the words within one edit of a query.

For each position and letter, a bitset holds the words with that letter at that position. A query
scans the positions while tracking two sets of words, those that match exactly so far and those that
match with one edit, as in Wu and Manber's approximate matching (1992). Each bit represents a
vocabulary word, so one machine instruction advances 64 words, and each step is vectorized over all
queries.
"""

import numpy as np


class PositionIndex:
    """An index of equal-length words, given as matrix rows of letter codes below ``alphabet_size``."""

    def __init__(self, words: np.ndarray, alphabet_size: int) -> None:
        self._words, self._alphabet = words, alphabet_size
        self._lanes, bit_offsets = np.divmod(np.arange(len(words)), 64)
        self._bits = np.uint64(1) << bit_offsets.astype(np.uint64)
        self._everything = np.zeros(-(-len(words) // 64), np.uint64)
        np.add.at(self._everything, self._lanes, self._bits)

    def bitsets(self, position: int) -> np.ndarray:
        """Build one bitset per letter, marking the words with that letter at ``position``.

        A search needs one position at a time, so memory does not grow with word length.
        """
        num_lanes = len(self._everything)
        bitsets = np.zeros(self._alphabet * num_lanes, np.uint64)
        np.add.at(
            bitsets, self._words[:, position] * num_lanes + self._lanes, self._bits
        )
        return bitsets.reshape(self._alphabet, num_lanes)

    def near(
        self, queries: np.ndarray, is_longer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, word) pairs that differ by exactly one substitution or deletion.

        ``queries`` has one more column than the words, used only where ``is_longer`` is true.
        """
        is_longer = is_longer[:, None]
        # After its extra letter, a longer query is one position ahead of the words.
        shifted = np.where(is_longer, queries[:, 1:], queries[:, :-1])
        no_error = np.tile(self._everything, (len(queries), 1))
        one_error = no_error * is_longer
        for position in range(self._words.shape[1]):
            letter_bitsets = self.bitsets(position)
            matched = no_error & letter_bitsets[queries[:, position]]
            one_error &= letter_bitsets[shifted[:, position]]
            one_error |= np.where(is_longer, matched, no_error ^ matched)
            no_error = matched
        return _unpack_bitsets(one_error)


def _unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, lanes = np.nonzero(bitsets)
    bits = np.unpackbits(
        bitsets[rows, lanes].astype("<u8").view(np.uint8), bitorder="little"
    )
    entry_indices, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
    return rows[entry_indices], 64 * lanes[entry_indices] + bit_offsets
