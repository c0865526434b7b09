"""Word-level tokenization cache, so that each distinct word is usually encoded only once."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import lengths_to_offsets, concat_ranges
from tariffloom.llm.texts import Spans, Texts, id_and_text_columns, to_list_array

_TASK_BYTES = 128 << 20
_WORDS_PER_CALL = 16_384
_SLOTS_PER_WORD = 8


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def coalesce_small_splits(docs_df: DataFrame) -> DataFrame:
    """Select ids and texts, coalescing small partitions to amortize each task's cache warm-up."""
    texts_df = docs_df.select(id_and_text_columns())
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(total_bytes // (parallelism * _TASK_BYTES), 1)
    return texts_df.coalesce(tasks_per_core * parallelism)


class WordCache:
    """Caches token ids for the first ``size`` distinct words, which include the frequent ones.

    Words are keyed by 64-bit hash. A word whose slot is already occupied is re-encoded when it
    recurs.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], size: int = 1 << 20
    ) -> None:
        self._encode, self._size = encode, size
        self._slots = np.zeros(size * _SLOTS_PER_WORD, np.int32)
        # These arrays grow in place. Entry 0 is a sentinel that empty slots point to.
        self._hashes = array("Q", [0])
        self._offsets = array("q", [0, 0])
        self._ids = array("i")

    def encode(self, texts: Texts, words: Spans) -> pa.ListArray:
        """Return the concatenated token ids of each text's ``words``."""
        hashes = texts.hashes(words)
        num_cached = len(self._hashes)
        entries = self._slots[self._slot_of(hashes)]
        misses = np.flatnonzero(np.asarray(self._hashes)[entries] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = num_cached + inverse
        self._append(
            texts.excerpts(
                words.starts[misses[first_idx]], words.ends[misses[first_idx]]
            )
        )

        starts = np.asarray(self._offsets)[entries]
        lengths = np.asarray(self._offsets)[entries + 1] - starts
        token_ids = np.asarray(self._ids)[concat_ranges(starts, lengths)]
        if num_cached < self._size:
            insertable = np.flatnonzero(self._slots[self._slot_of(new_hashes)] == 0)
            self._slots[self._slot_of(new_hashes[insertable])] = num_cached + insertable
            self._hashes.frombytes(new_hashes.tobytes())
        else:
            del self._ids[self._offsets[num_cached] :], self._offsets[num_cached + 1 :]
        return to_list_array(lengths_to_offsets(lengths)[words.offsets], token_ids)

    def _append(self, words: pa.BinaryArray) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._encode([word.decode(errors="replace") for word in batch])
            ends = len(self._ids) + encoded.offsets.to_numpy()[1:].astype(np.int64)
            self._offsets.frombytes(ends.tobytes())
            self._ids.frombytes(encoded.values.to_numpy().tobytes())

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._slots)).view(np.int64)
