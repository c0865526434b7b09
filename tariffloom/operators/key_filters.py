"""Bloom filters that prune rows at scan time when a downstream join would discard them.

Spark injects a runtime filter only when the other side of the join is a simple filtered scan.
This module uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits
in a single 64-bit word, so a membership test takes one lookup, in compiled code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 8 << 20

# Four keys per word and four bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def build_bloom_filter(keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Column:
    """Build a Bloom filter predicate matching every row whose key appears in ``keys``.

    False positives are possible, so an exact join must follow. The filter size is capped at
    ``max_bytes``; exceeding its capacity only increases the false positive rate.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_hash = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY)
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    # Build the filter at maximum size on the executors, then shrink it based on word occupancy.
    max_words = 1 << (max(max_bytes // 8, 1).bit_length() - 1)
    occupied = (
        keys.groupBy(word_hash.bitwiseAND(max_words - 1)).agg(F.bit_or(mask)).toArrow()
    )
    is_sparse = 2 * occupied.num_rows < max_words
    num_words = (
        1 << (occupied.num_rows // _KEYS_PER_WORD).bit_length()
        if is_sparse
        else max_words
    )
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(words, occupied[0].to_numpy() % num_words, occupied[1].to_numpy())

    # A scalar subquery sends the filter to each executor once and keeps it out of the plan string.
    filter_df = keys.sparkSession.createDataFrame(
        pa.table({"words": pa.array([words])})
    )
    filter_word = F.get(
        filter_df.scalar(), word_hash.bitwiseAND(num_words - 1).cast("int")
    )
    return mask.bitwiseAND(F.bitwise_not(filter_word)) == 0
