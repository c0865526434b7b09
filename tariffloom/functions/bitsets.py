"""Bitset operations on integer columns.

A day's hours fit in 24 bits and its half hours in 48. Storing them as a bitset takes one row per
day instead of 24 or 48, and reduces matching two days to a bitwise AND.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS_PER_LOOKUP = 4


def singleton_bitset(position: Column) -> Column:
    """Return a bitset with only the bit at ``position`` set. The position must be from 0 to 62."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def contains(bits: Column, position: Column) -> Column:
    """Check whether the bit at ``position`` is set."""
    return F.bit_get(bits, position) == 1


def difference(bits: Column, removed: Column) -> Column:
    """Return the bits that are set in ``bits`` but not in ``removed``."""
    return bits.bitwiseAND(F.bitwise_not(removed))


def smallest(bits: Column) -> Column:
    """Return the position of the lowest set bit, or null for an empty bitset."""
    return F.when(bits != 0, F.bit_count(bits.bitwiseAND(-bits) - 1))


def bitset_to_array(bits: Column, width: int) -> Column:
    """Return the set bit positions below ``width`` as an ascending array, empty for null input.

    Uses lookup tables to decode several bits at a time, since Spark would evaluate a filter bit by
    bit in interpreted mode.
    """
    non_null_bits = F.coalesce(bits, F.lit(0))
    chunks = []
    for offset in range(0, width, _BITS_PER_LOOKUP):
        subsets: list[list[str]] = [[]]
        for position in range(offset, min(offset + _BITS_PER_LOOKUP, width)):
            subsets += [[*subset, str(position)] for subset in subsets]
        lookup_sql = ", ".join(f"array({', '.join(subset)})" for subset in subsets)
        index = (
            F.shiftright(non_null_bits, offset).bitwiseAND(len(subsets) - 1).cast("int")
        )
        chunks.append(F.get(F.expr(f"array({lookup_sql})"), index))
    return F.concat(*chunks)


def runs(bits: Column, width: int) -> Column:
    """Return the runs of consecutive set bits as an ascending array of (first, last) structs."""
    run_starts = bitset_to_array(difference(bits, F.shiftleft(bits, 1)), width)
    run_ends = bitset_to_array(difference(bits, F.shiftright(bits, 1)), width)
    return F.arrays_zip(run_starts.alias("first"), run_ends.alias("last"))


def cover(bitsets: Column) -> Column:
    """Reduce an array of int bitsets to a struct of union (``any``) and overlap (``several``)."""

    def merge(acc: Column, bits: Column) -> Column:
        return F.struct(
            acc["any"].bitwiseOR(bits).alias("any"),
            acc["several"].bitwiseOR(acc["any"].bitwiseAND(bits)).alias("several"),
        )

    return F.aggregate(
        bitsets, F.struct(F.lit(0).alias("any"), F.lit(0).alias("several")), merge
    )
