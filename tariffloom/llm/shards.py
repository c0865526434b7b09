"""Corpus sharding and distributed lookups of corpus-wide key statistics.

An operator that needs a global count for each of billions of words cannot shuffle a row per word.
Instead, each shard sends its distinct keys to the buckets that own them, and is cogrouped with the
responses in a later stage. Keys with the same sender and address are batched into one row, a
*message*. Nothing is broadcast, and even a hot key costs only one entry per shard.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffloom.llm.arrays import (
    Tally,
    flag_run_starts,
    run_offsets,
    sort_with_indices,
    lookup_values,
)
from tariffloom.llm.texts import to_list_array
from tariffloom.operators.relational import get_parallelism
from tariffloom.sources.workspace import materialize

Rows = pa.Table | pa.RecordBatch
Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray | list]
Lookup = Callable[[np.ndarray], np.ndarray]
LookupFactory = Callable[[int, np.ndarray, np.ndarray], Lookup]
ShardFunction = Callable[[int, pa.Table], Columns]

COUNTS_SCHEMA = "address long, sender long, keys array<long>, counts array<long>"
REQUESTS_SCHEMA = "address long, sender long, keys array<long>"
RESPONSES_SCHEMA = "address long, sender long, keys array<long>, answers array<double>"

# Per-row overhead, so that empty texts also count towards the shard size.
_ROW_BYTES = 16
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Shards:
    """Rows hash-partitioned into ``count`` shards by ``keys``, and sorted by them within each shard.

    Shard contents are deterministic across stages and retries, so a position within a shard is a
    stable reference. Duplicate texts have different ids, so they are spread across all shards.
    """

    rows: DataFrame
    count: int
    keys: Sequence[str] = ("doc_id", "text")
    per_task: int = 16

    @classmethod
    def of_texts(cls, docs: DataFrame, shard_bytes: int) -> "Shards":
        """Create shards of about ``shard_bytes`` of text, or smaller if needed to use every core."""
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        row_size = F.octet_length("text") + _ROW_BYTES
        shards = cls.holding(docs, cls.keys, row_size, shard_bytes, num_cores)
        return replace(shards, per_task=-(-_TASK_BYTES // shard_bytes))

    @classmethod
    def holding(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_size: Column,
        shard_size: int,
        min_shards: int = 1,
    ) -> "Shards":
        """Create shards in which ``row_size`` sums to about ``shard_size`` each.

        Hashing cannot separate rows with duplicate keys, so only those rows get a unique serial
        number as a final key. They are materialized to keep the numbers stable across retries.
        """
        hashed = df.withColumn("tie", F.xxhash64(*keys))
        key_stats = hashed.groupBy("tie").agg(
            F.sum(row_size).alias("size"), F.count("*").alias("rows")
        )
        by_duplicate_key = key_stats.groupBy(F.expr("IF(rows > 1, tie, NULL) AS tie"))
        sizes = materialize(by_duplicate_key.agg(F.sum("size").alias("size")), "ties")
        (total_size,) = sizes.selectExpr("nvl(sum(size), 0)").first()

        duplicate_rows = hashed.join(sizes, "tie", "left_semi")
        numbered = duplicate_rows.select(
            *df.columns, F.monotonically_increasing_id().alias("serial")
        )
        unique_rows = hashed.join(sizes, "tie", "left_anti").select(
            *df.columns, F.lit(0)
        )
        keyed_rows = materialize(numbered, "tied-rows").union(unique_rows)
        return cls(
            keyed_rows, max(min_shards, -(-total_size // shard_size)), (*keys, "serial")
        )

    def map(self, func: ShardFunction, schema: str | StructType) -> DataFrame:
        """Apply ``func`` to the id and rows of each shard."""
        order = [(key, "ascending") for key in self.keys]
        arrow_schema = _arrow_schema(schema)

        def process_shard(key, rows):
            with _releasing_memory():
                return pa.table(func(key[0].as_py(), rows.sort_by(order)), arrow_schema)

        return self._grouped().applyInArrow(process_shard, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass the ``messages`` whose ``address`` is the shard id."""
        order = [(key, "ascending") for key in self.keys]
        arrow_schema = _arrow_schema(schema)

        def process_shard(key, rows, shard_messages):
            with _releasing_memory():
                return pa.table(
                    func(key[0].as_py(), rows.sort_by(order), shard_messages),
                    arrow_schema,
                )

        grouped_messages = self.route(messages).groupBy("address")
        return (
            self._grouped()
            .cogroup(grouped_messages)
            .applyInArrow(process_shard, schema)
        )

    def route(self, df: DataFrame, partition_key: str = "address") -> DataFrame:
        """Repartition by ``partition_key``, scaling the partition count with the number of shards."""
        num_partitions = max(
            get_parallelism(df.sparkSession), -(-self.count // self.per_task)
        )
        return df.repartition(num_partitions, partition_key)

    def _grouped(self):
        shard_id = F.pmod(F.xxhash64(*self.keys), F.lit(self.count))
        return self.route(self.rows.withColumn("shard", shard_id), "shard").groupBy(
            "shard"
        )


def shard_count(df: DataFrame, total_size: int, shard_size: int) -> int:
    """Return the number of ``shard_size`` shards needed for ``total_size``, at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // shard_size)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns."""
    arrow_schema = _arrow_schema(schema)

    def process_partition(batches):
        with _releasing_memory():
            for columns in func(batches):
                yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group to ``func`` in batches. ``df`` must already be partitioned by ``key``."""

    def split_by_key(batches):
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            offsets = run_offsets(flag_run_starts(keys))
            for value, start, end in zip(
                keys[offsets[:-1]].tolist(), offsets[:-1], offsets[1:]
            ):
                yield value, batch.slice(start, end - start)

    def process_partition(batches):
        for value, group in groupby(split_by_key(batches), lambda item: item[0]):
            yield from func(value, (batch for _, batch in group))

    return map_batches(df.sortWithinPartitions(key, *order), process_partition, schema)


def build_messages(
    addresses: np.ndarray, sender: int, **payload: np.ndarray
) -> Columns:
    """Group ``payload`` values into one row of lists per distinct address, preserving their order."""
    min_address = addresses.min(initial=0)
    sorted_addresses, order = sort_with_indices(addresses - min_address)
    offsets = run_offsets(flag_run_starts(sorted_addresses))
    header = {
        "address": sorted_addresses[offsets[:-1]] + min_address,
        "sender": np.full(len(offsets) - 1, sender),
    }
    return header | {
        name: to_list_array(offsets, values[order]) for name, values in payload.items()
    }


def flatten_messages(messages: Rows, column: str) -> np.ndarray:
    """Flatten a list column into a single array, in message order."""
    return pc.list_flatten(messages[column]).to_numpy(zero_copy_only=False)


def build_count_messages(
    sender: int, num_buckets: int, keys: np.ndarray, weights: np.ndarray | None = None
):
    """Pre-aggregate a shard's hashed ``keys`` into count messages for :func:`count_repeated_keys`."""
    keys, counts = Tally().add(keys, weights).totals()
    return build_messages(keys % num_buckets, sender, keys=keys, counts=counts)


def count_repeated_keys(shards: Shards, count_keys: ShardFunction) -> DataFrame:
    """Return to each shard the global counts of its keys that occur more than once in the corpus.

    ``count_keys`` produces a shard's partial counts, using :func:`build_count_messages`.
    """

    def build_lookup(_, keys, counts):
        is_repeated = counts > 1
        keys, counts = keys[is_repeated], counts[is_repeated]
        return lambda query_keys: lookup_values(keys, counts, query_keys)

    is_request = F.explode(F.array(F.lit(False), F.lit(True)))
    return _serve_lookups(
        shards.route(shards.map(count_keys, COUNTS_SCHEMA)).withColumn(
            "asks", is_request
        ),
        build_lookup,
    )


def distributed_lookup(
    shards: Shards,
    build_requests: ShardFunction,
    table: DataFrame,
    lookup_factory: LookupFactory,
) -> DataFrame:
    """Serve each shard's lookup requests from a ``table`` with ``address``, ``key`` and ``count``.

    ``lookup_factory`` builds a bucket's lookup function from its address, keys and counts.
    """
    counts = table.selectExpr(
        "address", "array(key) keys", "array(count) counts", "false asks"
    )
    requests = shards.map(build_requests, REQUESTS_SCHEMA).withColumn(
        "asks", F.lit(True)
    )
    return _serve_lookups(
        shards.route(counts.unionByName(requests, allowMissingColumns=True)),
        lookup_factory,
    )


def answers(responses: Rows) -> Lookup:
    """Build a lookup function from a shard's responses. Missing keys map to zero."""
    keys = flatten_messages(responses, "keys")
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], flatten_messages(responses, "answers")[order]
    return lambda query_keys: lookup_values(keys, values, query_keys.view(np.int64))


def _serve_lookups(messages: DataFrame, lookup_factory: LookupFactory) -> DataFrame:
    """Sum each bucket's counts, then stream its requests, holding only distinct keys in memory."""

    def serve_bucket(address, batches):
        key_counts, lookup = Tally(), None
        for batch in batches:
            partial_counts = batch.filter(pc.invert(batch["asks"]))
            requests = batch.filter(batch["asks"])
            key_counts.add(
                flatten_messages(partial_counts, "keys"),
                flatten_messages(partial_counts, "counts"),
            )
            if requests.num_rows:
                lookup = lookup or lookup_factory(address, *key_counts.totals())
                keys = flatten_messages(requests, "keys")
                senders = (
                    requests["sender"]
                    .take(pc.list_parent_indices(requests["keys"]))
                    .to_numpy()
                )
                values = lookup(keys).astype(np.float64)
                hits = np.flatnonzero(values)
                yield build_messages(
                    senders[hits], address, keys=keys[hits], answers=values[hits]
                )

    return stream_groups(
        messages, "address", serve_bucket, RESPONSES_SCHEMA, order=["asks"]
    )


@contextmanager
def _releasing_memory() -> Iterator[None]:
    """Return memory freed by Arrow and libc to the operating system once the block completes.

    Spark reuses Python workers across tasks, with several per core when UDFs are chained. Each
    worker would otherwise retain its peak memory usage.
    """
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
