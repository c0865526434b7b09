"""Streaming jobs. Each takes a feed (any streaming DataFrame) and an output folder."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.clock import PERIODS_PER_DAY
from tariffloom.functions.energy import to_kwh, total
from tariffloom.functions.vectors import aggregate_elementwise
from tariffloom.operators.banding import band
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.demand import (
    DEMAND_CHARGE_KEY,
    compute_daily_peaks,
    compute_monthly_peaks,
)
from tariffloom.operators.matching import (
    COMPONENT_PAIR_KEY,
    ComponentMatcher,
    with_shared_hours,
)
from tariffloom.operators.readings import (
    DATE_ORDER,
    DAY_KEY,
    LATEST_READING_COLUMNS,
    VALID,
    demand_days,
    latest_versions,
    aggregate_per_period,
    filter_rejected_readings,
    build_meter_days_with_revision,
    filter_valid_readings,
)
from tariffloom.operators.registers import (
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
    deduplicate_registers,
    with_nmi,
)
from tariffloom.operators.relational import (
    first_per_key,
    last_per_key,
    join_skewed_lookup,
    get_parallelism,
)
from tariffloom.session import settings
from tariffloom.sources.concurrency import run_concurrently
from tariffloom.sources.partitioned_tables import (
    PartitionedTable,
    Partitioning,
    VersionedTable,
)

# Store state in RocksDB on executor disks. Each micro-batch checkpoints only its changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``."""

    _CHECKPOINT = "checkpoint"

    def __init__(self, feed: DataFrame, folder: str) -> None:
        self.feed, self.folder = feed, folder
        self._versioned: list[VersionedTable] = []

    def stream(self) -> DataFrame:
        """Return the stream to process in micro-batches. Stateful jobs emit only updated rows."""
        return self.feed

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger such as ``processingTime``.

        The state store provider and partition count cannot change once the checkpoint is created.
        """
        spark = self.feed.sparkSession
        writer = self.stream().writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/{self._CHECKPOINT}"
        )
        state_conf = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        with settings(
            spark,
            {**state_conf, "spark.sql.shuffle.partitions": str(get_parallelism(spark))},
        ):
            return writer.foreachBatch(lambda batch_df, _: self.apply(batch_df)).start()

    def catch_up(self, compact: bool = False) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(availableNow=True).awaitTermination()
        if compact:
            for table in self._versioned:
                table.compact()
        return self.result()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def _table(
        self,
        name: str,
        template_df: DataFrame,
        partitioning: Partitioning,
        resolve: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str] = (),
    ) -> VersionedTable:
        spark = self.feed.sparkSession
        path = f"{self.folder}/{name}"
        table = VersionedTable(
            spark, path, template_df.schema, partitioning, resolve, cluster_by
        )
        self._versioned.append(table)
        return table


class ReadingIngest(FeedJob):
    """Writes deduplicated readings to ``valid``, or to ``quarantine`` with their verdict.

    A redelivered row keeps its ``received_at``, so only that partition is checked for duplicates.
    """

    def __init__(self, feed: DataFrame, folder: str, partition_by: str) -> None:
        super().__init__(feed, folder)
        partitioning = Partitioning.by_date("received_at", partition_by)
        self.valid, self.quarantine = (
            PartitionedTable(
                feed.sparkSession, f"{folder}/{name}", df.schema, partitioning
            )
            for name, df in (
                ("valid", feed),
                ("quarantine", filter_rejected_readings(feed)),
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        append_tasks = [
            lambda: self.valid.append_new(
                filter_valid_readings(batch_df), ["reading_id"]
            ),
            lambda: self.quarantine.append_new(
                filter_rejected_readings(batch_df), ["reading_id"]
            ),
        ]
        run_concurrently(batch_df.sparkSession, append_tasks)

    def result(self) -> DataFrame:
        valid_df = self.valid.stored().withColumn("verdict", F.lit(VALID))
        return valid_df.unionByName(self.quarantine.stored())


class LatestReadings(FeedJob):
    """Maintains ``standing_readings``: the latest valid reading per meter and half-hour period."""

    def __init__(self, feed: DataFrame, folder: str, partition_by: str) -> None:
        super().__init__(feed, folder)
        template_df = feed[LATEST_READING_COLUMNS]
        partitioning = Partitioning.by_date("read_date", partition_by)
        self.standing = self._table(
            "standing_readings", template_df, partitioning, latest_versions, DATE_ORDER
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.standing.merge(
            filter_valid_readings(batch_df).select(*LATEST_READING_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self.standing.read()


class DailyChargeTotals(FeedJob):
    """Maintains ``day_totals``: each meter day's contribution to each of its charges.

    Spark's state store is keyed by meter day and holds the latest value and version for each of the
    48 half-hour periods. A micro-batch updates only the days it has readings for. Those days are
    joined to the static ``charges`` (ownership spans with their components), and their new totals
    supersede the previous ones. This never requires reading stored readings or totals.

    The stream has one row per day and ``charge``, with the day's ``revision``.
    """

    _CHECKPOINT = "state"

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        partition_by: str,
        charges: DataFrame,
        calendar: Calendar,
    ) -> None:
        super().__init__(feed, folder)
        self.charges, self.calendar = charges, calendar
        partitioning = Partitioning.by_date("read_date", partition_by)
        keep_latest = partial(last_per_key, keys=DAY_KEY, order=["revision"])
        self.totals = self._table(
            "day_totals", self._per_day(self.stream()), partitioning, keep_latest
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.totals.append(self._per_day(batch_df))

    def _charged(self) -> DataFrame:
        return self.totals.read().selectExpr(*DAY_KEY, "inline(totals)")

    @staticmethod
    def _per_day(daily_charges: DataFrame) -> DataFrame:
        totals = F.sort_array(F.collect_list("charge")).alias("totals")
        return daily_charges.groupBy(*DAY_KEY, "revision").agg(totals)


class UsageBanding(DailyChargeTotals):
    """Maintains energy totals per meter day and retail component."""

    _CHARGE = ["retail_tariff", "retail_component", "component_group"]

    def stream(self) -> DataFrame:
        banded_df = band(
            build_meter_days_with_revision(self.feed), self.charges, self.calendar
        )
        metrics = (F.size("banded").alias("readings"), total("banded").alias("wh"))
        return banded_df.select(
            *DAY_KEY, "revision", F.struct(*self._CHARGE, *metrics).alias("charge")
        )

    def result(self) -> DataFrame:
        return (
            self._charged()
            .groupBy(
                "retail_tariff", "retail_component", "read_date", "component_group"
            )
            .agg(F.sum("readings").alias("readings"), to_kwh(F.sum("wh")).alias("kwh"))
            .where("readings > 0")
        )


class PeakDemand(DailyChargeTotals):
    """Maintains peak demand per meter day and network demand component.

    A running maximum cannot decrease, so a day's peak is recomputed whenever the day changes.
    If a spike is corrected, the next highest reading becomes the monthly peak.
    """

    def stream(self) -> DataFrame:
        meter_days = demand_days(self.feed, revision=F.count("*"))
        charge = F.struct("contract", *DEMAND_CHARGE_KEY, "readings", "peak").alias(
            "charge"
        )
        return compute_daily_peaks(meter_days, self.charges, self.calendar).select(
            *DAY_KEY, "revision", charge
        )

    def result(self) -> DataFrame:
        return compute_monthly_peaks(self._charged())


class DayCompleteness(FeedJob):
    """Maintains ``meter_days``: the first valid reading's arrival time per meter, day and period."""

    def __init__(self, feed: DataFrame, folder: str, partition_by: str) -> None:
        super().__init__(feed, folder)
        partitioning = Partitioning.by_date("read_date", partition_by)
        self.days = self._table(
            "meter_days", self._arrivals(feed), partitioning, self._combine
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.days.append(self._arrivals(batch_df))

    def result(self) -> DataFrame:
        missing_periods_sql = (
            f"filter(sequence(1, {PERIODS_PER_DAY}), p -> first_seen[p - 1] IS NULL)"
        )
        return (
            self.days.read()
            .withColumn("missing_periods", F.expr(missing_periods_sql))
            .selectExpr(
                *DAY_KEY,
                f"{PERIODS_PER_DAY} - size(missing_periods) AS periods",
                "missing_periods",
                "array_min(first_seen) AS first_received",
                "last_received",
                "IF(size(missing_periods) = 0, array_max(first_seen), NULL) AS completed_at",
            )
        )

    @staticmethod
    def _arrivals(readings: DataFrame) -> DataFrame:
        by_day = filter_valid_readings(readings).groupBy(*DAY_KEY)
        first_seen = aggregate_per_period("min(received_at)").alias("first_seen")
        return by_day.agg(first_seen, F.max("received_at").alias("last_received"))

    @staticmethod
    def _combine(meter_days: DataFrame) -> DataFrame:
        first_seen = aggregate_elementwise("min", "first_seen", PERIODS_PER_DAY).alias(
            "first_seen"
        )
        return meter_days.groupBy(*DAY_KEY).agg(
            first_seen, F.max("last_received").alias("last_received")
        )


class RegisterMapping(FeedJob):
    """Maintains ``register_mapping``: each register's matched components, from contract rows.

    Each register is stored as one row with an array of matches, so a row with a lower id replaces
    all previous matches at once, even if it has none itself.
    """

    def __init__(
        self, feed: DataFrame, folder: str, matcher: ComponentMatcher, buckets: int = 4
    ) -> None:
        super().__init__(feed, folder)
        self.matcher = matcher
        partitioning = Partitioning.by_hash(REGISTER_KEY, buckets)
        keep_first = partial(first_per_key, keys=REGISTER_KEY, order=["row_id"])
        self.mapping = self._table(
            "register_mapping", self._mapped(feed), partitioning, keep_first
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.mapping.append(self._mapped(batch_df))

    def result(self) -> DataFrame:
        matches = self.mapping.read().selectExpr("*", "inline(matches)")
        return matches.select(
            *REGISTER_KEY,
            *COMPONENT_PAIR_KEY,
            "row_id",
            "component_group",
            "shared_hours",
        )

    def _mapped(self, contract_rows: DataFrame) -> DataFrame:
        registers = deduplicate_registers(with_nmi(contract_rows), *TARIFF_PAIR_KEY)
        match = F.struct(*COMPONENT_PAIR_KEY, "component_group", "shared_hours")
        matches_by_tariff_pair = (
            with_shared_hours(
                self.matcher.matches(registers.select(*TARIFF_PAIR_KEY).distinct())
            )
            .groupBy(*TARIFF_PAIR_KEY)
            .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        )
        return join_skewed_lookup(
            registers, matches_by_tariff_pair, TARIFF_PAIR_KEY, "left"
        ).drop(*TARIFF_PAIR_KEY)
