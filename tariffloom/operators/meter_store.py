"""Meter days and ownership spans, stored in tables co-bucketed by meter.

Resolving versions and packing readings into daily arrays is the expensive part of every job on
readings. The store precomputes both, and bucketing avoids a shuffle when joining or aggregating
by meter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import PERIODS_PER_DAY
from tariffloom.functions.energy import TOTAL_KWH, to_kwh, to_wh, total
from tariffloom.operators.readings import DAY_KEY, build_detailed_meter_days
from tariffloom.operators.registers import METER_KEY
from tariffloom.operators.relational import prevent_broadcast
from tariffloom.sources.bucketed_tables import BucketedTables

STORE_SETTING = "spark.tariffloom.meter_store"

_SPAN_COLUMNS = [*METER_KEY, "span_start", "span_end", "contract"]


class MeterStore:
    """The ``meter_days`` and ``ownership_spans`` tables of a database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        sort_columns = {"meter_days": "read_date", "ownership_spans": "span_start"}
        self.tables = BucketedTables(spark, database, METER_KEY, sort_columns)

    def publish(
        self, readings: DataFrame, ownership: DataFrame, num_buckets: int
    ) -> None:
        """Rebuild both tables from raw readings and the registers' meter ownership spans.

        Each day stores its ``readings`` count and ``total_kwh`` alongside the per-period arrays,
        so jobs that only aggregate daily totals can skip reading the arrays.
        """
        summary_columns = {
            "readings": F.size(F.array_compact("kwh")),
            "total_kwh": to_kwh(total(F.transform("kwh", to_wh)), "decimal(18,3)"),
        }
        column_renames = {"owned_from": "span_start", "owned_to": "span_end"}
        days = build_detailed_meter_days(readings)
        spans = ownership.withColumnsRenamed(column_renames)
        self.tables.replace([days.withColumns(summary_columns), spans], num_buckets)

    def demand_days(self) -> DataFrame:
        """Read meter days in the schema banding expects: per-period ``wh`` and ``varh`` arrays."""
        days, _ = self.tables.read()
        varh = F.zip_with(
            "kwh",
            "kvarh",
            lambda kwh, kvarh: F.when(
                kwh.isNotNull(), F.abs(F.zeroifnull(to_wh(kvarh)))
            ),
        )
        return days.select(
            *DAY_KEY, F.transform("kwh", to_wh).alias("wh"), varh.alias("varh")
        )

    def span_totals(self) -> DataFrame:
        """Return total meter days, complete days, readings and energy for each ownership span."""
        days, spans = self.tables.read()
        same_meter = [spans[name] == days[name] for name in METER_KEY]
        in_span = F.expr(
            "read_date BETWEEN nvl(span_start, read_date) AND nvl(span_end, read_date)"
        )
        return (
            spans.join(prevent_broadcast(days), [*same_meter, in_span], "left")
            .groupBy(*(spans[name] for name in _SPAN_COLUMNS))
            .agg(
                F.count("read_date").alias("days"),
                F.count_if(F.col("readings") == PERIODS_PER_DAY).alias("complete_days"),
                F.zeroifnull(F.sum("readings")).alias("readings"),
                F.zeroifnull(F.sum("total_kwh")).cast(TOTAL_KWH).alias("kwh"),
            )
        )
