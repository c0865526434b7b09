"""Entry points that run each streaming job on all available input and return the current result.

``feed_dir`` is the landing directory for new files; it defaults to the stored table in
``data_dir``. ``partition_by`` partitions new tables by 'month' or, for feeds of many gigabytes a
month, by 'day'. ``compact`` removes superseded row versions at the end of the run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators.catalog import NETWORK, RETAIL
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.demand import DEMAND_GROUPS, build_demand_meter_filter
from tariffloom.operators.readings import PERIOD_KEY
from tariffloom.operators.registers import METER_KEY
from tariffloom.operators.relational import get_parallelism
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.bucketed_tables import BucketedTables
from tariffloom.sources.csv_dialects import Dialect
from tariffloom.sources.partitioned_tables import MONTH
from tariffloom.sources.schemas import SCHEMAS
from tariffloom.sources.workspace import create_scratch_database, create_scratch_folder
from tariffloom.streaming.csv_deliveries import CsvDeliveries
from tariffloom.streaming.feed_jobs import (
    DayCompleteness,
    PeakDemand,
    ReadingIngest,
    RegisterMapping,
    LatestReadings,
    UsageBanding,
)
from tariffloom.streaming.feeds import stream_file_paths, read_feed


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    header: bool = True,
    dialect: str | None = None,
    source_table: str = "meter_readings",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Ingest each incoming CSV file once, tolerating corrupt records and auditing every line.

    Files hold one ``source_table`` record per line and must be complete when they arrive.
    Unparseable values become null and malformed lines are quarantined. Returns one row per line
    of all files ingested so far, with its outcome. See ``damaged_csv_load`` for ``dialect``.
    """
    files = stream_file_paths(
        spark, feed_dir or f"{data_dir}/{{{source_table}.csv}}", files_per_batch
    )
    output_dir = output_dir or create_scratch_folder(spark, "feed")
    schema = SCHEMAS[source_table]
    csv_dialect = Dialect.from_json(dialect)
    return CsvDeliveries(files, output_dir, schema, header, csv_dialect).catch_up()


def stream_reading_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    partition_by: str = MONTH,
) -> DataFrame:
    """Stream readings into valid and quarantine tables, deduplicating redelivered rows."""
    feed = read_feed(spark, "meter_readings", data_dir, feed_dir)
    job = ReadingIngest(
        feed, output_dir or create_scratch_folder(spark, "feed"), partition_by
    )
    return job.catch_up().select(
        "reading_id", *PERIOD_KEY, "kwh", "received_at", "verdict"
    )


def stream_standing_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    partition_by: str = MONTH,
    compact: bool = False,
) -> DataFrame:
    """Stream readings into a table of the latest reading per meter and half-hour period."""
    feed = read_feed(spark, "meter_readings", data_dir, feed_dir)
    job = LatestReadings(
        feed, output_dir or create_scratch_folder(spark, "feed"), partition_by
    )
    return job.catch_up(compact).drop("kvarh")


def stream_day_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    partition_by: str = MONTH,
    compact: bool = False,
) -> DataFrame:
    """Stream readings and track which meter days are complete and when they became complete."""
    feed = read_feed(spark, "meter_readings", data_dir, feed_dir)
    job = DayCompleteness(
        feed, output_dir or create_scratch_folder(spark, "feed"), partition_by
    )
    return job.catch_up(compact)


def stream_usage_banding(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    partition_by: str = MONTH,
    compact: bool = False,
) -> DataFrame:
    """Stream readings into daily totals per retail tariff and component.

    Every meter day stays in the state store, so arbitrarily late corrections update their day
    without scanning earlier readings. Tariffs are bucketed by meter once to avoid shuffling them
    in each micro-batch.
    """
    feed = read_feed(spark, "meter_readings", data_dir, feed_dir)
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "feed")
    charges = _bucket_by_meter(inputs.charges(RETAIL))
    return UsageBanding(
        feed, output_dir, partition_by, charges, inputs.calendar
    ).catch_up(compact)


def stream_peak_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    partition_by: str = MONTH,
    compact: bool = False,
) -> DataFrame:
    """Stream readings into each register's monthly peak demand, which corrections can lower.

    A Bloom filter drops meters without a demand charge before they reach the state store. Readings
    are attributed to the contracts known on arrival, so a backdated contract requires a new output
    folder.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "feed")
    has_demand_charge = build_demand_meter_filter(
        inputs.catalog, inputs.contract_rows()
    )
    feed = read_feed(spark, "meter_readings", data_dir, feed_dir).where(
        has_demand_charge
    )
    charges = _bucket_by_meter(inputs.charges(NETWORK, DEMAND_GROUPS))
    return PeakDemand(
        feed, output_dir, partition_by, charges, inputs.calendar
    ).catch_up(compact)


def stream_register_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    feed_dir: str | None = None,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Stream contract rows into a retail-to-network component mapping for each register."""
    feed = read_feed(spark, "contract_registers", data_dir, feed_dir)
    matcher = Inputs(spark, data_dir).matcher(DateWindow.before_day(run_date))
    job = RegisterMapping(
        feed, output_dir or create_scratch_folder(spark, "feed"), matcher
    )
    return job.catch_up(compact)


def _bucket_by_meter(charges: DataFrame) -> DataFrame:
    spark = charges.sparkSession
    database = create_scratch_database(spark, "charges")
    tables = BucketedTables(spark, database, METER_KEY, {"charges": "owned_from"})
    tables.replace([charges], get_parallelism(spark))
    (bucketed_df,) = tables.read()
    return bucketed_df
