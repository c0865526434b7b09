"""Long-term storage: raw readings partitioned by month, and meter days bucketed by meter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.energy import TOTAL_KWH
from tariffloom.operators.meter_store import MeterStore
from tariffloom.operators.registers import METER_KEY, TARIFF_PAIR_KEY
from tariffloom.operators.relational import estimate_partition_count
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.partitioned_tables import Partitioning
from tariffloom.sources.snapshot_tables import Change, SnapshotTable
from tariffloom.sources.statements import Delete, Statement, Update
from tariffloom.sources.workspace import create_scratch_database, create_scratch_folder

MONTHLY_PARTITIONING = Partitioning(
    "cal_month", "nvl(date_format(read_date, 'yyyy-MM'), 'none')"
)
DEFAULT_KEEP_FROM = date(2020, 7, 1)
DEFAULT_QUARTER = date(2020, 10, 1)


def reading_history_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_from: date = DEFAULT_KEEP_FROM,
    quarter: date = DEFAULT_QUARTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge and repair ``reading_history``, and report monthly row counts for each statement.

    Creates the table from the raw readings if it does not exist, then runs four statements for the
    three months starting on ``quarter``:

    1. Delete readings dated before ``keep_from``.
    2. Set negative energy values received during the quarter to null.
    3. For rows received before the quarter, backfill null dates with the day before receipt.
    4. For each register that ended before the quarter, delete its meter's rows up to the end date.

    Each statement is atomic and rewrites only the files that contain matching rows.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "history")
    history = SnapshotTable(spark, f"{output_dir}/reading_history")
    if not history.version():
        history.create(inputs.readings(), MONTHLY_PARTITIONING)
    statements = build_maintenance_statements(inputs, keep_from, quarter)
    return summarize_changes_by_month(
        history, [history.execute(statement) for statement in statements]
    )


def reading_history_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    since: int = 1,
    until: int | None = None,
) -> DataFrame:
    """Return the readings deleted, updated or inserted between two versions of the history table.

    Each row has the number of affected ``copies`` and the date and energy before and after the
    change, identifying the days to re-band. ``history_dir`` is the maintenance job's output
    directory, and ``until`` defaults to the latest version. If ``history_dir`` is omitted, performs
    a dry run of the default maintenance on a scratch copy of the raw readings.
    """
    if history_dir is None:
        history_dir = create_scratch_folder(spark, "history")
        reading_history_maintenance(spark, data_dir, output_dir=history_dir)
    diff = SnapshotTable(spark, f"{history_dir}/reading_history").difference(
        since, until
    )
    key_columns = [*METER_KEY, "period_no"]
    value_columns = ["read_date", "kwh"]
    row_image = F.struct(*key_columns, *value_columns)
    net_copies = F.col("net_copies")
    changes = diff.groupBy("reading_id").agg(
        F.max(F.when(net_copies < 0, row_image)).alias("before"),
        F.max(F.when(net_copies > 0, row_image)).alias("after"),
        F.max(F.abs(net_copies)).alias("copies"),
    )
    return changes.selectExpr(
        "reading_id",
        "nvl2(after, nvl2(before, 'updated', 'inserted'), 'deleted') AS change",
        "copies",
        *(f"nvl(after, before).{name} AS {name}" for name in key_columns),
        *(
            f"{side}.{name} AS {name}_{side}"
            for name in value_columns
            for side in ("before", "after")
        ),
    )


def build_maintenance_statements(
    inputs: Inputs, keep_from: date, quarter: date
) -> list[Statement]:
    """Build the four statements run by :func:`reading_history_maintenance`."""

    def is_received_before(day: Column) -> Column:
        return F.col("received_at") < day.cast("timestamp_ntz")

    read_date = F.col("read_date")
    quarter_start = F.lit(quarter)
    in_quarter = ~is_received_before(quarter_start) & is_received_before(
        F.add_months(quarter_start, 3)
    )
    ended_registers = inputs.registers("contract_end_date").where(
        F.col("contract_end_date") < quarter_start
    )
    # One cutoff per meter is enough: its latest end date covers the rows of its earlier registers.
    latest_end_dates = ended_registers.groupBy(*METER_KEY).agg(
        F.max("contract_end_date").alias("last_day")
    )
    return [
        Delete(where=read_date < keep_from),
        Update({"kwh": F.lit(None)}, where=(F.col("kwh") < 0) & in_quarter),
        Update(
            {"read_date": F.to_date("received_at") - 1},
            where=read_date.isNull() & is_received_before(quarter_start),
        ),
        # Every parameter set implies the quarter bound, but stating it prunes later months.
        Delete(
            where=(read_date < quarter_start) & (read_date <= F.col("last_day")),
            parameters=latest_end_dates,
            on=METER_KEY,
        ),
    ]


def summarize_changes_by_month(
    history: SnapshotTable, changes: Sequence[Change]
) -> DataFrame:
    """Return before, affected and after row counts, plus ``kwh_after``, per statement and month."""
    counts = history.report(changes, kwh=F.col("kwh"))
    return counts.withColumn("kwh_after", F.col("kwh_after").cast(TOTAL_KWH))


def meter_day_store(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish ``meter_days`` and ``ownership_spans`` bucketed by meter, and return span totals.

    A meter day holds the latest valid reading per interval, and a span is a maximal run of
    consecutive days with the same owner. A rerun replaces both tables in ``database``, or neither
    if it fails. ``buckets`` sets the bucket count for new tables and defaults to one per shuffle
    partition or one per 500,000 readings, whichever is greater. Other jobs can read these tables
    with --meter-store.
    """
    inputs = Inputs(spark, data_dir)
    store = MeterStore(spark, database or create_scratch_database(spark, "meter-store"))
    readings = inputs.readings()
    store.publish(
        readings,
        inputs.ownership(*TARIFF_PAIR_KEY),
        buckets or estimate_partition_count(readings),
    )
    return store.span_totals()
