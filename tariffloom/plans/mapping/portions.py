"""Chunked writes of the combined structure, so that an interrupted run can resume."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import format_year_month
from tariffloom.functions.schedules import hour_count
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import (
    COMPONENT_PAIR_KEY,
    join_to_registers,
    tariff_pairs,
)
from tariffloom.operators.registers import REGISTER_KEY, TARIFF_PAIR_KEY
from tariffloom.operators.relational import repartition_for_expansion
from tariffloom.operators.scheduling import (
    aggregate_days_to_months,
    build_hourly_rows,
    read_stored_days,
)
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.plans.mapping.combined import MATCHED_COLUMNS
from tariffloom.sources.hourly_files import HourlyRows
from tariffloom.sources.parquet_files import save_hourly
from tariffloom.sources.storage import StoragePath
from tariffloom.sources.workspace import create_scratch_folder

DEFAULT_PORTIONS = 4

_CODE_COLUMNS_DDL = ", ".join(
    f"{name} string"
    for name in (
        *REGISTER_KEY,
        *COMPONENT_PAIR_KEY,
        "component_group",
        *TARIFF_PAIR_KEY,
    )
)
_MATCHES_SCHEMA = f"{_CODE_COLUMNS_DDL}, schedule array<int>, portion int"


@dataclass(frozen=True)
class ChunkedRun:
    """A resumable run that writes combined rows to ``output_dir`` in chunks hashed by register key.

    ``matches`` holds a snapshot taken at the start of the run, so the chunks stay consistent even
    if the sources change before it resumes. ``combined`` holds the hourly rows, with one
    ``portion`` partition per chunk. ``finished`` holds a marker file for each completed step.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    run_date: date = DEFAULT_RUN_DATE
    portions: int = DEFAULT_PORTIONS

    def advance(self, max_portions: int | None = None) -> list[int]:
        """Write the pending chunks, up to ``max_portions`` if set, and return their IDs.

        Partial output from an interrupted attempt is overwritten.
        """
        self._fix_matches()
        markers = StoragePath(self.spark, f"{self.output_dir}/finished").children()
        pending = [
            chunk_id
            for chunk_id in range(self.portions)
            if f"portion-{chunk_id}" not in markers
        ]
        for chunk_id in pending[:max_portions]:
            save_hourly(self.hours_of(chunk_id), self.folder_of(chunk_id))
            self._record(f"portion-{chunk_id}").write_text("")
        return pending[:max_portions]

    def folder_of(self, chunk_id: int) -> str:
        """Return the output partition directory for a chunk."""
        return f"{self.output_dir}/combined/portion={chunk_id}"

    def rows_of(self, chunk_id: int) -> DataFrame:
        """Return a chunk's hourly rows. The run must already have started."""
        return self.hours_of(chunk_id).expanded

    def hours_of(self, chunk_id: int) -> HourlyRows:
        """Return a chunk's hourly rows in the representation that is fastest to write."""
        matches = self.spark.read.schema(_MATCHES_SCHEMA).parquet(
            f"{self.output_dir}/matches"
        )
        chunk_matches = repartition_for_expansion(
            matches.where(F.col("portion") == chunk_id)
        )
        return build_hourly_rows(
            chunk_matches, DateWindow.before_day(self.run_date), *MATCHED_COLUMNS
        )

    def written(self) -> DataFrame:
        """Read all hourly rows from the output directory."""
        schema = f"{_CODE_COLUMNS_DDL}, cal_date date, cal_hour int"
        hourly_rows = self.spark.read.schema(schema).parquet(
            f"{self.output_dir}/combined"
        )
        return hourly_rows.select(*MATCHED_COLUMNS)

    def _fix_matches(self) -> None:
        marker = self._record("matches")
        settings = f"{self.run_date} in {self.portions} portions"
        if saved_settings := marker.read_text():
            if saved_settings != settings:
                raise ValueError(
                    f"{self.output_dir} already holds a run for {saved_settings}."
                )
            return
        inputs = Inputs(self.spark, self.data_dir)
        matcher = inputs.matcher(DateWindow.before_day(self.run_date))
        chunk_id = F.pmod(F.xxhash64(*REGISTER_KEY), F.lit(self.portions))
        registers = inputs.registers(*TARIFF_PAIR_KEY)
        matches = join_to_registers(registers, matcher.matches(tariff_pairs(registers)))
        matches.withColumn("portion", chunk_id).write.parquet(
            f"{self.output_dir}/matches", mode="overwrite", partitionBy="portion"
        )
        marker.write_text(settings)

    def _record(self, step: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.output_dir}/finished/{step}")


def combined_structure_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    portions: int = DEFAULT_PORTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the combined structure in chunks, skipping those completed by an earlier run.

    Returns the row count and distinct hour count per register and month, computed from the output.
    """
    output_dir = output_dir or create_scratch_folder(spark, "portions")
    run = ChunkedRun(spark, data_dir, output_dir, run_date, portions)
    run.advance()
    months = aggregate_days_to_months(
        read_stored_days(run.written(), *REGISTER_KEY), *REGISTER_KEY
    )
    return months.withColumn("hours", hour_count("schedule")).drop("schedule")
