"""Strategies for splitting a year into charge periods: calendar months or billing cycles.

Each strategy attaches the data it needs to the registers before they are joined to readings and
schedules, so assigning periods does not shuffle either dataset.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.clock import format_year_month
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.registers import REGISTER_KEY
from tariffloom.operators.relational import prevent_broadcast
from tariffloom.operators.scheduling import split_contract_months
from tariffloom.sources.workspace import materialize


@dataclass(frozen=True)
class MonthlyPeriods:
    """Charge periods defined by the calendar months of a window."""

    window: DateWindow
    columns = ("cal_month",)

    def attach(self, registers: DataFrame) -> DataFrame:
        """Return the registers unchanged, since they all share the same months."""
        return registers

    def of_days(self, days: DataFrame) -> DataFrame:
        """Add the month of each ``read_date``."""
        return days.withColumn("cal_month", format_year_month("read_date"))

    def of_schedules(self, schedules: DataFrame) -> DataFrame:
        """Split each annual ``schedule`` into one row per month, clipped to the contract dates."""
        return split_contract_months(schedules, self.window)


class BillingCycles:
    """Charge periods defined by the billing ``cycles`` fully contained in a contiguous window."""

    columns = ("cycle_no", "cycle_start", "cycle_end", "billing_day")

    def __init__(self, window: DateWindow, cycles: DataFrame) -> None:
        self.window = window
        in_window = (F.col("cycle_start") >= window.first) & (
            F.col("cycle_end") <= window.last
        )
        sorted_cycles = F.sort_array(F.collect_list(F.struct(*self.columns))).alias(
            "cycles"
        )
        cycles_by_register = (
            cycles.where(in_window).groupBy(*REGISTER_KEY).agg(sorted_cycles)
        )
        self._per_register = materialize(cycles_by_register, "cycles")

    def attach(self, registers: DataFrame) -> DataFrame:
        """Add each register's ``cycles`` array, dropping registers with no cycle in the window."""
        return registers.join(prevent_broadcast(self._per_register), REGISTER_KEY)

    def of_days(self, days: DataFrame) -> DataFrame:
        """Add the billing cycle containing each ``read_date``, dropping unmatched rows."""
        matching_cycles = (
            "filter(cycles, c -> read_date BETWEEN c.cycle_start AND c.cycle_end)"
        )
        return days.selectExpr("* EXCEPT (cycles)", f"inline({matching_cycles})")

    def of_schedules(self, schedules: DataFrame) -> DataFrame:
        """Split each annual ``schedule`` into one row per billing cycle."""
        start = F.datediff("cycle_start", F.lit(self.window.first)) + 1
        cycle_schedule = F.slice(
            "schedule", start, F.datediff("cycle_end", "cycle_start") + 1
        )
        return schedules.selectExpr("* EXCEPT (cycles)", "inline(cycles)").withColumn(
            "schedule", cycle_schedule
        )


ChargePeriods = MonthlyPeriods | BillingCycles
