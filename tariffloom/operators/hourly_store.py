"""A persisted hourly tariff structure, updated incrementally as the calendar and catalog change."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.schedules import hour_count, intersection
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.catalog import COMPONENT_KEY, Catalog
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.relational import repartition_for_expansion, union_by_name
from tariffloom.operators.scheduling import (
    component_bands,
    build_component_schedules,
    aggregate_days_to_months,
    build_hourly_rows,
    split_months,
    read_stored_days,
)
from tariffloom.sources.hourly_files import HourlyRows
from tariffloom.sources.monthly_tables import MONTH, MonthlyTable
from tariffloom.sources.workspace import materialize


@dataclass(frozen=True)
class HourlyStore:
    """A table with one row per side, tariff, component and hour in which the component applies.

    Date windows must consist of whole months.
    """

    table: MonthlyTable
    calendar: Calendar

    def create(self, catalog: Catalog, window: DateWindow) -> None:
        """Build the table for a window."""
        self.table.create_hourly(
            _build_store_rows(self._schedules(catalog, window), window)
        )

    def advance(self, catalog: Catalog, window: DateWindow) -> DataFrame:
        """Add the window's missing months and drop those outside it, leaving the rest untouched.

        Returns ``rows_before``, ``rows_removed``, ``rows_added`` and ``rows_after`` for each
        component.
        """
        stored_months = set(self.table.months())
        target_months = set(window.months())
        expired = sorted(stored_months - target_months)
        missing = sorted(target_months - stored_months)
        counts_before = materialize(
            self._count_rows("rows_before", rows_removed=expired), "counts"
        )

        if missing:
            missing_days = [day for day in window.days() if f"{day:%Y-%m}" in missing]
            missing_window = DateWindow(missing_days[0], missing_days[-1])
            new_rows = _build_store_rows(
                self._schedules(catalog, missing_window), missing_window
            )
            self.table.replace_hourly(new_rows.in_months(missing))
        self.table.drop_months(expired)

        totals = _merge_counts(
            counts_before, self._count_rows("rows_after", rows_added=missing)
        )
        return totals.select(*counts_before.columns, "rows_added", "rows_after")

    def merge(self, catalog: Catalog, window: DateWindow) -> DataFrame:
        """Insert, update and delete rows to sync the table with ``catalog``.

        Only changed months are rewritten. Returns ``rows_before``, ``rows_inserted``,
        ``rows_updated``, ``rows_deleted`` and ``rows_after`` for each component.
        """
        components = materialize(self._schedules(catalog, window), "schedules")
        diff = materialize(self._compare(split_months(components, window)), "merge")
        if not diff.where(~F.col("side").isin(*catalog.sides)).isEmpty():
            raise ValueError(
                f"{self.table.name} holds a side that the merge would delete."
            )
        self._rewrite_changed_months(
            diff, _build_store_rows(repartition_for_expansion(components), window)
        )
        change_counts = diff.drop(MONTH, "has_rows")
        return _merge_counts(change_counts, self._count_rows("rows_after"))

    def _schedules(self, catalog: Catalog, window: DateWindow) -> DataFrame:
        components = build_component_schedules(
            component_bands(catalog), self.calendar, window
        )
        return components.select(*COMPONENT_KEY, "component_group", "schedule")

    def _compare(self, new_months: DataFrame) -> DataFrame:
        """Count changes per component and month; ``has_rows`` flags those left non-empty."""
        join_key = [*COMPONENT_KEY, MONTH]
        component_columns = [*COMPONENT_KEY, "component_group"]
        stored_months = aggregate_days_to_months(
            read_stored_days(self.table.read(), *component_columns), *component_columns
        ).selectExpr(
            *join_key,
            "component_group AS old_group",
            "schedule AS old_schedule",
            "row_count",
        )
        hour_counts = {
            "old_hours": hour_count("old_schedule"),
            "new_hours": hour_count("schedule"),
            "kept_hours": hour_count(intersection("old_schedule", "schedule")),
        }
        joined = (
            stored_months.join(new_months, join_key, "full")
            .withColumns(hour_counts)
            .fillna(0)
        )
        return joined.selectExpr(
            *join_key,
            "new_hours > 0 AS has_rows",
            "row_count AS rows_before",
            "new_hours - kept_hours AS rows_inserted",
            "IF(component_group != old_group, kept_hours, 0) AS rows_updated",
            "old_hours - kept_hours AS rows_deleted",
        )

    def _rewrite_changed_months(self, diff: DataFrame, new_rows: HourlyRows) -> None:
        month_status = diff.groupBy(MONTH).agg(
            F.expr(
                "bool_or(rows_inserted + rows_updated + rows_deleted > 0) AS differs"
            ),
            F.expr("bool_or(has_rows) AS has_rows"),
        )
        changed_months = month_status.where("differs").collect()
        if months_to_rewrite := [row[MONTH] for row in changed_months if row.has_rows]:
            self.table.replace_hourly(new_rows.in_months(months_to_rewrite))
        self.table.drop_months(row[MONTH] for row in changed_months if not row.has_rows)

    def _count_rows(self, total_alias: str, **months_by_alias: list[str]) -> DataFrame:
        """Count stored rows per component, in total and for each named set of months."""
        counts = [F.sum("row_count").alias(total_alias)]
        month = F.trunc("cal_date", "month")
        for alias, months in months_by_alias.items():
            in_months = month.isin(
                [date.fromisoformat(f"{year_month}-01") for year_month in months]
            )
            counts.append(
                F.sum(F.when(in_months, F.col("row_count")).otherwise(0)).alias(alias)
            )
        return (
            read_stored_days(self.table.read(), *COMPONENT_KEY)
            .groupBy(*COMPONENT_KEY)
            .agg(*counts)
        )


def _build_store_rows(components: DataFrame, window: DateWindow) -> HourlyRows:
    columns = (*COMPONENT_KEY, "component_group", "cal_date", "cal_hour")
    return build_hourly_rows(components, window, *columns)


def _merge_counts(*counts: DataFrame) -> DataFrame:
    """Combine count DataFrames into one row per component, treating missing counts as 0."""
    combined = union_by_name(counts).fillna(0)
    sums = (
        F.sum(name).alias(name)
        for name in combined.columns
        if name not in COMPONENT_KEY
    )
    return combined.groupBy(*COMPONENT_KEY).agg(*sums)
