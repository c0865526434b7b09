"""Shared job inputs, derived from a single directory of source tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tariffloom.functions.classification import ENERGY_GROUPS
from tariffloom.operators.banding import band, get_metered_components
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.catalog import (
    ACTIVE,
    COMPONENT_KEY,
    SIDES,
    TARIFF_KEY,
    Catalog,
    rename_columns_for_side,
)
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import ComponentMatcher
from tariffloom.operators.meter_store import STORE_SETTING, MeterStore
from tariffloom.operators.ownership import join_days_to_ownership_spans, ownership_spans
from tariffloom.operators.readings import demand_days, meter_days
from tariffloom.operators.registers import (
    CONTRACT_DATES,
    deduplicate_registers,
    with_nmi,
)
from tariffloom.operators.relational import repartition_for_expansion
from tariffloom.operators.scheduling import (
    add_schedule,
    component_bands,
    build_component_schedules,
    expand_days,
)
from tariffloom.sources.tables import SourceTables
from tariffloom.sources.workspace import materialize

# By default, jobs cover the tariff year from 1 July 2020 to 30 June 2021.
DEFAULT_YEAR_END = date(2021, 6, 30)
DEFAULT_RUN_DATE = date(2021, 7, 1)


class Inputs:
    """Lazy access to the catalog, calendar, registers and readings in ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, *, wrap_seasons: bool = True
    ) -> None:
        self.tables = SourceTables(spark, data_dir)
        self.catalog = Catalog(self.tables)
        self.calendar = Calendar(self.tables, wrap_seasons=wrap_seasons)
        database = spark.conf.get(STORE_SETTING, None)
        self._store = MeterStore(spark, database) if database else None

    def schedules(
        self, window: DateWindow, *sides: str, version: str = ACTIVE
    ) -> DataFrame:
        """Return every applicable component with its ``schedule``, for both sides by default.

        The result is partitioned by tariff, so grouping by tariff or a finer key needs no shuffle.
        """
        components = component_bands(
            replace(self.catalog, version=version, sides=sides or SIDES)
        )
        return add_schedule(
            repartition_for_expansion(components, *TARIFF_KEY), self.calendar, window
        )

    def days_in_use(
        self, side: str, window: DateWindow, tariff_refs: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per component and day, with ``hours``, for the tariffs in ``tariff_refs``.

        ``tariff_refs`` defaults to all contract rows.
        """
        return expand_days(self.schedules_in_use(side, window, tariff_refs), window)

    def schedules_in_use(
        self, side: str, window: DateWindow, tariff_refs: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per component, with its ``schedule``, for the tariffs in ``tariff_refs``."""
        used_tariffs = (
            (tariff_refs or self.contract_rows())
            .selectExpr(f"{side}_tariff AS tariff")
            .distinct()
        )
        components = component_bands(self.catalog.only(side)).join(
            used_tariffs, "tariff", "left_semi"
        )
        return rename_columns_for_side(
            build_component_schedules(components, self.calendar, window), side
        )

    def matcher(self, window: DateWindow, *extra_columns: str) -> ComponentMatcher:
        """Build a matcher for the window, materializing schedules because matching reuses them."""
        columns = (*COMPONENT_KEY, "component_group", "schedule", *extra_columns)
        return ComponentMatcher(
            materialize(self.schedules(window).select(*columns), "schedules")
        )

    def contract_rows(self) -> DataFrame:
        """Return raw contract rows with ``nmi``, including duplicates and rows with missing keys."""
        return with_nmi(self.tables.read("contract_registers"))

    def registers(self, *attributes: str) -> DataFrame:
        """Return one row per contract, NMI and suffix, with ``row_id`` and the given attributes."""
        return deduplicate_registers(self.contract_rows(), *attributes)

    def ownership(self, *attributes: str, keep_vacant: bool = False) -> DataFrame:
        """Return each register's meter ownership spans with its contract and given attributes."""
        registers = self.registers(*CONTRACT_DATES, *attributes)
        return ownership_spans(registers, keep_vacant=keep_vacant)

    def readings(self) -> DataFrame:
        """Return the raw meter readings."""
        return self.tables.read("meter_readings")

    def meter_days(self) -> DataFrame:
        """Return effective readings, one row per meter and day, from the meter store if configured."""
        if self._store:
            return self._store.demand_days().drop("varh")
        return meter_days(self.readings())

    def demand_days(self) -> DataFrame:
        """Return meter days with reactive energy.

        Filters on meter or day are pushed down to the scan, with or without the meter store.
        """
        return (
            self._store.demand_days() if self._store else demand_days(self.readings())
        )

    def owned_days(self, *attributes: str) -> DataFrame:
        """Return meter days that have an owning register, with its contract and given attributes."""
        return join_days_to_ownership_spans(
            self.meter_days(), self.ownership(*attributes)
        )

    def charges(self, side: str, groups: Sequence[str] = ENERGY_GROUPS) -> DataFrame:
        """Join each ownership span to the components in ``groups`` of its tariff on ``side``."""
        components = get_metered_components(self.catalog, side, groups)
        return self.ownership(f"{side}_tariff").join(components, f"{side}_tariff")

    def banded_days(self, side: str) -> DataFrame:
        """Return ``banded`` readings for ``side``, one row per owned meter day and energy component."""
        return band(self.meter_days(), self.charges(side), self.calendar)
