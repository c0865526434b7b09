"""The tariff catalog in long format, with a common schema for the retail and network sides.

The source stores retail and network tariffs in separate wide tables, each with several versions.
Here the DataFrames are tagged with a ``side`` column and contain the active rows of one version.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.classification import component_group
from tariffloom.operators.relational import union_by_name
from tariffloom.sources.schemas import COMPONENT_SLOTS, TIMEBAND_SLOTS
from tariffloom.sources.tables import SourceTables

RETAIL = "retail"
NETWORK = "network"
SIDES = (RETAIL, NETWORK)

PRIOR = "Prior"
ACTIVE = "Active"
DRAFT = "Draft"

TARIFF_KEY = ["side", "tariff"]
COMPONENT_KEY = [*TARIFF_KEY, "component"]
LEVEL_COLUMNS = ["component_l1", "component_l2", "component_l3"]
TIMEBAND_FIELDS = ["date_from", "date_to", "time_from", "time_to", "weekday"]

_TARIFF_COLUMNS_BY_SIDE = {
    RETAIL: (
        "retail_tariff_id AS tariff_structure",
        "class_code",
        "retail_tariff_type_code AS tariff_type",
        "default_network_tariff_code AS default_network_tariff",
        "'true' AS holiday_as_weekend",
    ),
    NETWORK: (
        "network_tariff_id AS tariff_structure",
        "netw_class_code AS class_code",
        "netw_tariff_structure_code AS tariff_type",
        "CAST(NULL AS string) AS default_network_tariff",
        "netw_holiday_as_weekend AS holiday_as_weekend",
    ),
}


def rename_columns_for_side(df: DataFrame, side: str) -> DataFrame:
    """Prefix the tariff and component columns with ``side``, e.g. ``retail_tariff``."""
    base_columns = ("tariff", "tariff_type", "component")
    return df.drop("side").withColumnsRenamed(
        {name: f"{side}_{name}" for name in base_columns}
    )


@dataclass(frozen=True)
class Catalog:
    """A single version of the tariff catalog, for one or both sides."""

    tables: SourceTables
    version: str = ACTIVE
    sides: tuple[str, ...] = SIDES

    def __post_init__(self) -> None:
        if self.version not in (PRIOR, ACTIVE, DRAFT) or not set(self.sides) <= set(
            SIDES
        ):
            raise ValueError(
                f"No catalog has version {self.version!r} and sides {self.sides}."
            )

    def only(self, side: str) -> "Catalog":
        """Return a copy restricted to one side, to avoid reading the other side's tables."""
        return replace(self, sides=(side,))

    def in_force(self) -> Column:
        """Return a predicate matching the non-deleted rows of this catalog version."""
        return F.expr(f"row_state = 'Active' AND version_flag = '{self.version}'")

    def rows_in_force(self, table: str) -> DataFrame:
        """Read this version's non-deleted rows from a catalog table, keeping the source schema."""
        return self.tables.read(table).where(self.in_force())

    def patches(self) -> DataFrame:
        """Return the distribution areas with their state and fuel."""
        return self.rows_in_force("patches").selectExpr(
            "code AS patch", "state_code AS state", "fuel_code"
        )

    def timebands(self) -> DataFrame:
        """Return the timebands with their raw date, time and weekday fields."""
        return self.rows_in_force("timebands").selectExpr(
            "code AS timeband", *TIMEBAND_FIELDS
        )

    def components(self) -> DataFrame:
        """Return the charge components that tariffs can reference."""
        components = self.rows_in_force("tariff_components").where(
            F.col("side").isin(*self.sides)
        )
        return components.selectExpr(
            "side",
            "code AS component",
            "component_name",
            *LEVEL_COLUMNS,
            "calculation_type",
        )

    def tariffs(self) -> DataFrame:
        """Return the tariffs with their ten component ``slots`` as an array.

        Retail tariffs always treat holidays as weekends.
        """
        return union_by_name(
            self.rows_in_force(f"{side}_tariffs").selectExpr(
                f"'{side}' AS side",
                "code AS tariff",
                "patch_id_code AS patch",
                "kva_demand_code AS kva",
                *_TARIFF_COLUMNS_BY_SIDE[side],
                f"array({', '.join(COMPONENT_SLOTS)}) AS slots",
            )
            for side in self.sides
        )

    def tariff_components(self, *, repeats: bool = True) -> DataFrame:
        """Return one row per tariff slot that references a known component, with its group.

        If ``repeats`` is false, components are deduplicated across each tariff's slots.
        """
        slots = F.col("slots") if repeats else F.array_distinct("slots")
        group = component_group(
            F.col("component_l1"), F.col("component_l3"), F.col("tariff_type")
        )
        return (
            self.tariffs()
            .withColumn("component", F.explode(slots))
            .join(self.components(), ["side", "component"])
            .withColumn("component_group", group)
        )

    def component_timebands(self) -> DataFrame:
        """Explode the component-timeband mappings by slot and join them to the known timebands."""
        mappings = union_by_name(
            self.rows_in_force(f"{side}_component_timebands").selectExpr(
                f"'{side}' AS side",
                "tariff_code AS tariff",
                "tariff_component_code AS component",
                f"explode(array({', '.join(TIMEBAND_SLOTS)})) AS timeband",
            )
            for side in self.sides
        )
        return mappings.join(self.timebands(), "timeband")

    def structure(self) -> DataFrame:
        """Return one row per tariff, component and timeband.

        Duplicate slots or mappings produce duplicate rows.
        """
        return self.tariff_components().join(self.component_timebands(), COMPONENT_KEY)
