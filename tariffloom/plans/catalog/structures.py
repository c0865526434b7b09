"""Jobs that unpivot the wide catalog tables into long format."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffloom.functions.classification import (
    TYPES_WITHOUT_FIXED_COST,
    component_group,
    is_supply_charge,
)
from tariffloom.operators.catalog import (
    LEVEL_COLUMNS,
    NETWORK,
    RETAIL,
    TIMEBAND_FIELDS,
    Catalog,
    rename_columns_for_side,
)
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.schemas import COMPONENT_SLOTS

_STRUCTURE_ATTRIBUTES = {
    RETAIL: ["default_network_tariff", "patch", "kva", "component_name", "tariff_type"],
    NETWORK: ["patch", "kva", "holiday_as_weekend", "tariff_type AS network_type"],
}

# Tariff types that are used unchanged as the regulated type.
_REGULATED_TYPES = ("Primary Elec", "Solar")


def build_timeband_structure(catalog: Catalog, side: str) -> DataFrame:
    """Return one side's timeband structure with side-specific column names."""
    leading_cols = ("tariff", "component", "timeband", *TIMEBAND_FIELDS, "class_code")
    structure = catalog.only(side).structure()
    return rename_columns_for_side(
        structure.selectExpr(
            *leading_cols, *_STRUCTURE_ATTRIBUTES[side], *LEVEL_COLUMNS
        ),
        side,
    )


def network_timeband_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the network catalog to one row per tariff, component and timeband.

    Duplicate slots or links produce duplicate rows, and codes with no match in force are dropped.
    Timeband fields keep their source values; no rules are applied yet.
    """
    return build_timeband_structure(Inputs(spark, data_dir).catalog, NETWORK)


def retail_timeband_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the retail catalog to one row per tariff, component and timeband.

    Duplicate slots or links produce duplicate rows, and codes with no match in force are dropped.
    Timeband fields keep their source values; no rules are applied yet.
    """
    return build_timeband_structure(Inputs(spark, data_dir).catalog, RETAIL)


def retail_tariff_construct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pricing attributes for each populated slot of a retail tariff.

    A tariff without a supply charge splits its fixed cost evenly across its components. Types
    outside ``_REGULATED_TYPES``, including gas, map to 'Controlled Load 2' if a regulated offer
    references the tariff as such, and to 'Controlled Load 1' otherwise.
    """
    inputs = Inputs(spark, data_dir)
    controlled_load_2_tariffs = (
        inputs.tables.read("regulatory_definitions")
        .selectExpr("controlled_load_2_code AS tariff", "true AS is_second_load")
        .distinct()
    )
    tariff_window = Window.partitionBy("tariff")
    has_supply_charge = F.bool_or(is_supply_charge(F.col("component_l3"))).over(
        tariff_window
    )
    tariff_type = F.col("tariff_type")
    skip_allocation = has_supply_charge | tariff_type.isin(*TYPES_WITHOUT_FIXED_COST)
    fixed_cost_share = F.when(skip_allocation, None).otherwise(
        1 / F.count("*").over(tariff_window)
    )
    regulated_type = (
        F.when(tariff_type.isin(*_REGULATED_TYPES), tariff_type)
        .when(F.col("is_second_load"), "Controlled Load 2")
        .otherwise("Controlled Load 1")
    )
    slots = (
        inputs.catalog.only(RETAIL)
        .tariff_components()
        .join(controlled_load_2_tariffs, "tariff", "left")
    )
    construct = slots.select(
        "tariff",
        "patch",
        "tariff_structure",
        "class_code",
        "tariff_type",
        "default_network_tariff",
        "component",
        "component_name",
        *LEVEL_COLUMNS,
        "calculation_type",
        F.when(has_supply_charge, "Yes").otherwise("No").alias("has_supply_charge"),
        fixed_cost_share.alias("fixed_cost_proportion"),
        regulated_type.alias("regulated_type"),
    )
    return rename_columns_for_side(construct, RETAIL)


def tariff_component_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ten slots of every tariff, each marked as empty, known or unknown.

    Unlike the structures, this includes unmatched slots. Only known slots have a component group.
    """
    catalog = Inputs(spark, data_dir).catalog
    slot_map = F.map_from_arrays(F.lit(list(COMPONENT_SLOTS)), "slots")
    known_components = catalog.components().withColumn("is_known", F.lit(True))
    is_known = F.col("is_known")
    status = (
        F.when(F.isnull("component"), "empty")
        .when(is_known, "known")
        .otherwise("unknown")
    )
    group = component_group(
        F.col("component_l1"), F.col("component_l3"), F.col("tariff_type")
    )
    return (
        catalog.tariffs()
        .select("*", F.explode(slot_map).alias("slot_name", "component"))
        .join(known_components, ["side", "component"], "left")
        .withColumns({"status": status, "component_group": F.when(is_known, group)})
        .select("side", "tariff", "slot_name", "component", "status", "component_group")
    )


def tariff_charge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each retail tariff's sorted, distinct charge types for search and reporting."""
    slots = Inputs(spark, data_dir).catalog.only(RETAIL).tariff_components()
    charge_types = F.sort_array(F.collect_set("component_l3"))
    return slots.groupBy(F.col("tariff").alias("retail_tariff")).agg(
        F.count("*").alias("component_count"),
        F.size(charge_types).cast("bigint").alias("type_count"),
        F.array_join(charge_types, ",").alias("charge_types"),
    )
