"""Register extracts, summaries and groupings for partitioning the portfolio independently."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffloom.functions.classification import fuel_name
from tariffloom.functions.energy import to_kwh, total
from tariffloom.operators.catalog import RETAIL, SIDES, TARIFF_KEY
from tariffloom.operators.graphs import find_connected_components, with_root
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.registers import (
    HAS_KEY,
    METER_KEY,
    REGISTER_ATTRIBUTES,
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
    unpivot_tariffs_by_side,
)
from tariffloom.operators.relational import join_skewed_lookup
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.csv_files import save_csv
from tariffloom.sources.workspace import create_scratch_folder


def register_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw contract attributes to one row per register and save them as CSV.

    Keeps the first row for each (contract, site, suffix) key. Rows missing any part of the key are
    dropped.
    """
    registers = Inputs(spark, data_dir).registers(*REGISTER_ATTRIBUTES).drop("row_id")
    return save_csv(
        registers,
        f"{output_dir or create_scratch_folder(spark, 'registers')}/registers",
    )


def patch_register_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registers, contracts, sites and tariff pairs in each patch."""
    inputs = Inputs(spark, data_dir)
    patch_stats = (
        inputs.registers("patch", "contract_start_date", *TARIFF_PAIR_KEY)
        .groupBy("patch")
        .agg(
            F.count("*").alias("registers"),
            F.count_distinct("contract").alias("contracts"),
            F.count_distinct("nmi").alias("sites"),
            F.count_distinct(F.struct(*TARIFF_PAIR_KEY)).alias("tariff_pairs"),
            F.min("contract_start_date").alias("first_start"),
            F.max("contract_start_date").alias("last_start"),
        )
    )
    fuel = fuel_name(F.col("fuel_code")).alias("fuel")
    return (
        inputs.catalog.patches()
        .select("patch", "state", fuel)
        .join(patch_stats, "patch", "right")
    )


def tariff_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's tariff switches, with the energy before and after each switch.

    Switches explain step changes in a meter's banded energy. A null tariff means the contract has
    no tariff or, if ``contract`` is also null, a vacancy. ``switch_date`` is the first day with
    readings under the new tariff. Counts and kWh cover the full tariff periods before and after.
    """
    inputs = Inputs(spark, data_dir)
    days_with_ownership = join_days_to_ownership_spans(
        inputs.meter_days(), inputs.ownership(*TARIFF_PAIR_KEY), "left"
    )
    daily_totals = {"readings": F.size(F.array_compact("wh")), "wh": total("wh")}
    # A meter has one row per day and side, so the date range bounds each window partition.
    meter_window = Window.partitionBy(*METER_KEY, "side").orderBy("read_date")
    is_switch = ~F.col("tariff").eqNullSafe(F.lag("tariff").over(meter_window))
    tariff_periods = (
        unpivot_tariffs_by_side(
            days_with_ownership.withColumns(daily_totals), keep_null=True
        )
        .withColumn("is_switch", is_switch)
        .withColumn("stay", F.count_if("is_switch").over(meter_window))
        .groupBy(*METER_KEY, "side", "stay", "tariff")
        .agg(
            F.min("read_date").alias("read_date"),
            F.max("read_date").alias("last_date"),
            F.min_by("contract", "read_date").alias("contract"),
            F.sum("readings").alias("readings"),
            to_kwh(F.sum("wh")).alias("kwh"),
        )
    )
    lag_columns = ("last_date", "readings", "kwh")
    return tariff_periods.select(
        *METER_KEY,
        "side",
        F.col("read_date").alias("switch_date"),
        "contract",
        F.lag("tariff").over(meter_window).alias("old_tariff"),
        F.col("tariff").alias("new_tariff"),
        *(
            F.lag(name).over(meter_window).alias(f"{name}_before")
            for name in lag_columns
        ),
        F.col("readings").alias("readings_after"),
        F.col("kwh").alias("kwh_after"),
    ).where("last_date_before IS NOT NULL")


def tariff_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tariffs into families (connected components), each named after its first member.

    Each register is an edge between its retail and network tariffs. No register spans two
    families, so each family can be rebuilt independently.
    """
    pair_counts = (
        Inputs(spark, data_dir)
        .registers(*TARIFF_PAIR_KEY)
        .groupBy(*TARIFF_PAIR_KEY)
        .count()
    )
    roots = find_connected_components(
        pair_counts.select(
            *(_make_node_id(F.lit(side), f"{side}_tariff") for side in SIDES)
        )
    )

    # Count a register with two tariffs on the retail side only, to avoid double counting.
    should_count = (F.col("side") == RETAIL) | F.isnull("retail_tariff")
    by_tariff = unpivot_tariffs_by_side(pair_counts).groupBy(*TARIFF_KEY)
    nodes = by_tariff.agg(
        F.sum(F.when(should_count, F.col("count"))).alias("registers")
    )
    members = with_root(
        nodes.withColumn("node", _make_node_id(F.col("side"), "tariff")), roots
    )
    family_sizes = members.groupBy("root").agg(
        F.count("*").alias("family_tariffs"),
        F.sum("registers").alias("family_registers"),
    )
    return join_skewed_lookup(members, family_sizes, ["root"]).selectExpr(
        *TARIFF_KEY, "root AS family", "family_tariffs", "family_registers"
    )


def contract_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts that share sites, directly or transitively, and report the group sizes.

    Groups have no contract or site in common, so each can be processed independently.
    """
    registers = (
        Inputs(spark, data_dir).contract_rows().where(HAS_KEY).select(*REGISTER_KEY)
    )

    # 'contract' sorts before 'site', so a group's root is its first contract.
    endpoints = (
        _make_node_id(F.lit("contract"), "contract"),
        _make_node_id(F.lit("site"), "nmi"),
    )
    nodes = registers.distinct().select(F.explode(F.array(*endpoints)).alias("node"))
    members = with_root(
        nodes.groupBy("node").count(),
        find_connected_components(registers.select(*endpoints)),
    )

    is_contract = F.col("node").startswith("contract:")
    group_sizes = members.groupBy("root").agg(
        F.count_if(is_contract).alias("contracts"),
        F.count_if(~is_contract).alias("sites"),
        F.sum(F.when(is_contract, F.col("count"))).alias("registers"),
    )
    return (
        join_skewed_lookup(members.where(is_contract), group_sizes, ["root"])
        .withColumns(
            {
                "contract": _extract_node_code("node"),
                "group_contract": _extract_node_code("root"),
            }
        )
        .select("contract", "group_contract", "contracts", "sites", "registers")
    )


def _make_node_id(node_type: Column, code_column: str) -> Column:
    """Build a 'type:code' graph node ID, so equal codes of different types do not collide."""
    return F.concat(node_type, F.lit(":"), code_column)


def _extract_node_code(node_column: str) -> Column:
    return F.substr(node_column, F.instr(node_column, ":") + 1)
