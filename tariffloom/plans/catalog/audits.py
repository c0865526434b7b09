"""Catalog audits that explain missing or changed rows in the tariff structures."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators.catalog import (
    ACTIVE,
    PRIOR,
    RETAIL,
    SIDES,
    TARIFF_KEY,
    Catalog,
)
from tariffloom.operators.registers import unpivot_tariffs_by_side
from tariffloom.operators.relational import join_skewed_lookup, union_by_name
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.schemas import COMPONENT_SLOTS, TIMEBAND_SLOTS


def tariffs_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tariffs as in scope for expansion, unused, not in the catalog or lacking a structure.

    ``row_count`` and ``contracts`` count the raw rows and distinct contracts referencing the tariff.
    """
    inputs = Inputs(spark, data_dir)
    usage = (
        unpivot_tariffs_by_side(inputs.contract_rows())
        .groupBy(*TARIFF_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("contract").alias("contracts"),
        )
    )
    catalog_tariffs = inputs.catalog.tariffs().selectExpr(*TARIFF_KEY, "1 AS is_listed")
    structured_tariffs = inputs.catalog.structure().selectExpr(
        *TARIFF_KEY, "1 AS is_structured"
    )
    status = (
        F.when(F.max("row_count") == 0, "unused")
        .when(F.max("is_listed") == 0, "not_in_catalog")
        .when(F.max("is_structured") == 0, "no_structure")
        .otherwise("in_scope")
    )
    counts = (F.max(name).alias(name) for name in ("row_count", "contracts"))
    combined = union_by_name([usage, catalog_tariffs, structured_tariffs]).fillna(0)
    return combined.groupBy(*TARIFF_KEY).agg(*counts, status.alias("status"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in tariffs and links with no target in force, which make joins drop rows.

    ``reason`` is 'not_current' if the code exists in a deleted row or another version, and
    'unknown' otherwise.
    """
    catalog = Inputs(spark, data_dir).catalog
    references = union_by_name(
        _unpivot_references(catalog, table, targets)
        for side in SIDES
        for table, targets in _get_reference_columns(side).items()
    )
    reason = F.expr("IF(is_in_force IS NULL, 'unknown', 'not_current') AS reason")
    return (
        join_skewed_lookup(
            references, _get_known_codes(catalog), ["target", "code"], "left"
        )
        .where("is_in_force IS NOT TRUE")
        .select("source_name", "member_id", "column_name", "code", reason)
    )


def regulated_offer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that regulated offers reference controlled-load tariffs in the offer's patch.

    An incorrect code silently assigns the wrong regulated type to a tariff.
    """
    inputs = Inputs(spark, data_dir)
    referenced_tariffs = inputs.tables.read("regulatory_definitions").selectExpr(
        "patch_code",
        "class_code",
        "stack(2, 1, controlled_load_1_code, 2, controlled_load_2_code) AS (load_no, tariff)",
    )
    catalog_tariffs = (
        inputs.catalog.only(RETAIL)
        .tariffs()
        .select(*TARIFF_KEY, "tariff_type", "patch")
    )
    status_sql = """CASE
        WHEN side IS NULL THEN 'unknown'
        WHEN tariff_type IS DISTINCT FROM 'Controlled Load' THEN 'other_type'
        WHEN patch = patch_code THEN 'ok'
        ELSE 'other_patch' END AS status"""
    joined = (
        referenced_tariffs.where("tariff IS NOT NULL")
        .distinct()
        .join(catalog_tariffs, "tariff", "left")
    )
    return joined.selectExpr(
        "patch_code AS patch",
        "class_code",
        "load_no",
        "tariff AS retail_tariff",
        status_sql,
    )


def tariff_version_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: str = PRIOR,
    new_version: str = ACTIVE,
) -> DataFrame:
    """Return tariffs added, removed or changed (patch, type or components) between catalog versions.

    Components are compared as sets, so reordered or duplicate slots do not count as changes.
    """
    catalog = Inputs(spark, data_dir).catalog

    def get_definitions(version: str, alias: str) -> DataFrame:
        components = F.sort_array(F.array_distinct(F.array_compact("slots"))).alias(
            "components"
        )
        definition = F.struct("patch", "tariff_type", components).alias(alias)
        return (
            replace(catalog, version=version).tariffs().select(*TARIFF_KEY, definition)
        )

    def diff_components(left: str, right: str) -> Column:
        left_components, right_components = (
            F.coalesce(f"{alias}.components", F.array()) for alias in (left, right)
        )
        return F.array_except(left_components, right_components)

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        get_definitions(old_version, "old")
        .join(get_definitions(new_version, "new"), TARIFF_KEY, "full")
        .where("old IS DISTINCT FROM new")
        .select(
            *TARIFF_KEY,
            change_type.alias("change_type"),
            F.col("old.patch").alias("old_patch"),
            F.col("new.patch").alias("new_patch"),
            diff_components("new", "old").alias("components_added"),
            diff_components("old", "new").alias("components_removed"),
        )
    )


def _get_reference_columns(side: str) -> dict[str, dict[str, str]]:
    """Map the foreign key columns in a side's tariff and link tables to their target entities."""
    component_target = f"{side}_component"
    tariff_refs = {
        "patch_id_code": "patch",
        **dict.fromkeys(COMPONENT_SLOTS, component_target),
    }
    if side == RETAIL:
        tariff_refs["default_network_tariff_code"] = "network_tariff"
    link_refs = {
        "tariff_code": f"{side}_tariff",
        "tariff_component_code": component_target,
        **dict.fromkeys(TIMEBAND_SLOTS, "timeband"),
    }
    return {f"{side}_tariffs": tariff_refs, f"{side}_component_timebands": link_refs}


def _unpivot_references(
    catalog: Catalog, table: str, targets: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', '{target}', {column}" for column, target in targets.items()
    )
    unpivoted = catalog.rows_in_force(table).selectExpr(
        f"'{table}' AS source_name",
        "member_id",
        f"stack({len(targets)}, {stack_args}) AS (column_name, target, code)",
    )
    return unpivoted.where("code IS NOT NULL")


def _get_known_codes(catalog: Catalog) -> DataFrame:
    """Return each target entity's codes across all versions, flagging those with a row in force."""
    target_by_table = {
        "patches": F.lit("patch"),
        "timebands": F.lit("timeband"),
        "tariff_components": F.concat("side", F.lit("_component")),
        **{f"{side}_tariffs": F.lit(f"{side}_tariff") for side in SIDES},
    }
    codes = union_by_name(
        catalog.tables.read(table).select(
            target.alias("target"), "code", "row_state", "version_flag"
        )
        for table, target in target_by_table.items()
    )
    return codes.groupBy("target", "code").agg(
        F.bool_or(catalog.in_force()).alias("is_in_force")
    )
