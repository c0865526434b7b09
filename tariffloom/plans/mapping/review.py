"""Review report for orphan components, which have no match on the other side."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.schedules import hour_count
from tariffloom.operators.catalog import LEVEL_COLUMNS, SIDES, Catalog
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import OTHER_SIDE, ComponentMatcher, tariff_pairs
from tariffloom.operators.registers import CONTRACT_DATES, REGISTER_KEY, TARIFF_PAIR_KEY
from tariffloom.operators.relational import (
    fan_out_join,
    filter_without_pushdown,
    union_by_name,
)
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs

_COMPONENT_DETAILS = ["component_name", *LEVEL_COLUMNS, "kva", "tariff_type"]
_REGISTER_DETAILS = ["class_code", "patch", *CONTRACT_DATES]


def orphan_review(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each register's orphan components with their details and why they are unmatched.

    ``reason`` is the first condition that holds for the other side's tariff: it is null
    ('no_tariff'), is not in the catalog ('unknown_tariff'), has no known patch ('no_patch'), never
    charges this component group during the year ('no_group'), or charges it in different hours
    ('other_hours'). Network components take their tariff type from the register.
    """
    inputs = Inputs(spark, data_dir)
    matcher = inputs.matcher(DateWindow.before_day(run_date), *_COMPONENT_DETAILS)
    registers = inputs.registers(
        *TARIFF_PAIR_KEY, "network_tariff_type", *_REGISTER_DETAILS
    )
    pairs = tariff_pairs(registers)
    orphans = union_by_name(
        _find_orphan_components(matcher, inputs.catalog, pairs, side) for side in SIDES
    )
    return (
        fan_out_join(registers, orphans, TARIFF_PAIR_KEY)
        .withColumn(
            "tariff_type",
            F.expr("IF(side = 'retail', tariff_type, network_tariff_type)"),
        )
        .select(
            *REGISTER_KEY, *orphans.drop(*TARIFF_PAIR_KEY).columns, *_REGISTER_DETAILS
        )
    )


def _find_orphan_components(
    matcher: ComponentMatcher, catalog: Catalog, pairs: DataFrame, side: str
) -> DataFrame:
    other_tariff_col = f"{OTHER_SIDE[side]}_tariff"
    patches = catalog.patches().selectExpr("patch", "true AS has_patch")
    known_tariffs = (
        catalog.only(OTHER_SIDE[side]).tariffs().join(patches, "patch", "left")
    )
    known_tariffs = known_tariffs.selectExpr(
        f"tariff AS {other_tariff_col}", "has_patch IS TRUE AS has_patch"
    )
    reason = (
        F.when(F.isnull(other_tariff_col), "no_tariff")
        .when(F.isnull("has_patch"), "unknown_tariff")
        .when(~F.col("has_patch"), "no_patch")
        .when(F.array_max(f"{side}_partnered") > 0, "other_hours")
        .otherwise("no_group")
    )
    orphans = matcher.orphans(
        pairs.join(known_tariffs, other_tariff_col, "left"), side
    ).select(
        *TARIFF_PAIR_KEY,
        F.lit(side).alias("side"),
        F.col(f"{side}_component").alias("component"),
        F.col(f"{side}_tariff").alias("tariff"),
        F.col(other_tariff_col).alias("other_tariff"),
        "component_group",
        reason.alias("reason"),
        hour_count("schedule").alias("orphan_hours"),
        hour_count(f"{side}_schedule").alias("applying_hours"),
        *(F.col(f"{side}_{name}").alias(name) for name in _COMPONENT_DETAILS),
    )
    return filter_without_pushdown(orphans, "orphan_hours > 0")
