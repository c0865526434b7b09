"""Mappings between retail and network components for each tariff pair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.classification import ENERGY_GROUPS, in_groups
from tariffloom.functions.schedules import hour_count
from tariffloom.operators.catalog import SIDES
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import COMPONENT_PAIR_KEY, with_shared_hours
from tariffloom.operators.registers import TARIFF_PAIR_KEY
from tariffloom.operators.similarity import find_closest_patterns
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs


def component_mapping(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the hours shared by retail and network components for each tariff pair in use.

    Only components in the same group are matched. Each side's share is the shared hours divided by
    the total hours in which its component applies.
    """
    inputs = Inputs(spark, data_dir)
    matcher = inputs.matcher(DateWindow.before_day(run_date))
    shares = (
        (F.col("shared_hours") / hour_count(f"{side}_schedule")).alias(f"{side}_share")
        for side in SIDES
    )
    return with_shared_hours(matcher.matches(_get_tariff_pairs_in_use(inputs))).select(
        *TARIFF_PAIR_KEY,
        *COMPONENT_PAIR_KEY,
        "component_group",
        "registers",
        "shared_hours",
        *shares,
    )


def orphan_rematch(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rematch components classified as usage on one side and controlled load on the other.

    Two components are matched for the hours in which neither has a match in its own group.
    """
    inputs = Inputs(spark, data_dir)
    matcher = inputs.matcher(DateWindow.before_day(run_date))
    return with_shared_hours(
        matcher.rematched_orphans(_get_tariff_pairs_in_use(inputs))
    ).select(
        *TARIFF_PAIR_KEY,
        *COMPONENT_PAIR_KEY,
        "retail_group",
        "network_group",
        "registers",
        "shared_hours",
    )


def closest_network_tariff(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    tolerance: float = 0.04,
) -> DataFrame:
    """Find each retail tariff's most similar network tariff in the same patch, by energy schedule.

    The match's similarity is within ``tolerance`` of the best. Use 0 for an exact search.
    """
    components = Inputs(spark, data_dir).schedules(DateWindow.before_day(run_date))
    return find_closest_patterns(components.where(in_groups(ENERGY_GROUPS)), tolerance)


def _get_tariff_pairs_in_use(inputs: Inputs) -> DataFrame:
    registers_by_pair = inputs.registers(*TARIFF_PAIR_KEY).groupBy(*TARIFF_PAIR_KEY)
    return registers_by_pair.agg(F.count("*").alias("registers"))
