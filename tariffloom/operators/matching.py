"""Hourly matching of retail and network components within the same group.

Schedules are intersected within a single row, which avoids joining or shuffling hourly rows.
Matching runs once per (``retail_tariff``, ``network_tariff``) pair, and the results are joined to
the registers on that pair. A tariff has at most ten components, which bounds the join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions import schedules
from tariffloom.functions.classification import CONSUMPTION_GROUPS, in_groups
from tariffloom.operators.catalog import NETWORK, RETAIL, SIDES
from tariffloom.operators.registers import TARIFF_PAIR_KEY
from tariffloom.operators.relational import (
    fan_out_join,
    filter_without_pushdown,
    join_skewed_lookup,
    prevent_broadcast,
    repartition_for_expansion,
)

COMPONENT_PAIR_KEY = ["retail_component", "network_component"]
OTHER_SIDE = {RETAIL: NETWORK, NETWORK: RETAIL}


@dataclass(frozen=True)
class ComponentMatcher:
    """Matches retail and network components by group and schedule.

    ``components`` has side, tariff, component, group and schedule columns, plus any extras. In
    results, all except the group are prefixed with their side, e.g. ``retail_kva``. Results are
    repartitioned so that popular tariffs do not cause skew when expanded to hours.
    """

    components: DataFrame

    def matches(self, pairs: DataFrame) -> DataFrame:
        """Pair same-group components for each tariff pair, with their overlapping ``schedule``."""
        component_pairs = self._join_side(
            self._join_side(pairs, RETAIL), NETWORK, "component_group"
        )
        overlap = schedules.intersection("retail_schedule", "network_schedule")
        return repartition_for_expansion(component_pairs).withColumn(
            "schedule", overlap
        )

    def orphans(self, pairs: DataFrame, side: str) -> DataFrame:
        """Return the ``schedule`` of unmatched hours per tariff pair and component of ``side``.

        If the pair's other tariff is null or unknown, all of the component's hours are unmatched.
        """
        unmatched = schedules.difference(f"{side}_schedule", f"{side}_partnered")
        return repartition_for_expansion(self._with_partners(pairs, side)).withColumn(
            "schedule", unmatched
        )

    def rematched_orphans(self, pairs: DataFrame) -> DataFrame:
        """Pair unmatched usage hours on one side with unmatched controlled-load hours on the other.

        Adds ``retail_group``, ``network_group`` and the ``schedule`` of hours in which neither
        component has a match in its own group.
        """
        consumption = self.components.where(in_groups(CONSUMPTION_GROUPS))
        df = pairs
        for side in SIDES:
            df = ComponentMatcher(consumption)._with_partners(df, side)
            df = df.withColumnRenamed("component_group", f"{side}_group")
        unmatched = (
            schedules.difference(f"{side}_schedule", f"{side}_partnered")
            for side in SIDES
        )
        cross_group_pairs = repartition_for_expansion(
            df.where("retail_group != network_group")
        )
        return cross_group_pairs.withColumn(
            "schedule", schedules.intersection(*unmatched)
        )

    def _side(self, side: str) -> DataFrame:
        base_columns = [
            name
            for name in self.components.columns
            if name not in ("side", "component_group")
        ]
        prefixed = (f"{name} AS {side}_{name}" for name in base_columns)
        return self.components.where(F.col("side") == side).selectExpr(
            "component_group", *prefixed
        )

    def _join_side(self, df: DataFrame, side: str, *keys: str) -> DataFrame:
        return df.join(prevent_broadcast(self._side(side)), [f"{side}_tariff", *keys])

    def _with_partners(self, pairs: DataFrame, side: str) -> DataFrame:
        """Join a side's components to the tariff pairs.

        Adds ``<side>_partnered``, the hours covered by the same group on the other side.
        """
        other_side = OTHER_SIDE[side]
        group_key = [f"{other_side}_tariff", "component_group"]
        schedule_union = schedules.union_all(F.collect_list(f"{other_side}_schedule"))
        group_schedules = (
            self._side(other_side)
            .groupBy(*group_key)
            .agg(schedule_union.alias(f"{side}_partnered"))
        )
        side_components = self._join_side(pairs, side)
        return join_skewed_lookup(
            side_components, prevent_broadcast(group_schedules), group_key, "left"
        )


def tariff_pairs(registers: DataFrame) -> DataFrame:
    """Return the registers' distinct tariff pairs, including null and unknown tariffs."""
    return registers.select(*TARIFF_PAIR_KEY).distinct()


def join_to_registers(registers: DataFrame, match_results: DataFrame) -> DataFrame:
    """Join matches or orphans with a non-empty ``schedule`` to the registers by tariff pair."""
    temp_columns = [
        f"{side}_{name}" for side in SIDES for name in ("schedule", "partnered")
    ]
    non_empty_results = filter_without_pushdown(
        match_results.drop(*temp_columns), "array_max(schedule) > 0"
    )
    return fan_out_join(registers, non_empty_results, TARIFF_PAIR_KEY)


def with_shared_hours(pairs: DataFrame) -> DataFrame:
    """Add a ``shared_hours`` count and drop pairs with no overlap."""
    pairs_with_counts = pairs.withColumn(
        "shared_hours", schedules.hour_count("schedule")
    )
    return filter_without_pushdown(pairs_with_counts, "shared_hours > 0")
