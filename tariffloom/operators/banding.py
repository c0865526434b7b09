"""Banding: assign metered energy to tariff components by time of use.

Tariffs are joined to the ownership spans before the join with the readings. The large side is
therefore joined once, by meter, and never shuffled by tariff, which is a heavily skewed key. Bands
are evaluated once per meter day, for any date, without an hourly lookup table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.classification import ENERGY_GROUPS, in_groups
from tariffloom.functions.energy import to_kwh, total, filter_readings_by_hours
from tariffloom.functions.timebands import day_attributes, hours_on_day
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.catalog import Catalog, rename_columns_for_side
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.scheduling import component_bands


def get_metered_components(
    catalog: Catalog, side: str, groups: Sequence[str] = ENERGY_GROUPS
) -> DataFrame:
    """Return one side's components in the given groups, with the columns needed for banding."""
    components_df = component_bands(catalog.only(side)).where(in_groups(groups))
    cols = (
        "tariff",
        "component",
        "component_group",
        "state",
        "kva",
        "holiday_calendar",
        "bands",
    )
    return rename_columns_for_side(components_df.select(*cols), side)


def applying_hours(charge_days_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the ``hours`` that each row's ``bands`` cover on its ``read_date``."""
    enriched_df = calendar.describe(charge_days_df, "read_date")
    return enriched_df.withColumn("day", day_attributes()).withColumn(
        "hours", hours_on_day()
    )


def band(
    meter_days_df: DataFrame, charges_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per meter day and charge, with the applicable readings in ``banded``.

    ``charges_df`` holds ownership spans joined to :func:`get_metered_components`.
    """
    hours_df = applying_hours(
        join_days_to_ownership_spans(meter_days_df, charges_df), calendar
    )
    return hours_df.withColumn(
        "banded", filter_readings_by_hours(F.col("wh"), F.col("hours"))
    )


def aggregate_banded_readings(
    df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the count and kWh of ``banded`` readings by key, dropping groups with none.

    ``extra_aggs`` are additional aggregations, which may reference the row total ``banded_wh``.
    """
    return (
        df.withColumns({"banded_count": F.size("banded"), "banded_wh": total("banded")})
        .groupBy(*keys)
        .agg(
            F.sum("banded_count").alias("readings"),
            to_kwh(F.sum("banded_wh")).alias("kwh"),
            *extra_aggs,
        )
        .where("readings > 0")
    )
