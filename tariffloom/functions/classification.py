"""Business classifications of components, tariffs, patches and holiday calendars."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Component groups charged by metered energy, and the subset that counts as consumption.
ENERGY_GROUPS = ("Usage", "CL", "Solar")
CONSUMPTION_GROUPS = ("Usage", "CL")

# States with their own holiday calendars, in order of precedence when matching a calendar code.
# All other calendars fall back to the national market.
JURISDICTIONS = ("VIC", "SA", "ACT", "QLD", "NSW")
NATIONAL_MARKET = "NEM"
NO_HOLIDAYS = "none"
HOLIDAY_CALENDARS = (*JURISDICTIONS, NATIONAL_MARKET, NO_HOLIDAYS)

ELECTRICITY_FUEL_CODE = "01"

# Tariff types whose components are excluded from fixed cost allocation.
TYPES_WITHOUT_FIXED_COST = ("Solar", "Gas")


def component_group(
    level_1: Column, level_3: Column, tariff_type: Column | None = None
) -> Column:
    """Return the group used to match retail and network components.

    If ``tariff_type`` is given, usage and demand charges on a controlled-load tariff are also
    classified as controlled load.
    """
    is_controlled_load = level_3 == "Controlled Load"
    if tariff_type is not None:
        is_controlled_load |= tariff_type == "Controlled Load"
    return (
        F.when(level_1 == "Fixed", "Fixed")
        .when(level_3 == "Solar", "Solar")
        .when(is_controlled_load, "CL")
        .when(level_3 == "Demand", "Demand")
        .otherwise("Usage")
    )


def in_groups(groups: Sequence[str]) -> Column:
    """Check whether a row's ``component_group`` is in ``groups``."""
    return F.col("component_group").isin(*groups)


def is_supply_charge(level_3: Column) -> Column:
    """Check whether a charge type recovers the fixed cost of supply."""
    return (
        level_3.contains("Supply Charge") | level_3.contains("Minimum Charge")
    ).eqNullSafe(True)


def jurisdiction(calendar_code: Column) -> Column:
    """Extract the state from a holiday calendar code, ignoring ASCII case and defaulting to NEM."""
    matches = (
        F.when(calendar_code.rlike(f"(?i){state}"), state) for state in JURISDICTIONS
    )
    return F.coalesce(*matches, F.lit(NATIONAL_MARKET))


def holiday_calendar(state: Column, holiday_flag: Column) -> Column:
    """Return the ``HOLIDAY_CALENDARS`` entry that defines a tariff's non-weekend rest days."""
    return F.when(holiday_flag & state.isin(*HOLIDAY_CALENDARS), state).otherwise(
        NO_HOLIDAYS
    )


def fuel_name(fuel_code: Column) -> Column:
    """Map the electricity fuel code to 'Electricity' and all others, including null, to 'Gas'."""
    return F.when(fuel_code == ELECTRICITY_FUEL_CODE, "Electricity").otherwise("Gas")
