"""Resolve the effective price of each tariff component by day.

A component is priced per 'day' in the Fixed group, per unit of 'demand' in the Demand group, and
otherwise per 'kWh'. Among the rates in that unit whose dates include a day, the one with the latest
start applies, with ties broken by the highest ``rate_id``. If there is no such rate, the component
is *unpriced* on that day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.energy import to_kwh
from tariffloom.operators.catalog import COMPONENT_KEY, Catalog
from tariffloom.operators.ownership import resolve_overlapping_spans
from tariffloom.operators.scheduling import component_bands

PER_DAY = "day"
PER_DEMAND = "demand"
PER_KWH = "kWh"
MONEY_TYPE = "decimal(30,8)"


def get_priced_components(catalog: Catalog) -> DataFrame:
    """Return the applicable components with their ``bands``, price ``unit`` and ``prices``.

    Overlapping rates are resolved here, so ``prices`` has at most one span for any day.
    """
    rates = catalog.tables.read("component_rates").where("price IS NOT NULL")
    ranked_rates = rates.where(F.col("side").isin(*catalog.sides)).selectExpr(
        "side",
        "tariff_code AS tariff",
        "component_code AS component",
        "unit",
        "valid_from",
        "valid_to",
        "~rate_id AS rank",
        "price",
    )
    keys = [*COMPONENT_KEY, "unit"]
    spans = resolve_overlapping_spans(
        ranked_rates, keys, "valid_from", "valid_to", "rank"
    )
    prices = F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "price")))
    unit_sql = f"""CASE component_group
        WHEN 'Fixed' THEN '{PER_DAY}' WHEN 'Demand' THEN '{PER_DEMAND}' ELSE '{PER_KWH}' END"""
    components = component_bands(catalog).withColumn("unit", F.expr(unit_sql))
    return components.join(
        spans.groupBy(*keys).agg(prices.alias("prices")), keys, "left"
    )


def get_effective_price(day: Column, prices_column: str = "prices") -> Column:
    """Return the price in effect on ``day``, or null if there is none."""

    def contains_day(span: Column) -> Column:
        return day.between(
            F.coalesce(span.valid_from, day), F.coalesce(span.valid_to, day)
        )

    return F.get(F.filter(prices_column, contains_day), 0)["price"]


def cost(quantity: Column, price: Column) -> Column:
    """Return the exact cost of a quantity in Wh or W at a price per kWh or kW."""
    return to_kwh(quantity, "decimal(18,3)") * price.cast("decimal(16,5)")
