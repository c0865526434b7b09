"""Daily and monthly peak demand: the highest half hour in a network component's time windows.

Readings are ranked by their exact squared magnitude, so rounding cannot affect the order. Ties are
broken in favour of the earliest reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.classification import in_groups
from tariffloom.functions.clock import (
    PERIODS_PER_DAY,
    hour_of_period,
    format_year_month,
    period_start,
)
from tariffloom.functions.energy import WH_PER_KWH
from tariffloom.operators.banding import applying_hours
from tariffloom.operators.calendar import Calendar
from tariffloom.operators.catalog import NETWORK, Catalog
from tariffloom.operators.key_filters import build_bloom_filter
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.registers import METER_KEY, REGISTER_KEY
from tariffloom.operators.relational import filter_without_pushdown

DEMAND_GROUPS = ["Demand"]
DEMAND_CHARGE_KEY = ["network_component", "network_tariff", "unit"]


def build_demand_meter_filter(catalog: Catalog, contracts: DataFrame) -> Column:
    """Build a Bloom filter predicate for meters on demand tariffs. False positives are possible."""
    demand_components = (
        catalog.only(NETWORK).tariff_components().where(in_groups(DEMAND_GROUPS))
    )
    demand_tariffs = demand_components.selectExpr("tariff AS network_tariff")
    demand_contracts = contracts.join(demand_tariffs, "network_tariff", "left_semi")
    return build_bloom_filter(demand_contracts.select(*METER_KEY))


def compute_daily_peaks(
    days: DataFrame, charges: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per meter day and applicable demand charge, with the charge's ``unit``.

    ``readings`` counts the readings in the charge's time windows, and ``peak`` is a struct for the
    highest one, if any. Its squared magnitude is negated, so ``min(peak)`` selects the highest.
    """
    reactive_energy = "CAST(IF(unit = 'kVA', varh[at], 0) AS decimal(12,0))"
    active_energy = "CAST(wh[at] AS decimal(12,0))"
    peak_expr = f"""array_min(transform(periods, at -> struct(
        -({active_energy} * {active_energy} + {reactive_energy} * {reactive_energy}) AS negated, read_date, at)))"""
    periods = F.filter(
        F.sequence(F.lit(0), F.lit(PERIODS_PER_DAY - 1)),
        lambda i: F.get("wh", i).isNotNull()
        & bitsets.contains(F.col("hours"), hour_of_period(i)),
    )
    return (
        filter_without_pushdown(
            applying_hours(join_days_to_ownership_spans(days, charges), calendar),
            "hours != 0",
        )
        .withColumns({"unit": F.expr("IF(kva = 'Y', 'kVA', 'kW')"), "periods": periods})
        .withColumns({"readings": F.size("periods"), "peak": F.expr(peak_expr)})
    )


def compute_monthly_peaks(daily_peaks: DataFrame) -> DataFrame:
    """Compute each register's monthly ``peak_demand`` and ``peak_start`` per demand charge.

    Expects the output of :func:`compute_daily_peaks`.
    """
    return (
        daily_peaks.groupBy(
            *REGISTER_KEY,
            format_year_month("read_date").alias("cal_month"),
            *DEMAND_CHARGE_KEY,
        )
        .agg(F.sum("readings").alias("readings"), F.min("peak").alias("peak"))
        .where("readings > 0")
        .withColumn("peak_demand", 2 * F.sqrt(-F.col("peak.negated")) / WH_PER_KWH)
        .withColumn(
            "peak_start", period_start(F.col("peak.read_date"), F.col("peak.at"))
        )
        .drop("peak")
    )
