"""Jobs that compute retail and network charges per register, and the retailer's margin."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import format_year_month
from tariffloom.functions.energy import (
    demand_watts,
    to_kwh,
    total,
    filter_readings_by_hours,
)
from tariffloom.functions.timebands import day_attributes, hours_on_day
from tariffloom.operators.banding import applying_hours, band, aggregate_banded_readings
from tariffloom.operators.billing import (
    DEFAULT_START,
    billing_terms,
    explode_cycles,
    with_cycles,
)
from tariffloom.operators.catalog import (
    COMPONENT_KEY,
    NETWORK,
    RETAIL,
    TARIFF_KEY,
    rename_columns_for_side,
)
from tariffloom.operators.charge_periods import (
    BillingCycles,
    MonthlyPeriods,
    ChargePeriods,
)
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.matching import COMPONENT_PAIR_KEY
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.pricing import (
    MONEY_TYPE,
    PER_DAY,
    PER_DEMAND,
    PER_KWH,
    cost,
    get_effective_price,
    get_priced_components,
)
from tariffloom.operators.registers import (
    CONTRACT_DATES,
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
    unpivot_tariffs_by_side,
)
from tariffloom.operators.relational import (
    fan_out_join,
    join_skewed_lookup,
    repartition_for_expansion,
)
from tariffloom.operators.scheduling import add_schedule
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.parquet_files import PARQUET
from tariffloom.sources.publication import Publication
from tariffloom.sources.workspace import materialize, create_scratch_folder

logger = logging.getLogger(__name__)


def monthly_charge_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each register's monthly fixed, energy and demand charges for the past year.

    Fixed components are charged to every contract for its active days; a reading is charged only to
    the contract that owns it. Monthly peak demand is charged for each day the component applies.
    Writes ``charges``, whose amounts exclude unpriced days, and ``unpriced``, which lists the
    components that have unpriced days.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date).with_leap_day()
    output_dir = output_dir or create_scratch_folder(spark, "charges")
    with Publication(spark, output_dir) as outputs:
        outputs.save(
            "charges", _compute_charges(inputs, MonthlyPeriods(window)), PARQUET
        )
        unpriced_by_component = (
            outputs["charges"]
            .where("unpriced_days > 0")
            .groupBy(*COMPONENT_KEY, "unit")
        )
        report = unpriced_by_component.agg(
            F.sum("unpriced_days").alias("register_days"),
            F.min("cal_month").alias("first_month"),
            F.max("cal_month").alias("last_month"),
        )
        outputs.save("unpriced", report, PARQUET)
    if unpriced_count := outputs["unpriced"].count():
        logger.warning(
            "%d components have unpriced days; see %s/unpriced.",
            unpriced_count,
            output_dir,
        )
    return outputs["charges"]


def cycle_charge_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    default_start: date = DEFAULT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish bill line items: each register's charges per billing cycle for the past year.

    Covers the cycles from ``billing_cycles`` that fall entirely within the year before
    ``run_date``. Charges follow the monthly rules, with peak demand measured per cycle. Writes
    ``cycle_charges`` and ``unpriced_cycles``, which lists the bills to put on hold along with their
    unpriced ``components``.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date).with_leap_day()
    registers = billing_terms(inputs.registers("state", *CONTRACT_DATES), default_start)
    cycles = BillingCycles(
        window, explode_cycles(with_cycles(registers, inputs.calendar, window.last))
    )
    components = F.sort_array(F.collect_list(F.struct("side", "component"))).alias(
        "components"
    )
    with Publication(
        spark, output_dir or create_scratch_folder(spark, "bills")
    ) as outputs:
        outputs.save("cycle_charges", _compute_charges(inputs, cycles), PARQUET)
        unpriced_charges = outputs["cycle_charges"].where("unpriced_days > 0")
        unpriced_cycles = unpriced_charges.groupBy(*REGISTER_KEY, *cycles.columns).agg(
            components
        )
        outputs.save("unpriced_cycles", unpriced_cycles, PARQUET)
    return outputs["cycle_charges"]


def component_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin (retail minus network) per register, month and energy component pair.

    Components are paired by component group. A reading counts towards every pair whose components
    both apply in its hour. Energy missing a retail or network price is reported as ``unpriced_kwh``
    and excluded from both amounts.
    """
    inputs = Inputs(spark, data_dir)

    def get_energy_components(side: str) -> DataFrame:
        components = get_priced_components(inputs.catalog.only(side)).where(
            F.col("unit") == PER_KWH
        )
        columns = (
            "tariff",
            "component",
            "component_group",
            "holiday_calendar",
            "bands",
            "prices",
        )
        return rename_columns_for_side(components.select(*columns), side)

    network_renames = {
        name: f"network_{name}" for name in ("holiday_calendar", "bands", "prices")
    }
    retail = join_skewed_lookup(
        inputs.ownership(*TARIFF_PAIR_KEY),
        get_energy_components(RETAIL),
        ["retail_tariff"],
    )
    network = get_energy_components(NETWORK).withColumnsRenamed(network_renames)
    pairs = join_skewed_lookup(retail, network, ["network_tariff", "component_group"])

    read_date = F.col("read_date")
    wh = F.col("banded_wh")
    shared_hours = F.col("hours").bitwiseAND(
        hours_on_day("network_bands", "network_day")
    )
    banded_days = (
        applying_hours(
            join_days_to_ownership_spans(inputs.meter_days(), pairs), inputs.calendar
        )
        .withColumn("network_day", day_attributes("network_holiday_calendar"))
        .withColumn("banded", filter_readings_by_hours(F.col("wh"), shared_hours))
        .withColumn("retail_price", get_effective_price(read_date))
        .withColumn("network_price", get_effective_price(read_date, "network_prices"))
    )
    is_priced = F.expr("banded_count > 0 AND retail_price + network_price IS NOT NULL")
    amounts = (
        F.sum(F.when(is_priced, cost(wh, F.col(f"{side}_price"))))
        .cast(MONEY_TYPE)
        .alias(name)
        for side, name in ((RETAIL, "retail_amount"), (NETWORK, "network_amount"))
    )
    month = format_year_month(read_date).alias("cal_month")
    group_key = [
        *REGISTER_KEY,
        month,
        *COMPONENT_PAIR_KEY,
        *TARIFF_PAIR_KEY,
        "component_group",
    ]
    unpriced_kwh = to_kwh(F.sum(F.when(is_priced, 0).otherwise(wh))).alias(
        "unpriced_kwh"
    )
    margin = (F.col("retail_amount") - F.col("network_amount")).cast(MONEY_TYPE)
    return aggregate_banded_readings(
        banded_days, group_key, unpriced_kwh, *amounts
    ).withColumn("margin", margin)


def _compute_charges(inputs: Inputs, periods: ChargePeriods) -> DataFrame:
    """Compute the day count, quantity and amount per register, component and charge period."""
    join_key = _charge_key(periods)
    components = materialize(get_priced_components(inputs.catalog), "prices")
    metered = materialize(
        _aggregate_metered_periods(inputs, components, periods), "metered"
    )

    energy_charges = metered.where(F.col("unit") == PER_KWH).drop("peak_watts")
    daily_quantity = F.when(F.col("unit") == PER_DAY, 1000).otherwise(
        F.col("peak_watts")
    )
    daily_charges = (
        _count_charged_days(inputs, components, periods)
        .join(metered.select(*join_key, "peak_watts"), join_key, "left")
        .where(daily_quantity.isNotNull())
        .select(
            *join_key,
            "days",
            "unpriced_days",
            to_kwh(daily_quantity * F.col("days")).alias("quantity"),
            cost(daily_quantity, F.col("price_sum")).cast(MONEY_TYPE).alias("amount"),
        )
    )
    return daily_charges.unionByName(energy_charges)


def _charge_key(periods: ChargePeriods) -> list[str]:
    detail_columns = ["tariff", "component_group", "unit"]
    return [*REGISTER_KEY, "side", "component", *periods.columns, *detail_columns]


def _aggregate_metered_periods(
    inputs: Inputs, components: DataFrame, periods: ChargePeriods
) -> DataFrame:
    """Aggregate energy component charges and demand component peaks per period with readings."""
    metered_components = components.where(F.col("unit") != PER_DAY)
    window = periods.window
    span_components = join_skewed_lookup(
        periods.attach(unpivot_tariffs_by_side(inputs.ownership(*TARIFF_PAIR_KEY))),
        metered_components,
        TARIFF_KEY,
    )
    demand_days = inputs.demand_days().where(
        F.col("read_date").between(window.first, window.last)
    )
    banded_demand = filter_readings_by_hours(
        demand_watts(F.col("kva") == "Y"), F.col("hours")
    )
    has_readings = F.size("banded") > 0
    return (
        periods.of_days(band(demand_days, span_components, inputs.calendar))
        .withColumn("price", get_effective_price(F.col("read_date")))
        .withColumn("day_wh", F.when(has_readings, total("banded")))
        .groupBy(*_charge_key(periods))
        .agg(
            F.count("day_wh").alias("days"),
            F.count_if(has_readings & F.isnull("price")).alias("unpriced_days"),
            to_kwh(F.sum("day_wh")).alias("quantity"),
            F.sum(cost(F.col("day_wh"), F.col("price")))
            .cast(MONEY_TYPE)
            .alias("amount"),
            F.max(
                F.when(F.col("unit") == PER_DEMAND, F.array_max(banded_demand))
            ).alias("peak_watts"),
        )
        .where("days > 0")
    )


def _count_charged_days(
    inputs: Inputs, components: DataFrame, periods: ChargePeriods
) -> DataFrame:
    """Count the contract days per period on which each daily-rate component applies."""
    daily_components = repartition_for_expansion(
        components.where(F.col("unit") != PER_KWH), *COMPONENT_KEY
    )
    daily_prices = F.zip_with(
        "schedule",
        periods.window.as_array(),
        lambda hours, day: F.when(
            hours != 0, F.struct(get_effective_price(day).alias("price"))
        ),
    )
    price_schedules = add_schedule(
        daily_components, inputs.calendar, periods.window
    ).select(*COMPONENT_KEY, "component_group", "unit", daily_prices.alias("schedule"))
    registers = periods.attach(
        unpivot_tariffs_by_side(inputs.registers(*TARIFF_PAIR_KEY, *CONTRACT_DATES))
    )
    price_sum_sql = """aggregate(
        priced, CAST(NULL AS decimal(16,5)),
        (sum, price) -> CAST(coalesce(sum, 0) + price AS decimal(16,5)))"""
    return (
        periods.of_schedules(fan_out_join(registers, price_schedules, TARIFF_KEY))
        .withColumn("applying", F.array_compact("schedule"))
        .withColumn("priced", F.array_compact("applying.price"))
        .selectExpr(
            *_charge_key(periods),
            "bigint(size(applying)) AS days",
            "bigint(size(applying) - size(priced)) AS unpriced_days",
            f"{price_sum_sql} AS price_sum",
        )
        .where("days > 0")
    )
