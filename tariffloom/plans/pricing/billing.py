"""Billing cycles and fixed network cost allocation for each register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.classification import (
    TYPES_WITHOUT_FIXED_COST,
    is_supply_charge,
)
from tariffloom.functions.clock import format_year_month
from tariffloom.functions.energy import to_kwh, total
from tariffloom.operators.billing import (
    DEFAULT_START,
    billing_terms,
    explode_cycles,
    with_cycles,
)
from tariffloom.operators.catalog import NETWORK, RETAIL, Catalog
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.pricing import (
    PER_DAY,
    get_effective_price,
    get_priced_components,
)
from tariffloom.operators.registers import CONTRACT_DATES, REGISTER_KEY, TARIFF_PAIR_KEY
from tariffloom.operators.relational import (
    fan_out_join,
    join_skewed_lookup,
    prevent_broadcast,
    repartition_for_expansion,
)
from tariffloom.operators.scheduling import add_schedule, expand_days
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs

_FIXED_COST_TYPE = "decimal(22,5)"


def billing_cycles(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: date = date(2024, 12, 31),
    default_start: date = DEFAULT_START,
) -> DataFrame:
    """Generate each register's monthly billing cycles, with the energy attributed to it in each.

    A cycle is billed one month after it starts, rolled forward past weekends and holidays in the
    register's state, and the next cycle starts on that day. The first cycle starts on the contract
    start date, falling back to ``default_start``. The last starts on or before ``horizon`` and is
    truncated only by the contract end date.
    """
    inputs = Inputs(spark, data_dir)
    registers = billing_terms(inputs.registers("state", *CONTRACT_DATES), default_start)
    # Collect each register's days into one array so cycles are exploded after the last shuffle.
    reading_count = F.size(F.array_compact("wh"))
    day_totals = F.struct(
        "read_date", reading_count.alias("count"), total("wh").alias("wh")
    )
    daily_energy = (
        inputs.owned_days()
        .groupBy(*REGISTER_KEY)
        .agg(F.collect_list(day_totals).alias("days"))
    )
    register_cycles = with_cycles(registers, inputs.calendar, horizon)
    cycle_days_sql = "nvl(filter(days, day -> day.read_date BETWEEN cycle_start AND cycle_end), array())"
    cycles = explode_cycles(
        register_cycles.join(prevent_broadcast(daily_energy), REGISTER_KEY, "left")
    )
    return cycles.withColumn("days", F.expr(cycle_days_sql)).select(
        *REGISTER_KEY,
        "cycle_no",
        "cycle_start",
        "cycle_end",
        "billing_day",
        total("days.count").alias("readings"),
        to_kwh(total("days.wh")).alias("kwh"),
    )


def fixed_cost_allocation(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Allocate each register's monthly fixed network costs for the past year to retail components.

    The cost is split equally across slots with a supply or minimum charge. If a tariff has none, it
    is split across all populated slots, except for solar and gas tariffs. Costs with no eligible
    slot are marked 'unallocated'.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date).with_leap_day()
    registers = inputs.registers(*TARIFF_PAIR_KEY, *CONTRACT_DATES)
    register_slots = join_skewed_lookup(
        registers, _get_receiving_slots(inputs.catalog), ["retail_tariff"], "left"
    )
    contract_days_sql = """filter(days, day ->
        day.cal_date >= nvl(contract_start_date, day.cal_date)
        AND day.cal_date <= nvl(contract_end_date, day.cal_date))"""
    fixed_cost_sql = f"""aggregate(
        {contract_days_sql}, CAST(NULL AS {_FIXED_COST_TYPE}),
        (sum, day) -> CAST(nvl(sum, 0) + day.price AS {_FIXED_COST_TYPE}))"""
    share_sql = "size(filter(slots, slot -> slot = retail_component)) / size(slots)"
    return (
        fan_out_join(
            register_slots,
            _compute_daily_fixed_prices(inputs, window),
            ["network_tariff"],
        )
        .selectExpr(
            "* EXCEPT (days)",
            f"explode(array_compact(array({fixed_cost_sql}))) AS fixed_cost",
        )
        .withColumn("retail_component", F.explode_outer(F.array_distinct("slots")))
        .selectExpr(
            *REGISTER_KEY,
            "cal_month",
            "retail_component",
            *TARIFF_PAIR_KEY,
            "nvl(basis, 'unallocated') AS basis",
            "fixed_cost",
            f"IF(slots IS NULL, 1D, {share_sql}) AS share",
            "share * double(fixed_cost) AS amount",
        )
    )


def _compute_daily_fixed_prices(inputs: Inputs, window: DateWindow) -> DataFrame:
    """Sum fixed prices by day and collect the priced ``days`` per network tariff and month."""
    fixed_components = get_priced_components(inputs.catalog.only(NETWORK)).where(
        F.col("unit") == PER_DAY
    )
    return (
        expand_days(
            add_schedule(
                repartition_for_expansion(fixed_components, "tariff"),
                inputs.calendar,
                window,
            ),
            window,
        )
        .groupBy("tariff", "cal_date")
        .agg(F.sum(get_effective_price(F.col("cal_date"))).alias("price"))
        .where("price IS NOT NULL")
        .groupBy(
            F.col("tariff").alias("network_tariff"),
            format_year_month("cal_date").alias("cal_month"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("cal_date", "price"))).alias("days"))
    )


def _get_receiving_slots(catalog: Catalog) -> DataFrame:
    """Return the receiving component ``slots`` and allocation ``basis`` per eligible retail tariff."""
    supply_charge = F.when(is_supply_charge(F.col("component_l3")), F.col("component"))
    is_exempt = F.col("tariff_type").isin(*TYPES_WITHOUT_FIXED_COST).eqNullSafe(True)
    slots = catalog.only(RETAIL).tariff_components().groupBy("tariff", "tariff_type")
    return (
        slots.agg(
            F.collect_list(supply_charge).alias("supply"),
            F.collect_list("component").alias("filled"),
        )
        .where((F.size("supply") > 0) | ~is_exempt)
        .selectExpr(
            "tariff AS retail_tariff",
            "sort_array(IF(size(supply) > 0, supply, filled)) AS slots",
            "IF(size(supply) > 0, 'supply_charge', 'split') AS basis",
        )
    )
