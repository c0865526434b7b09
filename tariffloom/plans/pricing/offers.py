"""Compare the cost of each register's metered load across its eligible tariffs.

A *market* is the set of tariffs that share a patch, class and tariff type. Within a market, tariffs
with identical bands and prices are deduplicated into one *plan*, which is priced once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions import schedules
from tariffloom.functions.clock import PERIODS_PER_DAY, format_year_month
from tariffloom.functions.energy import demand_watts
from tariffloom.operators.catalog import RETAIL
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.offers import CUSTOMER_KEY, PRICE_SCALE, find_best_offers
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.pricing import (
    MONEY_TYPE,
    get_effective_price,
    get_priced_components,
)
from tariffloom.operators.relational import (
    join_skewed_lookup,
    repartition_for_expansion,
)
from tariffloom.operators.scheduling import add_schedule
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.workspace import materialize


def cheapest_retail_offer(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the cheapest tariff in each register's market for the past year, and the saving.

    Only days with readings are priced. A tariff qualifies as an offer if every reading is covered
    by an energy component and all applicable charges have a price. Ties go to the register's
    current tariff, then to the lowest tariff code.
    """
    inputs = Inputs(spark, data_dir)
    window = DateWindow.before_day(run_date).with_leap_day()
    tariffs = materialize(_get_tariffs_with_plans(inputs), "plans")
    loads = materialize(_build_monthly_loads(inputs, tariffs, window), "loads")
    charges = materialize(_build_plan_charges(inputs, tariffs, window), "charges")

    best_offers = find_best_offers(loads, charges)
    customers = (
        loads.select(*CUSTOMER_KEY).distinct().join(best_offers, CUSTOMER_KEY, "left")
    )
    saving = (F.col("current_cost") - F.col("best_cost")).cast(MONEY_TYPE)
    return customers.fillna({"offers": 0}).withColumn("saving", saving)


def _get_tariffs_with_plans(inputs: Inputs) -> DataFrame:
    catalog = inputs.catalog.only(RETAIL)
    charge = F.expr(
        "struct(unit, holiday_calendar, bands, prices, kva <=> 'Y' AS in_kva)"
    )
    charges = F.sort_array(F.collect_list(charge)).alias("charges")
    market = F.struct("patch", "class_code", "tariff_type").alias("market")
    return (
        catalog.tariffs()
        .select("tariff", market)
        .join(
            get_priced_components(catalog).groupBy("tariff").agg(charges),
            "tariff",
            "left",
        )
        .withColumn("plan", schedules.fingerprint(F.struct("market", "charges")))
    )


def _build_plan_charges(
    inputs: Inputs, tariffs: DataFrame, window: DateWindow
) -> DataFrame:
    """Build one row per plan and charge, with its applicable hours and price for each day."""
    plans = tariffs.groupBy("market", "plan").agg(
        F.min("tariff").alias("first_tariff"),
        F.count("*").alias("tariffs"),
        F.any_value("charges").alias("charges"),
    )
    charges = repartition_for_expansion(plans, "plan").selectExpr(
        "*", "posexplode(charges) AS (charge_no, charge)"
    )
    daily_prices = F.transform(
        window.as_array(),
        lambda day: (get_effective_price(day) * PRICE_SCALE).cast("long"),
    )
    plan_columns = ["market", "plan", "first_tariff", "tariffs"]
    return add_schedule(
        charges.select("*", "charge.*"), inputs.calendar, window
    ).select(
        *plan_columns,
        "charge_no",
        "unit",
        "in_kva",
        "schedule",
        daily_prices.alias("day_prices"),
    )


def _build_monthly_loads(
    inputs: Inputs, tariffs: DataFrame, window: DateWindow
) -> DataFrame:
    """Collect each day's hourly energy and demand (in W and VA) per register and month."""

    def build_hourly_sql(column: str, combine_template: str) -> str:
        half_hours = [f"{column}[{period}]" for period in range(PERIODS_PER_DAY)]
        return f"array({', '.join(map(combine_template.format, half_hours[::2], half_hours[1::2]))})"

    plan_lookup = tariffs.selectExpr(
        "tariff AS retail_tariff", "market", "plan AS own_plan"
    )
    spans = join_skewed_lookup(
        inputs.ownership("retail_tariff"), plan_lookup, ["retail_tariff"]
    )
    demand_days = inputs.demand_days().where(
        F.col("read_date").between(window.first, window.last)
    )
    daily_load = F.expr(f"""struct(
        datediff(read_date, DATE '{window.first}') AS day_no,
        {build_hourly_sql("wh", "coalesce({}, 0) + coalesce({}, 0)")} AS hour_wh,
        {build_hourly_sql("wh", "2 * greatest({}, {})")} AS hour_watts,
        {build_hourly_sql("volt_amperes", "greatest({}, {})")} AS hour_volt_amperes)""")
    return (
        join_days_to_ownership_spans(demand_days, spans)
        .withColumn("volt_amperes", demand_watts(F.lit(True)))
        .groupBy(
            *CUSTOMER_KEY,
            "market",
            "own_plan",
            format_year_month("read_date").alias("cal_month"),
        )
        .agg(F.sort_array(F.collect_list(daily_load)).alias("days"))
    )
