"""Billing quantities: energy and demand per register and component."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import format_year_month
from tariffloom.functions.energy import to_kwh
from tariffloom.functions.timebands import is_holiday
from tariffloom.operators.banding import (
    band,
    aggregate_banded_readings,
    get_metered_components,
)
from tariffloom.operators.catalog import NETWORK, RETAIL
from tariffloom.operators.demand import (
    DEMAND_GROUPS,
    compute_daily_peaks,
    build_demand_meter_filter,
    compute_monthly_peaks,
)
from tariffloom.operators.registers import REGISTER_KEY, TARIFF_PAIR_KEY
from tariffloom.plans.inputs import Inputs
from tariffloom.plans.registers.quality import filter_non_default_network
from tariffloom.sources.parquet_files import save_parquet
from tariffloom.sources.workspace import create_scratch_folder


def retail_usage_banding(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save each register's monthly energy per retail component, such as peak and off-peak.

    Each current reading counts in full towards every energy component that applies in its hour,
    under its contract's tariff. ``banding_reconciliation`` reports the unbanded readings.
    """
    totals = aggregate_banded_readings(
        Inputs(spark, data_dir).banded_days(RETAIL), _monthly_key(RETAIL)
    )
    return save_parquet(
        totals, f"{output_dir or create_scratch_folder(spark, 'banding')}/retail_usage"
    )


def network_usage_banding(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save each register's monthly energy per network component, to check the distributor's bill.

    ``holiday_kwh`` is the usage on public holidays, which distributors treat differently.
    """
    holiday_wh = F.sum(F.when(is_holiday("state"), F.col("banded_wh")).otherwise(0))
    banded = Inputs(spark, data_dir).banded_days(NETWORK)
    totals = aggregate_banded_readings(
        banded, _monthly_key(NETWORK), to_kwh(holiday_wh).alias("holiday_kwh")
    )
    return save_parquet(
        totals, f"{output_dir or create_scratch_folder(spark, 'banding')}/network_usage"
    )


def default_network_rebanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band energy under both the actual and default network tariff, for registers where they differ.

    ``scenario`` is 'actual' for the register's assigned tariff and 'default' for its default tariff.
    """
    inputs = Inputs(spark, data_dir)
    scenarios = filter_non_default_network(
        inputs.ownership(*TARIFF_PAIR_KEY), inputs.catalog
    ).selectExpr(
        "* EXCEPT (network_tariff)",
        """stack(2, 'actual', network_tariff, 'default', default_network_tariff)
            AS (scenario, network_tariff)""",
    )
    charges = scenarios.join(
        get_metered_components(inputs.catalog, NETWORK), "network_tariff"
    )
    group_keys = [*REGISTER_KEY, "scenario", "network_component", "network_tariff"]
    return aggregate_banded_readings(
        band(inputs.meter_days(), charges, inputs.calendar), group_keys
    )


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each register's monthly peak half-hourly demand within its network demand windows.

    Readings are ranked by exact squared magnitude, so rounding cannot affect ties. Few meters have
    a demand charge, so a Bloom filter drops the other meters' readings during the scan.
    """
    inputs = Inputs(spark, data_dir)
    days = inputs.demand_days().where(
        build_demand_meter_filter(inputs.catalog, inputs.contract_rows())
    )
    return compute_monthly_peaks(
        compute_daily_peaks(
            days, inputs.charges(NETWORK, DEMAND_GROUPS), inputs.calendar
        )
    )


def _monthly_key(side: str) -> list[str | Column]:
    month = format_year_month("read_date").alias("cal_month")
    return [
        *REGISTER_KEY,
        month,
        f"{side}_component",
        f"{side}_tariff",
        "component_group",
    ]
