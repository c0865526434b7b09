"""Analysis of banded energy: unassigned and double-counted usage, and usage distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions import bitsets
from tariffloom.functions.classification import ENERGY_GROUPS, in_groups
from tariffloom.functions.clock import ALL_HOURS, format_year_month
from tariffloom.functions.energy import (
    READING_KWH,
    TOTAL_KWH,
    to_kwh,
    total,
    filter_readings_by_hours,
)
from tariffloom.functions.timebands import (
    day_attributes,
    hours_by_component,
    hours_on_day,
)
from tariffloom.operators.banding import (
    applying_hours,
    aggregate_banded_readings,
    get_metered_components,
)
from tariffloom.operators.catalog import NETWORK, RETAIL, TARIFF_KEY
from tariffloom.operators.matching import COMPONENT_PAIR_KEY
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.registers import (
    METER_KEY,
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
    unpivot_tariffs_by_side,
)
from tariffloom.operators.scheduling import component_bands
from tariffloom.plans.inputs import Inputs

_QUANTILES = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}

# A quantile's maximum rank error is the number of readings divided by this value.
_QUANTILE_ACCURACY = 1_000


def banding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's current readings by outcome: banded once, repeatedly or not at all.

    Unbanded readings are labelled by the first missing item: a register, a contract for the day, a
    tariff in force, or a component for the hour. Each month's rows sum to its total energy.
    """
    inputs = Inputs(spark, data_dir)
    days = join_days_to_ownership_spans(
        inputs.meter_days(), _build_spans_with_bands(inputs), "left"
    )
    outcomes = (
        inputs.calendar.describe(days, "read_date")
        .withColumn("day", day_attributes())
        .withColumn(
            "cover",
            bitsets.cover(F.coalesce(hours_by_component("component_bands"), F.array())),
        )
        .selectExpr(
            "*",
            f"""stack(3,
                coalesce(reason, 'no_register'), {ALL_HOURS} & ~cover.any,
                'banded_once', cover.any & ~cover.several,
                'banded_many', cover.several) AS (outcome, hours)""",
        )
        .where("hours != 0")
        .withColumn("banded", filter_readings_by_hours(F.col("wh"), F.col("hours")))
    )
    group_keys = [
        format_year_month("read_date").alias("cal_month"),
        "outcome",
        *METER_KEY,
    ]
    return (
        aggregate_banded_readings(outcomes, group_keys)
        .groupBy("cal_month", "outcome")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("meters"),
            F.sum("kwh").cast(TOTAL_KWH).alias("kwh"),
        )
    )


def mapped_component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each retail component's energy by network component.

    ``retail_share`` is the fraction of the retail component's energy, per tariff pair, that also
    counts towards the network component. It is the weight for network cost pass-through.
    """
    inputs = Inputs(spark, data_dir)
    network = get_metered_components(inputs.catalog, NETWORK).selectExpr(
        "network_tariff",
        "network_component",
        "component_group",
        "holiday_calendar AS network_calendar",
        "bands AS network_bands",
    )
    charges = (
        inputs.ownership(*TARIFF_PAIR_KEY)
        .join(get_metered_components(inputs.catalog, RETAIL), "retail_tariff")
        .join(network, ["network_tariff", "component_group"])
    )
    wh, retail_hours = F.col("wh"), F.col("hours")
    shared_hours = retail_hours.bitwiseAND(hours_on_day("network_bands", "network_day"))
    days = (
        applying_hours(
            join_days_to_ownership_spans(inputs.meter_days(), charges), inputs.calendar
        )
        .withColumn("network_day", day_attributes("network_calendar"))
        .withColumn("banded", filter_readings_by_hours(wh, shared_hours))
    )
    group_keys = [*TARIFF_PAIR_KEY, *COMPONENT_PAIR_KEY, "component_group"]
    register_totals = days.groupBy(*group_keys, *REGISTER_KEY).agg(
        F.bool_or(F.size("banded") > 0).alias("has_readings"),
        F.sum(total("banded")).alias("shared_wh"),
        F.sum(total(filter_readings_by_hours(wh, retail_hours))).alias("retail_wh"),
    )
    return (
        register_totals.groupBy(*group_keys)
        .agg(
            F.count_if("has_readings").alias("registers"),
            to_kwh(F.sum("shared_wh")).alias("kwh"),
            F.try_divide(F.sum("shared_wh"), F.sum("retail_wh")).alias("retail_share"),
        )
        .where("registers > 0")
    )


def orphan_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each component's energy in hours with no same-group component on the other side.

    Helps prioritize a tariff pair's orphan components, since many apply only when there is no usage.
    """
    inputs = Inputs(spark, data_dir)
    components = component_bands(inputs.catalog).where(in_groups(ENERGY_GROUPS))
    partner_bands = components.groupBy(
        F.expr("IF(side = 'retail', 'network', 'retail') AS side"),
        F.col("tariff").alias("partner_tariff"),
        F.col("holiday_calendar").alias("partner_calendar"),
        "component_group",
    ).agg(F.flatten(F.collect_list("bands")).alias("partner_bands"))
    charges = (
        unpivot_tariffs_by_side(inputs.ownership(*TARIFF_PAIR_KEY))
        .withColumn(
            "partner_tariff",
            F.expr("IF(side = 'retail', network_tariff, retail_tariff)"),
        )
        .join(components, TARIFF_KEY)
        .join(partner_bands, ["side", "partner_tariff", "component_group"], "left")
    )
    partner_hours = F.coalesce(hours_on_day("partner_bands", "partner_day"), F.lit(0))
    unmatched_hours = bitsets.difference(F.col("hours"), partner_hours)
    days = (
        applying_hours(
            join_days_to_ownership_spans(inputs.meter_days(), charges), inputs.calendar
        )
        .withColumn("partner_day", day_attributes("partner_calendar"))
        .withColumn("banded", filter_readings_by_hours(F.col("wh"), unmatched_hours))
    )
    return aggregate_banded_readings(
        days, [*TARIFF_PAIR_KEY, "side", "component", "component_group"]
    )


def approx_band_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of half-hourly energy per network component.

    Each estimate is an actual reading, with a rank error of at most 0.1% of the reading count.
    """
    percentiles = F.percentile_approx(
        "used", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        to_kwh(percentiles[i], READING_KWH).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return (
        Inputs(spark, data_dir)
        .banded_days(NETWORK)
        .withColumn("used", F.explode_outer("banded"))
        .where("used IS NOT NULL")
        .groupBy("network_tariff", "network_component")
        .agg(
            F.count("*").alias("readings"),
            *quantile_cols,
            to_kwh(F.max("used"), READING_KWH).alias("max_kwh"),
        )
    )


def _build_spans_with_bands(inputs: Inputs) -> DataFrame:
    """Return all ownership spans of known meters, left-joined to their retail ``component_bands``.

    ``reason`` explains why a reading in the span is unbanded if no band covers its hour.
    """
    tariffs = inputs.catalog.only(RETAIL).tariffs()
    catalog_tariffs = tariffs.selectExpr("tariff AS retail_tariff", "true AS listed")
    energy_bands = (
        get_metered_components(inputs.catalog, RETAIL)
        .groupBy("retail_tariff", "holiday_calendar")
        .agg(F.collect_list("bands").alias("component_bands"))
    )
    return (
        inputs.ownership("retail_tariff", keep_vacant=True)
        .join(catalog_tariffs, "retail_tariff", "left")
        .join(energy_bands, "retail_tariff", "left")
        .selectExpr(
            "*",
            """CASE WHEN contract IS NULL THEN 'no_contract'
                    WHEN listed THEN 'no_component'
                    ELSE 'no_tariff' END AS reason""",
        )
    )
