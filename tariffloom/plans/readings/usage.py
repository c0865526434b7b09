"""Energy usage aggregates per register, site, patch and tariff, independent of components."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffloom.functions.clock import HOURS_PER_DAY, PERIODS_PER_DAY, format_year_month
from tariffloom.functions.energy import READING_KWH, WH_PER_KWH, to_kwh, total
from tariffloom.functions.timebands import day_attributes
from tariffloom.functions.vectors import aggregate_elementwise
from tariffloom.operators.catalog import RETAIL
from tariffloom.operators.ownership import join_days_to_ownership_spans
from tariffloom.operators.readings import meter_days, get_reported_periods
from tariffloom.operators.registers import METER_KEY, REGISTER_KEY
from tariffloom.plans.inputs import Inputs

# 2 ** 14 buckets per HyperLogLog sketch give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def register_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each register's daily total energy, non-actual energy and peak reading."""
    inputs = Inputs(spark, data_dir)

    # Valid readings are never negative, so the sign can encode quality (negative means non-actual).
    signed_days = meter_days(
        inputs.readings(), kwh=F.expr("IF(quality = 'A', kwh, -kwh)")
    )
    register_days = join_days_to_ownership_spans(signed_days, inputs.ownership())
    return register_days.withColumn(
        "used", F.transform("wh", lambda wh: F.abs(wh))
    ).select(
        *REGISTER_KEY,
        "read_date",
        F.size(F.array_compact("used")).cast("bigint").alias("readings"),
        to_kwh(total("used")).alias("kwh"),
        to_kwh(-total(F.filter("wh", lambda wh: wh < 0))).alias("non_actual_kwh"),
        to_kwh(F.array_max("used"), READING_KWH).alias("peak_kwh"),
        F.array_position("used", F.array_max("used")).cast("int").alias("peak_period"),
    )


def unowned_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the energy per meter and month that is unbilled because no contract covers it.

    ``has_register`` distinguishes vacant sites from unknown meters.
    """
    inputs = Inputs(spark, data_dir)
    spans = inputs.ownership(keep_vacant=True).withColumn("has_register", F.lit(True))
    return (
        join_days_to_ownership_spans(inputs.meter_days(), spans, "left")
        .where("contract IS NULL")
        .fillna(False, "has_register")
        .groupBy(
            *METER_KEY,
            format_year_month("read_date").alias("cal_month"),
            "has_register",
        )
        .agg(F.count("*").alias("days"), to_kwh(F.sum(total("wh"))).alias("kwh"))
    )


def site_net_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly imports and solar exports, both gross and netted per interval.

    All channels of a site are netted together. A channel counts as an export if its contract's
    retail tariff type is 'Solar'.
    """
    channel_days = (
        Inputs(spark, data_dir)
        .owned_days("retail_tariff_type")
        .withColumn("exports", F.expr("retail_tariff_type <=> 'Solar'"))
        .withColumn("signed", F.expr("IF(exports, transform(wh, value -> -value), wh)"))
    )
    site_days = channel_days.groupBy("nmi", "read_date").agg(
        F.sum(F.when(F.col("exports"), 0).otherwise(total("wh"))).alias("imported"),
        F.sum(F.when(F.col("exports"), total("wh")).otherwise(0)).alias("exported"),
        aggregate_elementwise("sum", "signed", PERIODS_PER_DAY).alias("net"),
    )
    return site_days.groupBy(
        "nmi", format_year_month("read_date").alias("cal_month")
    ).agg(
        to_kwh(F.sum("imported")).alias("import_kwh"),
        to_kwh(F.sum("exported")).alias("export_kwh"),
        to_kwh(F.sum(total(F.filter("net", lambda wh: wh > 0)))).alias(
            "net_import_kwh"
        ),
        to_kwh(-F.sum(total(F.filter("net", lambda wh: wh < 0)))).alias(
            "net_export_kwh"
        ),
        to_kwh(F.max(F.array_max("net"))).alias("peak_net_kwh"),
    )


def patch_peak_hours(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` hours by consumption for each patch.

    Useful for checking that a patch's peak timebands match its load. Solar exports are excluded.
    """
    hourly_wh_sql = f"""transform(
        sequence(0, {HOURS_PER_DAY - 1}),
        hour -> coalesce(wh[2 * hour] + wh[2 * hour + 1], wh[2 * hour], wh[2 * hour + 1]))"""
    rank_window = Window.partitionBy("patch").orderBy(
        F.desc("wh"), "cal_date", "cal_hour"
    )
    return (
        Inputs(spark, data_dir)
        .owned_days("patch", "retail_tariff_type")
        .where("patch IS NOT NULL AND retail_tariff_type IS DISTINCT FROM 'Solar'")
        .selectExpr(
            "patch",
            "read_date AS cal_date",
            f"posexplode({hourly_wh_sql}) AS (cal_hour, used)",
        )
        .where("used IS NOT NULL")
        .groupBy("patch", "cal_date", "cal_hour")
        .agg(F.sum("used").alias("wh"), F.count("*").alias("meters"))
        .withColumns(
            {"peak_rank": F.row_number().over(rank_window), "kwh": to_kwh(F.col("wh"))}
        )
        .where(F.col("peak_rank") <= count)
        .select("patch", "peak_rank", "cal_date", "cal_hour", "kwh", "meters")
    )


def tariff_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum reading per retail tariff, working/rest day and half hour."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog.only(RETAIL)
    tariff_states = catalog.tariffs().join(catalog.patches(), "patch")
    spans = inputs.ownership("retail_tariff").join(
        tariff_states.selectExpr("tariff AS retail_tariff", "state"), "retail_tariff"
    )
    is_rest_day = day_attributes("state")["is_rest_day"]
    return (
        inputs.calendar.describe(
            join_days_to_ownership_spans(inputs.meter_days(), spans), "read_date"
        )
        .select(
            "retail_tariff",
            F.when(is_rest_day, "rest").otherwise("working").alias("day_kind"),
            F.posexplode("wh").alias("period_index", "used"),
        )
        .where("used IS NOT NULL")
        .groupBy(
            "retail_tariff", "day_kind", (F.col("period_index") + 1).alias("period_no")
        )
        .agg(
            F.count("*").alias("readings"),
            (F.sum("used") / F.count("*") / WH_PER_KWH).alias("mean_kwh"),
            to_kwh(F.max("used"), READING_KWH).alias("max_kwh"),
        )
    )


def approx_sites_per_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting sites per network tariff, by month and overall.

    The overall row has ``cal_month`` set to 'all'. Shuffles bounded-size HyperLogLog sketches
    instead of site IDs.
    """
    inputs = Inputs(spark, data_dir)
    spans = inputs.ownership("network_tariff").where("network_tariff IS NOT NULL")

    # Hash first: the sketch ignores empty strings, but an empty NMI still counts as a site.
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("nmi"), _SKETCH_BITS)
    )
    return (
        join_days_to_ownership_spans(get_reported_periods(inputs.readings()), spans)
        .withColumn(
            "cal_month",
            F.explode(F.array(format_year_month("read_date"), F.lit("all"))),
        )
        .groupBy("network_tariff", "cal_month")
        .agg(
            approx_site_count.alias("sites"),
            F.min("read_date").alias("first_date"),
            F.max("read_date").alias("last_date"),
        )
    )
