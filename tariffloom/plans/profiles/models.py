"""Jobs that build, encode and cluster daily load profiles, and estimate missing readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.clock import PERIODS_PER_DAY
from tariffloom.functions.energy import READING_KWH, WH_PER_KWH, to_kwh
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.encoder import LinearEncoder
from tariffloom.operators.load_models import (
    cluster_shapes,
    estimate,
    compute_mean_shapes,
    collect_meter_histories,
    missing_periods,
    build_period_series,
)
from tariffloom.operators.readings import DAY_KEY, complete_days, compute_load_profiles
from tariffloom.operators.registers import METER_KEY
from tariffloom.plans.inputs import DEFAULT_RUN_DATE, Inputs
from tariffloom.sources.workspace import materialize, create_scratch_folder


def daily_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each complete meter day to 48 half-hourly fractions of its total energy.

    This makes sites of different sizes comparable. Days with a missing interval or zero energy are
    excluded.
    """
    profiles = compute_load_profiles(Inputs(spark, data_dir).meter_days())
    return profiles.select(
        *DAY_KEY, to_kwh(F.col("total_wh")).alias("total_kwh"), "profile"
    )


def load_profile_encoder(
    spark: SparkSession,
    data_dir: str,
    *,
    code_length: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a linear encoder and encode each daily profile as a low-dimensional vector.

    A high reconstruction error (``mse``) indicates an anomalous day. Saves the fitted ``model``.
    """
    profiles = compute_load_profiles(Inputs(spark, data_dir).meter_days())
    profiles = materialize(profiles.select(*DAY_KEY, "profile"), "profiles")
    encoder = LinearEncoder.fit(profiles, "profile", PERIODS_PER_DAY, code_length)
    encoder.save(
        spark, f"{output_dir or create_scratch_folder(spark, 'profile-encoder')}/model"
    )
    return encoder.encode(profiles, "profile")


def load_shape_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Cluster meters by mean daily profile to help identify suitable time-of-use tariffs.

    Uses k-means. A meter's ``distance`` from its ``centre`` measures how typical it is of its
    cluster.
    """
    shapes = compute_mean_shapes(
        compute_load_profiles(Inputs(spark, data_dir).meter_days())
    )
    return cluster_shapes(shapes, clusters).drop("shape")


def day_load_estimates(
    spark: SparkSession, data_dir: str, *, fewest_days: int = 8
) -> DataFrame:
    """Backtest missing-day estimates, using each meter's latest complete day as the holdout.

    The baseline repeats the previous complete day. Meters with fewer than ``fewest_days`` complete
    days are excluded.
    """
    holdout = (
        collect_meter_histories(complete_days(Inputs(spark, data_dir).meter_days()))
        .where(F.size("history") >= max(fewest_days, 2))
        .selectExpr(
            *METER_KEY,
            "history[0].read_date AS read_date",
            "history[0].wh AS actual_wh",
            "history[1].wh AS baseline_wh",
            "slice(history, 2, size(history)) AS history",
        )
    )
    period_index = F.col("period_index")
    return build_period_series(holdout).select(
        *METER_KEY,
        (period_index + 1).alias("period_no"),
        "read_date",
        to_kwh(F.get("actual_wh", period_index), READING_KWH).alias("actual_kwh"),
        to_kwh(F.get("baseline_wh", period_index), READING_KWH).alias("baseline_kwh"),
        (estimate()["wh"] / WH_PER_KWH).alias("estimated_kwh"),
    )


def gap_estimates(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Impute the past year's missing intervals (see ``reading_gaps``) so they can be banded.

    Applies the estimator backtested by ``day_load_estimates`` to all of the meter's readings for
    the same half hour of the day. ``basis`` is 'similar_days', 'earlier_days' or 'later_days', with
    a fallback to 'meter_average' if the meter has never reported that half hour.
    """
    histories = collect_meter_histories(Inputs(spark, data_dir).meter_days())
    gaps = missing_periods(histories, DateWindow.before_day(run_date))
    return gaps.withColumn("estimate", estimate()).selectExpr(
        *DAY_KEY,
        "period_index + 1 AS period_no",
        f"coalesce(estimate.wh, average_wh) / {WH_PER_KWH} AS estimated_kwh",
        "coalesce(estimate.basis, 'meter_average') AS basis",
    )
