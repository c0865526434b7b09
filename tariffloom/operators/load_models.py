"""Models built from daily meter data: load shape clustering and missing load imputation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.binding import let
from tariffloom.functions.clock import PERIODS_PER_DAY, is_weekend
from tariffloom.functions.energy import total
from tariffloom.functions.vectors import distance, aggregate_elementwise
from tariffloom.operators.date_windows import DateWindow
from tariffloom.operators.registers import METER_KEY
from tariffloom.sources.workspace import materialize

MIN_SIMILAR_DAYS = 3


def compute_mean_shapes(profiles: DataFrame) -> DataFrame:
    """Compute each meter's mean profile (``shape``) and its number of ``days`` with a profile."""
    shape = aggregate_elementwise("avg", "profile", PERIODS_PER_DAY)
    return profiles.groupBy(*METER_KEY).agg(
        F.count("*").alias("days"), shape.alias("shape")
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster load shapes with k-means, adding ``cluster_id``, ``centre`` and ``distance``."""
    features = materialize(shapes, "shapes").withColumn(
        "features", array_to_vector("shape")
    )
    if features.isEmpty():
        centres = []
        predictions = features.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-4, predictionCol="cluster_id"
        )
        model = kmeans.fit(features)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        predictions = model.transform(features)
    centres_array = F.from_json(F.lit(str(centres)), "array<array<double>>")
    return (
        predictions.withColumn("centre", F.get(centres_array, "cluster_id"))
        .withColumn("distance", distance(F.col("shape"), F.col("centre")))
        .drop("features")
    )


def collect_meter_histories(days: DataFrame) -> DataFrame:
    """Collect each meter's days into a ``history`` array of (read_date, wh), newest first."""
    history = F.sort_array(F.collect_list(F.struct("read_date", "wh")), asc=False)
    return days.groupBy(*METER_KEY).agg(history.alias("history"))


def build_period_series(histories: DataFrame) -> DataFrame:
    """Explode each history into one row per ``period_index``.

    ``series`` contains that half hour's non-null readings, sorted by ascending value.
    """
    series_expr = f"""transform(
        sequence(0, {PERIODS_PER_DAY - 1}),
        period -> sort_array(filter(
            transform(history, day -> struct(day.wh[period] AS wh, day.read_date)),
            reading -> reading.wh IS NOT NULL)))"""
    return histories.selectExpr(
        "*", f"posexplode_outer({series_expr}) AS (period_index, series)"
    )


def missing_periods(histories: DataFrame, window: DateWindow) -> DataFrame:
    """Find gaps between readings, returning each missing ``read_date`` and ``period_index``.

    Results are limited to ``window``, but ``series`` and ``average_wh`` are computed from the
    meter's full history.
    """
    oldest = "element_at(history, -1)"
    newest = "history[0]"
    not_null_template = "transform({}.wh, wh -> wh IS NOT NULL)"
    all_readings = F.array_compact(F.flatten("history.wh"))
    history_stats = {
        "first_date": F.expr(f"{oldest}.read_date"),
        "last_date": F.expr(f"{newest}.read_date"),
        "unread_before": F.expr(
            f"array_position({not_null_template.format(oldest)}, true) - 1"
        ),
        "unread_after": F.expr(
            f"array_position(reverse({not_null_template.format(newest)}), true) - 1"
        ),
        "average_wh": let(all_readings, lambda wh: total(wh) / F.size(wh)),
    }
    start = F.expr("first_date + int(period_index < unread_before)")
    end = F.expr(f"last_date - int(period_index >= {PERIODS_PER_DAY} - unread_after)")
    start = F.greatest(start, F.lit(window.first))
    end = F.least(end, F.lit(window.last))
    missing_dates = F.when(
        start <= end, F.array_except(F.sequence(start, end), "series.read_date")
    )
    series = build_period_series(histories.withColumns(history_stats))
    return series.select(
        *METER_KEY,
        "period_index",
        "series",
        "average_wh",
        F.explode(missing_dates).alias("read_date"),
    )


def estimate() -> Column:
    """Impute the reading for ``read_date`` from ``series``, as a struct of ``wh`` and ``basis``.

    Uses the median, which minimises absolute error and is robust to outliers. The sample is all
    earlier 'similar_days' (weekdays or weekend days) if there are at least three, falling back to
    all 'earlier_days' and then to 'later_days'. Returns null for an empty series.
    """

    def estimate_from_sample(sample: Column, min_samples: int, basis: str) -> Column:
        def compute_median(wh: Column) -> Column:
            middle_values = (
                F.get(wh, F.shiftright(F.size(wh) - offset, 1)) for offset in (0, 1)
            )
            result = F.struct(
                (sum(middle_values) / 2).alias("wh"), F.lit(basis).alias("basis")
            )
            return F.when(F.size(wh) >= min_samples, result)

        return let(sample["wh"], compute_median)

    day = F.col("read_date")
    earlier_days = F.filter("series", lambda reading: reading.read_date < day)
    similar_days = F.filter(
        earlier_days, lambda reading: is_weekend(reading.read_date) == is_weekend(day)
    )
    return F.coalesce(
        estimate_from_sample(similar_days, MIN_SIMILAR_DAYS, "similar_days"),
        estimate_from_sample(earlier_days, 1, "earlier_days"),
        estimate_from_sample(F.col("series"), 1, "later_days"),
    )
