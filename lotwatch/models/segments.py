"""Cluster lots by their weekly demand pattern, such as business or weekend demand."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    weekday,
    when,
)

from lotwatch.operators.availability import get_valid_lot_days
from lotwatch.session import run_concurrently, materialize_and_count
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

_WEEKDAYS = range(7)
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_SEEDS = (1, 2, 3)
_LOTS_PER_TASK = 500_000
_MIN_TASKS = 4


def lot_demand_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 4,
) -> DataFrame:
    """Return each lot's demand ``segment`` and its profile's ``distance`` from the centroid.

    Segments are numbered in ascending order of relative weekend utilization.
    """
    tables = Tables(spark, source)
    lot_days = get_valid_lot_days(tables.rolling_availability, tables.schedules)
    profiles, n_lots = materialize_and_count(
        build_weekly_profiles(lot_days, settings.today)
    )
    if n_lots:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        assignments = _assign_segments(
            features_df, _fit_kmeans(features_df, n_lots, segments)
        )
    else:
        assignments = profiles.withColumn("segment", lit(0))
    profile = col("profile")
    centroid = col("mean")
    centroids = assignments.groupBy("segment").agg(
        array(*(F.round(avg(profile[day]), 12) for day in _WEEKDAYS)).alias("mean")
    )
    distance = sqrt(sum((profile[day] - centroid[day]) ** 2 for day in _WEEKDAYS))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of lots.
    return assignments.join(broadcast(centroids), "segment").select(
        "lot_id", "n_days", "segment", distance.alias("distance")
    )


def build_weekly_profiles(lot_days: DataFrame, today: date) -> DataFrame:
    """Compute each lot's historical mean utilization per weekday, from Monday to Sunday.

    Each ``profile`` is normalized by the mean of its seven values. Lots that are missing a weekday
    or were never booked are excluded.
    """
    # Decimal sums are exact, so the profile does not depend on row order.
    utilization = col("utilization").cast("decimal(18,14)")
    means = [avg(when(weekday("avail_date") == day, utilization)) for day in _WEEKDAYS]
    lot_mean = sum(col("means")[day] for day in _WEEKDAYS) / len(_WEEKDAYS)
    return (
        lot_days.filter(col("avail_date") < today)
        .groupBy("lot_id")
        .agg(
            count("*").alias("n_days"),
            array(*means).cast("array<double>").alias("means"),
        )
        .filter(lot_mean > 0)
        .select(
            "lot_id",
            "n_days",
            transform("means", lambda m: m / lot_mean).alias("profile"),
        )
    )


def _fit_kmeans(profiles: DataFrame, n_lots: int, segments: int) -> KMeansModel:
    # Initial centroids are sampled per partition, so make partitioning and row order deterministic.
    n_partitions = max(_MIN_TASKS, n_lots // _LOTS_PER_TASK)
    train_df = profiles.repartition(n_partitions, "lot_id").sortWithinPartitions(
        "lot_id"
    )

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct profiles than segments.
        return KMeans(k=segments, seed=seed, maxIter=100, solver="row").fit(train_df)

    models = run_concurrently(profiles.sparkSession, fit, _SEEDS)
    return min(models, key=lambda model: round(model.summary.trainingCost / n_lots, 9))


def _assign_segments(profiles: DataFrame, model: KMeansModel) -> DataFrame:
    weekend_demand = [centroid[5] + centroid[6] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(weekend_demand)), key=weekend_demand.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(profiles).withColumn("segment", segment.cast("int"))
