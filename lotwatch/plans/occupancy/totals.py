"""Occupancy aggregated by location and airport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lotwatch.functions.clock import iso_weekday, week_start
from lotwatch.functions.occupancy import (
    occupied_spaces,
    percent,
    meets_utilization_threshold,
)
from lotwatch.functions.sketches import approx_percentiles
from lotwatch.operators.availability import get_valid_lot_days
from lotwatch.operators.listings import get_lot_airports, get_lot_parents
from lotwatch.operators.sizing import repartition_by_keys, estimate_num_partitions
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def airport_daily_occupancy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parking utilization and the number of full lots per airport and date."""
    return (
        _get_airport_lot_days(Tables(spark, source))
        .groupBy("near_id", "iata", "avail_date")
        .agg(
            count("*").alias("n_lots"),
            count_if(meets_utilization_threshold(settings.threshold)).alias(
                "n_full_lots"
            ),
            *_occupancy_aggregates(),
        )
        .withColumn("utilization", percent(col("occupied"), col("capacity")))
    )


def utilization_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate percentiles of daily lot utilization per airport and weekday."""
    return (
        _get_airport_lot_days(Tables(spark, source))
        .groupBy("near_id", iso_weekday(col("avail_date")).alias("weekday"))
        .agg(
            count("*").alias("n_lot_days"),
            *approx_percentiles("utilization", 10, 50, 90),
        )
    )


def occupancy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly occupancy per lot, with subtotals per location and week and a grand total."""
    tables = Tables(spark, source)
    dimensions = ["week_start", "location_id", "lot_id"]
    measures = ["n_lot_days", "capacity", "occupied"]
    grain = (
        when(col("week_start").isNull(), "total")
        .when(col("location_id").isNull(), "week")
        .when(col("lot_id").isNull(), "location")
        .otherwise("lot")
    )
    # Pre-aggregate to weeks because rollup replicates its input once per grouping set.
    lot_weeks = (
        get_valid_lot_days(tables.rolling_availability, tables.schedules)
        .join(get_lot_parents(tables.listings), "lot_id")
        .withColumn("week_start", week_start(col("avail_date")))
        .groupBy(*dimensions)
        .agg(count("*").alias("n_lot_days"), *_occupancy_aggregates())
    )
    return (
        lot_weeks.rollup(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(grain.alias("grain"), *dimensions, *measures)
        .withColumn("utilization", percent(col("occupied"), col("capacity")))
    )


def _occupancy_aggregates() -> list[Column]:
    return [
        F.sum("capacity").alias("capacity"),
        F.sum(occupied_spaces()).alias("occupied"),
    ]


def _get_airport_lot_days(tables: Tables) -> DataFrame:
    airports = get_lot_airports(
        tables.listings, tables.near_me, tables.near_me_listings
    )
    lot_days = get_valid_lot_days(tables.rolling_availability, tables.schedules)
    num_partitions = estimate_num_partitions(tables.rolling_availability)
    return repartition_by_keys(lot_days, num_partitions, "lot_id").join(
        repartition_by_keys(airports, num_partitions, "lot_id"), "lot_id"
    )
