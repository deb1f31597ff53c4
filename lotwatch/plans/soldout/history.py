"""Sold-out streaks, lot rankings per airport and alert changes since the snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    unix_date,
    when,
)

from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    aggregate_daily_extrema,
    flag_sold_out_days,
    get_latest_readings,
    filter_readings_after_snapshot,
    recompute_lot_days,
    get_sold_out_days,
    get_affected_lot_days,
)
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import get_lot_airports
from lotwatch.plans.alerts.soldout import get_soldout_candidates
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def soldout_streaks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each lot's past and upcoming sold-out dates into streaks of consecutive days."""
    tables = Tables(spark, source)
    extrema = aggregate_daily_extrema(tables.rolling_availability, tables.schedules)
    row_number = F.row_number().over(Window.partitionBy("lot_id").orderBy("avail_date"))
    return (
        get_sold_out_days(extrema, tables.listings, tables.listing_attrs, settings)
        # Gaps and islands: date minus row number is constant within a streak and identifies it.
        .withColumn("stretch", unix_date("avail_date") - row_number)
        .groupBy("lot_id", "location_id", "stretch")
        .agg(
            F.min("avail_date").alias("first_date"),
            F.max("avail_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
        )
        .drop("stretch")
    )


def top_soldout_lots_by_airport(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the lots with the most sold-out days at each airport."""
    tables = Tables(spark, source)
    extrema = aggregate_daily_extrema(tables.rolling_availability, tables.schedules)
    rank_window = Window.partitionBy("near_id").orderBy(
        desc("n_soldout_days"), "lot_id"
    )
    return (
        flag_sold_out_days(extrema, tables.listings, tables.listing_attrs, settings)
        .groupBy("lot_id")
        .agg(count_if("sold_out").alias("n_soldout_days"), count("*").alias("n_days"))
        .filter(col("n_soldout_days") > 0)
        .join(
            get_lot_airports(tables.listings, tables.near_me, tables.near_me_listings),
            "lot_id",
        )
        # Spark pushes the rank limit below the shuffle, so only each task's top rows are shuffled.
        .withColumn("lot_rank", F.row_number().over(rank_window))
        .filter(col("lot_rank") <= top)
        .select("near_id", "iata", "lot_rank", "lot_id", "n_soldout_days", "n_days")
    )


def soldout_alert_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify sold-out alerts as new, cleared or unchanged by the readings since the snapshot."""
    tables = Tables(spark, source)
    is_upcoming = col("avail_date") >= settings.today
    readings = filter_readings_after_snapshot(
        tables.availability_updates, settings
    ).filter(is_upcoming)
    recomputed = recompute_lot_days(
        tables.rolling_availability.filter(is_upcoming),
        get_latest_readings(readings),
        get_affected_lot_days(readings, tables.schedules),
        tables.schedules,
    )
    versions = union_by_name(
        [
            get_soldout_candidates(tables, settings).withColumn(
                "refreshed", lit(False)
            ),
            recomputed.withColumn("refreshed", lit(True)),
        ]
    )
    was_sold_out = bool_or(~col("refreshed") & col("sold_out"))
    is_sold_out = coalesce(
        bool_or(when(col("refreshed"), col("sold_out"))), was_sold_out
    )
    change = (
        when(was_sold_out & is_sold_out, "unchanged")
        .when(was_sold_out, "cleared")
        .when(is_sold_out, "new")
    )
    return (
        flag_sold_out_days(versions, tables.listings, tables.listing_attrs, settings)
        .fillna({"sold_out": False})
        .groupBy(*LOT_DAY_KEYS)
        .agg(change.alias("alert_change"))
        .filter(col("alert_change").isNotNull())
    )
