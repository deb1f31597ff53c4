"""Effective daily prices and schedule conflict detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from lotwatch.operators.intervals import find_overlapping_pairs
from lotwatch.operators.prices import get_current_prices, build_price_calendar
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def effective_daily_price(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the effective scheduled price per day in the horizon, or else the base price."""
    tables = Tables(spark, source)
    calendar = build_price_calendar(
        tables.schedules,
        tables.schedule_prices,
        tables.listing_prices,
        settings.today,
        settings.horizon_end,
    )
    return calendar.withColumnRenamed("avail_date", "price_date")


def schedule_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping schedules for the same lot, flagging price conflicts."""
    tables = Tables(spark, source)
    start, end = col("start_ts"), col("end_ts")
    periods = materialize(
        tables.schedules.filter(start.isNotNull() & (end.isNull() | (end > start)))
        .join(get_current_prices(tables.schedule_prices), "schedule_id", "left")
        .select(
            col("listing_id").alias("lot_id"),
            "schedule_id",
            start,
            end,
            "current_price",
        )
    )
    pairs = find_overlapping_pairs(
        periods, "lot_id", "schedule_id", "start_ts", "end_ts"
    )
    # The structs compare by lot_id and then schedule_id, so schedule_a has the lower ID.
    schedule_a = least("earlier", "later")
    schedule_b = greatest("earlier", "later")
    return pairs.select(
        "lot_id",
        schedule_a["schedule_id"].alias("schedule_a"),
        schedule_b["schedule_id"].alias("schedule_b"),
        col("later.start_ts").alias("overlap_start"),
        least("earlier.end_ts", "later.end_ts").alias("overlap_end"),
        schedule_a["current_price"].alias("price_a"),
        schedule_b["current_price"].alias("price_b"),
        (schedule_a["current_price"] != schedule_b["current_price"])
        .eqNullSafe(True)
        .alias("price_conflict"),
    )
