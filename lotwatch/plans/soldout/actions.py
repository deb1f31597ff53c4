"""Repricing and customer relocation recommendations for sold-out or deactivated lots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from lotwatch.functions.occupancy import free_spaces
from lotwatch.functions.text import is_active, is_inactive
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    aggregate_daily_extrema,
    flag_sold_out_days,
    aggregate_lot_days,
    get_sold_out_days,
)
from lotwatch.operators.listings import get_lot_airports, join_lots_to_locations
from lotwatch.operators.matching import match_spaces
from lotwatch.operators.prices import get_base_prices, get_current_prices
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def soldout_without_price_rise(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return upcoming sold-out lot-days with no schedule priced above the lot's base price."""
    tables = Tables(spark, source)
    priced_schedules = tables.schedules.join(
        get_current_prices(tables.schedule_prices), "schedule_id", "left"
    )
    upcoming_slots = tables.rolling_availability.filter(
        col("avail_date") >= settings.today
    )
    extrema = aggregate_daily_extrema(
        upcoming_slots, priced_schedules, maxima=["current_price"]
    )
    return (
        get_sold_out_days(extrema, tables.listings, tables.listing_attrs, settings)
        .join(get_base_prices(tables.listing_prices), "lot_id")
        .select(*LOT_DAY_KEYS, "base_price", col("current_price").alias("top_price"))
        .filter(col("top_price").isNull() | (col("top_price") <= col("base_price")))
    )


def soldout_alternatives(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top: int = 3
) -> DataFrame:
    """For each lot sold out within the horizon, rank alternatives per airport by free spaces."""
    tables = Tables(spark, source)
    in_horizon = col("avail_date").between(settings.today, settings.horizon_end)
    extrema = aggregate_daily_extrema(
        tables.rolling_availability.filter(in_horizon), tables.schedules
    )
    lots = materialize(
        flag_sold_out_days(
            extrema, tables.listings, tables.listing_attrs, settings, how="left"
        )
        .fillna({"sold_out": False})
        .withColumn("free_spaces", free_spaces("max_booked"))
        .filter(col("sold_out") | (is_active("lot_status") & (col("free_spaces") > 0)))
        .join(
            get_lot_airports(tables.listings, tables.near_me, tables.near_me_listings),
            "lot_id",
        )
        .select(*LOT_DAY_KEYS, "near_id", "sold_out", "free_spaces")
    )
    # All sold-out lots at an airport share the same alternatives, so rank once before the join.
    airport_day_keys = ["near_id", "avail_date"]
    rank_window = Window.partitionBy(*airport_day_keys).orderBy(
        desc("free_spaces"), "alt_lot_id"
    )
    top_alternatives = (
        lots.filter(~col("sold_out"))
        .select(*airport_day_keys, col("lot_id").alias("alt_lot_id"), "free_spaces")
        .withColumn("alt_rank", row_number().over(rank_window))
        .filter(col("alt_rank") <= top)
    )
    sold_out = lots.filter("sold_out").select(*LOT_DAY_KEYS, "near_id")
    return skew_join(sold_out, top_alternatives, airport_day_keys).select(
        *LOT_DAY_KEYS, "near_id", "alt_rank", "alt_lot_id", "free_spaces"
    )


def stranded_bookings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deactivated lots that still have bookings for upcoming dates."""
    tables = Tables(spark, source)
    cause = when(is_inactive("location_status"), "location").when(
        is_inactive("lot_status"), "lot"
    )
    deactivated_lots = (
        join_lots_to_locations(tables.listings, "left")
        .select("lot_id", "location_id", cause.alias("cause"))
        .filter(col("cause").isNotNull())
    )
    bookings = (
        aggregate_lot_days(tables.rolling_availability, tables.schedules)
        .filter((col("avail_date") >= settings.today) & (col("booked") > 0))
        .groupBy("lot_id")
        .agg(
            count("*").alias("n_days"),
            F.min("avail_date").alias("first_date"),
            F.max("avail_date").alias("last_date"),
            F.sum("booked").alias("booked_space_days"),
        )
    )
    return deactivated_lots.join(bookings, "lot_id")


def overflow_relocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Move cars from over-full and deactivated lots to free spaces at lots of the same airport.

    No lot takes more than it has room for, and no car is left while one of its airports has room.
    """
    tables = Tables(spark, source)
    is_deactivated = is_inactive("lot_status") | is_inactive("location_status")
    accepts_bookings = is_active("lot_status") & is_active("location_status")
    n_free = free_spaces()
    balance = when(is_deactivated, -col("booked")).when(
        accepts_bookings | (n_free < 0), n_free
    )
    balances = (
        aggregate_lot_days(tables.rolling_availability, tables.schedules)
        .filter(col("avail_date") >= settings.today)
        .filter((col("capacity") >= 0) & (col("booked") >= 0))
        .join(join_lots_to_locations(tables.listings, "left"), "lot_id")
        .select(*LOT_DAY_KEYS, balance.alias("balance"))
        .filter(col("balance") != 0)
    )
    airports = get_lot_airports(
        tables.listings, tables.near_me, tables.near_me_listings
    )
    return match_spaces(balances.join(airports.drop("iata"), "lot_id"))
