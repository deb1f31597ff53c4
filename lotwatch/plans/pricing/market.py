"""Competitive price position, booking value and price elasticity of demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    ln,
    nvl2,
    regr_intercept,
    regr_slope,
    trunc,
    zeroifnull,
)

from lotwatch.functions.occupancy import free_spaces, percent
from lotwatch.functions.text import is_active
from lotwatch.operators.availability import get_valid_lot_days
from lotwatch.operators.listings import get_lot_airports, get_lot_parents
from lotwatch.operators.prices import get_base_prices, compute_price_responses
from lotwatch.operators.ranking import compute_median_prices, build_price_distribution
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def airport_price_position(spark: SparkSession, source: Source) -> DataFrame:
    """Rank active lots by base price per airport, with the airport median and a price index."""
    tables = Tables(spark, source)
    active_listings = tables.listings.filter(is_active("status"))
    lot_prices = materialize(
        get_lot_airports(active_listings, tables.near_me, tables.near_me_listings)
        .join(get_base_prices(tables.listing_prices), "lot_id")
        .select("near_id", "lot_id", "base_price")
    )
    price_dist = build_price_distribution(lot_prices, "near_id", "base_price")
    price_stats = skew_join(
        price_dist,
        compute_median_prices(price_dist, "near_id", "base_price"),
        "near_id",
    )
    return skew_join(lot_prices, price_stats, ["near_id", "base_price"]).select(
        *lot_prices.columns,
        col("total").alias("n_lots"),
        col("median_price").cast("double"),
        (col("before") + 1).alias("price_rank"),
        percent(col("base_price"), col("median_price")).alias("price_index"),
    )


def booked_value_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of booked and unsold spaces at base price, per location and month."""
    tables = Tables(spark, source)
    lots = get_lot_parents(tables.listings).join(
        get_base_prices(tables.listing_prices), "lot_id", "left"
    )
    # Pre-aggregate spaces as integers to reduce the number of slower decimal multiplications.
    lot_months = (
        get_valid_lot_days(tables.rolling_availability, tables.schedules)
        .groupBy("lot_id", trunc("avail_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            F.sum("booked").alias("booked"),
            F.sum(greatest(free_spaces(), lit(0))).alias("unsold"),
        )
    )

    def sum_value(spaces_col: str) -> Column:
        return zeroifnull(F.sum(col(spaces_col) * col("base_price"))).cast(
            "decimal(38,2)"
        )

    return (
        lot_months.join(lots, "lot_id")
        .groupBy("location_id", "month_start")
        .agg(
            F.sum("n_days").alias("n_lot_days"),
            F.sum(nvl2("base_price", lit(0), "n_days")).alias("n_unpriced"),
            sum_value("booked").alias("booked_value"),
            sum_value("unsold").alias("unsold_value"),
        )
    )


def price_sensitivity_fit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_points: int = 5,
) -> DataFrame:
    """Estimate demand elasticity per airport by OLS regression of log fill on log price ratio."""
    tables = Tables(spark, source)
    observations = compute_price_responses(
        tables.rolling_availability,
        tables.schedules,
        tables.schedule_prices,
        tables.listing_prices,
        settings.today,
    )
    airports = get_lot_airports(
        tables.listings, tables.near_me, tables.near_me_listings
    )
    x, y = ln("price_ratio"), ln("fill")
    return (
        skew_join(observations, airports, "lot_id")
        .groupBy("near_id")
        .agg(
            count("*").alias("n_points"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            (F.min("price_ratio") < F.max("price_ratio")).alias("varies"),
        )
        .filter((col("n_points") >= min_points) & col("varies"))
        .drop("varies")
    )
