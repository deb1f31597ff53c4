"""Lot base prices and the schedule prices that override them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lotwatch.functions.clock import explode_date_range, noon
from lotwatch.functions.occupancy import has_valid_counts, is_time_slice
from lotwatch.operators.availability import COUNT_COLUMNS, LOT_DAY_KEYS, SLOT_KEYS
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import with_lot_id
from lotwatch.operators.sizing import repartition_by_keys, estimate_num_partitions
from lotwatch.operators.skew import skew_join

EDIT_COLUMNS = ["schedule_id", "last_modified", "listing_price"]


def filter_timestamped_edits(edits: DataFrame) -> DataFrame:
    """Keep price edits with a non-null timestamp."""
    return edits.select(*EDIT_COLUMNS).filter(col("last_modified").isNotNull())


def filter_complete_edits(edits: DataFrame) -> DataFrame:
    """Keep price edits with a non-null timestamp and price."""
    return filter_timestamped_edits(edits).filter(col("listing_price").isNotNull())


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by schedule and timestamp, keeping the highest price."""
    grouped = filter_complete_edits(edits).groupBy("schedule_id", "last_modified")
    return grouped.agg(F.max("listing_price").alias("listing_price"))


def get_current_prices(edits: DataFrame) -> DataFrame:
    """Return each schedule's ``current_price`` and when it was set. The highest price wins ties."""
    edit = struct("last_modified", col("listing_price").alias("current_price"))
    latest = (
        filter_complete_edits(edits)
        .groupBy("schedule_id")
        .agg(F.max(edit).alias("latest"))
    )
    return latest.select("schedule_id", "latest.current_price", "latest.last_modified")


def get_base_prices(listing_prices: DataFrame) -> DataFrame:
    """Return each lot's lowest positive price as ``base_price``."""
    return (
        listing_prices.filter(col("listing_price") > 0)
        .groupBy(col("listing_id").alias("lot_id"))
        .agg(F.min("listing_price").alias("base_price"))
    )


def explode_sale_dates(
    schedules: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode each schedule into one row per ``avail_date`` in the range when it is on sale at noon."""
    noon_ts = noon(col("avail_date"))
    return (
        schedules.filter(_is_on_sale(noon(lit(start_date)), noon(lit(end_date))))
        .withColumn("avail_date", explode_date_range(start_date, end_date))
        .filter(_is_on_sale(noon_ts, noon_ts))
        .withColumnRenamed("listing_id", "lot_id")
    )


def build_price_calendar(
    schedules: DataFrame,
    edits: DataFrame,
    listing_prices: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the ``price`` and ``base_price`` for each lot and ``avail_date`` in the range.

    Uses the most recently started schedule that is priced and on sale, identified by
    ``schedule_id``. Falls back to the base price if there is none.
    """
    priced_schedules = schedules.join(get_current_prices(edits), "schedule_id")
    offers = explode_sale_dates(priced_schedules, start_date, end_date).select(
        "lot_id",
        "avail_date",
        struct("start_ts", "schedule_id", "current_price").alias("offer"),
    )
    base_prices = get_base_prices(listing_prices).withColumn(
        "avail_date", explode_date_range(start_date, end_date)
    )
    n_tasks = estimate_num_partitions(
        union_by_name([schedules, listing_prices]),
        fan_out=(end_date - start_date).days + 1,
    )
    return (
        repartition_by_keys(
            union_by_name([offers, base_prices]), n_tasks, *LOT_DAY_KEYS
        )
        .groupBy(*LOT_DAY_KEYS)
        .agg(F.max("offer").alias("offer"), F.max("base_price").alias("base_price"))
        .select(
            "lot_id",
            "avail_date",
            "offer.schedule_id",
            "base_price",
            coalesce("offer.current_price", "base_price").alias("price"),
        )
    )


def with_prices(
    lot_days: DataFrame,
    schedules: DataFrame,
    edits: DataFrame,
    listing_prices: DataFrame,
) -> DataFrame:
    """Add the ``build_price_calendar`` columns, with no date limit. Reads ``lot_days`` twice."""
    priced_schedules = schedules.join(get_current_prices(edits), "schedule_id")
    noon_ts = noon(col("avail_date"))
    offer = when(
        _is_on_sale(noon_ts, noon_ts),
        struct("start_ts", "schedule_id", "current_price"),
    )
    return (
        skew_join(
            priced_schedules.withColumnRenamed("listing_id", "lot_id"),
            lot_days,
            "lot_id",
        )
        .withColumn("offer", offer)
        .unionByName(lot_days, allowMissingColumns=True)
        .groupBy(lot_days.columns)
        .agg(F.max("offer").alias("offer"))
        .join(get_base_prices(listing_prices), "lot_id", "left")
        .select(
            *lot_days.columns,
            "offer.schedule_id",
            "base_price",
            coalesce("offer.current_price", "base_price").alias("price"),
        )
    )


def _is_on_sale(range_start: Column, range_end: Column) -> Column:
    """Check whether a schedule is on sale at any time in the inclusive range."""
    return (col("start_ts") <= range_end) & (
        col("end_ts").isNull() | (col("end_ts") > range_start)
    )


def compute_price_responses(
    slots: DataFrame,
    schedules: DataFrame,
    edits: DataFrame,
    listing_prices: DataFrame,
    today: date,
) -> DataFrame:
    """Compute one price-response data point per schedule from historical bookings.

    ``price_ratio`` is the current price divided by the base price, and ``fill`` is the fraction of
    spaces booked on dates before ``today``. Both are positive, so they can be log-transformed.
    """
    fill_rates = (
        slots.filter(is_time_slice() & has_valid_counts() & (col("avail_date") < today))
        .select(*SLOT_KEYS, *COUNT_COLUMNS)
        .distinct()
        .groupBy("schedule_id")
        .agg((F.sum("booked") / F.sum("capacity")).alias("fill"))
        .filter(col("fill") > 0)
    )
    priced_schedules = fill_rates.join(
        get_current_prices(edits).filter(col("current_price") > 0), "schedule_id"
    )
    points = skew_join(
        with_lot_id(priced_schedules, schedules),
        get_base_prices(listing_prices),
        "lot_id",
    )
    # Whole cents are exact as doubles, so equal ratios produce identical floating-point values.
    current_cents, base_cents = (
        (col(name) * 100).cast("double") for name in ("current_price", "base_price")
    )
    return points.select(
        "schedule_id",
        "lot_id",
        (current_cents / base_cents).alias("price_ratio"),
        "fill",
    )
