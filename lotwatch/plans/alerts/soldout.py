"""Sold-out reports: lots that are at or near capacity on an upcoming date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lotwatch.functions.text import concat_distinct, is_active, to_ascii
from lotwatch.operators.availability import (
    apply_counting_rules,
    aggregate_daily_extrema,
    is_sold_out,
    get_sold_out_keys,
)
from lotwatch.operators.listings import (
    get_airport_links,
    get_counting_rules,
    join_lots_to_locations,
    with_location_details,
)
from lotwatch.operators.skew import skew_join, add_row_tag
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

_DETAIL_ORDER = ["iata", "location_id", "avail_date", "lot_id", "rule_tag", "link_tag"]


def soldout_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each lot's upcoming sold-out dates, once per nearby airport."""
    tables = Tables(spark, source)
    return build_soldout_detail(
        get_soldout_candidates(tables, settings), tables, settings
    )


def soldout_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each location with a sold-out lot within the horizon, with the dates concatenated."""
    tables = Tables(spark, source)
    soldout_days = get_upcoming_soldout_days(
        get_soldout_candidates(tables, settings), tables, settings
    )
    enriched_days = with_location_details(
        soldout_days, tables.listings, tables.near_me, tables.near_me_listings
    )
    return build_soldout_summary(enriched_days).orderBy("iata", "location_id")


def soldout_dates_by_location(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sold-out dates within the horizon per location, with or without a nearby airport."""
    tables = Tables(spark, source)
    soldout_days = get_upcoming_soldout_days(
        get_soldout_candidates(tables, settings), tables, settings
    )
    locations = _aggregate_by_location(
        soldout_days.join(join_lots_to_locations(tables.listings), "lot_id")
    )
    return locations.select("location_id", "soldout_dates")


def get_soldout_candidates(tables: Tables, settings: Settings) -> DataFrame:
    """Return the daily extrema of upcoming lot-days that are sold out under either counting rule.

    The reports need only this small subset of the availability table.
    """
    upcoming = tables.rolling_availability.filter(col("avail_date") >= settings.today)
    return aggregate_daily_extrema(upcoming, tables.schedules).filter(
        is_sold_out("max_booked", settings.threshold)
        | is_sold_out("min_booked", settings.threshold)
    )


def build_soldout_detail(
    soldout_candidates: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build the sorted detail report. Duplicate rules and airport links produce duplicate rows."""
    rules = get_counting_rules(tables.listing_attrs, settings.counting_rule_key)
    lots = join_lots_to_locations(tables.listings).filter(is_active("location_status"))
    occupancy = apply_counting_rules(
        soldout_candidates.join(lots, "lot_id"), add_row_tag(rules, "rule_tag")
    )
    soldout_days = occupancy.filter(is_sold_out("booked", settings.threshold))
    airport_links = get_airport_links(
        add_row_tag(tables.near_me, "link_tag"), tables.near_me_listings
    )
    sorted_rows = skew_join(soldout_days, airport_links, "location_id").orderBy(
        *_DETAIL_ORDER
    )
    return sorted_rows.select(
        "iata",
        "airport",
        "location_id",
        "lot_id",
        "listing",
        "capacity",
        "booked",
        "available",
        col("avail_date").alias("soldout_date"),
        F.round("utilization", 4).alias("utilization"),
    )


def get_upcoming_soldout_days(
    soldout_candidates: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return lot-days within the horizon that are sold out under any of the lot's counting rules."""
    within_horizon = soldout_candidates.filter(
        col("avail_date") <= settings.horizon_end
    )
    return get_sold_out_keys(within_horizon, tables.listing_attrs, settings)


def build_soldout_summary(enriched_days: DataFrame) -> DataFrame:
    """Build the unsorted summary rows, showing each location's sold-out lot with the lowest ID."""
    return _aggregate_by_location(enriched_days, "iata", "airport").select(
        "iata",
        "airport",
        "location_id",
        "lot.lot_id",
        to_ascii("lot.listing").alias("listing"),
        "soldout_dates",
    )


def _aggregate_by_location(
    soldout_days: DataFrame, *extra_group_cols: str
) -> DataFrame:
    return (
        soldout_days.filter(is_active("location_status"))
        .groupBy("location_id", *extra_group_cols)
        .agg(
            F.min(struct("lot_id", "listing")).alias("lot"),
            concat_distinct("avail_date").alias("soldout_dates"),
        )
    )
