"""Price reports: scheduled prices changed since the last run, extended by a lookback period."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.functions.clock import (
    hours_before,
    timestamp_ntz_literal,
    to_gmt,
    to_local,
)
from lotwatch.functions.text import display_label, to_ascii
from lotwatch.operators.listings import (
    get_airport_links,
    as_locations,
    as_lots,
    get_schedule_lots,
    with_lot_id,
    with_location_details,
)
from lotwatch.operators.skew import skew_join, add_row_tag
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

DETAIL_COLUMNS = [
    "iata",
    "airport",
    "lot_id",
    "listing",
    "start_ts",
    "end_ts",
    "base_price",
    "new_price",
    "updated_at",
]


def price_update_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent price changes with their lot, period and base price, per nearby airport."""
    return build_price_update_detail(Tables(spark, source), settings)


def price_update_detail_shifted(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the price detail report with a GMT cutoff, so the lookback matches its setting."""
    return price_update_detail(
        spark, source, replace(settings, shift_price_cutoff=True)
    )


def price_update_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per lot in the price detail report, listed under its first airport."""
    lots = get_repriced_lots(Tables(spark, source), settings)
    return build_price_summary(lots).orderBy("iata", "lot_id")


def price_cutoff(last_run: Column, settings: Settings) -> Column:
    """Return the timestamp after which price changes are reported."""
    cutoff = hours_before(last_run, settings.price_lookback_hours)
    return to_gmt(cutoff, settings.zone) if settings.shift_price_cutoff else cutoff


def join_schedule_details(
    df: DataFrame, tables: Tables, keep_repeats: bool
) -> DataFrame:
    """Enrich rows with the period, lot, base prices and airports for their ``schedule_id``.

    Rows missing any of these are dropped. With ``keep_repeats``, duplicate base prices and airport
    links fan out into multiple rows, distinguished by ``price_tag`` and ``link_tag``.
    """
    prices = tables.listing_prices.toDF("lot_id", "base_price")
    if keep_repeats:
        prices = add_row_tag(prices, "price_tag")
        near_me = add_row_tag(tables.near_me, "link_tag")
    else:
        prices = prices.distinct()
        near_me = tables.near_me.distinct()
    schedules = get_schedule_lots(tables.schedules, "start_ts", "end_ts")
    airport_links = get_airport_links(near_me, tables.near_me_listings)
    lots = as_lots(tables.listings).select("lot_id", "location_id", "lot_name")
    locations = as_locations(tables.listings).select("location_id", "location_name")
    # Pre-join tables that share a join key so the input is shuffled only once per key.
    df = skew_join(df, schedules, "schedule_id")
    df = skew_join(df, skew_join(prices, lots, "lot_id"), "lot_id")
    df = skew_join(
        df, skew_join(airport_links, locations, "location_id"), "location_id"
    )
    name_cols = ["location_name", "lot_name"]
    return df.withColumn("listing", display_label(*name_cols)).drop(*name_cols)


def with_report_columns(edits: DataFrame, zone: str) -> DataFrame:
    """Add each edit's price as ``new_price`` and its local timestamp as ``updated_at``."""
    local_ts = to_local(col("last_modified"), zone)
    return edits.withColumns(
        {"new_price": col("listing_price"), "updated_at": local_ts}
    )


def build_price_update_detail(tables: Tables, settings: Settings) -> DataFrame:
    """Build the detail report. Extra sort keys split high-volume airports across partitions."""
    edits = add_row_tag(get_recent_edits(tables, settings), "edit_tag")
    return (
        with_report_columns(
            join_schedule_details(edits, tables, keep_repeats=True), settings.zone
        )
        .orderBy(
            "iata",
            "lot_id",
            "updated_at",
            "start_ts",
            "edit_tag",
            "price_tag",
            "link_tag",
        )
        .select(*DETAIL_COLUMNS)
    )


def get_repriced_lot_ids(tables: Tables, settings: Settings) -> DataFrame:
    """Return each ``lot_id`` with a base price and a recent edit, avoiding join fan-out."""
    schedule_ids = get_recent_edits(tables, settings).select("schedule_id").distinct()
    priced_lot_ids = tables.listing_prices.select(
        col("listing_id").alias("lot_id")
    ).distinct()
    return (
        with_lot_id(schedule_ids, tables.schedules)
        .select("lot_id")
        .distinct()
        .join(priced_lot_ids, "lot_id")
    )


def get_repriced_lots(tables: Tables, settings: Settings) -> DataFrame:
    """Return the distinct lots in the detail report with their location details."""
    lot_ids = get_repriced_lot_ids(tables, settings)
    return with_location_details(
        lot_ids, tables.listings, tables.near_me, tables.near_me_listings
    )


def build_price_summary(lots: DataFrame) -> DataFrame:
    """Build the unsorted summary rows from the output of ``get_repriced_lots``."""
    return lots.select(
        "iata", "airport", "lot_id", to_ascii("listing").alias("listing")
    )


def get_recent_edits(tables: Tables, settings: Settings) -> DataFrame:
    return tables.price_edits_after(
        price_cutoff(timestamp_ntz_literal(settings.last_run), settings)
    )
