"""Lookups and joins for lots and their locations, airports and attributes.

In any parent-child pair of listings, at any depth, the child is the lot and the parent its location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lotwatch.functions.text import display_label, is_yes
from lotwatch.operators.skew import skew_join


def as_lots(listings: DataFrame) -> DataFrame:
    """Alias listing columns for the child (lot) side of a join."""
    return listings.select(
        col("listing_id").alias("lot_id"),
        col("parent_listing_id").alias("location_id"),
        col("listing_name").alias("lot_name"),
        col("status").alias("lot_status"),
        col("service_id").alias("lot_service"),
        col("last_modified").alias("lot_modified"),
    )


def as_locations(listings: DataFrame) -> DataFrame:
    """Alias listing columns for the parent (location) side of a join."""
    return listings.select(
        col("listing_id").alias("location_id"),
        col("listing_name").alias("location_name"),
        col("status").alias("location_status"),
        col("service_id").alias("location_service"),
        col("last_modified").alias("location_modified"),
    )


def get_lot_parents(listings: DataFrame) -> DataFrame:
    """Return ``lot_id`` and ``location_id`` for listings with a parent ID, including orphans."""
    lots = as_lots(listings).filter(col("location_id").isNotNull())
    return lots.select("lot_id", "location_id")


def join_lots_to_locations(listings: DataFrame, how: str = "inner") -> DataFrame:
    """Join each lot to its location and add their combined display label as ``listing``."""
    joined = skew_join(as_lots(listings), as_locations(listings), "location_id", how)
    return joined.withColumn("listing", display_label("location_name", "lot_name"))


def get_schedule_lots(schedules: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each ``schedule_id`` with its ``lot_id`` and any ``extra_cols``."""
    return schedules.select(
        "schedule_id", col("listing_id").alias("lot_id"), *extra_cols
    )


def with_lot_id(df: DataFrame, schedules: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``lot_id`` that each row's ``schedule_id`` belongs to."""
    return skew_join(df, get_schedule_lots(schedules), "schedule_id", how)


def get_airport_links(near_me: DataFrame, airports: DataFrame) -> DataFrame:
    """Return every link from a ``location_id`` to a known airport, including duplicates."""
    links = near_me.withColumnRenamed("listing_id", "location_id")
    return links.join(airports.select("near_id", "iata", "airport"), "near_id")


def get_location_airports(near_me: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per ``location_id`` and known nearby airport."""
    return get_airport_links(
        near_me.select("listing_id", "near_id").distinct(), airports
    )


def get_display_airports(near_me: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airport shown in summaries for each ``location_id``: the first by code and name."""
    first_airport = F.min(struct("iata", "airport")).alias("first")
    display_airports = (
        get_location_airports(near_me, airports)
        .groupBy("location_id")
        .agg(first_airport)
    )
    return display_airports.select("location_id", "first.*")


def with_location_details(
    df: DataFrame, listings: DataFrame, near_me: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the location, label and display airport of each ``lot_id``, dropping unmatched rows."""
    lots = df.join(join_lots_to_locations(listings), "lot_id")
    return skew_join(
        lots, get_display_airports(near_me, airports), "location_id"
    ).select(
        *df.columns, "location_id", "location_status", "listing", "iata", "airport"
    )


def get_lot_airports(
    listings: DataFrame, near_me: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per ``lot_id`` and airport (``near_id``, ``iata``) near its location."""
    lot_airports = skew_join(
        get_lot_parents(listings),
        get_location_airports(near_me, airports),
        "location_id",
    )
    return lot_airports.select("lot_id", "near_id", "iata")


def get_counting_rules(attrs: DataFrame, service_key_id: int) -> DataFrame:
    """Return one row per counting-rule attribute, with its ``lot_id`` and ``optimistic`` flag."""
    return attrs.filter(col("service_key_id") == service_key_id).select(
        col("listing_id").alias("lot_id"), is_yes("param_value").alias("optimistic")
    )
