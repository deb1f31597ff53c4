"""Lots with their locations, labels and airports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from lotwatch.functions.text import display_label, concat_distinct, to_ascii
from lotwatch.operators.listings import (
    get_airport_links,
    as_locations,
    as_lots,
    get_location_airports,
    join_lots_to_locations,
)
from lotwatch.operators.skew import skew_join
from lotwatch.sources.tables import Source, Tables


def scan_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings table after validating it against the declared schema."""
    tables = Tables(spark, source)
    tables.verify(["listings"])
    return tables.listings


def listing_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each lot to its location and return the name and status of both."""
    return join_lots_to_locations(Tables(spark, source).listings).select(
        "location_id",
        "lot_id",
        "location_name",
        "lot_name",
        "location_status",
        "lot_status",
    )


def listing_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display label used for each lot in the reports."""
    return join_lots_to_locations(Tables(spark, source).listings).select(
        "lot_id", "listing"
    )


def ascii_fold(spark: SparkSession, source: Source) -> DataFrame:
    """Convert listing names to ASCII as shown in the summaries, flagging names that change."""
    ascii_name = to_ascii("listing_name")
    return Tables(spark, source).listings.select(
        "listing_id",
        "listing_name",
        ascii_name.alias("ascii_name"),
        (~ascii_name.eqNullSafe(col("listing_name"))).alias("garbled"),
    )


def airport_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per lot and airport link of its location, as in the detail reports."""
    tables = Tables(spark, source)
    links = get_airport_links(tables.near_me, tables.near_me_listings)
    lot_airports = skew_join(
        join_lots_to_locations(tables.listings), links, "location_id"
    )
    return lot_airports.select("lot_id", "location_id", "near_id", "iata", "airport")


def lot_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot with its location, original and ASCII labels, and airport codes."""
    tables = Tables(spark, source)
    airports = (
        get_location_airports(tables.near_me, tables.near_me_listings)
        .groupBy("location_id")
        .agg(
            count("*").alias("n_airports"), concat_distinct("iata").alias("iata_codes")
        )
    )
    # Join locations to airports first so that a large location's lots are shuffled only once.
    locations = as_locations(tables.listings).join(airports, "location_id", "left")
    lots = skew_join(locations, as_lots(tables.listings), "location_id")
    return lots.withColumn(
        "listing", display_label("location_name", "lot_name")
    ).select(
        "lot_id",
        "location_id",
        "listing",
        to_ascii("listing").alias("listing_ascii"),
        zeroifnull("n_airports").alias("n_airports"),
        "iata_codes",
    )
