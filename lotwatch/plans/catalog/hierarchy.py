"""Graph queries over the listing hierarchy and location-airport links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lotwatch.functions.text import is_active, is_inactive
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.graph import connected_components, find_roots
from lotwatch.operators.listings import get_location_airports
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize
from lotwatch.sources.tables import Source, Tables


def listing_hierarchy_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's root location and nesting depth, flagging orphans and cycles."""
    listings = Tables(spark, source).listings
    edges = listings.select("listing_id", "parent_listing_id").toDF("node", "parent")
    paths = skew_join(find_roots(edges), edges.toDF("end", "beyond"), "end", "left")
    outcome = (
        when(col("end").isNull(), "cycle")
        .when(col("beyond").isNull(), "rooted")
        .otherwise("orphan")
    )
    return paths.select(
        col("node").alias("listing_id"),
        outcome.alias("outcome"),
        col("end").alias("root_id"),
        col("steps").cast("int").alias("depth"),
    )


def deactivation_cascade(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest deactivated ancestor of each active listing that has one."""
    listings = Tables(spark, source).listings
    node = col("listing_id").alias("node")
    # Treat deactivated listings as roots so that traversal stops at the nearest one.
    parent = when(is_inactive("status"), None).otherwise(col("parent_listing_id"))
    paths = find_roots(listings.select(node, parent.alias("parent")))
    inactive = listings.filter(is_inactive("status")).select(
        node.alias("end"), "last_modified"
    )
    return (
        skew_join(paths.filter(col("steps") > 0), inactive, "end")
        .join(listings.filter(is_active("status")).select(node), "node")
        .select(
            col("node").alias("listing_id"),
            col("end").alias("ancestor_id"),
            col("steps").cast("int").alias("distance"),
            col("last_modified").alias("deactivated_at"),
        )
    )


def airport_markets(spark: SparkSession, source: Source) -> DataFrame:
    """Group connected locations and airports into markets to avoid double counting in totals.

    Each location adds an edge from its lowest airport ID to each of its airports. Connected
    components are computed only on this airport graph, which does not grow with the number of
    locations.
    """
    tables = Tables(spark, source)
    links = get_location_airports(tables.near_me, tables.near_me_listings)
    min_ids = links.groupBy("location_id").agg(F.min("near_id").alias("node"))
    edges = (
        links.join(min_ids, "location_id")
        .select("node", "near_id")
        .distinct()
        .toDF("a", "b")
    )
    airports = connected_components(materialize(edges)).withColumnRenamed(
        "component", "market_id"
    )
    locations = skew_join(min_ids, airports, "node")
    market_sizes = (
        union_by_name([airports, locations])
        .groupBy("market_id")
        .agg(
            count_if(col("location_id").isNull()).alias("n_airports"),
            count("location_id").alias("n_locations"),
        )
    )
    location_markets = skew_join(locations, market_sizes, "market_id")
    return location_markets.select(
        "location_id", "market_id", "n_airports", "n_locations"
    )
