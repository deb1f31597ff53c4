"""Checks for missing and duplicate rows that cause reports to drop or duplicate lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    zeroifnull,
)

from lotwatch.functions.occupancy import is_time_slice
from lotwatch.functions.text import is_active
from lotwatch.operators.availability import LOT_DAY_KEYS
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import (
    get_airport_links,
    as_lots,
    join_lots_to_locations,
    with_lot_id,
)
from lotwatch.operators.prices import explode_sale_dates
from lotwatch.operators.skew import skew_join
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# Maps each referenced (table, column) to the foreign keys that reference it.
FOREIGN_KEYS = {
    ("listings", "listing_id"): [
        ("listings", "parent_listing_id"),
        ("listing_prices", "listing_id"),
        ("schedules", "listing_id"),
        ("listing_attrs", "listing_id"),
        ("near_me", "listing_id"),
    ],
    ("schedules", "schedule_id"): [
        ("schedule_prices", "schedule_id"),
        ("rolling_availability", "schedule_id"),
    ],
    ("near_me_listings", "near_id"): [("near_me", "near_id")],
}


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign keys to missing listings, schedules and airports, with their row counts."""
    tables = Tables(spark, source)

    def count_references(table: str, column: str) -> DataFrame:
        counts = (
            tables.read(table).filter(col(column).isNotNull()).groupBy(column).count()
        )
        return counts.select(lit(table), lit(column), column, "count").toDF(
            "table_name", "column_name", "missing_id", "n_rows"
        )

    return union_by_name(
        union_by_name(
            count_references(*foreign_key) for foreign_key in foreign_keys
        ).join(
            tables.read(parent_table).select(col(parent_key).alias("known_id")),
            col("missing_id") == col("known_id"),
            "left_anti",
        )
        for (parent_table, parent_key), foreign_keys in FOREIGN_KEYS.items()
    )


def alert_blind_spots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active lots that the reports would silently drop or duplicate."""
    tables = Tables(spark, source)
    is_rule = col("service_key_id") == settings.counting_rule_key
    inputs = {
        "n_base_prices": tables.listing_prices,
        "n_rule_attrs": tables.listing_attrs.filter(is_rule),
        "n_schedules": tables.schedules,
    }
    lot_id = col("listing_id").alias("lot_id")
    lot_counts = (
        union_by_name(
            df.select(lot_id, lit(1).alias(name)) for name, df in inputs.items()
        )
        .groupBy("lot_id")
        .agg(*(count(name).alias(name) for name in inputs))
    )
    location_counts = (
        get_airport_links(tables.near_me, tables.near_me_listings)
        .groupBy("location_id")
        .agg(count("*").alias("n_links"), count_distinct("near_id").alias("n_airports"))
    )
    active_lots = join_lots_to_locations(tables.listings).filter(
        is_active("lot_status") & is_active("location_status")
    )
    count_cols = [*inputs, "n_links", "n_airports"]
    has_duplicate_links = col("n_links") > col("n_airports")
    return (
        skew_join(active_lots, location_counts, "location_id", "left")
        .join(lot_counts, "lot_id", "left")
        .select("lot_id", "location_id", *count_cols)
        .fillna(0, count_cols)
        .withColumn("dropped", least(*count_cols) == 0)
        .withColumn(
            "multiplied",
            (greatest("n_base_prices", "n_rule_attrs") > 1) | has_duplicate_links,
        )
        .filter(col("dropped") | col("multiplied"))
    )


def availability_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dates in the horizon when an active lot is on sale but has no usable counts."""
    tables = Tables(spark, source)
    start, end = settings.today, settings.horizon_end
    is_usable = (
        is_time_slice() & col("capacity").isNotNull() & col("booked").isNotNull()
    )
    row_counts = (
        tables.rolling_availability.filter(col("avail_date").between(start, end))
        .groupBy("schedule_id", "avail_date")
        .agg(count("*").alias("n_sent"), count_if(is_usable).alias("n_usable"))
    )
    sale_dates = explode_sale_dates(tables.schedules, start, end).withColumn(
        "on_sale", lit(True)
    )
    active_lots = as_lots(tables.listings).filter(is_active("lot_status"))
    return (
        union_by_name([sale_dates, with_lot_id(row_counts, tables.schedules)])
        .groupBy(*LOT_DAY_KEYS)
        .agg(
            count("on_sale").alias("n_schedules"),
            zeroifnull(F.sum("n_sent")).alias("n_unusable_rows"),
            zeroifnull(F.sum("n_usable")).alias("n_usable"),
        )
        .filter((col("n_schedules") > 0) & (col("n_usable") == 0))
        .join(active_lots.select("lot_id"), "lot_id")
        .drop("n_usable")
    )
