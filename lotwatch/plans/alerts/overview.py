"""Per-lot overview of deactivation, price update and sold-out alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lotwatch.operators.availability import get_sold_out_days
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import get_airport_links
from lotwatch.operators.skew import skew_join
from lotwatch.plans.alerts.deactivations import (
    build_deactivation_rows,
    get_newly_deactivated,
)
from lotwatch.plans.alerts.price_updates import get_repriced_lots
from lotwatch.plans.alerts.soldout import get_soldout_candidates
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def lot_alert_overview(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize alerts per lot to identify sold-out lots that were also repriced or deactivated."""
    tables = Tables(spark, source)
    lot_keys = ["lot_id", "location_id"]
    soldout_candidates = get_soldout_candidates(tables, settings)
    soldout_days = get_sold_out_days(
        soldout_candidates, tables.listings, tables.listing_attrs, settings
    )
    airport_locations = (
        get_airport_links(tables.near_me, tables.near_me_listings)
        .select("location_id")
        .distinct()
    )
    deactivated = get_newly_deactivated(tables.listings, settings)
    alerts = union_by_name(
        [
            build_deactivation_rows(deactivated, tables.listings).select(
                *lot_keys, lit(True).alias("deactivated")
            ),
            get_repriced_lots(tables, settings).select(
                *lot_keys, lit(True).alias("repriced")
            ),
            skew_join(soldout_days, airport_locations, "location_id").select(
                *lot_keys, "avail_date"
            ),
        ]
    )
    alert_flags = [col("deactivated"), col("repriced"), col("n_soldout_dates") > 0]
    return (
        alerts.groupBy(*lot_keys)
        .agg(
            (count("deactivated") > 0).alias("deactivated"),
            (count("repriced") > 0).alias("repriced"),
            count("avail_date").alias("n_soldout_dates"),
            F.min("avail_date").alias("first_soldout_date"),
        )
        .withColumn("n_alerts", sum(flag.cast("int") for flag in alert_flags))
    )
