"""Deactivation report: lots deactivated since the last run, extended by a lookback period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.functions.clock import hours_before, timestamp_ntz_literal, to_gmt
from lotwatch.functions.text import display_label, is_inactive
from lotwatch.operators.listings import as_locations, as_lots
from lotwatch.operators.skew import skew_join
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

SORT_COLUMNS = ["location_id", "lot_id"]


def deactivated_lots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lots that were newly deactivated, either directly or through their location."""
    listings = Tables(spark, source).listings
    return build_deactivation_rows(
        get_newly_deactivated(listings, settings), listings
    ).orderBy(*SORT_COLUMNS)


def deactivated_children(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return newly deactivated lots whose location is still open."""
    listings = Tables(spark, source).listings
    return _get_lot_deactivations(
        get_newly_deactivated(listings, settings), listings
    ).orderBy(*SORT_COLUMNS)


def deactivated_parents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lots whose location was newly deactivated."""
    listings = Tables(spark, source).listings
    return _get_location_deactivations(
        get_newly_deactivated(listings, settings), listings
    ).orderBy(*SORT_COLUMNS)


def get_newly_deactivated(listings: DataFrame, settings: Settings) -> DataFrame:
    """Return the configured service's inactive listings that were modified after the cutoff."""
    return listings.filter(
        is_inactive("status")
        & (col("service_id") == settings.service_id)
        & (
            col("last_modified")
            > deactivation_cutoff(timestamp_ntz_literal(settings.last_run), settings)
        )
    )


def build_deactivation_rows(deactivated: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the unsorted report rows from the output of ``get_newly_deactivated``.

    Lot-level and location-level deactivations are mutually exclusive, so the union adds no
    duplicates. Joining them separately limits one side of each join to a few hours of changes.
    """
    return _get_lot_deactivations(deactivated, listings).unionByName(
        _get_location_deactivations(deactivated, listings)
    )


def deactivation_cutoff(last_run: Column, settings: Settings) -> Column:
    """Return the GMT timestamp after which deactivations are reported."""
    return to_gmt(
        hours_before(last_run, settings.deactivation_lookback_hours), settings.zone
    )


def _get_lot_deactivations(deactivated: DataFrame, listings: DataFrame) -> DataFrame:
    open_locations = as_locations(listings).filter(~is_inactive("location_status"))
    joined = skew_join(as_lots(deactivated), open_locations, "location_id")
    return _select_report_columns(
        joined, "lot", display_label("location_name", "lot_name")
    )


def _get_location_deactivations(
    deactivated: DataFrame, listings: DataFrame
) -> DataFrame:
    joined = skew_join(as_lots(listings), as_locations(deactivated), "location_id")
    return _select_report_columns(joined, "location", col("location_name"))


def _select_report_columns(df: DataFrame, prefix: str, label: Column) -> DataFrame:
    return df.select(
        "location_id",
        "lot_id",
        label.alias("listing"),
        col(f"{prefix}_status").alias("status"),
        col(f"{prefix}_modified").alias("deactivated_at"),
    )
