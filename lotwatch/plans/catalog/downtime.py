"""Lot downtime, derived from listing status history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from lotwatch.functions.clock import DAY, timestamp_ntz_literal, time_bucket, to_gmt
from lotwatch.functions.text import is_inactive
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.ordered import asof_join, value_periods, with_running_total
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def lot_downtime(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    feed_days: int = 3,
) -> DataFrame:
    """Compute location-wide and lot-only downtime in seconds per lot, location and GMT month.

    The observation period ends ``feed_days`` after the snapshot, where the change feed ends.
    Location downtime within a period is the difference between its running totals at the two
    endpoints, which avoids a range join between lot periods and location periods.
    """
    cutoff = to_gmt(
        timestamp_ntz_literal(settings.now + timedelta(feed_days)), settings.zone
    )
    periods = materialize(_build_status_periods(Tables(spark, source), cutoff))
    closures = periods.filter("closed").select(
        col("lot_id").alias("location_id"),
        col("start").alias("closed_from"),
        _seconds_between("start", "end").alias("length"),
    )
    day_bucket = time_bucket(col("closed_from"), DAY)
    totals = with_running_total(
        closures, ["location_id"], "closed_from", day_bucket, "length"
    )
    endpoints = _split_by_month(periods.filter(col("location_id").isNotNull())).select(
        "lot_id",
        "location_id",
        "month_start",
        "closed",
        explode(create_map(lit(-1), "start", lit(1), "end")).alias("sign", "time"),
    )
    running_downtime = col("before") + least(
        "length", _seconds_between("closed_from", "time")
    )
    observed = col("sign") * _seconds_between(
        col("month_start").cast("timestamp_ntz"), "time"
    )
    location_downtime = col("sign") * zeroifnull(running_downtime)
    measures = {
        "observed_seconds": observed,
        "location_down_seconds": location_downtime,
        "lot_down_seconds": when(col("closed"), observed - location_downtime).otherwise(
            0
        ),
    }
    return (
        asof_join(
            endpoints, totals.drop("total"), ["location_id"], "time", ["closed_from"]
        )
        .groupBy("lot_id", "location_id", "month_start")
        .agg(
            *(
                F.sum(value).cast("double").alias(name)
                for name, value in measures.items()
            )
        )
    )


def _build_status_periods(tables: Tables, cutoff: Column) -> DataFrame:
    """Return the periods in which each listing's parent and ``closed`` flag were unchanged."""
    state = struct(
        col("parent_listing_id").alias("location_id"),
        is_inactive("status").eqNullSafe(True).alias("closed"),
    )
    # The snapshot row has a null update_id and takes precedence when timestamps tie.
    precedence = struct(isnull("update_id"), "update_id")
    versions = (
        union_by_name([tables.listing_updates, tables.listings])
        .filter(col("last_modified") < cutoff)
        .groupBy(col("listing_id").alias("lot_id"), col("last_modified").alias("start"))
        .agg(max_by(state, precedence).alias("state"))
    )
    return value_periods(versions, ["lot_id"], ["start"], "state").select(
        "lot_id", "state.*", "start", coalesce("valid_to", cutoff).alias("end")
    )


def _split_by_month(periods: DataFrame) -> DataFrame:
    """Split periods at month boundaries."""
    first, last = (trunc(col(name).cast("date"), "month") for name in ("start", "end"))
    month_diff = (year(last) - year(first)) * 12 + F.month(last) - F.month(first)
    month, next_month = (add_months(first, col("nth") + offset) for offset in (0, 1))
    clipped_bounds = {
        "month_start": month,
        "start": greatest("start", month.cast("timestamp_ntz")),
        "end": least("end", next_month.cast("timestamp_ntz")),
    }
    return (
        periods.withColumn("nth", explode(sequence(lit(0), month_diff)))
        .withColumns(clipped_bounds)
        .filter(col("start") < col("end"))
    )


def _seconds_between(start: str | Column, end: str) -> Column:
    """Return the seconds between two timestamps as an exact decimal."""
    return (col(end) - (col(start) if isinstance(start, str) else start)).cast(
        "decimal(18,6)"
    )
