"""Change feed quality checks: arrival latency, hot keys and drift from the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from lotwatch.functions.clock import timestamp_ntz_literal, seconds_between, to_gmt
from lotwatch.functions.occupancy import is_time_slice
from lotwatch.functions.sketches import approx_percentiles
from lotwatch.operators.availability import (
    COUNT_COLUMNS,
    SLOT_KEYS,
    get_latest_readings,
    filter_slots_by_reading_schedules,
)
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.skew import find_frequent_values, skew_join
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# Maps each change feed to its event-time column.
_FEEDS = {"listing_updates": "last_modified", "availability_updates": "changed_at"}
_SCHEDULE_TABLES = ["rolling_availability", "schedule_prices", "availability_updates"]


def feed_delay_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize delays in seconds per feed and day, to validate the 2- and 12-hour lookbacks."""
    tables = Tables(spark, source)
    delays = union_by_name(
        tables.read(feed)
        .select(
            "update_id",
            col("received_at").cast("date").alias("received_date"),
            seconds_between(col(event_time_col), col("received_at")).alias("delay"),
        )
        .distinct()
        .withColumn("feed", lit(feed))
        for feed, event_time_col in _FEEDS.items()
    )
    return delays.groupBy("feed", "received_date").agg(
        count("*").alias("n_updates"),
        *(
            count_if(col("delay") > hours * 3600).alias(f"n_over_{hours}h")
            for hours in (2, 12)
        ),
        *approx_percentiles("delay", 50, 90, 98),
    )


def heavy_schedules_approx(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find schedules with more than ``share`` of the rows in a price or availability table.

    Counts are approximate, with an error below ``share / 4`` of the table's row count.
    """
    tables = Tables(spark, source)
    return union_by_name(
        find_frequent_values(tables.read(table_name), col("schedule_id"), share)
        .select(lit(table_name), "*")
        .toDF("table_name", "schedule_id", "approx_rows", "table_rows")
        for table_name in _SCHEDULE_TABLES
    )


def availability_feed_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find slots whose latest reading as of the snapshot time does not match the snapshot.

    Batch reports and streams can disagree on these slots. ``drift`` is ``missing`` if the slot is
    not in the snapshot, and ``differs`` if none of its snapshot rows matches the reading's counts.
    """
    tables = Tables(spark, source)
    snapshot_time = to_gmt(timestamp_ntz_literal(settings.now), settings.zone)
    prior_updates = tables.availability_updates.filter(
        is_time_slice() & (col("changed_at") <= snapshot_time)
    )
    counts = struct(*COUNT_COLUMNS)
    snapshot_slots = tables.rolling_availability.filter(is_time_slice()).select(
        *SLOT_KEYS, counts.alias("stored")
    )
    readings = materialize(get_latest_readings(prior_updates))
    comparison = (
        skew_join(
            filter_slots_by_reading_schedules(snapshot_slots, readings).distinct(),
            readings,
            SLOT_KEYS,
        )
        .groupBy(*SLOT_KEYS)
        .agg(bool_or(col("stored") == counts).alias("agrees"))
    )
    drift = when(col("agrees").isNull(), "missing").when(~col("agrees"), "differs")
    return (
        readings.join(comparison, SLOT_KEYS, "left")
        .select(*SLOT_KEYS, "changed_at", *COUNT_COLUMNS, drift.alias("drift"))
        .filter(col("drift").isNotNull())
    )
