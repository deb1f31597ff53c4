"""Time zone conversions for schedules (stored in local time) and price edits (stored in GMT)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lotwatch.functions.clock import HOUR, seconds_between, to_gmt, to_local
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def schedule_windows_gmt(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each schedule's period in GMT and its duration, accounting for DST transitions."""
    start, end = (to_gmt(col(name), settings.zone) for name in ("start_ts", "end_ts"))
    return Tables(spark, source).schedules.select(
        "schedule_id",
        col("listing_id").alias("lot_id"),
        start.alias("start_gmt"),
        end.alias("end_gmt"),
        seconds_between(start, end).alias("elapsed_seconds"),
    )


def tz_local_to_utc(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert schedule start times to GMT, flagging local times that DST skips or repeats."""
    local_ts = col("start_ts")
    gmt_ts = to_gmt(local_ts, settings.zone)
    dst_transition = when(to_local(gmt_ts, settings.zone) != local_ts, "skipped").when(
        to_local(gmt_ts + lit(HOUR), settings.zone) == local_ts, "repeated"
    )
    return Tables(spark, source).schedules.select(
        "schedule_id",
        "start_ts",
        gmt_ts.alias("start_gmt"),
        dst_transition.alias("clock_change"),
    )


def tz_utc_to_local(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each price edit's timestamp from GMT to the operator's local time."""
    local_ts = to_local(col("last_modified"), settings.zone)
    return Tables(spark, source).schedule_prices.select(
        "schedule_id", "listing_price", "last_modified", local_ts.alias("updated_at")
    )
