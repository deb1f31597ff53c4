"""Daily occupancy metrics per lot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, struct, unix_date, when

from lotwatch.functions.occupancy import free_spaces, meets_utilization_threshold
from lotwatch.operators.availability import (
    COUNT_COLUMNS,
    LOT_DAY_KEYS,
    apply_counting_rules,
    get_valid_lot_days,
    aggregate_daily_extrema,
    aggregate_lot_days,
)
from lotwatch.operators.listings import get_counting_rules
from lotwatch.operators.sizing import repartition_by_keys, estimate_num_partitions
from lotwatch.operators.skew import fits_broadcast
from lotwatch.session import new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables


def availability_envelope(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max counts per lot and date across all time slices and schedules."""
    tables = Tables(spark, source)
    return aggregate_daily_extrema(tables.rolling_availability, tables.schedules)


def lot_day_utilization(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return utilization per lot and date, applying each lot's counting rules."""
    lot_days = _get_lot_days_with_rules(Tables(spark, source), settings)
    table = StoredTable(spark, output or new_shared_path(spark, "utilization"))
    return table.overwrite(
        lot_days.select(*LOT_DAY_KEYS, "optimistic", *COUNT_COLUMNS, "utilization")
    )


def attr_conditional_pick(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily counts selected by each lot's rule and the gap to peak bookings."""
    hidden_bookings = col("max_booked").cast("bigint") - col("booked")
    return _get_lot_days_with_rules(Tables(spark, source), settings).select(
        *LOT_DAY_KEYS,
        "optimistic",
        "booked",
        "available",
        hidden_bookings.alias("hidden_bookings"),
    )


def occupancy_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's daily utilization with its 7-day rolling mean and 7-day lag."""
    tables = Tables(spark, source)
    lot_window = Window.partitionBy("lot_id").orderBy(unix_date("avail_date"))
    window_7d = lot_window.rangeBetween(-6, 0)
    lot_days = get_valid_lot_days(tables.rolling_availability, tables.schedules)
    return _repartition_by_lot(lot_days, tables).select(
        *LOT_DAY_KEYS,
        "utilization",
        avg("utilization").over(window_7d).alias("mean_7d"),
        count("*").over(window_7d).cast("int").alias("n_days_7d"),
        F.max("utilization")
        .over(lot_window.rangeBetween(-7, -7))
        .alias("utilization_week_ago"),
    )


def overbooked_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize overbooking frequency and size per lot, which the 100% utilization cap hides."""
    tables = Tables(spark, source)
    excess = when(free_spaces() < 0, -free_spaces())
    severity_key = when(
        excess.isNotNull(), struct(free_spaces().alias("free"), "avail_date")
    )
    return (
        aggregate_lot_days(tables.rolling_availability, tables.schedules)
        .filter((col("capacity") >= 0) & col("booked").isNotNull())
        .groupBy("lot_id")
        .agg(
            count("*").alias("n_days"),
            count(excess).alias("n_overbooked_days"),
            F.sum(excess).alias("total_excess"),
            F.max(excess).alias("worst_excess"),
            F.min(severity_key)["avail_date"].alias("worst_date"),
        )
        .filter(col("n_overbooked_days") > 0)
    )


def capacity_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return capacity changes per lot and date, flagging reductions that alone make a lot full."""
    tables = Tables(spark, source)
    lot_window = Window.partitionBy("lot_id").orderBy("avail_date")
    is_full_from_reduction = (
        (col("booked") > 0)
        & meets_utilization_threshold(settings.threshold)
        & ~meets_utilization_threshold(settings.threshold, capacity="previous_capacity")
    )
    return (
        _repartition_by_lot(
            aggregate_lot_days(tables.rolling_availability, tables.schedules), tables
        )
        .filter(col("capacity").isNotNull())
        .select(
            "*",
            lag("avail_date").over(lot_window).alias("previous_date"),
            lag("capacity").over(lot_window).alias("previous_capacity"),
        )
        .filter(col("capacity") != col("previous_capacity"))
        .withColumn("full_by_cut", is_full_from_reduction.eqNullSafe(True))
    )


def _repartition_by_lot(lot_days: DataFrame, tables: Tables) -> DataFrame:
    return repartition_by_keys(
        lot_days, estimate_num_partitions(tables.rolling_availability), "lot_id"
    )


def _get_lot_days_with_rules(tables: Tables, settings: Settings) -> DataFrame:
    rules = get_counting_rules(
        tables.listing_attrs, settings.counting_rule_key
    ).distinct()
    if estimate_num_partitions(tables.rolling_availability) and not fits_broadcast(
        rules
    ):
        # A lot has at most two rules but many dates, so use the rules as the build side of a
        # shuffle hash join to avoid sorting.
        rules = rules.hint("shuffle_hash")
    daily_extrema = aggregate_daily_extrema(
        tables.rolling_availability, tables.schedules
    )
    return apply_counting_rules(daily_extrema, rules)
