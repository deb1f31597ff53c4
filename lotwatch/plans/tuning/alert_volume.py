"""Alert volume under alternative thresholds, and the timing of the underlying changes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    hour,
    inline,
    lit,
    struct,
    zeroifnull,
)

from lotwatch.functions.clock import iso_weekday, to_local
from lotwatch.functions.occupancy import meets_utilization_threshold
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    SCHEDULE_DAY_KEYS,
    aggregate_daily_extrema,
    filter_valid_readings,
)
from lotwatch.operators.listings import get_lot_airports, with_lot_id
from lotwatch.operators.prices import filter_timestamped_edits
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

_BOOKED_BY_RULE = {"optimistic": "min_booked", "pessimistic": "max_booked"}


def soldout_threshold_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = (70, 75, 80, 85, 90, 95, 100),
) -> DataFrame:
    """Count the upcoming lot-days and lots that each threshold and counting rule would alert on.

    Each combination is aggregated as its own column and unpivoted last, to avoid duplicating rows.
    """
    tables = Tables(spark, source)
    alert_day_counts, result_structs = [], []
    for threshold, (rule, booked_col) in product(thresholds, _BOOKED_BY_RULE.items()):
        count_col = f"{rule}_{threshold}"
        triggers_alert = (col(booked_col) > 0) & meets_utilization_threshold(
            threshold, booked_col
        )
        alert_day_counts.append(count_if(triggers_alert).alias(count_col))
        result_structs.append(
            struct(
                lit(threshold).alias("threshold"),
                lit(rule).alias("booked_rule"),
                zeroifnull(F.sum(count_col)).alias("n_lot_days"),
                count_if(col(count_col) > 0).alias("n_lots"),
            )
        )
    return (
        aggregate_daily_extrema(tables.rolling_availability, tables.schedules)
        .filter((col("avail_date") >= settings.today) & (col("capacity") != 1))
        .groupBy("lot_id")
        .agg(*alert_day_counts)
        .agg(array(*result_structs).alias("results"))
        .select(inline("results"))
    )


def price_updates_by_local_hour(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count price updates per airport, local weekday and hour, to help schedule runs."""
    tables = Tables(spark, source)
    local_time = to_local(col("last_modified"), settings.zone)
    time_keys = ["weekday", "local_hour"]
    schedule_counts = (
        filter_timestamped_edits(tables.schedule_prices)
        .distinct()
        .withColumns(
            {"weekday": iso_weekday(local_time), "local_hour": hour(local_time)}
        )
        .groupBy("schedule_id", *time_keys)
        .agg(count("*").alias("n_updates"))
    )
    total_updates = F.sum("n_updates").alias("n_updates")
    return (
        with_lot_id(schedule_counts, tables.schedules)
        .groupBy("lot_id", *time_keys)
        .agg(total_updates)
        .join(
            get_lot_airports(tables.listings, tables.near_me, tables.near_me_listings),
            "lot_id",
        )
        .groupBy("near_id", "iata", *time_keys)
        .agg(total_updates, count("*").alias("n_lots"))
    )


def soldout_lead_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each lot's sold-out lead times on past dates, to help size the horizon.

    Lead time is how many days before a date one of its time slices first reached the threshold.
    ``n_beyond_horizon`` counts the dates that sold out before the summary would have shown them.
    """
    tables = Tables(spark, source)
    lead_days = datediff("avail_date", col("changed_at").cast("date"))
    schedule_lead_times = (
        filter_valid_readings(tables.availability_updates)
        .filter(
            meets_utilization_threshold(settings.threshold)
            & (col("avail_date") < settings.today)
        )
        .groupBy(*SCHEDULE_DAY_KEYS)
        .agg(F.max(lead_days).alias("lead"))
    )
    return (
        with_lot_id(schedule_lead_times, tables.schedules)
        .groupBy(*LOT_DAY_KEYS)
        .agg(F.max("lead").alias("lead"))
        .groupBy("lot_id")
        .agg(
            count("*").alias("n_full_dates"),
            avg("lead").alias("mean_lead_days"),
            F.max("lead").alias("max_lead_days"),
            count_if(col("lead") > settings.horizon_days).alias("n_beyond_horizon"),
        )
    )
