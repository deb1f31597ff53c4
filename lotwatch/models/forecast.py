"""Forecast each lot's daily utilization from its recent level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from lotwatch.functions.clock import DAY, explode_date_range
from lotwatch.operators.availability import LOT_DAY_KEYS, get_valid_lot_days
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import get_lot_parents
from lotwatch.session import materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# Half-life of the exponentially weighted mean that estimates a lot's level.
HALF_LIFE_DAYS = 10
# Prior weight, in days, that shrinks each weekday effect toward zero.
WEEKDAY_PRIOR_DAYS = 0.5


def occupancy_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast on the horizon ending yesterday, returning predictions and actuals.

    ``baseline`` is the lot's unweighted historical mean, which a useful forecast must outperform.
    """
    tables = Tables(spark, source)
    start_date = settings.today - (settings.horizon_days + 1) * DAY
    lot_days = get_valid_lot_days(tables.rolling_availability, tables.schedules)
    forecast = forecast_from(
        lot_days.filter(col("avail_date") < settings.today), start_date
    )
    return forecast.filter(col("baseline").isNotNull()).select(
        *LOT_DAY_KEYS, col("utilization").alias("actual"), "baseline", "predicted"
    )


def occupancy_outlook(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each lot's current and expected final utilization for each date in the horizon.

    Every lot has a row for every date; ``utilization`` is null until counts are available. Lots
    without history fall back to the weekday mean across all lots and are flagged as ``pooled``.
    ``heading_for_sellout`` flags dates that are below the threshold but expected to reach it.
    """
    tables = Tables(spark, source)
    today = settings.today
    lot_days = get_valid_lot_days(tables.rolling_availability, tables.schedules)
    observed = materialize(lot_days.filter(col("avail_date") <= settings.horizon_end))
    lots = (
        union_by_name([observed, get_lot_parents(tables.listings)])
        .select("lot_id")
        .distinct()
    )
    date_spine = lots.withColumn(
        "avail_date", explode_date_range(today, settings.horizon_end)
    )
    all_lot_days = union_by_name([observed, date_spine]).groupBy(*LOT_DAY_KEYS)
    all_lot_days = all_lot_days.agg(F.max("utilization").alias("utilization"))
    weekday = F.weekday("avail_date").alias("weekday")
    pooled_mean = (
        avg(col("utilization").cast("decimal(12,6)")).cast("double").alias("usual")
    )
    weekday_means = (
        observed.filter(col("avail_date") < today).groupBy(weekday).agg(pooled_mean)
    )
    current_utilization = zeroifnull("utilization")
    expected = greatest(current_utilization, coalesce("predicted", "usual"))
    sellout_expected = (current_utilization < settings.threshold) & (
        expected >= settings.threshold
    )
    return (
        forecast_from(all_lot_days, today)
        .select("*", weekday)
        .join(weekday_means, "weekday", "left")
        .select(
            *LOT_DAY_KEYS,
            "utilization",
            expected.alias("expected"),
            sellout_expected.alias("heading_for_sellout"),
            col("predicted").isNull().alias("pooled"),
        )
    )


def forecast_from(lot_days: DataFrame, start_date: date) -> DataFrame:
    """Predict utilization from ``start_date`` onward, using only each lot's earlier history.

    Each lot has its own model, so a single shuffle by lot fits and applies all of them.
    ``baseline`` and ``predicted`` are null for lots without history.
    """
    by_lot = _date_ordered_window("lot_id")
    by_weekday = _date_ordered_window("lot_id", "weekday")
    is_train = col("avail_date") < start_date
    observed = when(is_train, col("utilization"))
    deviation = F.sum(observed - col("baseline")).over(by_weekday)
    effect = zeroifnull(deviation) / (
        count(observed).over(by_weekday) + WEEKDAY_PRIOR_DAYS
    )
    weight = when(
        is_train, F.pow(0.5, datediff("last_known", "avail_date") / HALF_LIFE_DAYS)
    )
    level = F.sum(weight * (observed - col("effect"))).over(by_lot) / F.sum(
        weight
    ).over(by_lot)
    clamped = greatest(lit(0.0), least(lit(100.0), level + col("effect")))
    predicted = when(col("baseline").isNotNull(), clamped)
    return (
        lot_days.withColumns(
            {
                "weekday": F.weekday("avail_date"),
                "baseline": avg(observed).over(by_lot),
                "last_known": F.max(when(is_train, col("avail_date"))).over(by_lot),
            }
        )
        .withColumn("effect", effect)
        .select(*lot_days.columns, "baseline", predicted.alias("predicted"))
        .filter(~is_train)
    )


def _date_ordered_window(*keys: str) -> WindowSpec:
    """Return an unbounded window, ordered by date so that floating-point sums are deterministic."""
    frame_bounds = Window.unboundedPreceding, Window.unboundedFollowing
    return Window.partitionBy(*keys).orderBy("avail_date").rowsBetween(*frame_bounds)
