"""Recommend prices that increase revenue from a lot's remaining spaces without selling out early.

Two models are fitted. The booking pace curve gives the share of a slot's final bookings made by
each lead time, and is used to estimate remaining demand from current bookings. Each lot's price
elasticity, linearized around the current price, then estimates how that demand would change at a
different price.
"""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    from_json,
    greatest,
    least,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lotwatch.functions.occupancy import free_spaces
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    SLOT_KEYS,
    get_valid_lot_days,
    filter_slots_by_reading_schedules,
    filter_valid_readings,
)
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import get_lot_airports
from lotwatch.operators.prices import compute_price_responses, with_prices
from lotwatch.operators.skew import skew_join
from lotwatch.session import run_concurrently, materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# A price that differs from the base price by more than this factor is treated as a typo.
_MAX_PRICE_FACTOR = 3
# With sparse data, fall back to unit elasticity, at which price has no effect on revenue.
_NEUTRAL_ELASTICITY = -1.0
_WEAKEST_ELASTICITY = -0.05
# Prior weights for shrinking an elasticity toward its parent level (as a sum of squared log price
# deviations) and a lead time's pace toward that of the next shorter lead time (in bookings).
_PRIOR_SPREAD, _PRIOR_BOOKINGS = 0.1, 10


@dataclass(frozen=True)
class PriceLimits:
    """Limits on a recommended price change, as fractions of the current price.

    Attributes:
        step: Maximum increase or decrease to optimize revenue.
        surge: Maximum increase to prevent a lot from selling out.
    """

    step: float = 0.1
    surge: float = 0.5


DEFAULT_LIMITS = PriceLimits()


def price_recommendation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    limits: PriceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Recommend a price and estimate its gain for each upcoming priced lot-day with valid counts.

    ``reason`` is ``full`` (no spaces remain), ``scarce`` (demand exceeds the free spaces at the
    current price), ``revenue`` (another price earns more) or ``hold``. ``current_price`` comes from
    the price calendar, and ``price_basis`` is ``schedule`` or ``base``. If the scheduled price
    looks mistyped, the base price is used instead and the basis is ``mistyped_schedule``.
    """
    tables = Tables(spark, source)
    today = settings.today
    pace, (elasticities, global_elasticity) = run_concurrently(
        spark, lambda fit: fit(tables, today), [fit_pace, fit_elasticities]
    )
    # Beyond the longest observed lead time, use the last value of the curve.
    lead_days = least(datediff("avail_date", lit(today)), lit(len(pace) - 1))
    booked_share = from_json(lit(json.dumps(pace)), "array<double>")[lead_days]
    lot_days = (
        _get_priced_lot_days(tables, today)
        .join(elasticities, "lot_id", "left")
        .fillna({"elasticity": global_elasticity})
        .withColumn("demand", col("booked") / booked_share - col("booked"))
    )
    return compute_price_recommendations(lot_days, limits)


def compute_price_recommendations(
    lot_days: DataFrame, limits: PriceLimits
) -> DataFrame:
    """Recommend prices from ``current_price``, the remaining ``demand`` at it and ``elasticity``.

    ``sells_out_early`` flags lot-days that would sell out even at the maximum allowed price.
    """
    demand, current_price, elasticity = map(
        col, ("demand", "current_price", "elasticity")
    )
    available = greatest(free_spaces(), lit(0))

    def estimate_sales(price: Column) -> Column:
        demand_factor = 1 + elasticity * (price.cast("double") / current_price - 1)
        return least(demand * greatest(demand_factor, lit(0)), available)

    # With a linear demand curve, revenue peaks at this multiple of the current price.
    optimum = (elasticity - 1) / (2 * elasticity)
    revenue_factor = least(
        greatest(optimum, lit(1 - limits.step)), lit(1 + limits.step)
    )
    clearing_factor = 1 + (try_divide(available, demand) - 1) / elasticity
    price_factor = greatest(
        revenue_factor, least(clearing_factor, lit(1 + limits.surge))
    )
    # Truncate the change toward zero to whole cents so that it never overshoots the optimal price.
    price_change = (current_price * (price_factor - 1) * 100).cast("bigint") / 100
    can_reprice = (demand > 0) & (available > 0)
    adjusted_price = when(
        can_reprice, (current_price + price_change).try_cast("decimal(12,2)")
    )
    price = col("recommended_price")
    reason = (
        when(available == 0, "full")
        .when(demand > available, "scarce")
        .when(price != current_price, "revenue")
        .otherwise("hold")
    )
    outcome_columns = {
        "expected_booked": col("booked") + estimate_sales(price),
        "expected_gain": price * estimate_sales(price)
        - current_price * estimate_sales(current_price),
        "reason": reason,
        "sells_out_early": (available == 0)
        | (clearing_factor > 1 + limits.surge).eqNullSafe(True),
    }
    priced = lot_days.withColumn(
        "recommended_price", coalesce(adjusted_price, current_price)
    )
    return priced.withColumns(outcome_columns).drop("demand")


def fit_pace(tables: Tables, today: date) -> list[float]:
    """Estimate the share of final bookings made by each lead time, indexed by days ahead.

    The curve is positive, non-increasing and ends at the longest observed lead time.
    """
    is_past = col("avail_date") < today
    lead_days = datediff("avail_date", col("changed_at").cast("date"))
    readings = filter_valid_readings(tables.availability_updates).filter(
        is_past & (lead_days >= 0)
    )
    early_bookings = readings.groupBy(*SLOT_KEYS, lead_days.alias("lead")).agg(
        F.max("booked").alias("early")
    )
    outcomes = filter_slots_by_reading_schedules(
        filter_valid_readings(tables.rolling_availability).filter(is_past), readings
    )
    final_bookings = outcomes.groupBy(*SLOT_KEYS).agg(F.max("booked").alias("final"))
    by_lead = early_bookings.join(final_bookings, SLOT_KEYS).groupBy("lead")
    totals_by_lead = dict(by_lead.agg(struct(F.sum("early"), F.sum("final"))).collect())
    curve, share = [], 1.0
    for days_ahead in range(max(totals_by_lead, default=0) + 1):
        early, final = totals_by_lead.get(days_ahead, (0, 0))
        # Assume at least one booking so that a run of empty readings cannot drive the share to 0.
        smoothed = (max(early, 1) + _PRIOR_BOOKINGS * share) / (final + _PRIOR_BOOKINGS)
        curve.append(share := min(share, smoothed))
    return curve


def fit_elasticities(tables: Tables, today: date) -> tuple[DataFrame, float]:
    """Estimate the price elasticity of demand, per lot and globally.

    Each lot's log-log slope is shrunk toward the mean of its airports' slopes, and each airport's
    toward the global slope. Every ``elasticity`` is negative.
    """
    responses = materialize(
        compute_price_responses(
            tables.rolling_availability,
            tables.schedules,
            tables.schedule_prices,
            tables.listing_prices,
            today,
        ).filter(_is_plausible_price_ratio(col("price_ratio")))
    )
    x, y = ln("price_ratio"), ln("fill")

    def fit_slope(prior: Column) -> Column:
        sxy = zeroifnull(regr_sxy(y, x))
        sxx = zeroifnull(regr_sxx(y, x))
        shrunk_slope = (sxy + _PRIOR_SPREAD * prior) / (sxx + _PRIOR_SPREAD)
        return F.round(least(shrunk_slope, lit(_WEAKEST_ELASTICITY)), 4).alias(
            "elasticity"
        )

    (global_slope,) = responses.select(fit_slope(lit(_NEUTRAL_ELASTICITY))).first()
    lot_airports = get_lot_airports(
        tables.listings, tables.near_me, tables.near_me_listings
    )
    airport_slopes = (
        skew_join(responses, lot_airports, "lot_id")
        .groupBy("near_id")
        .agg(fit_slope(lit(global_slope)))
    )
    by_lot = union_by_name(
        [responses, skew_join(lot_airports, airport_slopes, "near_id")]
    ).groupBy("lot_id")
    return (
        by_lot.agg(fit_slope(coalesce(avg("elasticity"), lit(global_slope)))),
        global_slope,
    )


def _is_plausible_price_ratio(price_ratio: Column) -> Column:
    return price_ratio.between(1 / _MAX_PRICE_FACTOR, _MAX_PRICE_FACTOR)


def _get_priced_lot_days(tables: Tables, today: date) -> DataFrame:
    """Return upcoming lot-days with their ``current_price`` and its source, ``price_basis``."""
    upcoming = tables.rolling_availability.filter(col("avail_date") >= today)
    lot_days = materialize(
        get_valid_lot_days(upcoming, tables.schedules).drop("utilization")
    )
    priced = with_prices(
        lot_days, tables.schedules, tables.schedule_prices, tables.listing_prices
    )
    price = col("price")
    is_plausible = coalesce(
        _is_plausible_price_ratio(price / col("base_price")), price > 0
    )
    basis = (
        when(col("schedule_id").isNull(), "base")
        .when(is_plausible, "schedule")
        .otherwise("mistyped_schedule")
    )
    return priced.select(
        *LOT_DAY_KEYS,
        "capacity",
        "booked",
        when(is_plausible, price).otherwise(col("base_price")).alias("current_price"),
        basis.alias("price_basis"),
    ).filter(col("current_price").isNotNull())
