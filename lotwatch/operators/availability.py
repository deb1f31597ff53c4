"""Aggregate slots and readings into lot-days and flag the ones that are sold out.

A *slot* is one time slice of one schedule on one date, and a *reading* is a later update to a
slot's counts. A *lot-day* is one lot on one date, summarized by the *extrema* of its slot counts.
A lot has at most one lot-day per date, so window partitions over a lot's lot-days are always small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnull, struct, when

from lotwatch.functions.clock import timestamp_ntz_literal, to_gmt
from lotwatch.functions.occupancy import has_valid_counts, is_time_slice, utilization
from lotwatch.functions.text import is_active
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import (
    get_counting_rules,
    join_lots_to_locations,
    get_schedule_lots,
    with_lot_id,
)
from lotwatch.operators.sizing import (
    repartition_by_keys,
    shuffle_hash_join,
    estimate_num_partitions,
)
from lotwatch.operators.skew import fits_broadcast, is_hot_key, salted_join, skew_join
from lotwatch.session import materialize
from lotwatch.settings import Settings

SLOT_KEYS = ["schedule_id", "avail_date", "end_time"]
SCHEDULE_DAY_KEYS = ["schedule_id", "avail_date"]
LOT_DAY_KEYS = ["lot_id", "avail_date"]
COUNT_COLUMNS = ["capacity", "booked", "available"]

# Maps each extrema column to its aggregate function and source slot column.
_EXTREMA_AGGREGATES = {
    "capacity": (F.max, "capacity"),
    "max_booked": (F.max, "booked"),
    "min_booked": (F.min, "booked"),
    "max_available": (F.max, "available"),
    "min_available": (F.min, "available"),
}


def aggregate_daily_extrema(
    slots: DataFrame,
    schedules: DataFrame,
    maxima: Sequence[str] = (),
    per: Sequence[str] = (),
    rescan: bool = True,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate time slices into min and max counts per lot-day.

    ``maxima`` lists extra columns of either input to take the max of. ``per`` lists extra grouping
    columns that distinguish versions of the same slots. If the schedules can be broadcast, slots
    are joined directly to their lot. Otherwise they are aggregated per schedule first.

    There are few slots per day, so partial aggregation keeps much of its input in memory. A large
    table is therefore repartitioned first, with a partition count based on its size. Only hot
    schedules or lots are pre-aggregated during the scan, to avoid skewed partitions.

    Isolating hot keys reads ``slots`` up to three times. Disable ``rescan`` for slots that are
    expensive to compute and have no duplicates: they are read once and shuffled by schedule and
    date. That shuffle is skipped if they already have ``n_tasks`` partitions on those keys.
    """
    slot_max_cols = [name for name in maxima if name in slots.columns]
    schedule_max_cols = [name for name in maxima if name not in slot_max_cols]
    schedule_lots = get_schedule_lots(schedules, *schedule_max_cols)
    counts = {name: col(column) for name, (_, column) in _EXTREMA_AGGREGATES.items()}
    slices = slots.filter(is_time_slice()).withColumns(counts)
    schedule_day_keys = [*SCHEDULE_DAY_KEYS, *per]
    lot_day_keys = [*LOT_DAY_KEYS, *per]
    n_tasks = n_tasks or estimate_num_partitions(slots)

    def join_schedule_lots(df: DataFrame) -> DataFrame:
        return shuffle_hash_join(df, schedule_lots, n_tasks, "schedule_id")

    if fits_broadcast(schedule_lots):
        partials = slices.join(schedule_lots, "schedule_id")
        if n_tasks and rescan:
            partials = _preaggregate_hot_keys(partials, "lot_id", lot_day_keys, maxima)
    elif rescan:
        joined = join_schedule_lots(
            _preaggregate_hot_keys(
                slices, "schedule_id", schedule_day_keys, slot_max_cols
            )
        )
        partials = merge_extrema(joined, ["schedule_id", *lot_day_keys], maxima).drop(
            "schedule_id"
        )
    else:
        repartitioned = repartition_by_keys(slices, n_tasks, *SCHEDULE_DAY_KEYS)
        partials = join_schedule_lots(
            merge_extrema(repartitioned, schedule_day_keys, slot_max_cols)
        )
    return merge_extrema(
        repartition_by_keys(partials, n_tasks, *LOT_DAY_KEYS), lot_day_keys, maxima
    )


def _preaggregate_hot_keys(
    partials: DataFrame, skew_key: str, keys: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Aggregate rows with a hot ``skew_key`` value by ``keys``, leaving other rows unchanged."""
    is_hot = is_hot_key(partials, [skew_key])
    merged = merge_extrema(partials.filter(is_hot), keys, maxima)
    return partials.filter(~is_hot).select(merged.columns).union(merged)


def merge_extrema(
    partials: DataFrame, keys: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Merge partial extrema by ``keys``, also taking the max of each column in ``maxima``."""
    return partials.groupBy(*keys).agg(
        *(
            agg_func(name).alias(name)
            for name, (agg_func, _) in _EXTREMA_AGGREGATES.items()
        ),
        *(F.max(name).alias(name) for name in maxima),
    )


def aggregate_lot_days(slots: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the maximum ``capacity`` and ``booked`` for each lot-day."""
    extrema = aggregate_daily_extrema(slots, schedules)
    return extrema.select(*LOT_DAY_KEYS, "capacity", col("max_booked").alias("booked"))


def get_valid_lot_days(slots: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return lot-days with valid counts and their ``utilization``, for use in statistics."""
    valid_days = aggregate_lot_days(slots, schedules).filter(has_valid_counts())
    return valid_days.withColumn("utilization", utilization())


def apply_counting_rules(extrema: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute ``booked``, ``available`` and ``utilization`` per lot-day and counting rule.

    Optimistic rules use the least occupied time slice; all others use the most occupied.
    """

    def select_by_rule(optimistic_col: str, pessimistic_col: str) -> Column:
        return when(col("optimistic"), col(optimistic_col)).otherwise(
            col(pessimistic_col)
        )

    counts = {
        "booked": select_by_rule("min_booked", "max_booked"),
        "available": select_by_rule("max_available", "min_available"),
    }
    with_rules = extrema.join(rules, "lot_id")
    return with_rules.withColumns(counts).withColumn("utilization", utilization())


def is_sold_out(booked_col: str, threshold: int) -> Column:
    """Check whether a lot-day is sold out based on ``booked_col``. Single-space lots never are."""
    return (col("capacity") != 1) & (utilization(booked_col) >= threshold)


def may_sell_out(threshold: int) -> Column:
    """Check whether the bookings in a partial aggregate could make its lot-day sold out.

    Merging in the other partials can only raise the capacity or fill in a missing one.
    """
    max_utilization = greatest(utilization("min_booked"), utilization("max_booked"))
    return isnull("capacity") | (max_utilization >= threshold)


def flag_sold_out_days(
    extrema: DataFrame,
    listings: DataFrame,
    attrs: DataFrame,
    settings: Settings,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Add lot details and ``sold_out``, true if the lot is sold out under any of its counting rules.

    Only lots at active locations are kept. Lots without a counting rule are also dropped, unless
    ``how`` is ``"left"``. ``sold_out`` may be null if the rule or capacity is missing.
    If ``n_tasks`` is set, lot-days are joined to their lots with a shuffle hash join.
    """
    monitored_lots = (
        join_lots_to_locations(listings)
        .filter(is_active("location_status"))
        .select("lot_id", "location_id", "lot_status", "listing")
        .join(_get_counting_rule_flags(attrs, settings), "lot_id", how)
    )
    with_rules = shuffle_hash_join(extrema, monitored_lots, n_tasks, "lot_id")
    return with_rules.withColumn("sold_out", _is_sold_out_by_any_rule(settings)).drop(
        "by_emptiest", "by_fullest"
    )


def get_sold_out_days(
    extrema: DataFrame,
    listings: DataFrame,
    attrs: DataFrame,
    settings: Settings,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per sold-out lot-day in ``extrema``."""
    flagged = flag_sold_out_days(extrema, listings, attrs, settings, n_tasks=n_tasks)
    return flagged.filter("sold_out").drop("sold_out")


def get_sold_out_keys(
    extrema: DataFrame, attrs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lot and date of each sold-out lot-day, regardless of location status."""
    with_rules = extrema.join(_get_counting_rule_flags(attrs, settings), "lot_id")
    return with_rules.filter(_is_sold_out_by_any_rule(settings)).select(*LOT_DAY_KEYS)


def _get_counting_rule_flags(attrs: DataFrame, settings: Settings) -> DataFrame:
    return (
        get_counting_rules(attrs, settings.counting_rule_key)
        .groupBy("lot_id")
        .agg(
            bool_or("optimistic").alias("by_emptiest"),
            bool_or(~col("optimistic")).alias("by_fullest"),
        )
    )


def _is_sold_out_by_any_rule(settings: Settings) -> Column:
    optimistic_sold_out = col("by_emptiest") & is_sold_out(
        "min_booked", settings.threshold
    )
    pessimistic_sold_out = col("by_fullest") & is_sold_out(
        "max_booked", settings.threshold
    )
    return optimistic_sold_out | pessimistic_sold_out


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep time-slice readings with valid counts."""
    return readings.filter(is_time_slice() & has_valid_counts())


def latest_reading() -> Column:
    """Aggregate to the latest reading as a struct, ordered by ``changed_at``, then ``update_id``."""
    return F.max(struct("changed_at", "update_id", *COUNT_COLUMNS))


def get_latest_readings(readings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest reading for each slot, optionally also grouped by the ``per`` columns."""
    latest = readings.groupBy(*SLOT_KEYS, *per).agg(latest_reading().alias("newest"))
    return latest.select(*SLOT_KEYS, *per, "newest.*")


def filter_slots_by_reading_schedules(
    slots: DataFrame, readings: DataFrame
) -> DataFrame:
    """Filter ``slots``, read directly from a scan, to the few schedules that have ``readings``."""
    schedule_ids = materialize(readings.select("schedule_id").distinct())
    return salted_join(slots, schedule_ids, ["schedule_id"], "left_semi")


def filter_readings_after_snapshot(
    readings: DataFrame, settings: Settings
) -> DataFrame:
    """Keep readings that identify a slot and are newer than the snapshot at ``settings.now``."""
    snapshot_ts = to_gmt(timestamp_ntz_literal(settings.now), settings.zone)
    has_slot_key = col("avail_date").isNotNull() & col("end_time").isNotNull()
    return readings.filter(has_slot_key & (col("changed_at") > snapshot_ts))


def get_affected_lot_days(readings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the distinct lot-days that have a reading."""
    schedule_days = readings.select(*SCHEDULE_DAY_KEYS).distinct()
    return with_lot_id(schedule_days, schedules).select(*LOT_DAY_KEYS).distinct()


def get_schedule_days(lot_days: DataFrame, schedules: DataFrame) -> DataFrame:
    """Map lot-days to the schedule and date keys of their slots."""
    return skew_join(get_schedule_lots(schedules), lot_days, "lot_id").select(
        *SCHEDULE_DAY_KEYS
    )


def recompute_lot_days(
    slots: DataFrame,
    latest_readings: DataFrame,
    lot_days: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """Recompute the extrema of ``lot_days`` after upserting ``latest_readings`` into their slots.

    A min or max cannot be updated from its previous value alone, so these lot-days are
    re-aggregated from all of their slots.
    """
    schedule_days = materialize(get_schedule_days(lot_days, schedules))
    existing = salted_join(
        slots.filter(is_time_slice()), schedule_days, SCHEDULE_DAY_KEYS, "left_semi"
    ).distinct()
    unchanged = skew_join(existing, latest_readings, SLOT_KEYS, "left_anti")
    upserted = union_by_name(
        [unchanged, latest_readings.join(schedule_days, SCHEDULE_DAY_KEYS, "left_semi")]
    )
    return aggregate_daily_extrema(upserted, schedules, rescan=False)
