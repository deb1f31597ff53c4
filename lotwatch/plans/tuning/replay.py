"""Replay recorded runs to backfill their alerts or evaluate alternative settings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    stack,
    struct,
    when,
)

from lotwatch.functions.clock import (
    hours_before,
    timestamp_ntz_literal,
    seconds_between,
    to_gmt,
    week_start,
)
from lotwatch.functions.occupancy import is_time_slice
from lotwatch.functions.text import is_inactive
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    SCHEDULE_DAY_KEYS,
    SLOT_KEYS,
    aggregate_daily_extrema,
    may_sell_out,
    merge_extrema,
    latest_reading,
    get_latest_readings,
    get_sold_out_days,
)
from lotwatch.operators.frames import create_single_row_df, union_by_name
from lotwatch.operators.intervals import join_periods
from lotwatch.operators.listings import with_lot_id
from lotwatch.operators.ordered import value_periods, with_previous
from lotwatch.operators.prices import filter_timestamped_edits
from lotwatch.operators.sizing import repartition_by_keys, estimate_num_partitions
from lotwatch.plans.alerts.price_updates import price_cutoff
from lotwatch.plans.alerts.state import RUN_BLOCK, parse_valid_runs
from lotwatch.session import materialize, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables

# Approximate number of runs before a reading is superseded. Only used to size partitions.
_RUNS_PER_READING = 6
# Sentinel later than every reading. It cannot collide with a run, as runs start on whole seconds.
_MAX_TIMESTAMP = datetime.max


def price_alert_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the lots with price changes in each recorded run's window, and return the history.

    The history is partitioned by run date. Backfilled runs are overwritten; others are preserved.
    """
    tables = Tables(spark, source)
    cutoff = price_cutoff(col("last_run"), settings)
    windows = materialize(
        _get_recorded_runs(tables, settings).withColumn("after", cutoff)
    )
    interval_stats = (
        _get_edits_with_next_bound(tables, windows)
        .groupBy("schedule_id", "bound")
        .agg(
            count("*").alias("n_updates"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    alerts = (
        join_periods(with_lot_id(interval_stats, tables.schedules), "bound", windows)
        .groupBy("run_ts", "lot_id")
        .agg(
            F.sum("n_updates").alias("n_updates"),
            F.min("first_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    path = output or new_shared_path(spark, "price_alert_history")
    return _overwrite_runs(path, col("run_ts").cast("date"), windows, alerts)


def soldout_alert_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the sold-out lot-days as of each recorded run, and return the history.

    Each run uses only the readings received by its run time. ``is_new`` is true unless the previous
    run had the same alert. For past dates, ``came_true`` indicates whether the lot-day is sold out
    once all readings are applied. Backfilled runs are overwritten; others are preserved.
    """
    tables = Tables(spark, source)
    runs = materialize(
        _get_recorded_runs(tables, settings).withColumnRenamed("until", "run_gmt")
    )
    readings = tables.availability_updates.filter(is_time_slice())
    is_past = col("avail_date") < settings.today
    # Each task buffers its rows twice: once for a sort and once for an aggregation.
    n_partitions = (
        estimate_num_partitions(readings, fan_out=2)
        or spark.sparkContext.defaultParallelism
    )
    extrema = _build_envelopes_by_run(
        readings, tables.schedules, runs, settings, n_partitions
    )
    # A lot-day whose final state is sold out has a row with a null run_ts, which sorts first.
    lot_day_window = Window.partitionBy(*LOT_DAY_KEYS).orderBy(
        asc_nulls_first("run_ts")
    )
    previous_alert_ts = lag("run_ts").over(lot_day_window)
    alerts = (
        get_sold_out_days(
            extrema, tables.listings, tables.listing_attrs, settings, n_partitions
        )
        .join(broadcast(runs), "run_ts", "left")
        .select(
            "run_ts",
            *LOT_DAY_KEYS,
            "capacity",
            "min_booked",
            "max_booked",
            (~previous_alert_ts.eqNullSafe(col("last_run"))).alias("is_new"),
            when(is_past, first("run_ts").over(lot_day_window).isNull()).alias(
                "came_true"
            ),
        )
        .filter(col("run_ts").isNotNull())
    )
    path = output or new_shared_path(spark, "soldout_alert_history")
    return _overwrite_runs(path, week_start(col("run_ts")), runs, alerts)


def price_alert_repeats(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lookbacks: Sequence[int] = (0, 2, 6, 12, 24),
) -> DataFrame:
    """Count price changes by times reported (including zero), per lookback and cutoff rule.

    Changes are pre-aggregated per time interval, and all settings are evaluated on those counts.
    """
    tables = Tables(spark, source)
    setting_keys = ["lookback_hours", "cutoff_rule"]

    def explode_settings(df: DataFrame) -> DataFrame:
        df = df.withColumn("lookback_hours", explode(lit(list(lookbacks))))
        return df.withColumn("cutoff_rule", explode(lit(["as_is", "shifted"])))

    local_cutoff = hours_before(col("last_run"), col("lookback_hours"))
    is_shifted = col("cutoff_rule") == "shifted"
    cutoff = (
        when(is_shifted, to_gmt(local_cutoff, settings.zone))
        .otherwise(local_cutoff)
        .alias("after")
    )
    windows = materialize(
        explode_settings(_get_recorded_runs(tables, settings)).select(
            *setting_keys, cutoff, "until"
        )
    )
    edits_by_interval = _get_edits_with_next_bound(tables, windows).groupBy("bound")
    interval_counts = edits_by_interval.agg(count("*").alias("n_updates"))
    reported = join_periods(interval_counts, "bound", windows, "left").select(
        "bound", "n_updates", struct(*setting_keys).alias("reported_under")
    )
    return (
        explode_settings(reported)
        .groupBy(*setting_keys, "bound", "n_updates")
        .agg(
            count_if(col("reported_under") == struct(*setting_keys)).alias(
                "times_reported"
            )
        )
        .groupBy(*setting_keys, "times_reported")
        .agg(F.sum("n_updates").alias("n_updates"))
    )


def deactivation_alert_delay(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each deactivation's delay until the next run, and whether it was reverted by then."""
    tables = Tables(spark, source)
    is_deactivated = is_inactive("status").eqNullSafe(True).alias("closed")
    order_cols = ["last_modified", "update_id"]
    versions = tables.listing_updates.select(
        "listing_id", *order_cols, "service_id", is_deactivated
    ).distinct()
    deactivations = (
        value_periods(versions, ["listing_id"], order_cols, "closed")
        .filter(
            col("closed")
            & ~col("is_first")
            & (col("service_id") == settings.service_id)
        )
        .select("update_id", "listing_id", "last_modified", "valid_to")
        .toDF("update_id", "listing_id", "deactivated_at", "undone_at")
    )
    run_gmt = to_gmt(col("run_ts"), settings.zone).alias("run_gmt")
    runs = parse_valid_runs(tables.run_state).select(run_gmt)
    outcome = (
        when(col("run_gmt").isNull(), "pending")
        .when(col("undone_at") <= col("run_gmt"), "missed")
        .otherwise("seen")
    )
    delay = seconds_between(col("deactivated_at"), col("run_gmt"))
    with_next_run = _with_next_boundary(deactivations, "deactivated_at", runs)
    return with_next_run.withColumns({"delay_seconds": delay, "outcome": outcome})


def _overwrite_runs(
    path: str, partition: Column, runs: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Overwrite the history rows for ``runs`` with ``alerts``, and return the full history."""
    history = StoredTable(runs.sparkSession, path, alerts.schema.toDDL(), partition)
    existing = history.split_by(runs, ["run_ts"])
    history.write(alerts, existing.partitions, carried=existing.others)
    return history.read()


def _build_envelopes_by_run(
    readings: DataFrame,
    schedules: DataFrame,
    runs: DataFrame,
    settings: Settings,
    n_partitions: int,
) -> DataFrame:
    """Compute the extrema, as of each run, of upcoming lot-days that may sell out at any point.

    Rows with a null ``run_ts`` hold the final state of past lot-days, with all readings applied.

    A reading stays valid for many runs. It is replicated per run only after repartitioning by
    lot-day, so the copies are not shuffled. Runs are broadcast, as there are only a few per day.
    """
    spark = runs.sparkSession
    is_past = col("avail_date") < settings.today
    slots = _get_readings_as_of_runs(readings, runs, is_past, n_partitions)
    validity_cols = ["since", "replaced"]
    states = aggregate_daily_extrema(
        slots, schedules, per=validity_cols, rescan=False, n_tasks=n_partitions
    )
    is_candidate = bool_or(may_sell_out(settings.threshold)).over(
        Window.partitionBy(*LOT_DAY_KEYS)
    )
    candidates = states.withColumn("ever_full", is_candidate).filter("ever_full")
    default_parallelism = spark.sparkContext.defaultParallelism
    repartitioned = repartition_by_keys(
        candidates,
        estimate_num_partitions(readings, _RUNS_PER_READING) or default_parallelism,
        *LOT_DAY_KEYS,
    )
    as_of_times = union_by_name(
        [
            runs,
            create_single_row_df(spark, run_gmt=timestamp_ntz_literal(_MAX_TIMESTAMP)),
        ]
    )
    states_by_run = join_periods(
        broadcast(as_of_times), "run_gmt", _with_validity_periods(repartitioned)
    )
    is_upcoming = col("avail_date") >= col("run_ts").cast("date")
    relevant_states = states_by_run.filter(
        when(isnull("run_ts"), is_past).otherwise(is_upcoming)
    )
    return merge_extrema(relevant_states, [*LOT_DAY_KEYS, "run_ts"])


def _get_readings_as_of_runs(
    readings: DataFrame, runs: DataFrame, is_past: Column, n_partitions: int
) -> DataFrame:
    """Return each slot's latest reading as of each run, valid from ``since`` until ``replaced``.

    Both are run times in GMT, and ``replaced`` is null if the row is never superseded. Readings
    between two runs are deduplicated first, leaving at most one row per slot and run. Readings
    after the last run count only toward the final state, and only where ``is_past`` holds. Rows
    are partitioned as ``aggregate_daily_extrema`` requires, so both steps share one shuffle.
    """
    valid_from = coalesce(
        "run_gmt", when(is_past, timestamp_ntz_literal(_MAX_TIMESTAMP))
    )
    with_next_run = _with_next_boundary(
        readings, "received_at", runs.select("run_gmt")
    ).withColumn("since", valid_from)
    # Zero out `available`: no alert uses it, and Spark cannot prune it from the reading struct.
    relevant_readings = with_next_run.filter(col("since").isNotNull()).withColumn(
        "available", lit(0)
    )
    repartitioned = repartition_by_keys(
        get_latest_readings(relevant_readings, per=["since"]),
        n_partitions,
        *SCHEDULE_DAY_KEYS,
    )
    slot_window = Window.partitionBy(*SLOT_KEYS).orderBy("since")
    as_of_cols = {
        "newest": latest_reading().over(slot_window),
        "replaced": lead("since").over(slot_window),
    }
    return repartitioned.withColumns(as_of_cols).select(
        *SLOT_KEYS, "newest.*", "since", "replaced"
    )


def _with_validity_periods(states: DataFrame) -> DataFrame:
    """Add each state's GMT validity periods: for the runs and, if not superseded, the sentinel."""
    max_timestamp = timestamp_ntz_literal(_MAX_TIMESTAMP)
    epsilon = lit(timedelta.resolution)
    # Two days after a date starts in GMT, it is past in every time zone, so no run queries it.
    expires_at = date_add("avail_date", 2).cast("timestamp_ntz")
    run_period = col("since") - epsilon, least("replaced", expires_at) - epsilon
    final_period = max_timestamp - epsilon, when(isnull("replaced"), max_timestamp)
    return states.select(
        "*", stack(lit(2), *run_period, *final_period).alias("after", "until")
    )


def _get_recorded_runs(tables: Tables, settings: Settings) -> DataFrame:
    """Return each recorded ``run_ts``, its previous run (``last_run``) and GMT time (``until``)."""
    run_times = parse_valid_runs(tables.run_state).select("run_ts").distinct()
    return with_previous(run_times, [], ["run_ts"], "run_ts", RUN_BLOCK).select(
        "run_ts",
        coalesce("previous", "run_ts").alias("last_run"),
        to_gmt(col("run_ts"), settings.zone).alias("until"),
    )


def _get_edits_with_next_bound(tables: Tables, windows: DataFrame) -> DataFrame:
    """Return price edits with the next window boundary as ``bound``, or null if there is none.

    All edits in the interval ending at a boundary fall in the same windows as that boundary.
    """
    boundaries = windows.select(explode(array("after", "until")).alias("bound"))
    return _with_next_boundary(
        filter_timestamped_edits(tables.schedule_prices), "last_modified", boundaries
    )


def _with_next_boundary(
    df: DataFrame, time_col: str, boundaries: DataFrame
) -> DataFrame:
    """Add the earliest boundary at or after each row's ``time_col`` (a forward as-of join).

    ``boundaries`` must have a single timestamp column. It is small, so it is converted to a lookup
    table of periods, which avoids shuffling ``df``.
    """
    (boundary_col,) = boundaries.columns
    boundary_pairs = with_previous(
        boundaries.distinct(), [], [boundary_col], boundary_col, RUN_BLOCK
    )
    period_start = coalesce("previous", hours_before(col(boundary_col), 1))
    periods = boundary_pairs.select(
        period_start.alias("after"), col(boundary_col).alias("until")
    )
    clamped_time = greatest(
        col(time_col), boundaries.select(F.min(boundary_col)).scalar()
    )
    joined = join_periods(
        df.withColumn("_time", clamped_time), "_time", periods, "left"
    )
    return joined.select(*df.columns, col("until").alias(boundary_col))
