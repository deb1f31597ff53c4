"""Streaming tables built from availability readings: sold-out lots, slot transitions and feed gaps.

The first batch is usually the entire backlog. It affects all stored data, so it skips the joins
that later batches use to select the affected rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from lotwatch.functions.clock import DAY, time_bucket, week_start
from lotwatch.functions.occupancy import is_time_slice, meets_utilization_threshold
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    SCHEDULE_DAY_KEYS,
    SLOT_KEYS,
    aggregate_daily_extrema,
    get_latest_readings,
    get_schedule_days,
    get_sold_out_days,
    get_affected_lot_days,
    filter_valid_readings,
)
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.intervals import merge_intervals
from lotwatch.operators.listings import with_lot_id
from lotwatch.operators.ordered import with_previous
from lotwatch.session import materialize, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import BucketedTable, StoredTable, estimate_bucket_count
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Source, Tables
from lotwatch.streaming.runner import (
    AVAILABLE_NOW,
    USUAL_DATES,
    TableChange,
    Pace,
    replace_matching_rows,
    run_stream,
)

_READINGS_SCHEMA = (
    f"update_id bigint, {SCHEMAS['rolling_availability']}, changed_at timestamp_ntz"
)
_BOARD_SCHEMA = (
    "lot_id bigint, avail_date date, capacity int, min_booked int, max_booked int, "
    "changed_at timestamp_ntz"
)
_TRANSITIONS_SCHEMA = (
    "update_id bigint, schedule_id bigint, avail_date date, end_time string, "
    "changed_at timestamp_ntz, transition string, capacity int, booked int"
)
_ACTIVITY_PERIODS_SCHEMA = (
    "lot_id bigint, heard_from timestamp_ntz, silent_from timestamp_ntz, "
    "resumed_at timestamp_ntz, is_silence boolean"
)


def soldout_board_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = 0,
) -> DataFrame:
    """Maintain a table of sold-out lot-days based on the latest reading for each slot.

    Only the latest reading per slot is stored, and each batch recomputes only the affected
    lot-days. By default, ``buckets`` (per date) is estimated from the number of schedules.
    """
    output_dir = output or new_shared_path(spark, "soldout_board")
    partitioning = _get_date_partitioning(Tables(spark, source), buckets)
    slots = BucketedTable(
        spark, f"{output_dir}/slots", _READINGS_SCHEMA, "schedule_id", *partitioning
    )
    board = BucketedTable(
        spark, f"{output_dir}/board", _BOARD_SCHEMA, "lot_id", *partitioning
    )

    def upsert_slots(readings: DataFrame) -> TableChange:
        if not slots.parts:
            return TableChange(get_latest_readings(readings))
        latest_readings = materialize(get_latest_readings(readings))
        split = slots.split_by(latest_readings, SLOT_KEYS)
        return replace_matching_rows(
            split, get_latest_readings(union_by_name([latest_readings, split.matching]))
        )

    def recompute_soldout_days(readings: DataFrame) -> TableChange:
        tables = Tables(spark, source)
        if not board.version:
            return TableChange(
                _get_soldout_days(get_latest_readings(readings), tables, settings)
            )
        affected_lot_days = materialize(
            get_affected_lot_days(readings, tables.schedules)
        )
        schedule_days = materialize(
            get_schedule_days(affected_lot_days, tables.schedules)
        )
        latest_readings = slots.split_by(schedule_days, SCHEDULE_DAY_KEYS).matching
        return replace_matching_rows(
            board.split_by(affected_lot_days, LOT_DAY_KEYS),
            _get_soldout_days(latest_readings, tables, settings),
        )

    readings = Tables(spark, source).stream(
        "availability_updates", pace.files_per_batch
    )
    run_stream(
        readings.filter(is_time_slice()),
        output_dir,
        pace,
        {slots: upsert_slots, board: recompute_soldout_days},
    )
    return board.read()


def slot_transition_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = 0,
) -> DataFrame:
    """Maintain a table of the readings at which a time slice sells out or reopens.

    A late reading can shift or add transitions, so each affected slot is recomputed from its
    stored readings. By default, ``buckets`` (per date) is estimated from the number of schedules.
    """
    output_dir = output or new_shared_path(spark, "slot_transitions")
    partitioning = "schedule_id", *_get_date_partitioning(
        Tables(spark, source), buckets
    )
    history = BucketedTable(
        spark, f"{output_dir}/readings", _READINGS_SCHEMA, *partitioning
    )
    transitions = BucketedTable(
        spark, f"{output_dir}/transitions", _TRANSITIONS_SCHEMA, *partitioning
    )

    def append_new_readings(readings: DataFrame) -> TableChange:
        if not history.parts:
            return TableChange(readings.distinct())
        existing_readings = history.split_by(
            materialize(readings.select(*SLOT_KEYS).distinct()), SLOT_KEYS
        ).matching
        return TableChange(
            readings.distinct().join(existing_readings, "update_id", "left_anti")
        )

    def recompute_transitions(readings: DataFrame) -> TableChange:
        if not transitions.version:
            return TableChange(_detect_transitions(history.read(), settings))
        affected_slots = materialize(readings.select(*SLOT_KEYS).distinct())
        updated_transitions = _detect_transitions(
            history.split_by(affected_slots, SLOT_KEYS).matching, settings
        )
        return replace_matching_rows(
            transitions.split_by(affected_slots, SLOT_KEYS), updated_transitions
        )

    readings = Tables(spark, source).stream(
        "availability_updates", pace.files_per_batch
    )
    handlers = {history: append_new_readings, transitions: recompute_transitions}
    run_stream(filter_valid_readings(readings), output_dir, pace, handlers)
    return transitions.read()


def silent_feed_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    patience: timedelta = DAY,
) -> DataFrame:
    """Track gaps longer than ``patience`` in each lot's readings.

    The table has one row per lot and continuous activity period, including the gap that follows
    it. A batch rewrites only the gaps that were still open when its earliest reading arrived.
    """
    output_dir = output or new_shared_path(spark, "silent_feeds")
    activity_periods = StoredTable(
        spark,
        f"{output_dir}/silences",
        _ACTIVITY_PERIODS_SCHEMA,
        week_start(col("resumed_at")),
    )

    def upsert_periods(readings: DataFrame) -> TableChange:
        affected_partitions = activity_periods.partitions_since(
            readings.withColumnRenamed("received_at", "resumed_at")
        )
        existing_periods = activity_periods.read(affected_partitions)
        time_bin = time_bucket(col("received_at"), patience).alias("cell")
        new_periods = readings.groupBy("schedule_id", time_bin).agg(
            F.min("received_at").alias("heard_from"),
            F.max("received_at").alias("silent_from"),
        )
        # Use the latest arrival as the current time. Readings for unknown schedules also advance
        # it, and are stored with a null lot_id.
        latest_arrival = (
            union_by_name([new_periods, existing_periods])
            .select(F.max("silent_from"))
            .scalar()
        )
        intervals = union_by_name(
            [
                with_lot_id(new_periods, Tables(spark, source).schedules, "left"),
                existing_periods,
            ]
        )
        resumed_at = lead("heard_from").over(
            Window.partitionBy("lot_id").orderBy("heard_from")
        )
        gap = coalesce("resumed_at", latest_arrival) - col("silent_from")
        merged_periods = (
            merge_intervals(intervals, "lot_id", "heard_from", "silent_from", patience)
            .withColumn("resumed_at", resumed_at)
            .withColumn("is_silence", col("lot_id").isNotNull() & (gap > lit(patience)))
        )
        return TableChange(merged_periods, affected_partitions)

    readings = Tables(spark, source).stream(
        "availability_updates", pace.files_per_batch
    )
    run_stream(
        readings.select("schedule_id", "received_at"),
        output_dir,
        pace,
        {activity_periods: upsert_periods},
    )
    return (
        activity_periods.read()
        .filter("is_silence")
        .select("lot_id", "silent_from", "resumed_at")
    )


def _get_date_partitioning(tables: Tables, buckets: int) -> tuple[int, Column]:
    """Return the bucket count and partition column for a table of slots or lot-days."""
    return buckets or estimate_bucket_count(tables.schedules, USUAL_DATES), col(
        "avail_date"
    )


def _get_soldout_days(
    latest_readings: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    daily_extrema = aggregate_daily_extrema(
        latest_readings, tables.schedules, maxima=["changed_at"], rescan=False
    )
    return get_sold_out_days(
        daily_extrema, tables.listings, tables.listing_attrs, settings
    )


def _detect_transitions(readings: DataFrame, settings: Settings) -> DataFrame:
    flagged = readings.withColumn(
        "full", meets_utilization_threshold(settings.threshold)
    )
    return (
        with_previous(flagged, SLOT_KEYS, ["changed_at", "update_id"], "full")
        .filter(col("full") != coalesce("previous", lit(False)))
        .withColumn("transition", when(col("full"), "sold_out").otherwise("reopened"))
    )
