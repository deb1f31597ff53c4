"""Streaming tables built from price edits: current prices, activity windows and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from lotwatch.functions.clock import time_bucket, week_start
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.intervals import merge_intervals
from lotwatch.operators.listings import get_lot_airports, with_lot_id
from lotwatch.operators.prices import (
    filter_complete_edits,
    get_current_prices,
    filter_timestamped_edits,
)
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize, new_shared_path
from lotwatch.sinks.table import BucketedTable, StoredTable, estimate_bucket_count
from lotwatch.sources.tables import Source, Tables
from lotwatch.streaming.runner import (
    AVAILABLE_NOW,
    USUAL_WEEKS,
    TableChange,
    Pace,
    replace_matching_rows,
    run_stream,
)

_PRICE_RANGE_SCHEMA = "min_price decimal(12,2), max_price decimal(12,2)"
_CURRENT_PRICES_SCHEMA = (
    "schedule_id bigint, current_price decimal(12,2), last_modified timestamp_ntz"
)
_WINDOWS_SCHEMA = f"near_id bigint, window_start timestamp_ntz, n_updates bigint, {_PRICE_RANGE_SCHEMA}"
_SESSIONS_SCHEMA = (
    "lot_id bigint, first_edit timestamp_ntz, last_edit timestamp_ntz, "
    f"n_edits bigint, {_PRICE_RANGE_SCHEMA}"
)


def current_price_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = 0,
) -> DataFrame:
    """Maintain a table of each schedule's current price. A late edit never overwrites a newer one.

    Timestamp ties resolve to the highest price. By default, ``buckets`` is estimated from the
    number of schedules.
    """
    output_dir = output or new_shared_path(spark, "current_prices")
    tables = Tables(spark, source)
    buckets = buckets or (
        estimate_bucket_count(tables.schedules) if tables.has("schedules") else 1
    )
    prices = BucketedTable(
        spark, f"{output_dir}/prices", _CURRENT_PRICES_SCHEMA, "schedule_id", buckets
    )

    def upsert_prices(edits: DataFrame) -> TableChange:
        if not prices.parts:
            return TableChange(get_current_prices(edits))
        latest_prices = materialize(get_current_prices(edits))
        split = prices.split_by(latest_prices, ["schedule_id"])
        candidates = union_by_name([latest_prices, split.matching])
        candidates = candidates.withColumnRenamed("current_price", "listing_price")
        return replace_matching_rows(split, get_current_prices(candidates))

    edits = filter_complete_edits(
        tables.stream("schedule_prices", pace.files_per_batch)
    )
    run_stream(edits, output_dir, pace, {prices: upsert_prices})
    return prices.read()


def price_activity_window_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    slide_hours: int = 4,
    slides_per_window: int = 3,
) -> DataFrame:
    """Maintain the edit count and price range per airport over sliding windows.

    Edits are pre-aggregated into one pane per slide interval. Only the per-airport aggregates are
    expanded into overlapping windows.
    """
    output_dir = output or new_shared_path(spark, "price_activity")
    windows = StoredTable(
        spark, f"{output_dir}/windows", _WINDOWS_SCHEMA, week_start(col("window_start"))
    )
    slide_duration = f"{slide_hours} hours"
    window_duration = f"{slide_hours * slides_per_window} hours"
    aggregates = _merge_aggregates("n_updates")

    def upsert_windows(edits: DataFrame) -> TableChange:
        tables = Tables(spark, source)
        airports = get_lot_airports(
            tables.listings, tables.near_me, tables.near_me_listings
        )
        pane = window("last_modified", slide_duration)["start"].alias("pane")
        per_schedule = edits.groupBy("schedule_id", pane).agg(
            *_edit_aggregates("n_updates")
        )
        increments = materialize(
            skew_join(with_lot_id(per_schedule, tables.schedules), airports, "lot_id")
            .groupBy("near_id", "pane")
            .agg(*aggregates)
        ).withColumn(
            "window_start", window("pane", window_duration, slide_duration)["start"]
        )
        affected_partitions = windows.partitions_of(increments)
        grouped = union_by_name(
            [increments, windows.read(affected_partitions)]
        ).groupBy("near_id", "window_start")
        return TableChange(grouped.agg(*aggregates), affected_partitions)

    edits = filter_timestamped_edits(
        Tables(spark, source).stream("schedule_prices", pace.files_per_batch)
    )
    run_stream(edits, output_dir, pace, {windows: upsert_windows})
    return windows.read()


def repricing_session_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    pause: timedelta = timedelta(minutes=30),
    buckets: int = 0,
) -> DataFrame:
    """Sessionize each lot's edits, ending a session at any gap longer than ``pause``.

    A late edit may extend a stored session or merge two sessions. Only the sessions of edited lots
    are recomputed.
    """
    output_dir = output or new_shared_path(spark, "repricing_sessions")
    buckets = buckets or estimate_bucket_count(
        Tables(spark, source).schedules, USUAL_WEEKS
    )
    by_week = week_start(col("last_edit"))
    sessions = BucketedTable(
        spark, f"{output_dir}/sessions", _SESSIONS_SCHEMA, "lot_id", buckets, by_week
    )

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        aggregates = _merge_aggregates("n_edits")
        return merge_intervals(
            intervals, "lot_id", "first_edit", "last_edit", pause, *aggregates
        )

    def upsert_sessions(edits: DataFrame) -> TableChange:
        time_bin = time_bucket(col("last_modified"), pause).alias("cell")
        per_schedule = edits.groupBy("schedule_id", time_bin).agg(
            F.min("last_modified").alias("first_edit"),
            F.max("last_modified").alias("last_edit"),
            *_edit_aggregates("n_edits"),
        )
        new_intervals = with_lot_id(per_schedule, Tables(spark, source).schedules)
        if not sessions.parts:
            return TableChange(merge_sessions(new_intervals))
        new_intervals = materialize(new_intervals)
        earliest_ends = new_intervals.withColumn(
            "last_edit", col("first_edit") - lit(pause)
        )
        recent_sessions = sessions.read(sessions.partitions_since(earliest_ends))
        mergeable_sessions = materialize(
            _find_mergeable_sessions(recent_sessions, new_intervals, pause)
        )
        split = sessions.split_by(mergeable_sessions, ["lot_id", "first_edit"])
        return replace_matching_rows(
            split, merge_sessions(union_by_name([new_intervals, mergeable_sessions]))
        )

    edits = filter_timestamped_edits(
        Tables(spark, source).stream("schedule_prices", pace.files_per_batch)
    )
    run_stream(edits, output_dir, pace, {sessions: upsert_sessions})
    return sessions.read()


def _find_mergeable_sessions(
    sessions: DataFrame, new_intervals: DataFrame, pause: timedelta
) -> DataFrame:
    """Return stored sessions within ``pause`` of the time range of new edits, per lot and week."""
    bounds = new_intervals.groupBy(
        col("lot_id").alias("edited_lot"), week_start(col("last_edit"))
    ).agg(
        (F.min("first_edit") - lit(pause)).alias("reach_from"),
        (F.max("last_edit") + lit(pause)).alias("reach_to"),
    )
    overlaps = (col("last_edit") >= col("reach_from")) & (
        col("first_edit") <= col("reach_to")
    )
    return sessions.join(
        bounds, (col("lot_id") == col("edited_lot")) & overlaps, "left_semi"
    )


def _edit_aggregates(count_col: str) -> list[Column]:
    return [
        count("*").alias(count_col),
        F.min("listing_price").alias("min_price"),
        F.max("listing_price").alias("max_price"),
    ]


def _merge_aggregates(count_col: str) -> list[Column]:
    return [
        F.sum(count_col).alias(count_col),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
