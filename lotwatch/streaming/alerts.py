"""Streaming price and deactivation alerts that report each change once instead of polling.

Static tables are reloaded for every micro-batch, so a long-running stream picks up new lots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct

from lotwatch.functions.clock import gmt_to_zoned_timestamp, hours_before, week_start
from lotwatch.functions.text import display_label, is_inactive
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import as_locations, get_lot_parents
from lotwatch.operators.prices import EDIT_COLUMNS, filter_timestamped_edits
from lotwatch.operators.skew import salted_join, skew_join
from lotwatch.plans.alerts.price_updates import (
    with_report_columns,
    join_schedule_details,
)
from lotwatch.session import materialize, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables
from lotwatch.streaming.runner import AVAILABLE_NOW, TableChange, Pace, run_stream

_PRICE_ALERTS_SCHEMA = (
    "schedule_id bigint, last_modified timestamp_ntz, near_id bigint, iata string, airport string, "
    "lot_id bigint, listing string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "base_price decimal(12,2), new_price decimal(12,2), updated_at timestamp_ntz"
)
_DEACTIVATION_ALERTS_SCHEMA = (
    "update_id bigint, cause string, location_id bigint, lot_id bigint, listing string, "
    "deactivated_at timestamp_ntz"
)


def price_update_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append exactly one alert per price change, even if edits arrive late or are duplicated."""
    output_dir = output or new_shared_path(spark, "price_alerts")
    alerts = _get_price_alert_table(spark, output_dir)

    def append_new_alerts(edits: DataFrame) -> TableChange:
        new_edits = _get_unreported_edits(edits, alerts)
        return TableChange(
            _build_price_alerts(new_edits, Tables(spark, source), settings)
        )

    edits = filter_timestamped_edits(
        Tables(spark, source).stream("schedule_prices", pace.files_per_batch)
    )
    run_stream(edits, output_dir, pace, {alerts: append_new_alerts})
    return alerts.read()


def price_update_stream_watermarked(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream price alerts at short trigger intervals, reading the alert table only for late edits.

    On-time edits are deduplicated in Spark's state store, which the watermark limits to one
    lookback period. Late edits take a second branch and are checked against their weekly partition
    of the alert table. Each change is therefore reported once, regardless of file arrival order.
    """
    output_dir = output or new_shared_path(spark, "price_alerts")
    alerts = _get_price_alert_table(spark, output_dir)
    last_modified = col("last_modified")

    def append_new_alerts(tagged_edits: DataFrame) -> TableChange:
        # The state store commits only if the batch is fully consumed, and a join may short-circuit.
        batch = materialize(tagged_edits)
        # Spark's watermark is never ahead of this one, so every row it drops counts as late here.
        watermark = lit(alerts.notes.get("watermark")).cast("timestamp_ntz")
        is_late = (last_modified <= watermark).eqNullSafe(True)
        on_time_edits = batch.filter(col("first_seen") & ~is_late).select(*EDIT_COLUMNS)
        late_edits = _get_unreported_edits(
            batch.filter(~col("first_seen") & is_late).select(*EDIT_COLUMNS), alerts
        )
        next_watermark = greatest(
            watermark, hours_before(F.max(last_modified), settings.price_lookback_hours)
        )
        return TableChange(
            _build_price_alerts(
                on_time_edits.union(late_edits), Tables(spark, source), settings
            ),
            notes={"watermark": batch.select(next_watermark.cast("string")).first()[0]},
        )

    edits = filter_timestamped_edits(
        Tables(spark, source).stream("schedule_prices", pace.files_per_batch)
    )
    deduplicated_edits = (
        edits.withColumn("event_time", gmt_to_zoned_timestamp(last_modified))
        .withWatermark("event_time", f"{settings.price_lookback_hours} hours")
        # Streaming deduplication has no partial aggregation, so deduplicate per partition first.
        .withColumn("split", spark_partition_id())
        .dropDuplicatesWithinWatermark([*EDIT_COLUMNS, "split"])
        .dropDuplicatesWithinWatermark(EDIT_COLUMNS)
        .select(*EDIT_COLUMNS, lit(True).alias("first_seen"))
    )
    combined_stream = deduplicated_edits.union(
        edits.withColumn("first_seen", lit(False))
    )
    run_stream(combined_stream, output_dir, pace, {alerts: append_new_alerts})
    return alerts.read()


def deactivation_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert for each lot deactivated by a listing update, even if it is soon reverted."""
    output_dir = output or new_shared_path(spark, "deactivation_alerts")
    by_week = week_start(col("deactivated_at"))
    alerts = StoredTable(
        spark, f"{output_dir}/alerts", _DEACTIVATION_ALERTS_SCHEMA, by_week
    )

    def append_new_alerts(deactivations: DataFrame) -> TableChange:
        reported_ids = (
            alerts.read(alerts.partitions_of(deactivations))
            .select("update_id")
            .distinct()
        )
        new_deactivations = deactivations.distinct().join(
            reported_ids, "update_id", "left_anti"
        )
        return TableChange(
            _get_closed_lots(new_deactivations, Tables(spark, source).listings)
        )

    deactivations = (
        Tables(spark, source)
        .stream("listing_updates", pace.files_per_batch)
        .filter(is_inactive("status") & (col("service_id") == settings.service_id))
        .withColumnRenamed("last_modified", "deactivated_at")
        .select(
            "update_id",
            "listing_id",
            "parent_listing_id",
            "listing_name",
            "deactivated_at",
        )
    )
    run_stream(deactivations, output_dir, pace, {alerts: append_new_alerts})
    return alerts.read()


def _get_price_alert_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output_dir}/alerts",
        _PRICE_ALERTS_SCHEMA,
        week_start(col("last_modified")),
    )


def _build_price_alerts(
    edits: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build alerts for new, deduplicated ``edits``, looking up details once per schedule."""
    new_edits = materialize(edits)
    schedule_details = join_schedule_details(
        new_edits.select("schedule_id").distinct(), tables, keep_repeats=False
    )
    return with_report_columns(
        salted_join(new_edits, materialize(schedule_details), ["schedule_id"]),
        settings.zone,
    )


def _get_unreported_edits(edits: DataFrame, alerts: StoredTable) -> DataFrame:
    """Return distinct edits that have no alert yet. Struct join keys let null prices match."""
    if not alerts.parts:
        return edits.distinct()
    distinct_edits = materialize(edits.distinct())
    schedule_ids = distinct_edits.select("schedule_id").distinct()
    existing_alerts = alerts.read(alerts.partitions_of(distinct_edits)).join(
        schedule_ids, "schedule_id", "left_semi"
    )
    reported_edits = existing_alerts.withColumnRenamed("new_price", "listing_price")
    reported_keys = reported_edits.select(struct(*EDIT_COLUMNS).alias("reported"))
    return distinct_edits.join(
        reported_keys, struct(*EDIT_COLUMNS) == col("reported"), "left_anti"
    )


def _get_closed_lots(deactivations: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each deactivated listing's child lots, plus the listing if its location is active."""
    location_updates = deactivations.withColumnsRenamed(
        {"listing_id": "location_id", "listing_name": "listing"}
    )
    child_lots = skew_join(location_updates, get_lot_parents(listings), "location_id")
    lot_updates = deactivations.withColumnsRenamed(
        {"listing_id": "lot_id", "parent_listing_id": "location_id"}
    )
    active_locations = as_locations(listings).filter(~is_inactive("location_status"))
    deactivated_lots = skew_join(
        lot_updates, active_locations, "location_id"
    ).withColumn("listing", display_label("location_name", "listing_name"))
    lots_by_cause = {"location": child_lots, "lot": deactivated_lots}
    return union_by_name(
        df.withColumn("cause", lit(cause)) for cause, df in lots_by_cause.items()
    )
