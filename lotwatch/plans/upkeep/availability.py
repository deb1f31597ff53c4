"""Availability table maintenance: upserting readings and archiving past dates.

The tables are partitioned by date or week, and a change rewrites only the affected partitions.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lotwatch.functions.clock import week_start
from lotwatch.functions.occupancy import is_time_slice
from lotwatch.operators.availability import (
    LOT_DAY_KEYS,
    SLOT_KEYS,
    aggregate_daily_extrema,
    get_latest_readings,
    filter_readings_after_snapshot,
    recompute_lot_days,
    get_affected_lot_days,
)
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, materialize_and_count, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import NULL_PARTITION, StoredTable
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Source, Tables

_SLOTS_SCHEMA = SCHEMAS["rolling_availability"]
_READINGS_SCHEMA = f"{_SLOTS_SCHEMA}, changed_at timestamp_ntz, update_id bigint"


def availability_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the readings since the snapshot into a stored availability table, and return it.

    The first call initializes the table from the snapshot. ``changed_at`` is null for rows that no
    reading has updated.
    """
    tables = Tables(spark, source)
    path = output or new_shared_path(spark, "availability")
    table = StoredTable(
        spark, path, _READINGS_SCHEMA, week_start(col("avail_date")), gather=False
    )
    settings = _pin_snapshot_time(table, settings)
    if not table.version:
        initial_metadata = {"changed_at": lit(None), "update_id": lit(None)}
        table.write(tables.rolling_availability.withColumns(initial_metadata))
    readings = filter_readings_after_snapshot(tables.availability_updates, settings)
    affected_weeks = table.partitions_of(readings)
    existing = table.read(affected_weeks)
    # Include previously merged readings so a late-arriving one cannot overwrite a newer one.
    applied_readings = existing.filter(col("update_id").isNotNull())
    latest_readings = materialize(
        get_latest_readings(union_by_name([readings, applied_readings]))
    )
    table.write(
        union_by_name(
            [
                salted_join(existing, latest_readings, SLOT_KEYS, "left_anti"),
                latest_readings,
            ]
        ),
        replacing=affected_weeks,
    )
    return table.read().drop("update_id")


def envelope_incremental_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored extrema of lot-days affected by new readings, and return the full table.

    The first call stores the snapshot's daily extrema. Applied readings are also stored, so later
    calls can take either the full feed or an increment, and recompute only what changed.
    """
    tables = Tables(spark, source)
    slots = tables.rolling_availability
    schedules = tables.schedules
    folder = output or new_shared_path(spark, "envelope")
    week_partition = week_start(col("avail_date"))
    extrema_table = StoredTable(spark, f"{folder}/envelope", partition=week_partition)
    readings_table = StoredTable(
        spark, f"{folder}/readings", _READINGS_SCHEMA, week_partition
    )
    settings = _pin_snapshot_time(extrema_table, settings)
    if not extrema_table.version:
        extrema_table.write(
            aggregate_daily_extrema(slots, schedules).withColumn(
                "refreshed", lit(False)
            )
        )

    readings = filter_readings_after_snapshot(
        tables.availability_updates, settings
    ).filter(is_time_slice())
    applied_readings = readings_table.read(readings_table.partitions_of(readings))
    latest_readings = get_latest_readings(union_by_name([readings, applied_readings]))
    new_readings, n_new = materialize_and_count(
        latest_readings.join(applied_readings, "update_id", "left_anti")
    )
    if n_new:
        # The earliest affected date is pushed down to the scan, which skips all earlier dates.
        recent_slots = slots.filter(
            col("avail_date") >= new_readings.select(F.min("avail_date")).scalar()
        )
        affected_days = get_affected_lot_days(new_readings, schedules)
        recomputed = recompute_lot_days(
            recent_slots,
            get_latest_readings(union_by_name([new_readings, applied_readings])),
            affected_days,
            schedules,
        )
        affected_weeks = extrema_table.partitions_of(new_readings)
        unchanged = extrema_table.read(affected_weeks).join(
            affected_days, LOT_DAY_KEYS, "left_anti"
        )
        extrema_table.write(
            union_by_name([unchanged, recomputed.withColumn("refreshed", lit(True))]),
            affected_weeks,
        )
        readings_table.write(new_readings)
    return extrema_table.read()


def _pin_snapshot_time(table: StoredTable, settings: Settings) -> Settings:
    """Pin ``now`` to the time of the snapshot that initialized ``table``, for all later merges."""
    snapshot_time = table.notes.setdefault("snapshot_time", settings.now.isoformat())
    return replace(settings, now=datetime.fromisoformat(snapshot_time))


class AvailabilityWindow:
    """A live availability table and its archive, both partitioned by date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        date_partition = col("avail_date")
        self.live = StoredTable(spark, f"{folder}/live", _SLOTS_SCHEMA, date_partition)
        self.archive = StoredTable(
            spark, f"{folder}/archive", _SLOTS_SCHEMA, date_partition, gather=False
        )

    def roll(self, today: date) -> None:
        """Move all rows dated before ``today`` to the archive. Rows with a null date stay live.

        The archive records the source folders in the same commit as the rows. If a roll fails
        after that commit, the next one completes it without archiving the rows twice.
        """
        self._release_archived()
        past_dates = [
            day
            for day in self.live.parts.keys() - {NULL_PARTITION}
            if day < today.isoformat()
        ]
        if past_dates:
            source_folders = {day: self.live.parts[day] for day in past_dates}
            self.archive.write(
                self.live.read(past_dates), notes={"taken_from": source_folders}
            )
            self._release_archived()

    def _release_archived(self) -> None:
        source_folders = self.archive.notes.get("taken_from", {})
        self.live.drop_folders(
            {folder for folders in source_folders.values() for folder in folders}
        )


def availability_archive(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Archive rows dated before today, and return counts per date for the live table and archive.

    The first call initializes the live table from the source.
    """
    window = AvailabilityWindow(
        spark, output or new_shared_path(spark, "availability_window")
    )
    if not window.live.version:
        window.live.write(Tables(spark, source).rolling_availability)
    window.roll(settings.today)
    stores = {"live": window.live, "archive": window.archive}
    return (
        union_by_name(
            table.read().withColumn("store", lit(name))
            for name, table in stores.items()
        )
        .groupBy("store", "avail_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("schedule_id").alias("n_schedules"),
            F.sum("booked").alias("total_booked"),
        )
    )
