"""Validation of availability rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, least, lit, when

from lotwatch.functions.occupancy import free_spaces
from lotwatch.operators.availability import COUNT_COLUMNS, SLOT_KEYS
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, new_shared_path
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables

CLEAN, QUARANTINE = "clean", "quarantine"
_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def availability_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine and return availability rows that would distort alerts, each with a reason.

    The ``clean`` and ``quarantine`` partitions are committed atomically, and every input row goes
    to exactly one of them. Each is written in a separate pass to avoid sorting within tasks.
    """
    tables = Tables(spark, source)
    validated = with_rejection_reason(tables.rolling_availability, tables.schedules)
    is_invalid = col("reason").isNotNull()
    table = StoredTable(spark, output or new_shared_path(spark, "checked_slots"))
    table.overwrite_partitions(
        {CLEAN: validated.filter(~is_invalid), QUARANTINE: validated.filter(is_invalid)}
    )
    return table.read([QUARANTINE])


def with_rejection_reason(slots: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's first failed check, or null. Overbooking is valid.

    Rows are joined to the unknown schedule IDs rather than the known ones. Once materialized,
    their size statistics usually allow a broadcast join, which avoids shuffling ``slots``.
    """
    unknown_ids = (
        slots.select("schedule_id")
        .distinct()
        .join(schedules, "schedule_id", "left_anti")
    )
    flagged_ids = materialize(unknown_ids).withColumn("unknown", lit(True))
    columns = [*SLOT_KEYS, *COUNT_COLUMNS]
    counts_match = col("available").isin(free_spaces(), greatest(free_spaces(), lit(0)))
    reason = (
        when(greatest(*(isnull(name) for name in columns)), "missing_value")
        .when(~col("end_time").rlike(_TIME_OF_DAY_PATTERN), "bad_end_time")
        .when(least("capacity", "booked") < 0, "negative_count")
        .when(col("unknown"), "unknown_schedule")
        .when(~counts_match, "counts_disagree")
    )
    joined = salted_join(slots, flagged_ids, ["schedule_id"], "left")
    return joined.select(*columns, reason.alias("reason"))
