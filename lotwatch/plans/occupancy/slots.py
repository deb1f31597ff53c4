"""Occupancy per time slice and booking pace by lead time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lotwatch.functions.occupancy import is_time_slice, utilization
from lotwatch.operators.availability import SLOT_KEYS
from lotwatch.operators.listings import with_lot_id
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables


def slot_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the utilization of each availability row, showing occupancy by time of day."""
    return Tables(spark, source).rolling_availability.select(
        *SLOT_KEYS, "capacity", "booked", utilization().alias("utilization")
    )


def booking_pace_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    leads: Sequence[int] = (1, 3, 7, 10, 14, 21),
) -> DataFrame:
    """Return the share of each lot's final bookings reached at each lead time (in days)."""
    tables = Tables(spark, source)
    curve = aggregate_bookings_by_lead(
        tables.availability_updates, tables.schedules, settings.today, leads
    )
    return curve.withColumn("pace", try_divide("booked_at_lead", "booked_final"))


def aggregate_bookings_by_lead(
    readings: DataFrame, schedules: DataFrame, today: date, leads: Sequence[int]
) -> DataFrame:
    """Sum each lot's final bookings and bookings at each lead time, for slots before ``today``."""
    reading = struct("changed_at", "update_id", "booked")
    days_ahead = datediff("avail_date", col("changed_at").cast("date"))

    def get_booked_at_lead(lead: int) -> Column:
        return zeroifnull(F.max(when(days_ahead >= lead, reading))["booked"])

    lead_cols = {lead: f"lead_{lead}" for lead in leads}
    slots = (
        readings.filter(
            is_time_slice() & (col("booked") >= 0) & (col("avail_date") < today)
        )
        .groupBy(*SLOT_KEYS)
        .agg(
            lit(1).alias("n_slots"),
            F.max(reading)["booked"].alias("booked_final"),
            *(get_booked_at_lead(lead).alias(name) for lead, name in lead_cols.items()),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_slots", "booked_final", *lead_cols.values())
    ]
    lots = (
        with_lot_id(slots.groupBy("schedule_id").agg(*sums), schedules)
        .groupBy("lot_id")
        .agg(*sums)
    )
    booked_by_lead = map_from_arrays(lit(list(lead_cols)), array(*lead_cols.values()))
    return lots.select(
        "*", explode(booked_by_lead).alias("lead_days", "booked_at_lead")
    ).select("lot_id", "lead_days", "n_slots", "booked_at_lead", "booked_final")
