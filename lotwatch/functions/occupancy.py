"""Column expressions for lot occupancy metrics.

Functions without column arguments use the standard availability column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

# Sentinel end time for rows that cover the whole day rather than a time slice.
ALL_DAY = "23:59:00"


def is_time_slice() -> Column:
    """Check whether a row is a dated time slice. Only these rows count toward occupancy."""
    return col("avail_date").isNotNull() & (col("end_time") != ALL_DAY)


def has_valid_counts() -> Column:
    """Check that capacity is greater than one and the booking count is non-negative."""
    return (col("capacity") > 1) & (col("booked") >= 0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def utilization(booked: str = "booked", capacity: str = "capacity") -> Column:
    """Return the percentage of spaces booked: 100 if overbooked, 0 if undefined."""
    booked_col = col(booked)
    capacity_col = col(capacity)
    divisor = when(capacity_col.isNotNull(), greatest(capacity_col, booked_col))
    return coalesce(percent(booked_col, divisor), lit(0.0))


def meets_utilization_threshold(
    threshold: int, booked: str = "booked", capacity: str = "capacity"
) -> Column:
    """Check whether bookings reach ``threshold`` percent of capacity, using exact integer math."""
    return col(booked).cast("bigint") * 100 >= col(capacity).cast("bigint") * threshold


def occupied_spaces() -> Column:
    """Return the booking count, capped at capacity."""
    return least("booked", "capacity")


def free_spaces(booked: str = "booked") -> Column:
    """Return capacity minus bookings, which is negative when overbooked."""
    return col("capacity").cast("bigint") - col(booked)
