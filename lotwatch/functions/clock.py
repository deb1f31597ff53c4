"""Date and time arithmetic on ``timestamp_ntz`` columns.

Calculations avoid Spark's time-zone-aware timestamp type, so results do not depend on the
session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    explode,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    sequence,
    timestamp_seconds,
    trunc,
    weekday,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_gmt(local_ts: Column, zone: str) -> Column:
    """Convert local time to GMT. Times in a DST gap or overlap use the pre-transition offset."""
    return convert_timezone(lit(zone), lit("GMT"), local_ts)


def to_local(gmt_ts: Column, zone: str) -> Column:
    """Convert GMT to local time."""
    return convert_timezone(lit("GMT"), lit(zone), gmt_ts)


def hours_before(ts: Column, hours: int | Column) -> Column:
    """Subtract ``hours`` in wall-clock time, ignoring DST transitions."""
    return ts - make_dt_interval(hours=lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def to_serial_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return seconds_between(timestamp_ntz_literal(datetime.min), ts)


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    return floor(to_serial_seconds(ts) / width.total_seconds())


def gmt_to_zoned_timestamp(gmt_ts: Column) -> Column:
    """Convert a GMT ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    epoch_seconds = (gmt_ts - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return timestamp_seconds(epoch_seconds)


def week_start(ts: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(ts.cast("date"), "week")


def iso_weekday(ts: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(ts.cast("date")) + 1


def noon(day: Column) -> Column:
    """Return the timestamp for 12:00 on the given date."""
    return day.cast("timestamp_ntz") + lit(12 * HOUR)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def parse_run_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ignoring surrounding whitespace. Return null if invalid."""
    pattern = r"\A\s*((?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
