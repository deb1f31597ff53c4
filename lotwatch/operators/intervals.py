"""Interval joins and merges that use time buckets to keep every join an equi-join."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log2,
    sequence,
    struct,
)

from lotwatch.functions.clock import (
    DAY,
    timestamp_ntz_literal,
    to_serial_seconds,
    time_bucket,
)
from lotwatch.operators.skew import skew_join

# In ``find_overlapping_pairs``, bucket width grows by a factor of 2 ** _GRID_STEP per grid level.
_GRID_STEP = 3


def join_periods(
    df: DataFrame, time_col: str, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range join each row to the periods where ``after < time_col <= until``.

    Periods are exploded into daily buckets, so a row is only compared with those covering its day.
    """
    days = sequence(time_bucket(col("after"), DAY), time_bucket(col("until"), DAY))
    periods_by_day = periods.filter(col("after") < col("until")).withColumn(
        "_day", explode(days)
    )
    in_period = (col(time_col) > col("after")) & (col(time_col) <= col("until"))
    same_day = time_bucket(col(time_col), DAY) == col("_day")
    return df.join(periods_by_day, same_day & in_period, how).drop("_day")


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    *extra_aggs: Column
) -> DataFrame:
    """Merge intervals with the same key that overlap or are at most ``max_gap`` apart.

    ``extra_aggs`` are aggregates such as sum, min or max, each aliased to its input column.
    Intervals that start in the same bucket of width ``max_gap`` always merge, so they are
    pre-aggregated. The window then sees at most one row per bucket, even for hot keys.
    """
    aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *extra_aggs,
    ]
    buckets = intervals.groupBy(
        key, time_bucket(col(start_col), max_gap).alias("_cell")
    ).agg(*aggs)
    window = Window.partitionBy(key).orderBy("_cell")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_breaks", col(start_col) - prev_max_end > lit(max_gap))
        .withColumn("_span", count_if("_breaks").over(window))
        .groupBy(key, "_span")
        .agg(*aggs)
        .drop("_span")
    )


def find_overlapping_pairs(
    periods: DataFrame, key: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping periods per key once, as structs ``earlier`` and ``later``.

    The end is exclusive and must be null (open-ended) or after the start. Two periods overlap if
    and only if the later one starts within the earlier one. Each period is indexed at the finest
    grid level where it spans at most two buckets, and each start probes its bucket at every level
    its key uses. A period is thus compared only with starts in or near it, avoiding a full
    self-join per key.
    """
    start_seconds = to_serial_seconds(col(start_col))
    end_seconds = to_serial_seconds(
        coalesce(col(end_col), timestamp_ntz_literal(datetime.max))
    )
    grid_bits = (
        ceil(log2(end_seconds - start_seconds + 1) / _GRID_STEP) * _GRID_STEP
    ).cast("int")
    indexed = periods.select(
        key,
        struct(*periods.columns).alias("period"),
        start_seconds.alias("first"),
        end_seconds.alias("last"),
        grid_bits.alias("grid"),
    )

    def grid_bucket(seconds_col: str) -> Column:
        return call_function("shiftright", col(seconds_col), col("grid"))

    covered_buckets = indexed.select(
        key,
        "grid",
        explode(sequence(grid_bucket("first"), grid_bucket("last"))).alias("cell"),
        col("period").alias("earlier"),
    )
    grids = indexed.groupBy(key).agg(
        collect_set("grid").alias("grids"), count("*").alias("n")
    )
    start_buckets = (
        skew_join(indexed, grids.filter(col("n") > 1), key)
        .withColumn("grid", explode("grids"))
        .select(
            key,
            "grid",
            grid_bucket("first").alias("cell"),
            col("period").alias("later"),
        )
    )
    earlier, later = col("earlier"), col("later")
    is_ordered = struct(earlier[start_col], earlier[id_col]) < struct(
        later[start_col], later[id_col]
    )
    overlaps = earlier[end_col].isNull() | (later[start_col] < earlier[end_col])
    candidate_pairs = skew_join(covered_buckets, start_buckets, [key, "grid", "cell"])
    return candidate_pairs.filter(is_ordered & overlaps).select(key, "earlier", "later")
