"""Skew handling for joins and sorts where one key accounts for much of a table.

Adaptive query execution (AQE) splits skewed partitions when the plan allows it, which ``skew_join``
ensures. However, AQE detects skew by compressed size, so it misses hot keys caused by duplicate
rows. Most jobs drop or count duplicates first. Jobs that must preserve them, or that join a full
history row by row, use ``salted_join`` or ``add_row_tag``.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lotwatch.operators.frames import (
    create_single_row_df,
    union_by_name,
    unique_column_name,
)
from lotwatch.operators.sizing import repartition_by_keys, estimate_num_partitions

# Keys that account for at least this fraction of the rows are salted.
HOT_KEY_THRESHOLD = 0.01
# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``left`` or, for an inner join, on either side.

    AQE splits a skewed partition only if the join reads directly from two shuffles and nothing
    downstream relies on its partitioning. An adjacent join or aggregation on the same key prevents
    this, leaving the hot key in a single task. Adding a hash of the key to the join keys gives the
    join its own partitioning, while filters on the key are still pushed down to both sides. A side
    that turns out to be small at runtime is still broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    left, right = (df.withColumn("_key_hash", F.hash(keys[0])) for df in (left, right))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a large table to a ``lookup`` with few rows per key, salting hot keys.

    Unless one side can be broadcast, hot keys are detected with a sketch. Their rows are spread
    across all shuffle partitions, and only their lookup rows are replicated for each salt value.
    ``rows`` must come directly from a scan so that salts are deterministic across task retries.
    """
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, keys, how)
    is_hot = is_hot_key(rows, keys)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(is_hot, n_partitions).otherwise(1)
    salt_col = unique_column_name(rows, "salt")
    salted_rows = rows.withColumn(
        salt_col, pmod(_row_position_hash(), n_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def add_row_tag(df: DataFrame, tag_col: str) -> DataFrame:
    """Add an incompressible ``tag_col`` that distinguishes rows read directly from a scan.

    Using the tag as the last sort key keeps it from being pruned from upstream joins, so AQE sees
    the true size of duplicate rows. It also lets the sort split duplicates across partitions.
    """
    return df.withColumn(tag_col, _row_position_hash())


def count_row_occurrences(df: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Return each distinct row of a stored table with its ``count``.

    When most rows are unique, map-side aggregation just buffers an entire input split in memory.
    Large tables are therefore shuffled first, except for rows frequent enough to overload a task.
    Detecting those requires a scan, unless ``seen`` holds metrics that ``observe_keys`` collected
    over all columns when the table was written.
    """
    columns, subsets = df.columns, [df]
    if n_partitions := estimate_num_partitions(df):
        is_hot = is_hot_key(df, columns, seen)
        subsets = [
            repartition_by_keys(df.filter(~is_hot), n_partitions, *columns),
            df.filter(is_hot),
        ]
    return union_by_name(subset.groupBy(*columns).count() for subset in subsets)


def observe_keys(rows: DataFrame, keys: list[str], seen: Observation) -> DataFrame:
    """Collect ``n_rows`` and a key sketch for ``is_hot_key`` during the next action on ``rows``."""
    max_tracked, top_k = map(lit, _sketch_sizes(HOT_KEY_THRESHOLD))
    frequent_keys = call_function("approx_top_k", xxhash64(*keys), top_k, max_tracked)
    return rows.observe(
        seen, frequent_keys.alias("frequent"), count("*").alias("n_rows")
    )


def is_hot_key(
    rows: DataFrame, keys: list[str], seen: Observation | None = None
) -> Column:
    """Return a hot-key predicate, using the observation ``seen`` or one scan of ``rows``."""
    key_hash = xxhash64(*keys)
    return key_hash.isin(
        [
            row.value
            for row in find_frequent_values(
                rows, key_hash, HOT_KEY_THRESHOLD, seen
            ).collect()
        ]
    )


def find_frequent_values(
    rows: DataFrame, value: Column, share: float, seen: Observation | None = None
) -> DataFrame:
    """Return each ``value`` in over ``share`` of the rows, with ``approx_rows`` and ``n_rows``.

    This takes one scan and shuffles only frequent-items sketches. A sketch tracking ``k`` values
    has an error of at most ``2.625 / k`` of the row count. The sketch is sized for an error below
    a quarter of ``share`` and results are filtered at three quarters of it, so no value below half
    of ``share`` is reported. If ``seen`` holds a sketch from an earlier action, no scan is needed.
    """
    frequencies = (
        _get_observed_frequencies(rows, seen)
        if seen
        else _scanned_tally(rows, value, share)
    )
    value_counts = frequencies.select(
        inline("frequent").alias("value", "approx_rows"), "n_rows"
    )
    return value_counts.filter(col("approx_rows") >= col("n_rows") * (0.75 * share))


def _get_observed_frequencies(rows: DataFrame, seen: Observation) -> DataFrame:
    item_counts = (struct(*map(lit, pair)) for pair in seen.get["frequent"])
    frequent_items = array(*item_counts).cast(
        "array<struct<item: bigint, count: bigint>>"
    )
    return create_single_row_df(
        rows.sparkSession, frequent=frequent_items, n_rows=lit(seen.get["n_rows"])
    )


def _scanned_tally(rows: DataFrame, value: Column, share: float) -> DataFrame:
    max_tracked, top_k = _sketch_sizes(share)
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        rows.select(
            value.alias("value"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("n_rows"),
        )
        # Unlike a global aggregate, grouping by a constant yields no sketch for empty input.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {top_k})").alias("frequent"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def _sketch_sizes(share: float) -> tuple[int, int]:
    """Return the number of values a sketch for ``share`` tracks and the number it reports."""
    return math.ceil(12 / share), math.ceil(2 / share)


def _row_position_hash() -> Column:
    """Hash the row position. A retried scan reads in the same order, so the hash is stable."""
    return xxhash64(monotonically_increasing_id())
