"""Skew-resistant window operators for ordered data.

A plain window sorts all rows of a key in a single task, however many there are. These operators
split each key's rows into blocks along the sort order, process the blocks in parallel, and combine
only one or two rows per block to propagate state across block boundaries.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from lotwatch.functions.clock import HOUR, timestamp_ntz_literal, time_bucket
from lotwatch.operators.frames import union_by_name

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
# Rows with the same timestamp are split into ranges of 2 ** _TIE_BITS tie-breaker IDs.
_TIE_BITS = 16


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each key (null for the first row).

    ``order`` is a timestamp column, followed by a tie-breaker ID if timestamps repeat within a key.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    levels = _block_levels(order, block)
    is_block_start = col("_opens")
    is_block_end = col("_closes")
    typed_null = when(lit(False), col(value))
    rows = rows.withColumns(
        {
            "previous": typed_null,
            "_block": levels[0],
            "_opens": lit(True),
            "_closes": lit(True),
        }
    )
    updates = {
        "previous": when(is_block_start, lag(value).over(window)).otherwise(
            col("previous")
        ),
        "_opens": is_block_start & lag(order[0]).over(window).isNull(),
        "_closes": is_block_end & lead(order[0]).over(window).isNull(),
    }
    for level in levels:
        # Promote each block's first and last rows to the next coarser level, where they are adjacent.
        block_id = when(is_block_start | is_block_end, level).otherwise(col("_block"))
        rows = rows.withColumn("_block", block_id).withColumns(updates)
    return rows.drop("_block", "_opens", "_closes")


def value_periods(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: timedelta = HOUR,
) -> DataFrame:
    """Collapse each run of a key's rows with the same ``value`` (null-safe) into its first row.

    See ``with_previous`` for ``order``. Adds ``n_rows`` (run length), ``valid_to`` (start of the
    next run, null for the last), ``is_first`` and the ``previous`` value.
    """
    levels = _block_levels(order, block)
    runs = rows.withColumns(
        {
            "_block": levels[0],
            "_before": when(lit(False), struct(value)),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "n_rows": lit(1).cast("bigint"),
        }
    )
    is_interior = col("_before").isNotNull() & col("valid_to").isNotNull()
    for level in levels:
        # Only a block's first and last runs can cross its boundary, so promote them to the next level.
        promoted = runs.withColumn(
            "_block", when(is_interior, col("_block")).otherwise(level)
        )
        runs = _merge_adjacent_runs(promoted, keys, order, value)
    return runs.withColumns(
        {"is_first": col("_before").isNull(), "previous": col("_before")[value]}
    ).drop("_block", "_before")


def _block_levels(order: Sequence[str], block: timedelta) -> list[Column]:
    """Return block IDs from finest to coarsest: ID range per timestamp, time bucket, whole key."""
    time_col, *id_cols = order
    levels = [time_bucket(col(time_col), block)]
    levels += [
        struct(time_col, shiftright(name, _TIE_BITS).alias("ids"))
        for name in id_cols[:1]
    ]
    return [
        struct(
            *(
                when(lit(n < depth), bucket).alias(f"c{n}")
                for n, bucket in enumerate(levels)
            )
        )
        for depth in range(len(levels), -1, -1)
    ]


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Merge adjacent runs with the same value within each block.

    Each run records its start as a row offset and a timestamp. A merged run extends from its own
    start to the start of the next remaining run, or to the end of the block.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = window.rowsBetween(_FIRST, 0)
    full_window = window.rowsBetween(_FIRST, _LAST)
    boundary_cols = {
        "_before": coalesce("_before", lag(struct(value)).over(window)),
        "_start": struct(
            (F.sum("n_rows").over(running_window) - col("n_rows")).alias("rows"),
            coalesce(lag("valid_to").over(window), order[0]).alias("time"),
        ),
        "_block_end": struct(
            F.sum("n_rows").over(full_window).alias("rows"),
            last("valid_to").over(full_window).alias("time"),
        ),
    }
    run_end = coalesce(lead("_start").over(window), "_block_end")
    return (
        runs.withColumns(boundary_cols)
        .filter(col("_before").isNull() | ~col("_before")[value].eqNullSafe(col(value)))
        .withColumns(
            {
                "n_rows": run_end["rows"] - col("_start.rows"),
                "valid_to": run_end["time"],
            }
        )
        .drop("_start", "_block_end")
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column, amount_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``amount_col`` over the key's preceding rows, and the key's ``total``.

    Rows are ordered by ``block``, then ``order``. Keys and blocks must not be null.
    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    with_blocks = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(F.sum(amount_col).alias("_sum"))
        .select(
            *block_keys,
            (F.sum("_sum").over(key_window.rowsBetween(_FIRST, 0)) - col("_sum")).alias(
                "before"
            ),
            F.sum("_sum").over(key_window.rowsBetween(_FIRST, _LAST)).alias("total"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order).rowsBetween(_FIRST, 0)
    preceding_sum = (
        col("before") + F.sum(amount_col).over(block_window) - col(amount_col)
    )
    return (
        with_blocks.join(offsets, block_keys)
        .withColumn("before", preceding_sum)
        .drop("_block")
    )


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    fact_order: Sequence[str],
    forward: bool = False,
    block: timedelta = HOUR,
) -> DataFrame:
    """Join each event to the nearest fact with the same key, with nulls if there is no match.

    Matches the latest fact at or before the event or, with ``forward``, the earliest strictly after
    it. ``fact_order`` is the facts' timestamp column followed by tie-breakers (highest value wins).
    Timestamps must not be null. No intermediate step pairs an event with more than one fact.
    """
    sign = -1 if forward else 1

    def with_position(rows: DataFrame, time_col: str) -> DataFrame:
        position = (col(time_col) - timestamp_ntz_literal(datetime.min)) * sign
        return rows.withColumns(
            {"_at": position, "_block": time_bucket(col(time_col), block) * sign}
        )

    fact_cols = [
        *fact_order,
        *(c for c in facts.columns if c not in (*keys, *fact_order)),
    ]
    deduped_facts = (
        with_position(facts, fact_order[0])
        .groupBy(*keys, "_block", "_at")
        .agg(F.max(struct("_at", *fact_cols)).alias("_fact"))
        .withColumn("_event", lit(False))
    )
    timeline = union_by_name(
        [
            with_position(events, event_time_col).withColumn("_event", lit(True)),
            deduped_facts,
        ]
    )
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(_FIRST, -1)
    )
    carryover_facts = (
        timeline.groupBy(*keys, "_block")
        .agg(F.max("_fact").alias("_fact"), bool_or("_event").alias("_needed"))
        .withColumn("_fact", last("_fact", ignorenulls=True).over(preceding_blocks))
        .filter(col("_needed") & col("_fact").isNotNull())
        .drop("_needed")
    )
    # A fact carried over from an earlier block has a null position, so it sorts first in its block.
    tie_breaker = desc("_event") if forward else asc("_event")
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_at", tie_breaker)
        .rowsBetween(_FIRST, 0)
    )
    return (
        union_by_name([timeline, carryover_facts])
        .withColumn("_fact", last("_fact", ignorenulls=True).over(running_window))
        .filter("_event")
        .select(
            *events.columns, *(col("_fact")[name].alias(name) for name in fact_cols)
        )
    )
