"""Shuffles whose partition count scales with the input size.

Adaptive query execution sizes partitions by compressed bytes and cannot predict fan-out after a
shuffle. IDs, dates and counts take many times their on-disk size in a hash table or sort buffer, so
steps that hold nearly all their rows in memory set their partition count explicitly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from lotwatch.operators.frames import unique_column_name

# Session config key for the target on-disk input size per task, in bytes.
TASK_BYTES_KEY = "spark.lotwatch.storedBytesPerTask"
_TASK_BYTES = 8 * 2**20
# Adjacent rows compress well, so they are kept together in blocks of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 10
# When the partition count exceeds this setting, each map task buffers all of its shuffle output.
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"
# Partitions up to this multiple of the target size use less memory than a buffered input split.
_MAX_FILL_FACTOR = 4


def estimate_num_partitions(df: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate a partition count from the size of the source tables of ``df``, times ``fan_out``.

    Returns None, deferring to Spark, if one task per core is enough or the size is unknown.
    """
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    input_bytes = sum(size for size in sizes if size < unknown_size)
    n_tasks = math.ceil(
        input_bytes * fan_out / int(spark.conf.get(TASK_BYTES_KEY, str(_TASK_BYTES)))
    )
    return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_keys(df: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, if set, ahead of a step on those keys."""
    return df.repartition(n_tasks, *keys) if n_tasks else df


def shuffle_hash_join(
    df: DataFrame, lookup: DataFrame, n_tasks: int | None, join_key: str
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, as a shuffle hash join if ``n_tasks`` is set.

    ``lookup`` is the build side, so ``df`` is streamed without a sort. Fewer, larger partitions are
    used when staying within the bypass merge threshold avoids map-side buffering.
    """
    if not n_tasks:
        return df.join(lookup, join_key)
    n_tasks = max(n_tasks, estimate_num_partitions(lookup) or 0)
    bypass_threshold = int(
        df.sparkSession.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD_KEY, "200")
    )
    if n_tasks <= bypass_threshold * _MAX_FILL_FACTOR:
        n_tasks = min(n_tasks, bypass_threshold)
    left, right = (
        repartition_by_keys(side, n_tasks, join_key) for side in (df, lookup)
    )
    return left.join(right.hint("shuffle_hash"), join_key)


def sort_within_partitions(df: DataFrame, column: str) -> DataFrame:
    """Sort each partition by ``column``. ``df`` must come directly from a scan.

    A large table is range-partitioned first, so no task sorts a whole input split. Frequent values
    are split by row position, which is deterministic when a scan is retried.
    """
    if n_tasks := estimate_num_partitions(df):
        block_col = unique_column_name(df, "block")
        position = monotonically_increasing_id()
        with_blocks = df.withColumn(block_col, shiftright(position, _BLOCK_BITS))
        df = with_blocks.repartitionByRange(n_tasks, column, block_col).drop(block_col)
    return df.sortWithinPartitions(column)
