"""Distributed prefix sums and row numbering that avoid moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from lotwatch.operators.ordered import with_running_total
from lotwatch.session import materialize


def with_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, order_hash: Column, value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` per group, and the group ``total``.

    ``order_col`` must sort first by the 64-bit ``order_hash``. Hashes are uniform, so range
    partitioning needs no sampling: the leading bits split a group of any size into equal ranges,
    at least one per shuffle partition. The sums do not depend on the number of partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_range = shiftright(order_hash, 64 - n_partitions.bit_length())
    return with_running_total(df, [group_col], order_col, hash_range, value_col)


def with_position(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add each row's zero-based ``position`` when ordered by ``sort_key``, which must be unique.

    Range boundaries are sampled, so the partitions are materialized to ensure that the counting
    and numbering passes see the same ranges.
    """
    partitioned_df = df.withColumn("_order", sort_key).repartitionByRange("_order")
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    ones_df = materialized_df.withColumn("_one", lit(1))
    numbered_df = with_running_total(ones_df, [], "_order", col("_range"), "_one")
    return numbered_df.select(*df.columns, col("before").alias("position"))
