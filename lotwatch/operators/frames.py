"""General helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constants without starting a Python worker."""
    df = spark.range(0, 1, numPartitions=1)
    return df.select([value.alias(name) for name, value in columns.items()])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return create_single_row_df(
        spark, **{f.name: lit(None).cast(f.dataType) for f in schema}
    ).limit(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for n in count(1)
        if (candidate := "_" * n + name) not in existing_names
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
