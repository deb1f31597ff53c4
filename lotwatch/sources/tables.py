"""Read and write the marketplace's source tables as DataFrames."""

import os
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.files import FileSystem
from lotwatch.functions.clock import week_start
from lotwatch.operators.sizing import sort_within_partitions
from lotwatch.session import run_concurrently
from lotwatch.sources.schemas import SCHEMAS, get_column_types

Source = str | os.PathLike | Mapping[str, DataFrame]

# An optional partition column of ``schedule_prices``: the Monday on or before ``last_modified``.
# Spark's Parquet reader cannot skip row groups on a timestamp_ntz filter, so without this column a
# report on the last few hours has to scan the whole history.
EDIT_WEEK = "modified_week"


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has the wrong type."""


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=SCHEMAS[name])


class Tables:
    """Lazily loads the tables of a source.

    A source is a folder with one ``<table>.parquet`` file or folder per table, or a mapping from
    table name to DataFrame for tables stored elsewhere, such as in a catalog.
    """

    listings = _table_property("listings")
    listing_prices = _table_property("listing_prices")
    schedules = _table_property("schedules")
    schedule_prices = _table_property("schedule_prices")
    rolling_availability = _table_property("rolling_availability")
    listing_attrs = _table_property("listing_attrs")
    near_me = _table_property("near_me")
    near_me_listings = _table_property("near_me_listings")
    run_state = _table_property("run_state")
    listing_updates = _table_property("listing_updates")
    availability_updates = _table_property("availability_updates")
    report_attachments = _table_property("report_attachments")

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        is_mapping = isinstance(source, Mapping)
        self._folder = None if is_mapping else os.fspath(source).rstrip("/")
        self._opened = dict(source) if is_mapping else {}

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared columns."""
        return _declared(self._open(name), name)

    def price_edits_after(self, cutoff: Column) -> DataFrame:
        """Read ``schedule_prices`` modified after a constant cutoff, pruning partitions if any."""
        edits_df = self._open("schedule_prices").filter(col("last_modified") > cutoff)
        if EDIT_WEEK in edits_df.columns:
            edits_df = edits_df.filter(col(EDIT_WEEK) >= week_start(cutoff))
        return _declared(edits_df, "schedule_prices")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new files, or return its supplied streaming DataFrame."""
        if self._folder is None:
            return self.read(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        path = self._path(name)
        # By default Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if FileSystem(self.spark, path).is_file(path):
            # A file stream requires a folder or a glob, so match a single file with a glob.
            path = f"{self._folder}/{{{name}.parquet}}"
        return _declared(reader.parquet(path), name)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source."""
        if self._folder is None:
            return name in self._opened
        return FileSystem(self.spark, self._folder).exists(self._path(name))

    def verify(self, names: Iterable[str]) -> None:
        """Raise ``SchemaMismatchError`` unless the tables have all declared columns and types.

        Without this check Spark reads a missing column as nulls, resulting in an empty report.
        """
        errors_per_table = run_concurrently(self.spark, self._faults, names)
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise SchemaMismatchError("; ".join(errors))

    def _faults(self, name: str) -> list[str]:
        is_mapping = self._folder is None
        df = (
            self._open(name)
            if is_mapping
            else self.spark.read.parquet(self._path(name))
        )
        actual_types = dict(df.dtypes)
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in get_column_types(name).items()
            if actual_types.get(column) != expected_type
        ]

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(f"the source has no table {name!r}")
        return f"{self._folder}/{name}.parquet"


def write_source_table(
    df: DataFrame,
    folder: str,
    name: str,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a table to a new source folder in a layout optimized for reports, and read it back.

    ``observe`` is applied after any shuffle, so sampling and retries do not double-count rows.
    """
    if name == "schedule_prices":
        with_week_df = df.withColumn(EDIT_WEEK, week_start(col("last_modified")))
        writer = observe(with_week_df.hint("rebalance", EDIT_WEEK)).write.partitionBy(
            EDIT_WEEK
        )
    elif name == "rolling_availability":
        # Sort by date so that readers can skip the row groups and pages of past dates.
        writer = observe(sort_within_partitions(df, "avail_date")).write
    else:
        writer = observe(df).write
    writer.parquet(f"{folder}/{name}.parquet")
    return Tables(df.sparkSession, folder).read(name)


def _declared(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in schema order, since partitioning adds and reorders columns."""
    columns = list(get_column_types(name))
    return df if df.columns == columns else df.select(columns)
