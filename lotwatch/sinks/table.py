"""Partitioned Parquet tables that jobs own and update."""

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lotwatch.operators.frames import create_empty_df
from lotwatch.operators.skew import skew_join
from lotwatch.sinks.versions import VersionedOutput

# Partition name for null values, and for the single partition of an unpartitioned table.
NULL_PARTITION = "none"
# A partition is compacted once appends have produced this many folders.
MAX_FOLDERS_PER_PARTITION = 32
MAX_BUCKETS = 4096
_PART = "part"


class PartitionSplit(NamedTuple):
    """The rows of ``partitions``, split into those ``matching`` given keys and the ``others``."""

    matching: DataFrame
    others: DataFrame
    partitions: list[str]


class StoredTable(VersionedOutput):
    """A Parquet table with atomic partition overwrites and appends.

    Args:
        path: The table's root folder. No other options are needed to read it.
        schema: DDL schema. If omitted, the schema of the last full write is used.
        partition: Partition expression. It must have low cardinality, such as dates or buckets.
        order_by: Sort columns. Each partition is sorted across its files, in file name order.
        gather: Whether to rebalance rows by partition before writing. The shuffle is not worth
            it if there are few partitions, or if the rows are already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
        order_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        super().__init__(spark, path)
        self._declared = schema is not None
        ddl = schema or self.notes.get("schema")
        self._schema = StructType.fromDDL(ddl).toNullable() if ddl else None
        self._partition = partition
        self._order_by = order_by
        self._gather = gather

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the published rows, optionally from only the given partitions."""
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        names = (
            self.parts.keys()
            if partitions is None
            else self.parts.keys() & set(partitions)
        )
        folders = [folder for name in sorted(names) for folder in self.folders(name)]
        if not folders:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the existing partitions that rows of ``df`` map to."""
        return sorted(self._names_in(df) & self.parts.keys()) if self.parts else []

    def partitions_since(self, df: DataFrame) -> list[str]:
        """Return existing partitions from the earliest date in ``df`` onward, plus the null one."""
        earliest = (
            min(self._names_in(df), default=NULL_PARTITION)
            if self.parts
            else NULL_PARTITION
        )
        return sorted(name for name in self.parts if name >= earliest)

    def split_by(self, changed_df: DataFrame, keys: list[str]) -> PartitionSplit:
        """Read only the partitions affected by ``changed_df`` and split their rows by key match.

        Materialize ``changed_df`` first. If its size statistics are small, no shuffle is needed.
        """
        partitions = self.partitions_of(changed_df)
        existing_df = self.read(partitions)
        keys_df = changed_df.select(keys)
        splits = (
            skew_join(existing_df, keys_df, keys, how)
            for how in ("left_semi", "left_anti")
        )
        return PartitionSplit(*splits, partitions)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        if not self._declared:
            self._schema = df.schema.toNullable()
        self.write(df, replacing=self.parts)
        return self.read()

    def overwrite_partitions(self, partitions: Mapping[str, DataFrame]) -> None:
        """Atomically replace the whole table with a few named partitions.

        Each is written directly to its own folder, avoiding the per-task sort in ``overwrite``.
        """
        if not self._declared:
            self._schema = next(iter(partitions.values())).schema.toNullable()
        folder = self.fresh_folder()
        parts = {name: [f"{folder}/{_PART}={name}"] for name in partitions}
        for name, df in partitions.items():
            conformed_df = df.select(self._schema.names).to(self._schema)
            conformed_df.write.parquet(f"{self.path}/{parts[name][0]}")
        self.publish(parts, {"schema": self._schema.toDDL()})

    def write(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        notes: Mapping | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Atomically append ``df``, drop old data in partitions ``replacing`` and save ``notes``.

        ``df`` may be derived from this table. A failed write leaves the table unchanged.
        ``carried`` holds rows to retain from the replaced partitions, copied without a shuffle.
        """
        if self._schema is None:
            self._schema = df.schema.toNullable()
        df = df.select(self._schema.names).to(self._schema)
        retained = {
            name: folders
            for name, folders in self.parts.items()
            if name not in replacing
        }
        to_compact = [
            name
            for name in retained
            if len(retained[name]) >= MAX_FOLDERS_PER_PARTITION
        ]
        df = self.read(to_compact).union(df)
        parts = {
            name: folders
            for name, folders in retained.items()
            if name not in to_compact
        }
        unchanged_df = (
            carried.select(self._schema.names) if carried and replacing else None
        )
        for name, folder in self._write_files(df, unchanged_df).items():
            parts[name] = [*parts.get(name, []), folder]
        self.publish(parts, {**(notes or {}), "schema": self._schema.toDDL()})

    def drop_folders(self, to_drop: Collection[str]) -> None:
        """Remove folders, named as in ``parts``, from the manifest without rewriting any data."""
        parts = {
            name: [f for f in folders if f not in to_drop]
            for name, folders in self.parts.items()
        }
        if parts != self.parts:
            self.publish({name: folders for name, folders in parts.items() if folders})

    def _names_in(self, df: DataFrame) -> set[str]:
        values_df = df.select(lit(self._partition).alias(_PART)).distinct()
        names = values_df.select(F.col(_PART).cast("string")).collect()
        return {name or NULL_PARTITION for (name,) in names}

    def _write_files(self, df: DataFrame, carried: DataFrame | None) -> dict[str, str]:
        folder = self.fresh_folder()
        target = f"{self.path}/{folder}"
        if carried and (self._order_by or self._partition is None):
            df, carried = df.union(carried), None
        if self._partition is None:
            (df.orderBy(*self._order_by) if self._order_by else df).write.parquet(
                target
            )
            return {NULL_PARTITION: folder}
        df = df.withColumn(_PART, self._partition)
        # Both layouts write one file per small partition and spread large ones over many tasks.
        if self._order_by:
            df = df.orderBy(_PART, *self._order_by)
        elif self._gather:
            df = df.hint("rebalance", _PART)
        if carried:
            df = df.union(carried.withColumn(_PART, self._partition))
        df.write.partitionBy(_PART).parquet(target)
        return {
            _parse_partition_value(name): f"{folder}/{name}"
            for name in self.files.names(target)
            if name.startswith(f"{_PART}=")
        }


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.partition("=")[2])
    return NULL_PARTITION if value == "__HIVE_DEFAULT_PARTITION__" else value


class BucketedTable(StoredTable):
    """A table partitioned by the hash of an ID and, optionally, by a ``period`` such as a date.

    The first write fixes the bucket count, so an ID always maps to the same bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int,
        period: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._bucket = pmod(
            xxhash64(key), lit(self.notes.setdefault("buckets", buckets))
        )
        partition_cols = lit(period), self._bucket
        self._partition = concat_ws(
            "_", *(col.cast("string") for col in partition_cols)
        )

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions for the buckets in ``df``, across all periods."""
        bucket_rows = df.select(self._bucket).distinct().collect() if self.parts else []
        buckets = {str(bucket) for (bucket,) in bucket_rows}
        return sorted(name for name in self.parts if _parse_bucket(name) in buckets)

    def partitions_since(self, df: DataFrame) -> list[str]:
        """Return existing partitions for each bucket in ``df``, from its earliest period onward."""
        names = sorted(self._names_in(df), reverse=True) if self.parts else []
        earliest_by_bucket = {_parse_bucket(name): name for name in names}
        candidates = (
            name for name in self.parts if _parse_bucket(name) in earliest_by_bucket
        )
        return sorted(
            name
            for name in candidates
            if name >= earliest_by_bucket[_parse_bucket(name)]
        )


def estimate_bucket_count(ids: DataFrame, n_periods: int = 1) -> int:
    """Estimate the bucket count for a table holding ``ids`` over about ``n_periods`` periods.

    A small update scans every partition name and rewrites a few partitions. Scaling the bucket
    count with the square root of the table size limits both costs.
    """
    return min(max(math.ceil(math.sqrt(ids.count() / n_periods) / 8), 1), MAX_BUCKETS)


def _parse_bucket(partition: str) -> str:
    return partition.rpartition("_")[2]
