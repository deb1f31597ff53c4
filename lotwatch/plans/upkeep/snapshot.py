"""Load the source tables into a validated snapshot managed by the library."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, lit, when, zeroifnull

from lotwatch.operators.frames import union_by_name
from lotwatch.operators.skew import count_row_occurrences, observe_keys
from lotwatch.session import run_concurrently, new_shared_path
from lotwatch.sinks.versions import StoredFolder
from lotwatch.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from lotwatch.sources.tables import Source, Tables, write_source_table

# Rows with a null in any of these columns are excluded from every report.
REQUIRED_COLUMNS = {
    "listings": ["listing_id"],
    "listing_prices": ["listing_id"],
    "schedules": ["schedule_id", "listing_id"],
    "schedule_prices": ["schedule_id", "last_modified"],
    "rolling_availability": ["schedule_id", "avail_date", "end_time"],
    "listing_attrs": ["listing_id", "service_key_id"],
    "near_me": ["listing_id", "near_id"],
    "near_me_listings": ["near_id"],
}


def source_snapshot_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate and store the eight source tables, and return reconciliation counts for each.

    Each load fully replaces the previous one. Run reports on the folder at
    ``StoredFolder(spark, output).current``, and use ``read_rejected_rows`` to inspect rejects.
    """
    tables = Tables(spark, source)
    tables.verify(SNAPSHOT_TABLES)
    snapshot = StoredFolder(spark, output or new_shared_path(spark, "snapshot"))
    with snapshot.replacing() as folder:
        summaries = run_concurrently(
            spark,
            lambda table_name: _load_table(tables, table_name, folder),
            SNAPSHOT_TABLES,
        )
    return union_by_name(summaries)


def read_rejected_rows(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table's rejected rows from the load in ``folder``, each with its ``null_column``."""
    reader = spark.read.schema(f"{SCHEMAS[table_name]}, null_column string")
    return reader.parquet(_rejects_path(folder, table_name))


def _load_table(tables: Tables, table_name: str, folder: str) -> DataFrame:
    df = tables.read(table_name)
    required_cols = REQUIRED_COLUMNS[table_name]
    is_valid = expr(" AND ".join(f"{column} IS NOT NULL" for column in required_cols))
    null_column = coalesce(*(when(isnull(column), column) for column in required_cols))
    # Every input row goes to exactly one of the two writes and is counted by its observation.
    valid_observation = Observation()
    rejected_observation = Observation()
    observe = partial(observe_keys, keys=df.columns, seen=valid_observation)
    loaded = write_source_table(df.filter(is_valid), folder, table_name, observe)
    rejected = df.filter(~is_valid).withColumn("null_column", null_column)
    rejected = rejected.observe(rejected_observation, count("*").alias("n_rows"))
    rejected.write.parquet(_rejects_path(folder, table_name))
    n_read = valid_observation.get["n_rows"] + rejected_observation.get["n_rows"]
    occurrence_counts = count_row_occurrences(loaded, valid_observation).select("count")
    return _build_load_summary(
        table_name,
        n_read,
        occurrence_counts,
        read_rejected_rows(tables.spark, folder, table_name),
    )


def _build_load_summary(
    table_name: str, n_read: int, occurrence_counts: DataFrame, rejected: DataFrame
) -> DataFrame:
    n_loaded = zeroifnull(F.sum("count"))
    return union_by_name([occurrence_counts, rejected.select("null_column")]).select(
        lit(table_name).alias("table_name"),
        lit(n_read).cast("bigint").alias("n_read"),
        n_loaded.alias("n_loaded"),
        count("null_column").alias("n_rejected"),
        (n_loaded - count("count")).alias("n_repeated"),
    )


def _rejects_path(folder: str, table_name: str) -> str:
    return f"{folder}/rejected/{table_name}.parquet"
