"""Tables built from listing CDC events, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, max_by, struct, when

from lotwatch.operators.ordered import value_periods
from lotwatch.session import materialize, new_shared_path
from lotwatch.sinks.table import BucketedTable, StoredTable, estimate_bucket_count
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Source, Tables

_CONTENT_COLUMNS = ["parent_listing_id", "listing_name", "status", "service_id"]
_VERSION_COLUMNS = ["last_modified", "update_id"]


def listing_upsert(
    spark: SparkSession, source: Source, output: str | None = None, buckets: int = 0
) -> DataFrame:
    """Upsert CDC events into a stored listings table, and return it.

    The first call initializes the table from the source. ``merge_action`` describes each row
    relative to that initial load. Only changed IDs are joined. By default, ``buckets`` is
    estimated from the number of listings.
    """
    tables = Tables(spark, source)
    schema = f"{SCHEMAS['listings']}, merge_action string, update_id bigint"
    path = output or new_shared_path(spark, "listings")
    buckets = buckets or estimate_bucket_count(tables.listings)
    table = BucketedTable(spark, path, schema, "listing_id", buckets)
    if not table.version:
        initial_metadata = {"merge_action": lit("kept"), "update_id": lit(None)}
        table.write(tables.listings.withColumns(initial_metadata))
    changed_ids = materialize(tables.listing_updates.select("listing_id").distinct())
    existing = table.split_by(changed_ids, ["listing_id"])
    merged = merge_listings(existing.matching, tables.listing_updates)
    table.write(merged, existing.partitions, carried=existing.others)
    return table.read().drop("update_id")


def merge_listings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each listing's latest update if it is newer than the existing row.

    Rows retain their ``update_id``, so ties within a second are broken consistently however the
    updates are batched. A row from the initial load takes precedence in such a tie.
    """
    latest_updates = updates.groupBy("listing_id").agg(
        F.max(struct(*_VERSION_COLUMNS, *_CONTENT_COLUMNS)).alias("new")
    )
    old_time = col("last_modified")
    new_time = col("new.last_modified")
    wins_tiebreak = (new_time == old_time) & (col("new.update_id") > col("update_id"))
    is_newer = new_time.isNotNull() & (
        old_time.isNull() | (new_time > old_time) | wins_tiebreak
    )
    action = when(is_newer & (col("merge_action") == "kept"), "updated").otherwise(
        coalesce("merge_action", lit("inserted"))
    )
    return existing.join(latest_updates, "listing_id", "full").select(
        "listing_id",
        *(
            when(is_newer, col("new")[c]).otherwise(col(c)).alias(c)
            for c in _CONTENT_COLUMNS + _VERSION_COLUMNS
        ),
        action.alias("merge_action"),
    )


def listing_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return each listing's status history as validity periods (SCD Type 2)."""
    latest_status = max_by(lower("status"), "update_id").alias("status")
    updates = Tables(spark, source).listing_updates
    versions = updates.groupBy("listing_id", "last_modified").agg(latest_status)
    history = value_periods(
        versions, ["listing_id"], ["last_modified"], "status"
    ).select(
        "listing_id",
        col("last_modified").alias("valid_from"),
        "valid_to",
        "status",
        col("n_rows").alias("n_versions"),
    )
    return StoredTable(
        spark, output or new_shared_path(spark, "status_history")
    ).overwrite(history)
