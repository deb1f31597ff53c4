"""Analysis of the price edit log: price history, outliers and repricing behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from lotwatch.functions.clock import week_start
from lotwatch.functions.occupancy import percent, utilization
from lotwatch.operators.availability import filter_valid_readings
from lotwatch.operators.listings import get_lot_airports, get_schedule_lots, with_lot_id
from lotwatch.operators.ordered import asof_join, value_periods
from lotwatch.operators.prices import (
    filter_complete_edits,
    filter_timestamped_edits,
    deduplicate_edits,
)
from lotwatch.operators.ranking import compute_median_prices, build_price_distribution
from lotwatch.operators.skew import salted_join, skew_join
from lotwatch.session import materialize, new_shared_path
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables


def price_change_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return each schedule's price history (SCD Type 2), ignoring no-op edits."""
    edits = deduplicate_edits(Tables(spark, source).schedule_prices)
    old_price = col("previous")
    new_price = col("listing_price")
    history = value_periods(
        edits, ["schedule_id"], ["last_modified"], "listing_price"
    ).select(
        "schedule_id",
        col("last_modified").alias("valid_from"),
        "valid_to",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        when(old_price > 0, percent(new_price - old_price, old_price)).alias(
            "change_pct"
        ),
    )
    return StoredTable(
        spark, output or new_shared_path(spark, "price_history")
    ).overwrite(history)


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Return price edits that are likely data entry errors.

    An outlier is non-positive, or more than ``factor`` times above or below the lot's median.
    The median is computed from counts per price and needs at least ``min_prices`` positive edits.
    """
    tables = Tables(spark, source)
    edits = _get_new_prices(tables)
    price = col("new_price")
    median = col("median_price")
    counts = (
        edits.filter(price > 0).distinct().groupBy("schedule_id", "new_price").count()
    )
    price_dist = build_price_distribution(
        with_lot_id(counts, tables.schedules), "lot_id", "new_price", col("count")
    )
    medians = compute_median_prices(
        price_dist.filter(col("total") >= min_prices), "lot_id", "new_price"
    )
    schedule_medians = skew_join(
        get_schedule_lots(tables.schedules), medians, "lot_id", "left"
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * factor < median, "too_low")
    )
    return (
        salted_join(edits, materialize(schedule_medians), ["schedule_id"])
        .select(*edits.columns, "lot_id", median.cast("double"), reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def occupancy_at_price_change(spark: SparkSession, source: Source) -> DataFrame:
    """Join each price change to its schedule's latest booking reading as of the change."""
    tables = Tables(spark, source)
    readings = filter_valid_readings(tables.availability_updates).select(
        "schedule_id",
        "changed_at",
        "update_id",
        "avail_date",
        utilization().alias("utilization"),
    )
    edits = _get_new_prices(tables).distinct()
    joined = asof_join(
        edits, readings, ["schedule_id"], "last_modified", ["changed_at", "update_id"]
    )
    return joined.select(
        *edits.columns, "update_id", "changed_at", "avail_date", "utilization"
    )


def repriced_lots_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct repriced lots per airport, weekly and all-time (null ``week_start``)."""
    tables = Tables(spark, source)
    week = week_start(col("last_modified")).alias("week_start")
    schedule_weeks = (
        filter_timestamped_edits(tables.schedule_prices)
        .select("schedule_id", week)
        .distinct()
    )
    airports = get_lot_airports(
        tables.listings, tables.near_me, tables.near_me_listings
    )
    return (
        skew_join(with_lot_id(schedule_weeks, tables.schedules), airports, "lot_id")
        .groupBy("near_id", "week_start")
        .agg(hll_sketch_agg("lot_id", lgConfigK=13).alias("lots"))
        # Merge the weekly HLL sketches into the all-time sketch so the edits are scanned once.
        .withColumn("week_start", explode(array("week_start", lit(None))))
        .groupBy("near_id", "week_start")
        .agg(hll_sketch_estimate(hll_union_agg("lots")).alias("approx_lots"))
    )


def _get_new_prices(tables: Tables) -> DataFrame:
    return filter_complete_edits(tables.schedule_prices).withColumnRenamed(
        "listing_price", "new_price"
    )
