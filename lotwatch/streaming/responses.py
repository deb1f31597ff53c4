"""Join the availability and price edit streams to detect price changes that follow a sell-out."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from lotwatch.functions.clock import week_start
from lotwatch.functions.occupancy import meets_utilization_threshold
from lotwatch.operators.availability import filter_valid_readings
from lotwatch.operators.frames import union_by_name
from lotwatch.operators.ordered import asof_join
from lotwatch.operators.prices import filter_complete_edits, deduplicate_edits
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import BucketedTable, estimate_bucket_count
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Source, Tables
from lotwatch.streaming.runner import (
    AVAILABLE_NOW,
    USUAL_DATES,
    TableChange,
    Pace,
    replace_matching_rows,
    run_stream,
)

_SELLOUT_KEY = ["schedule_id", "avail_date"]
# ``soldout_on`` is the date of ``soldout_at``. File skipping works on date but not timestamp_ntz.
_RESPONSES_SCHEMA = (
    "schedule_id bigint, avail_date date, soldout_at timestamp_ntz, responded_at timestamp_ntz, "
    "new_price decimal(12,2), soldout_on date"
)


def sellout_price_response_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    within: timedelta = timedelta(hours=12),
    buckets: int = 0,
) -> DataFrame:
    """Track the first sell-out per schedule and date, with its price response, if any.

    The response is the first price edit at most ``within`` after the sell-out. Either input may
    arrive late: a reading can move a sell-out earlier, and an edit can provide an earlier response.
    Each batch therefore rematches the sell-outs affected by its rows.
    """
    output_dir = output or new_shared_path(spark, "sellout_responses")
    bucket_spec = "schedule_id", buckets or estimate_bucket_count(
        Tables(spark, source).schedules, USUAL_DATES
    )
    by_week = week_start(col("last_modified"))
    by_date = col("avail_date")
    prices = BucketedTable(
        spark, f"{output_dir}/prices", SCHEMAS["schedule_prices"], *bucket_spec, by_week
    )
    sellouts = BucketedTable(
        spark, f"{output_dir}/sellouts", _RESPONSES_SCHEMA, *bucket_spec, by_date
    )

    def append_price_edits(batch: DataFrame) -> TableChange:
        return TableChange(deduplicate_edits(batch))

    def recompute_responses(batch: DataFrame) -> TableChange:
        affected_sellouts = materialize(
            _find_affected_sellouts(batch, sellouts, within)
        )
        soldout_at = col("soldout_at")
        response_dates = sequence(
            soldout_at.cast("date"), (soldout_at + lit(within)).cast("date")
        )
        price_partitions = prices.partitions_of(
            affected_sellouts.withColumn("last_modified", explode(response_dates))
        )
        responses = _match_price_responses(
            affected_sellouts, prices.read(price_partitions), within
        )
        split = sellouts.split_by(affected_sellouts, _SELLOUT_KEY)
        return replace_matching_rows(
            split, responses.withColumn("soldout_on", soldout_at.cast("date"))
        )

    tables = Tables(spark, source)
    soldout_readings = (
        filter_valid_readings(
            tables.stream("availability_updates", pace.files_per_batch)
        )
        .filter(meets_utilization_threshold(settings.threshold))
        .select(*_SELLOUT_KEY, col("changed_at").alias("soldout_at"))
    )
    edits = filter_complete_edits(
        tables.stream("schedule_prices", pace.files_per_batch)
    )
    handlers = {prices: append_price_edits, sellouts: recompute_responses}
    run_stream(union_by_name([soldout_readings, edits]), output_dir, pace, handlers)
    return sellouts.read().drop("soldout_on")


def _find_affected_sellouts(
    batch: DataFrame, sellouts: BucketedTable, within: timedelta
) -> DataFrame:
    """Return the sell-outs affected by the batch's readings or edits, with their earliest time.

    Readings map directly to partitions. For edits, the scan is pruned to their buckets and dates.
    """
    soldout_at = col("soldout_at")
    min_soldout_at = F.min(soldout_at).alias("soldout_at")
    batch_sellouts = (
        batch.filter(soldout_at.isNotNull()).groupBy(*_SELLOUT_KEY).agg(min_soldout_at)
    )
    if not sellouts.parts:
        return batch_sellouts
    edit_bounds = (
        filter_complete_edits(batch)
        .groupBy("schedule_id")
        .agg(
            (F.min("last_modified") - lit(within)).alias("reach_from"),
            F.max("last_modified").alias("reach_to"),
        )
    )
    date_range = edit_bounds.select(
        F.min("reach_from").cast("date"), F.max("reach_to").cast("date")
    ).first()
    affected_by_edits = (
        sellouts.read(sellouts.buckets_of(edit_bounds))
        .filter(col("soldout_on").between(*date_range))
        .join(edit_bounds, "schedule_id")
        .filter(soldout_at.between(col("reach_from"), col("reach_to")))
    )
    affected_by_readings = sellouts.split_by(batch_sellouts, _SELLOUT_KEY).matching
    return (
        union_by_name([batch_sellouts, affected_by_readings, affected_by_edits])
        .groupBy(*_SELLOUT_KEY)
        .agg(min_soldout_at)
    )


def _match_price_responses(
    sellouts: DataFrame, edits: DataFrame, within: timedelta
) -> DataFrame:
    schedule_ids = sellouts.select("schedule_id").distinct()
    candidate_edits = salted_join(edits, schedule_ids, ["schedule_id"], "left_semi")
    order_cols = ["last_modified", "listing_price"]
    matched = asof_join(
        sellouts,
        candidate_edits,
        ["schedule_id"],
        "soldout_at",
        order_cols,
        forward=True,
    )
    in_response_window = col("last_modified") - col("soldout_at") <= lit(within)
    return matched.select(
        *sellouts.columns,
        when(in_response_window, col("last_modified")).alias("responded_at"),
        when(in_response_window, col("listing_price")).alias("new_price"),
    )
