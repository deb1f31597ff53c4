"""Tests for the optimizations that limit per-task memory and shuffle size as tables grow."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from lotwatch import jobs
from lotwatch.operators import skew
from lotwatch.operators.availability import aggregate_daily_extrema
from lotwatch.operators.sizing import sort_within_partitions, shuffle_hash_join
from lotwatch.operators.skew import count_row_occurrences
from lotwatch.plans.alerts.soldout import get_soldout_candidates
from lotwatch.settings import DEFAULTS
from lotwatch.sources.schemas import SNAPSHOT_TABLES
from lotwatch.sources.tables import Tables
from tests.support import assert_matches_sql_definition, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def outgrown(spark):
    """Return a session that treats the sample as large, where AQE alone would use one task."""
    session = spark.newSession()
    session.conf.set("spark.lotwatch.storedBytesPerTask", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


@pytest.fixture(params=["-1", "10m"], ids=["shuffled", "broadcast"])
def tiny_tasks(spark, request):
    """Return a session that treats every table as large, with auto-broadcast off or on."""
    session = spark.newSession()
    session.conf.set("spark.lotwatch.storedBytesPerTask", "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def write_spy(df):
        written_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return written_dfs


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_fixed_shuffle_keys(df):
    """Return the keys of each shuffle that AQE cannot coalesce, in reverse execution order."""
    matches = re.findall(
        r"partitioning\((.*), \d+\), REPARTITION_BY_NUM", get_executed_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def max_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def uniform_booking_tables():
    """Build tables for 500 lots with two schedules each and equal slot counts per schedule."""
    return {
        "schedules": [(n, n // 2, None, None) for n in range(1000)],
        "rolling_availability": [
            (
                n,
                DEFAULTS.today + timedelta(day),
                f"{hour}:00:00",
                n,
                hour + day,
                n - hour,
            )
            for n in range(1000)
            for day in range(2)
            for hour in (10, 18)
        ],
    }


def test_backfill_does_not_shuffle_readings_once_per_run(outgrown, sample, written):
    job = jobs.soldout_alert_backfill
    assert_matches_sql_definition(job(outgrown, sample), job, sample)
    assert not re.search(
        r"Exchange hashpartitioning\(.*avail_date.*run_ts",
        get_executed_plan(written[-1]),
    )


@pytest.mark.parametrize("any_source", ["odd", "empty"], indirect=True)
def test_backfill_shares_shuffles_between_alerts_and_outcomes(
    outgrown, any_source, written
):
    job = jobs.soldout_alert_backfill
    assert_matches_sql_definition(job(outgrown, any_source), job, any_source)
    plan = get_executed_plan(written[-1])
    assert plan.count("/availability_updates.parquet") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(schedule_id#\w+, avail_date", plan))
        == 2
    )


def test_conditional_pick_joins_and_aggregates_in_sized_partitions(outgrown, sample):
    df = jobs.attr_conditional_pick(outgrown, sample)
    assert get_fixed_shuffle_keys(df) == [
        ["lot_id", "avail_date"],
        ["schedule_id"],
        ["schedule_id"],
    ]
    assert_matches_sql_definition(df, jobs.attr_conditional_pick, sample)


def test_load_sorts_and_counts_availability_in_sized_partitions(
    outgrown, sample, written
):
    summary_df = jobs.source_snapshot_load(outgrown, sample)
    assert any("end_time" in keys for keys in get_fixed_shuffle_keys(summary_df))
    assert any(
        "avail_date" in keys for df in written for keys in get_fixed_shuffle_keys(df)
    )
    assert_matches_sql_definition(summary_df, jobs.source_snapshot_load, sample)


@pytest.mark.parametrize("any_source", ["odd", "empty"], indirect=True)
def test_load_avoids_extra_scans_for_counts_and_sketches(
    spark, any_source, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.lotwatch.storedBytesPerTask", "200")
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("a scan to count")
    )
    monkeypatch.setattr(
        skew, "_scanned_tally", lambda *_: pytest.fail("a scan to sketch")
    )
    job = jobs.source_snapshot_load
    assert_matches_sql_definition(job(session, any_source), job, any_source)


def test_load_preaggregates_heavily_duplicated_row_before_shuffle(outgrown, source_of):
    tables = uniform_booking_tables()
    tables["rolling_availability"] += [
        (7, DEFAULTS.today, "12:00:00", None, 99, -50)
    ] * 1000
    tables["rolling_availability"] += [
        (n, None, "12:00:00", n, n, n) for n in range(20_000)
    ]
    tables["rolling_availability"] += [
        (n, DEFAULTS.today, "", n, n, n) for n in range(20_000)
    ]
    source = source_of(**tables)
    summary_df = jobs.source_snapshot_load(outgrown, source)
    duplicates_df = Tables(outgrown, source).rolling_availability.where(
        "capacity IS NULL"
    )
    assert (
        f"= {duplicates_df.select(xxhash64(*duplicates_df.columns)).first()[0]})"
        in get_executed_plan(summary_df)
    )
    assert_matches_sql_definition(summary_df, jobs.source_snapshot_load, source)


def test_load_counts_table_with_non_nullable_schema(spark, empty):
    tables = {name: Tables(spark, empty).read(name) for name in SNAPSHOT_TABLES}
    tables["near_me"] = spark.range(3).selectExpr("1L AS listing_id", "id AS near_id")
    assert ("near_me", 3, 3, 0, 0) in collect_rows(
        jobs.source_snapshot_load(spark, tables)
    )


def test_hot_key_is_preaggregated_for_count_and_split_for_sort(outgrown):
    df = outgrown.range(60_000).select(when(col("id") % 2 == 0, col("id")).alias("key"))
    counts_df = count_row_occurrences(df)
    assert "Union" in get_executed_plan(counts_df)
    assert_same_rows(counts_df, collect_rows(df.groupBy("key").count()))
    sorted_df = sort_within_partitions(df, "key")
    assert_same_rows(sorted_df, collect_rows(df))
    assert max_task_share(sorted_df) < 0.1


def test_availability_envelope_is_distributed_across_tasks(outgrown, sample):
    df = jobs.availability_envelope(outgrown, sample)
    assert max_task_share(df) < 0.1
    assert_matches_sql_definition(df, jobs.availability_envelope, sample)


def test_stored_utilization_is_aggregated_in_sized_partitions(
    outgrown, sample, written
):
    df = jobs.lot_day_utilization(outgrown, sample)
    assert ["lot_id", "avail_date"] in get_fixed_shuffle_keys(written[-1])
    assert_matches_sql_definition(df, jobs.lot_day_utilization, sample)


def test_capacity_changes_are_distributed_across_tasks(outgrown, sample):
    df = jobs.capacity_changes(outgrown, sample)
    assert max_task_share(df) < 0.2
    assert_matches_sql_definition(df, jobs.capacity_changes, sample)


def test_occupancy_trend_is_distributed_across_tasks(outgrown, sample):
    df = jobs.occupancy_trend(outgrown, sample)
    assert max_task_share(df) < 0.1
    assert_matches_sql_definition(df, jobs.occupancy_trend, sample)


def test_quarantine_avoids_partitioned_write_sort(spark, odd, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", lambda *_: pytest.fail("rows are sorted")
    )
    job = jobs.availability_quarantine
    assert_matches_sql_definition(job(spark, odd), job, odd)


def test_lot_days_join_airports_in_sized_partitions(spark, outgrown, sample):
    df, baseline_df = (
        jobs.utilization_quantiles_approx(session, sample)
        for session in (outgrown, spark)
    )
    assert get_fixed_shuffle_keys(df).count(["lot_id"]) == 2
    exact_cols = ["near_id", "weekday", "n_lot_days"]
    assert_same_rows(
        df.select(exact_cols), collect_rows(baseline_df.select(exact_cols))
    )


def test_effective_daily_price_is_distributed_across_tasks(outgrown, sample):
    df = jobs.effective_daily_price(outgrown, sample)
    assert max_task_share(df) < 0.1
    assert_matches_sql_definition(df, jobs.effective_daily_price, sample)


def test_slots_of_non_skewed_schedules_are_shuffled_only_twice(outgrown, source_of):
    source = source_of(
        schedules=[(n, n // 2, None, None) for n in range(1000)],
        rolling_availability=[
            (n, DEFAULTS.today, "08:00:00", 10, 9, 1) for n in range(1000)
        ],
    )
    candidates_df = get_soldout_candidates(Tables(outgrown, source), DEFAULTS)
    # The third exchange shuffles the schedules table.
    assert get_executed_plan(candidates_df).count("Exchange ") == 3
    assert candidates_df.count() == 500


def test_soldout_detail_includes_skewed_and_non_skewed_schedules(outgrown, any_source):
    job = jobs.soldout_detail
    assert_matches_sql_definition(job(outgrown, any_source), job, any_source)


def test_slots_are_aggregated_only_in_sized_partitions(tiny_tasks, source_of):
    source = source_of(**uniform_booking_tables())
    df = jobs.availability_envelope(tiny_tasks, source)
    stages = get_executed_plan(df).split("Exchange ")
    (scan,) = (stage for stage in stages if "rolling_availability" in stage)
    assert "Aggregate" not in scan
    assert "Sort" not in get_executed_plan(df)
    assert not re.search(
        r"Exchange .*avail_date.*ENSURE_REQUIREMENTS", get_executed_plan(df)
    )
    assert_matches_sql_definition(df, jobs.availability_envelope, source)


def test_heavily_duplicated_slot_is_preaggregated_before_shuffle(tiny_tasks, source_of):
    tables = uniform_booking_tables()
    tables["rolling_availability"] += [
        (7, DEFAULTS.today, "12:00:00", None, 99, -50)
    ] * 4000
    source = source_of(**tables)
    df = jobs.availability_envelope(tiny_tasks, source)
    scans = [
        stage
        for stage in get_executed_plan(df).split("Exchange ")
        if "rolling_availability" in stage
    ]
    assert any("partial_max" in scan for scan in scans)
    assert_matches_sql_definition(df, jobs.availability_envelope, source)


def test_slots_are_aggregated_in_sized_partitions_without_rescan(tiny_tasks, source_of):
    source = source_of(**uniform_booking_tables())
    tables = Tables(tiny_tasks, source)
    df = aggregate_daily_extrema(
        tables.rolling_availability, tables.schedules, rescan=False
    )
    assert get_executed_plan(df).count("rolling_availability") == 1
    assert not re.search(
        r"Exchange .*avail_date.*ENSURE_REQUIREMENTS", get_executed_plan(df)
    )
    assert_matches_sql_definition(df, jobs.availability_envelope, source)


@pytest.mark.parametrize(("wanted", "used"), [(50, 50), (500, 200), (5000, 5000)])
def test_shuffle_hash_join_caps_only_moderate_partition_counts(outgrown, wanted, used):
    joined_df = shuffle_hash_join(outgrown.range(100), outgrown.range(10), wanted, "id")
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(joined_df))
        == [str(used)] * 2
    )


def test_lot_days_join_counting_rules_without_sort(tiny_tasks, source_of, written):
    key = DEFAULTS.counting_rule_key
    rules = [
        (lot, key, value)
        for lot in range(400)
        for value in ("yes", "YES", None)[lot % 3 :]
    ]
    source = source_of(**uniform_booking_tables(), listing_attrs=rules)
    df = jobs.lot_day_utilization(tiny_tasks, source)
    assert "Sort" not in get_executed_plan(written[-1])
    assert_matches_sql_definition(df, jobs.lot_day_utilization, source)
