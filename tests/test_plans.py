"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from lotwatch import jobs
from lotwatch.operators.skew import salted_join, skew_join
from lotwatch.plans.alerts import digest
from lotwatch.session import materialize
from lotwatch.sinks.versions import StoredFolder
from tests.support import assert_same_rows, at, collect_rows

LAZY_JOBS = [
    job
    for job in jobs.JOBS_BY_NAME.values()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def easily_skewed(spark):
    """Return a session with a 10 KB skew threshold and no auto-broadcast or forced skew splits."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.coalescePartitions.enabled": "false",
        "shuffle.partitions": "32",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, odd, plan_of, job
):
    plan = plan_of(job(spark, odd))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (
            jobs.soldout_detail,
            "rolling_availability",
            "GreaterThanOrEqual(avail_date,2025-03-10)",
        ),
        (
            jobs.soldout_detail,
            "rolling_availability",
            "Not(EqualTo(end_time,23:59:00))",
        ),
        (jobs.soldout_detail, "listing_attrs", "EqualTo(service_key_id,38)"),
        (
            jobs.soldout_summary,
            "rolling_availability",
            "LessThanOrEqual(avail_date,2025-03-20)",
        ),
        (
            jobs.price_update_detail,
            "schedule_prices",
            "GreaterThan(last_modified,2025-03-09T03:00)",
        ),
        (
            jobs.deactivated_lots,
            "listings",
            "GreaterThan(last_modified,2025-03-09T20:00)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd, plan_of, job, table, pushed):
    assert any(
        pushed in scan for scan in find_file_scans(plan_of(job(spark, odd)), table)
    )


def test_price_report_prunes_weekly_partitions_of_loaded_snapshot(
    spark, odd, output, plan_of
):
    jobs.source_snapshot_load(spark, odd, output)
    report_df = jobs.price_update_detail(spark, StoredFolder(spark, output).current)
    (scan,) = find_file_scans(plan_of(report_df), "schedule_prices")
    assert re.search(r"PartitionFilters: \[[^]]*modified_week#\d+ >= 2025-03-03", scan)


def test_unused_count_column_is_pruned(spark, odd, plan_of):
    (scan,) = find_file_scans(
        plan_of(jobs.soldout_summary(spark, odd)), "rolling_availability"
    )
    assert "available:" not in scan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "job", [jobs.top_soldout_lots_by_airport, jobs.soldout_alternatives]
)
def test_rank_limit_is_applied_before_shuffle(cluster_like, odd, plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job(cluster_like, odd)))


def max_task_share(df):
    partition_ids = df.select(spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(easily_skewed, how):
    key = when(col("id") % 3 < 2, col("id") % 3).otherwise(col("id")).alias("key")
    skewed_df = easily_skewed.range(9000).select(key)
    lookup_df = easily_skewed.range(0, 9000, 2).select(col("id").alias("key"), "id")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert max_task_share(joined_df) < 0.2


def test_join_key_filter_is_pushed_through_skew_join(cluster_like, odd, plan_of):
    plan = plan_of(jobs.lot_directory(cluster_like, odd).where("location_id = 5"))
    assert (
        len(
            re.findall(r"PushedFilters: [^]]*EqualTo\((?:parent_)?listing_id,5\)", plan)
        )
        == 3
    )


@pytest.mark.parametrize(
    ("job", "most"), [(jobs.lot_directory, 7), (jobs.soldout_detail, 14)]
)
def test_joins_on_same_key_reuse_shuffles(cluster_like, odd, plan_of, job, most):
    assert plan_of(job(cluster_like, odd)).count("Exchange ") <= most


def test_digest_reuses_listings_and_near_me_scans(
    cluster_like, odd, plan_of, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(digest, "materialize", materialize_spy)
    jobs.alert_digest(cluster_like, odd)
    plans = "".join(map(plan_of, materialized_dfs))
    assert [
        len(find_file_scans(plans, table)) for table in ("listings", "near_me")
    ] == [5, 1]


def test_price_report_distributes_heavily_duplicated_update(easily_skewed, source_of):
    source = source_of(
        listings=[
            (1, None, "Inn", "Active", 45, None),
            (2, 1, "Valet", "Active", 45, None),
        ],
        listing_prices=[(2, None)],
        schedules=[(7, 2, None, None)],
        schedule_prices=[(7, None, at("2025-03-10"))] * 30_000,
        near_me=[(1, 100)],
        near_me_listings=[(100, "AAA", "Bay")],
    )
    assert max_task_share(jobs.price_update_detail(easily_skewed, source)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_lookup_is_aggregated_on_join_key(
    easily_skewed, how
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 999).alias("key")
    skewed_df = easily_skewed.range(0, 120_000, numPartitions=16).select(
        key, xxhash64("id").alias("x")
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("x").alias("greatest"))
    joined_df = skew_join(skewed_df, lookup_df, "key", how).withColumn(
        "task", spark_partition_id()
    )
    joined_pdf = joined_df.toPandas()
    hot_rows_per_task = joined_pdf[joined_pdf.key == 0].task.value_counts()
    assert len(joined_pdf) == 120_000 and hot_rows_per_task.sum() == 40_000
    assert hot_rows_per_task.max() < 4_000
