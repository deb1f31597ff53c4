"""Table maintenance jobs are idempotent, accept out-of-order input and are safe to interrupt."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from lotwatch import Tables, jobs
from lotwatch.plans.quality.quarantine import CLEAN
from lotwatch.plans.upkeep.availability import AvailabilityWindow
from lotwatch.plans.upkeep.snapshot import read_rejected_rows
from lotwatch.settings import DEFAULTS
from lotwatch.sinks.table import StoredTable
from lotwatch.sinks.versions import StoredFolder
from lotwatch.sources.schemas import SNAPSHOT_TABLES
from lotwatch.sources.tables import SchemaMismatchError
from tests.odd_marketplace import generate_edge_case_tables
from tests.support import (
    SimulatedFailure,
    run_query,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    collect_rows,
    fail_before_publishing,
)

MERGE_JOBS = [
    jobs.listing_upsert,
    jobs.availability_upsert,
    jobs.envelope_incremental_refresh,
]


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merge_is_incremental_and_idempotent(spark, source_of, output, job):
    tables = generate_edge_case_tables(seed=3)
    for days_later, start in enumerate((0, 1, 0)):
        settings = replace(DEFAULTS, now=DEFAULTS.now + timedelta(days_later))
        update_batches = {
            name: tables[name][start::2]
            for name in ("listing_updates", "availability_updates")
        }
        options = {} if job is jobs.listing_upsert else {"settings": settings}
        merged_df = job(
            spark, source_of(**tables | update_batches), output=output, **options
        )
    assert_matches_sql_definition(merged_df, job, source_of(**tables))


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_failed_merge_preserves_previous_version(
    spark, odd, source_of, output, monkeypatch, job
):
    table_path = (
        f"{output}/envelope" if job is jobs.envelope_incremental_refresh else output
    )
    no_changes = {"listing_updates": [], "availability_updates": []}
    base_df = job(spark, source_of(**generate_edge_case_tables(seed=1) | no_changes))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        fail_before_publishing(patch, table_path, version=2)
        job(spark, odd, output=output)
    assert_same_rows(
        StoredTable(spark, table_path).read().select(base_df.columns),
        collect_rows(base_df),
    )
    assert_matches_sql_definition(job(spark, odd, output=output), job, odd)


def test_single_listing_update_rewrites_only_one_bucket(spark, source_of, output):
    listings = [(n, None, "Inn", "Active", 45, None) for n in range(6400)]
    update = 1, 7, None, "Inn", "in-active", 45, DEFAULTS.now, DEFAULTS.now
    source = source_of(listings=listings, listing_updates=[update])
    merged_df = jobs.listing_upsert(spark, source, output)
    assert dict(merged_df.groupBy("merge_action").count().collect()) == {
        "kept": 6399,
        "updated": 1,
    }
    versions = [folder[:7] for (folder,) in StoredTable(spark, output).parts.values()]
    assert sorted(versions) == ["v000001"] * 9 + ["v000002"]


def test_upsert_rewrites_only_week_partitions_with_readings(spark, sample, output):
    jobs.availability_upsert(spark, sample, output=output)
    partitions = StoredTable(spark, output).parts
    rewritten = {
        (week,)
        for week, (folder,) in partitions.items()
        if folder.startswith("v000002")
    }
    affected_weeks_sql = (
        "SELECT date_trunc('week', avail_date)::DATE::TEXT FROM applied_readings"
    )
    assert rewritten == set(run_query(sample, affected_weeks_sql))


@pytest.mark.parametrize("failing_table", ["archive", "live"])
def test_failed_roll_does_not_lose_or_duplicate_rows(
    spark, odd, output, monkeypatch, failing_table
):
    slots_df = Tables(spark, odd).rolling_availability
    AvailabilityWindow(spark, output).live.overwrite(slots_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        fail_before_publishing(patch, failing_table)
        AvailabilityWindow(spark, output).roll(date(2025, 3, 9))
    window = AvailabilityWindow(spark, output)
    assert_same_rows(window.live.read(), collect_rows(slots_df))

    late_df = slots_df.filter(col("avail_date") == date(2025, 3, 1))
    window.live.write(late_df)
    for _ in range(2):
        window.roll(date(2025, 3, 10))
    assert (
        max(window.archive.parts) == "2025-03-09"
        and min(window.live.parts) == "2025-03-10"
    )
    assert_same_rows(
        window.live.read().union(window.archive.read()),
        collect_rows(slots_df.union(late_df)),
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd, output):
    quarantined_df = jobs.availability_quarantine(spark, odd, output)
    clean_df = StoredTable(spark, output).read([CLEAN])
    assert_same_rows(
        clean_df.union(quarantined_df).drop("reason"),
        run_query(odd, "FROM rolling_availability"),
    )


def test_snapshot_reports_match_source_reports(spark, odd, empty, output):
    jobs.source_snapshot_load(spark, empty, output)
    jobs.source_snapshot_load(spark, odd, output)
    snapshot = StoredFolder(spark, output).current
    report_jobs = [jobs.alert_digest, jobs.price_update_detail, jobs.soldout_detail]
    for job in [*report_jobs, jobs.current_price_stream]:
        assert_matches_sql_definition(job(spark, snapshot), job, odd)
    rejected_sql = """
        SELECT *, if(avail_date IS NULL, 'avail_date', 'end_time')
        FROM rolling_availability WHERE avail_date IS NULL OR end_time IS NULL
    """
    assert_same_rows(
        read_rejected_rows(spark, snapshot, "rolling_availability"),
        run_query(odd, rejected_sql),
    )


def test_load_fails_on_column_type_mismatch(spark, odd, output):
    tables = {name: Tables(spark, odd).read(name) for name in SNAPSHOT_TABLES}
    tables["near_me"] = tables["near_me"].withColumn(
        "near_id", col("near_id").cast("string")
    )
    with pytest.raises(
        SchemaMismatchError, match="near_me.near_id should be bigint but is string"
    ):
        jobs.source_snapshot_load(spark, tables, output)
    assert StoredFolder(spark, output).version == 0


def test_backfill_overwrites_only_replayed_runs(spark, source_of, output):
    def run_backfill(run_time, settings=DEFAULTS):
        source = source_of(
            run_state=[(1, run_time, at(run_time))],
            schedules=[(7, 2, None, None)],
            schedule_prices=[(7, None, at("2025-03-01 05:00"))],
        )
        history_df = jobs.price_alert_backfill(spark, source, settings, output)
        return sorted(row.run_ts.hour for row in history_df.collect())

    assert run_backfill("2025-03-01 06:00:00") == [6]
    assert run_backfill("2025-03-01 11:00:00") == [6, 11]
    assert run_backfill("2025-03-01 11:00:00") == [6, 11]
    assert run_backfill(
        "2025-03-01 06:00:00", replace(DEFAULTS, price_lookback_hours=0)
    ) == [11]


def test_soldout_backfill_handles_edge_case_count_pairs_and_late_data(spark, source_of):
    # The null, negative and inconsistent counts are synthetic test data.
    counts = list(product([None, -3, 0, 1, 10], [None, -5, 0, 1, 9]))
    arrival_times = [at("2025-03-01 15:00"), at("2025-03-20 00:00")]
    days = [date(2025, 3, 2), DEFAULTS.today]
    cases = dict(
        enumerate(
            product(counts, counts, ["10:00", "18:00"], arrival_times, days), start=1
        )
    )
    base_ts, readings = at("2025-03-01 01:00"), []
    for lot_id, (
        first_counts,
        second_counts,
        end_time,
        received_ts,
        day,
    ) in cases.items():
        readings.append(
            (2 * lot_id, lot_id, day, "10:00", *first_counts, None, base_ts, base_ts)
        )
        readings += [
            (
                2 * lot_id + 1,
                lot_id,
                day,
                end_time,
                *second_counts,
                3,
                base_ts,
                received_ts,
            )
        ] * 2
    source = source_of(
        run_state=[
            (hour, f"2025-03-01 {hour:02d}:00:00", base_ts) for hour in (6, 11, 15)
        ],
        listings=[
            (n, 0 if n else None, "Inn", "Active", 45, None) for n in [0, *cases]
        ],
        listing_attrs=[
            (lot_id, 38, rule) for lot_id in cases for rule in ("yes", None)
        ],
        schedules=[(lot_id, lot_id, None, None) for lot_id in cases],
        availability_updates=readings,
    )
    history_df = jobs.soldout_alert_backfill(spark, source)
    assert_matches_sql_definition(history_df, jobs.soldout_alert_backfill, source)
    assert {row.came_true for row in history_df.collect()} == {True, False, None}
