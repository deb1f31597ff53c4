"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
import threading
import time
from datetime import date, timedelta
from decimal import Decimal
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwatch import jobs
from lotwatch.sinks.table import StoredTable
from lotwatch.streaming.runner import Pace
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    append_source_file,
    collect_rows,
)

FEEDS = ["schedule_prices", "listing_updates", "availability_updates"]
# Maps each stream to the last table it writes in a micro-batch.
STREAMS = {
    "price_update_stream": "alerts",
    "price_update_stream_watermarked": "alerts",
    "deactivation_stream": "alerts",
    "current_price_stream": "prices",
    "price_activity_window_stream": "windows",
    "repricing_session_stream": "sessions",
    "soldout_board_stream": "board",
    "slot_transition_stream": "transitions",
    "silent_feed_stream": "silences",
    "sellout_price_response_stream": "sellouts",
}
BUCKETED_STREAMS = [
    name
    for name in STREAMS
    if "buckets" in signature(jobs.JOBS_BY_NAME[name]).parameters
]
DAY = date(2025, 3, 20)


@pytest.fixture
def one_lot(source_of):
    return source_of(
        listings=[
            (1, None, "Inn", "Active", 45, None),
            (2, 1, "Valet", "Active", 45, None),
        ],
        listing_prices=[(2, Decimal(10))],
        listing_attrs=[(2, 38, "No")],
        schedules=[(7, 2, None, None)],
        near_me=[(1, 100)],
        near_me_listings=[(100, "AAA", "Bay")],
    )


def edit(time, price=12):
    return 7, Decimal(price), at(time)


def make_reading(update_id, time, booked, schedule=7):
    return (
        update_id,
        schedule,
        DAY,
        "12:00:00",
        10,
        booked,
        10 - booked,
        at(time),
        at(time),
    )


@pytest.mark.parametrize("name", BUCKETED_STREAMS)
def test_single_row_update_reads_and_writes_few_rows(
    spark, source_of, output, monkeypatch, name
):
    lots = range(2, 42)
    days = [at("2025-03-01"), at("2025-03-08"), at("2025-03-15")]
    lot_days = [(lot, day) for lot in lots for day in days]
    source = source_of(
        listings=[(lot, 1, "Inn", "Active", 45, None) for lot in [1, *lots]],
        listing_attrs=[(lot, 38, "No") for lot in lots],
        schedules=[(lot, lot, None, None) for lot in lots],
        schedule_prices=[(lot, Decimal(10), day) for lot, day in lot_days],
        availability_updates=[
            (n, lot, day.date(), "12:00:00", 10, 9, 1, day, day)
            for n, (lot, day) in enumerate(lot_days)
        ],
    )
    job = jobs.JOBS_BY_NAME[name]
    job(spark, source, output=output, buckets=6)
    initial_counts = {
        file: pq.read_metadata(file).num_rows
        for file in Path(output).rglob("*.parquet")
    }

    update_ts = at("2025-03-15 00:10")
    reopened_reading = (
        999,
        7,
        update_ts.date(),
        "12:00:00",
        10,
        2,
        8,
        update_ts,
        update_ts,
    )
    append_source_file(source, "schedule_prices", [(7, Decimal(12), update_ts)])
    append_source_file(source, "availability_updates", [reopened_reading])
    folders_read = set()
    original_folders = StoredTable.folders

    def folders_spy(table, partition):
        # Micro-batches run on their own thread; ignore the main thread's read of the job result.
        if threading.current_thread() is not threading.main_thread():
            folders_read.update(original_folders(table, partition))
        return original_folders(table, partition)

    monkeypatch.setattr(StoredTable, "folders", folders_spy)
    assert_matches_sql_definition(job(spark, source, output=output), job, source)
    new_files = set(Path(output).rglob("*.parquet")) - initial_counts.keys()
    n_read = sum(
        n for file, n in initial_counts.items() if str(file.parent) in folders_read
    )
    n_written = sum(pq.read_metadata(file).num_rows for file in new_files)
    assert (
        0 < n_read < 0.3 * sum(initial_counts.values()) and 0 < n_written <= n_read + 2
    )


def test_batch_replay_after_write_is_idempotent(spark, one_lot, output, monkeypatch):
    append_source_file(one_lot, "schedule_prices", [edit("2025-03-01 10:00")])
    original_write = StoredTable.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "write", write_then_fail)
        jobs.price_activity_window_stream(spark, one_lot, output)
    windows_df = jobs.price_activity_window_stream(spark, one_lot, output)
    assert [row.n_updates for row in windows_df.collect()] == [1, 1, 1]


def test_late_update_merges_sessions_across_week_boundary(spark, one_lot, output):
    append_source_file(
        one_lot,
        "schedule_prices",
        [edit("2025-03-02 23:30", 5), edit("2025-03-03 00:30", 6)],
    )
    assert jobs.repricing_session_stream(spark, one_lot, output).count() == 2
    append_source_file(one_lot, "schedule_prices", [edit("2025-03-03 00:00", 7)])
    assert collect_rows(jobs.repricing_session_stream(spark, one_lot, output)) == [
        (2, at("2025-03-02 23:30"), at("2025-03-03 00:30"), 3, 5, 7)
    ]


def test_file_with_old_modification_time_is_processed(spark, one_lot, output):
    assert jobs.current_price_stream(spark, one_lot, output).isEmpty()
    append_source_file(one_lot, "schedule_prices", [edit("2025-03-01")])
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        max(Path(one_lot, "schedule_prices.parquet").iterdir()), (last_year, last_year)
    )
    assert collect_rows(jobs.current_price_stream(spark, one_lot, output)) == [
        edit("2025-03-01")
    ]


def test_soldout_board_removes_lot_only_on_newer_reading(spark, one_lot, output):
    updates = [("2025-03-02", 9, 1), ("2025-03-01", 2, 1), ("2025-03-03", 2, 0)]
    for update_id, (event_time, booked, expected_count) in enumerate(updates):
        append_source_file(
            one_lot,
            "availability_updates",
            [make_reading(update_id, event_time, booked)],
        )
        assert (
            jobs.soldout_board_stream(spark, one_lot, output=output).count()
            == expected_count
        )


def test_feed_gap_opens_on_event_time_and_closes_when_readings_resume(
    spark, one_lot, output
):
    unmatched_reading = make_reading(2, "2025-03-04", 5, schedule=99)
    append_source_file(
        one_lot,
        "availability_updates",
        [make_reading(1, "2025-03-01", 5), unmatched_reading],
    )
    assert collect_rows(jobs.silent_feed_stream(spark, one_lot, output)) == [
        (2, at("2025-03-01"), None)
    ]
    append_source_file(
        one_lot, "availability_updates", [make_reading(3, "2025-03-03", 5)]
    )
    gaps_df = jobs.silent_feed_stream(spark, one_lot, output)
    assert collect_rows(gaps_df) == [(2, at("2025-03-01"), at("2025-03-03"))]


def test_watermarked_stream_emits_late_updates_exactly_once(spark, one_lot, output):
    times = (
        "2025-03-09 13:00",
        "2025-03-01",
        "2025-03-09 02:30",
        "2025-03-09 01:00",
        "2025-02-01",
    )
    for batch_times in (times[:2], times):
        append_source_file(one_lot, "schedule_prices", list(map(edit, batch_times)))
        alerts_df = jobs.price_update_stream_watermarked(spark, one_lot, output=output)
    assert_same_rows(alerts_df.select("last_modified"), [(at(time),) for time in times])


def test_stream_removes_superseded_folders_when_expire_is_enabled(
    spark, one_lot, output
):
    for day in ("2025-03-01", "2025-03-02"):
        append_source_file(one_lot, "schedule_prices", [edit(day)])
    prices_df = jobs.current_price_stream(
        spark, one_lot, output, Pace(files_per_batch=1, expire=True)
    )
    assert collect_rows(prices_df) == [edit("2025-03-02")]
    assert len(list(Path(output, "prices").glob("v*"))) == 1


def test_processing_time_trigger_keeps_ingesting_new_files(spark, one_lot, output):
    trigger = Pace(every=timedelta(milliseconds=200))
    stream_thread = threading.Thread(
        target=jobs.current_price_stream, args=(spark, one_lot, output, trigger)
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while StoredTable(spark, f"{output}/prices").version < version:
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    stream_thread.start()
    try:
        wait_for_version(1)
        append_source_file(one_lot, "schedule_prices", [edit("2025-03-01")])
        wait_for_version(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_rows(StoredTable(spark, f"{output}/prices").read()) == [
        edit("2025-03-01")
    ]


def test_stream_rejects_existing_tables_without_checkpoint(spark, one_lot, output):
    StoredTable(spark, f"{output}/prices").overwrite(
        jobs.current_price_stream(spark, one_lot)
    )
    with pytest.raises(RuntimeError, match="cannot be continued"):
        jobs.current_price_stream(spark, one_lot, output)
