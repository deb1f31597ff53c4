"""Tests for the scheduled alert run: reporting window, outputs and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwatch import Tables, jobs
from lotwatch.plans.alerts.expiry import (
    list_expirable_folders,
    expire_superseded_outputs,
)
from lotwatch.plans.alerts.message import SUBJECT
from lotwatch.plans.alerts.on_demand import run_report_on_demand
from lotwatch.plans.alerts.run import AlertRun, get_run_log
from lotwatch.plans.alerts.state import RunLog
from lotwatch.settings import DEFAULTS
from lotwatch.sources.schemas import SNAPSHOT_TABLES
from lotwatch.sources.tables import SchemaMismatchError
from tests.support import (
    SimulatedFailure,
    run_query,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    nulls_first,
    collect_rows,
    fail_before_publishing,
)

REPORT_TERMS = {
    "deactivated_lots": "deactivation_report",
    "price_update_detail": "price_detail_report",
    "price_update_summary": "price_summary_report",
    "soldout_detail": "soldout_detail_report",
    "soldout_summary": "soldout_summary_report",
}


def test_run_returns_all_report_counts_and_is_idempotent(spark, sample, output):
    window = DEFAULTS.last_run, DEFAULTS.now, DEFAULTS.now
    expected = [
        (report, *run_query(sample, f"SELECT count(*) FROM {relation}")[0], *window)
        for report, relation in REPORT_TERMS.items()
    ]
    assert_same_rows(jobs.alert_run(spark, sample, output=output), expected)
    files = set(Path(output).rglob("*"))
    assert_same_rows(jobs.alert_run(spark, sample, output=output), expected)
    assert set(Path(output).rglob("*")) == files


def test_first_run_on_empty_source_has_zero_counts_and_empty_window(spark, empty):
    expected = [(report, 0, *[DEFAULTS.now] * 3) for report in REPORT_TERMS]
    assert_same_rows(jobs.alert_run(spark, empty), expected)


def test_next_run_resumes_from_previous_run_and_supersedes_its_outputs(
    spark, odd, output
):
    first_ts = at("2025-03-09 11:00")
    second_ts = at("2025-03-09 15:00")
    settings = replace(DEFAULTS, now=second_ts, last_run=first_ts)
    runs = []
    counts = {
        name: jobs.JOBS_BY_NAME[name](spark, odd, settings).count()
        for name in REPORT_TERMS
    }
    for now in (first_ts, second_ts):
        runs.append(AlertRun(Tables(spark, odd), output, replace(DEFAULTS, now=now)))
        runs[-1].execute()
        assert_same_rows(
            runs[-1].account(), [(*item, first_ts, now, now) for item in counts.items()]
        )

    superseded_dir = Path(runs[0].digest.path).parent
    (superseded_dir / "digest" / "notes.txt").write_text("not the job's")
    assert str(superseded_dir) in list_expirable_folders(spark, output)
    for _ in range(2):
        expire_superseded_outputs(runs)
    assert {path.name for path in superseded_dir.glob("*/*")} == {
        "_versions",
        "notes.txt",
    }

    message_rows = jobs.alert_run_message(spark, odd, settings, output).collect()
    attachment_counts = counts["price_update_detail"], counts["soldout_detail"]
    assert {(*row[:3], *row[-2:]) for row in message_rows} == {
        (second_ts, first_ts, SUBJECT, *attachment_counts)
    }
    assert len(message_rows) == sum(counts.values()) - sum(attachment_counts)


def test_on_demand_report_starts_at_last_run_without_updating_state(
    spark, sample, output
):
    def get_window_starts(source, **options):
        df = run_report_on_demand(
            spark, source, "price_update_summary", DEFAULTS.now, **options
        )
        return {row.from_ts for row in df.collect()}

    logged_ts = at("2025-03-08 11:00")
    override_ts = at("2025-03-07 15:00")
    get_run_log(spark, output).commit(logged_ts, logged_ts)
    stateless_source = {
        name: Tables(spark, sample).read(name) for name in SNAPSHOT_TABLES
    }
    assert get_window_starts(sample) == {DEFAULTS.last_run}
    assert get_window_starts(sample, alerts=output) == {logged_ts}
    assert get_window_starts(sample, alerts=output, last_run=override_ts) == {
        override_ts
    }
    assert get_window_starts(stateless_source) == {DEFAULTS.now}
    assert get_run_log(spark, output).table.version == 1


def test_pending_changes_are_counted_before_first_run(spark, source_of):
    source = source_of(schedule_prices=[(7, None, at("2025-03-10 05:00"))])
    assert collect_rows(jobs.run_state_latest(spark, source)) == [
        (None, DEFAULTS.now, None, 0, 1)
    ]


@pytest.mark.parametrize("failing_output", ["soldout_detail", "message", "state"])
def test_failed_run_retries_same_window_without_duplicates(
    spark, odd, output, monkeypatch, failing_output
):
    get_run_log(spark, output).commit(DEFAULTS.last_run, at("2025-03-09 22:01"))
    settings = replace(DEFAULTS, last_run=at("2000-01-01"))
    failed_run = AlertRun(Tables(spark, odd), output, settings)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        fail_before_publishing(patch, failing_output)
        failed_run.execute()
    assert failed_run.price_attachment.version == 1
    assert not failed_run.is_complete()
    assert failed_run.stored_last_run() == DEFAULTS.last_run

    retry = AlertRun(Tables(spark, odd), output, settings)
    retry.execute()
    assert retry.is_complete()
    assert retry.stored_last_run() == DEFAULTS.now
    assert_matches_sql_definition(
        retry.price_attachment.read(), jobs.price_update_csv_export, odd
    )
    assert_matches_sql_definition(retry.digest.read(), jobs.alert_digest, odd)
    assert retry.soldout_attachment.read().count() == len(
        run_query(odd, "FROM soldout_detail_report")
    )


def test_run_fails_on_schema_mismatch_without_updating_state(spark, odd, output):
    tables = {name: Tables(spark, odd).read(name) for name in SNAPSHOT_TABLES}
    tables["rolling_availability"] = tables["rolling_availability"].drop("booked")
    with pytest.raises(SchemaMismatchError, match="rolling_availability.booked"):
        jobs.alert_run(spark, tables, output=output)
    assert get_run_log(spark, output).last_run() is None


def test_run_rejects_timestamp_before_last_run(spark, empty, output):
    get_run_log(spark, output).commit(at("2025-04-01"), at("2025-04-01 07:01"))
    with pytest.raises(ValueError, match="does not follow"):
        jobs.alert_run(spark, empty, output=output)


def test_run_log_commit_is_idempotent_and_preserves_malformed_entries(
    spark, source_of, output
):
    # The truncated and invalid timestamps are synthetic test data.
    raw_times = ["2025-03-09 15:00:00\n", "2025-03-10 0", "2025-03-10 24:00:00", None]
    source = source_of(
        run_state=[
            (n, text, at("2025-03-09 22:01")) for n, text in enumerate(raw_times)
        ]
    )
    last_run, now = DEFAULTS.last_run, DEFAULTS.now
    for _ in range(2):
        windows_df = jobs.run_state_advance(spark, source, output=output)
        assert_same_rows(
            windows_df, [(0, last_run, last_run, False), (4, last_run, now, True)]
        )
    log_entries = sorted(collect_rows(RunLog(spark, output).table.read()))
    assert [entry[1] for entry in log_entries[:-1]] == raw_times
    assert log_entries[-1] == (4, "2025-03-10 06:00:00", at("2025-03-10 13:01"))


def test_digest_is_partitioned_by_section_in_report_order(spark, sample, output):
    jobs.alert_digest(spark, sample, output=output)
    for section, sort_cols in {
        1: ["location_id"],
        2: ["iata"],
        3: ["iata", "location_id"],
    }.items():
        files = sorted(Path(output).glob(f"*/part={section}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [[row[column] for column in sort_cols] for row in rows]
        assert sort_keys == sorted(sort_keys, key=nulls_first)
        assert {(row["section"], row["n_rows"]) for row in rows} == {
            (section, len(rows))
        }
