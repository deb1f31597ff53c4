"""Tests for the CLI, settings validation and the shared scratch folder."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from lotwatch import Settings, jobs
from lotwatch.cli import COMMANDS, build_parser, main
from lotwatch.files import FileSystem
from lotwatch.session import (
    run_concurrently,
    materialize,
    new_shared_path,
    scratch_scope,
    get_shared_folder,
)
from lotwatch.sinks.table import StoredTable
from tests.support import assert_matches_sql_definition

TIME_ARGS = ["--now", "2025-03-10 06:00", "--last-run", "2025-03-09 15:00"]


def test_report_is_written_and_printed(spark, odd, output, capsys):
    main(
        [
            "price_update_detail",
            "--source",
            odd,
            "--output",
            output,
            "--shift-price-cutoff",
            *TIME_ARGS,
        ]
    )
    assert "new_price" in capsys.readouterr().out
    assert_matches_sql_definition(
        StoredTable(spark, output).read(), jobs.price_update_detail_shifted, odd
    )


def test_report_defaults_to_stored_last_run(spark, sample, output):
    main(["deactivated_lots", "--source", sample, "--output", output, *TIME_ARGS[:2]])
    assert_matches_sql_definition(
        StoredTable(spark, output).read(), jobs.deactivated_lots, sample
    )


def test_stream_accepts_batch_size_and_job_options(spark, odd, output):
    options = ["--files-per-batch", "1", "--buckets", "2"]
    main(["current_price_stream", "--source", odd, "--output", output, *options])
    assert sorted(StoredTable(spark, f"{output}/prices").parts) == ["0", "1"]


def test_every_command_has_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    "values",
    [{"threshold": 0}, {"horizon_days": -1}, {"now": datetime(2025, 1, 1, tzinfo=UTC)}],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_shared_path(spark, "job")
    second = new_shared_path(spark, "job")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        file = scoped_df.inputFiles()[0]
        assert FileSystem(spark, file).exists(file)
    assert not FileSystem(spark, file).exists(file)
    assert outer_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
