"""Orchestration of the scheduled run, from reading the last run time to committing the new one.

The output folder contains the run log in ``state`` and each run's outputs in ``runs/<run time>``.
A run is complete once it commits to the log, which is its final step. Until then it is safe to
retry: the retry resolves the same window and overwrites any outputs already written.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lotwatch.functions.clock import timestamp_ntz_literal
from lotwatch.operators.frames import union_by_name
from lotwatch.plans.alerts import price_updates, soldout
from lotwatch.plans.alerts.attachments import (
    price_attachment,
    soldout_attachment,
    with_run_window,
)
from lotwatch.plans.alerts.digest import SECTIONS, build_digest, get_digest_table
from lotwatch.plans.alerts.message import AlertMessage
from lotwatch.plans.alerts.state import RunLog, get_last_run_time
from lotwatch.session import (
    run_concurrently,
    materialize,
    new_shared_path,
    scratch_scope,
)
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.schemas import SNAPSHOT_TABLES
from lotwatch.sources.tables import Source, Tables

RUN_FOLDER_FORMAT = "%Y-%m-%dT%H%M%S"


def get_run_log(spark: SparkSession, output: str) -> RunLog:
    """Return the log of completed runs for an output folder."""
    return RunLog(spark, f"{output}/state")


def get_source_last_run(tables: Tables) -> datetime | None:
    """Return the last run time from the source's ``run_state`` table, if it exists."""
    return get_last_run_time(tables.run_state) if tables.has("run_state") else None


class AlertRun:
    """An alert run at ``settings.now`` that writes to an output folder shared by all runs.

    The run window starts at the last run time in the folder's log. If the log is empty, it starts
    at ``fallback_last_run``, which defaults to the current run time.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        settings: Settings,
        fallback_last_run: datetime | None = None,
    ) -> None:
        spark = tables.spark
        run_folder = f"{output}/runs/{settings.now:{RUN_FOLDER_FORMAT}}"
        self._tables = tables
        self._output = output
        self.price_attachment = price_attachment(
            spark, f"{run_folder}/price_update_detail"
        )
        self.soldout_attachment = soldout_attachment(
            spark, f"{run_folder}/soldout_detail"
        )
        self.digest = get_digest_table(spark, f"{run_folder}/digest")
        self.message = AlertMessage(spark, f"{run_folder}/message")
        self.attachments = {
            "price_update_detail": self.price_attachment,
            "soldout_detail": self.soldout_attachment,
        }
        self.outputs = [*self.attachments.values(), self.digest, self.message]
        self.settings = replace(
            settings, last_run=self._window_start(settings, fallback_last_run)
        )

    def stored_last_run(self) -> datetime | None:
        """Return the last run time currently recorded in the run log."""
        return self._log().last_run()

    def is_complete(self) -> bool:
        """Return whether all outputs are written and the run is committed to the log."""
        return self._log().holds(self.settings.now)

    def execute(self, on_stored: Callable[[str], None] = lambda output: None) -> None:
        """Execute the run unless it is already complete. Errors propagate to the caller.

        ``on_stored`` is called with the name of each output after it is written. Scratch tables
        are cleaned up whether the run succeeds or fails.
        """
        if self.is_complete():
            return
        tables = self._tables
        settings = self.settings
        spark = self._tables.spark
        tables.verify(SNAPSHOT_TABLES)
        with scratch_scope(spark):
            # Reduce each of the two large tables once for both its detail and summary reports.
            # Scratch tables are lost on interruption, so materialize each only when it is needed.
            recent_tables = self._write_prices()
            on_stored("price_update_detail")
            soldout_candidates = materialize(
                soldout.get_soldout_candidates(tables, settings)
            )
            writers = [self._write_soldout, partial(self._write_digest, recent_tables)]
            run_concurrently(spark, lambda write: write(soldout_candidates), writers)
            on_stored("soldout_detail")
            on_stored("digest")
        attachment_paths = {
            name: attachment.current for name, attachment in self.attachments.items()
        }
        self.message.write(self.digest.read(), settings, attachment_paths)
        on_stored("message")
        self._log().commit(settings.now, datetime.now(UTC).replace(tzinfo=None))
        on_stored("state")

    def row_counts(self) -> DataFrame:
        """Return ``n_rows`` for each ``report``, counted from the run's stored outputs."""
        entries = self.digest.read().filter(col("message").isNull())
        reports = {
            **{
                name: attachment.read() for name, attachment in self.attachments.items()
            },
            **{s.report: entries.filter(col("section") == s.number) for s in SECTIONS},
        }
        return union_by_name(
            df.select(lit(report).alias("report"), count("*").alias("n_rows"))
            for report, df in reports.items()
        )

    def account(self) -> DataFrame:
        """Return the row counts with the run window and the currently stored last run time."""
        counts = with_run_window(self.row_counts(), self.settings)
        return counts.withColumn(
            "stored_last_run", timestamp_ntz_literal(self.stored_last_run())
        )

    def _write_prices(self) -> Tables:
        """Write the price attachment and return the tables with only the recent price edits."""
        snapshot = {name: self._tables.read(name) for name in SNAPSHOT_TABLES}
        edits = materialize(price_updates.get_recent_edits(self._tables, self.settings))
        recent_tables = Tables(
            self._tables.spark, snapshot | {"schedule_prices": edits}
        )
        df = price_updates.build_price_update_detail(recent_tables, self.settings)
        self.price_attachment.write(with_run_window(df, self.settings))
        return recent_tables

    def _write_soldout(self, soldout_candidates: DataFrame) -> None:
        df = soldout.build_soldout_detail(
            soldout_candidates, self._tables, self.settings
        )
        self.soldout_attachment.write(with_run_window(df, self.settings))

    def _write_digest(
        self, recent_tables: Tables, soldout_candidates: DataFrame
    ) -> None:
        df = build_digest(soldout_candidates, recent_tables, self.settings)
        metadata = {"last_run": self.settings.last_run.isoformat()}
        self.digest.write(df, replacing=self.digest.parts, notes=metadata)

    def _log(self) -> RunLog:
        return get_run_log(self._tables.spark, self._output)

    def _window_start(
        self, settings: Settings, fallback_last_run: datetime | None
    ) -> datetime:
        if self.digest.version and self._log().holds(settings.now):
            return datetime.fromisoformat(self.digest.notes["last_run"])
        last_run = self.stored_last_run()
        if last_run and last_run >= settings.now:
            raise ValueError(
                f"a run at {settings.now} does not follow the last one, at {last_run}"
            )
        return last_run or fallback_last_run or settings.now


def alert_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Execute the scheduled run at ``settings.now`` and return row counts for its five reports.

    The first run in an output folder resumes from the source's ``run_state``, if it exists.
    """
    return _execute_run(spark, source, settings, output).account()


def alert_run_message(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Execute the scheduled run if it is incomplete and return its stored message's contents."""
    run = _execute_run(spark, source, settings, output)
    message = AlertMessage(spark, run.message.path)
    metadata = message.notes
    attachment_row_counts = {
        name: attachment.read(metadata["attachments"][name]).select(count("*")).scalar()
        for name, attachment in run.attachments.items()
    }
    return message.table_rows().select(
        *(
            timestamp_ntz_literal(datetime.fromisoformat(metadata[name])).alias(name)
            for name in ("to_ts", "from_ts")
        ),
        lit(metadata["subject"]).alias("subject"),
        "*",
        attachment_row_counts["price_update_detail"].alias("n_price_rows"),
        attachment_row_counts["soldout_detail"].alias("n_soldout_rows"),
    )


def _execute_run(
    spark: SparkSession, source: Source, settings: Settings, output: str | None
) -> AlertRun:
    tables = Tables(spark, source)
    folder = output or new_shared_path(spark, "alerts")
    run = AlertRun(tables, folder, settings, get_source_last_run(tables))
    run.execute()
    return run
