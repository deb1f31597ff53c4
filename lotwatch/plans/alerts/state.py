"""Run state log, which records completed runs and provides the last run time.

Run times are stored as strings. Malformed entries remain in the log and are skipped on read.
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lotwatch.functions.clock import timestamp_ntz_literal, parse_run_time
from lotwatch.operators.frames import create_single_row_df
from lotwatch.operators.ordered import with_previous
from lotwatch.plans.alerts.deactivations import deactivation_cutoff
from lotwatch.plans.alerts.price_updates import price_cutoff
from lotwatch.session import new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Source, Tables

# Time bucket size for ordering runs. Runs are hours apart, so buckets can be wide.
RUN_BLOCK = timedelta(days=30)
_COMMIT_ORDER = ["committed_at", "run_id"]


class RunLog:
    """Persistent log of completed runs. A missing table is treated as an empty log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, SCHEMAS["run_state"], order_by=_COMMIT_ORDER
        )

    def last_run(self) -> datetime | None:
        """Return the local time of the most recently committed run, if any."""
        return get_last_run_time(self.table.read()) if self.table.version else None

    def holds(self, run_time: datetime) -> bool:
        """Return whether a run with the given local time has been committed."""
        if not self.table.version:
            return False
        runs = parse_valid_runs(self.table.read())
        return not runs.filter(
            col("run_ts") == timestamp_ntz_literal(run_time)
        ).isEmpty()

    def commit(self, run_time: datetime, committed_at: datetime) -> None:
        """Record a run atomically. Do nothing if it is already committed."""
        if self.holds(run_time):
            return
        entries = self.table.read()
        new_entry = create_single_row_df(
            self.table.spark,
            run_id=coalesce(entries.select(F.max("run_id")).scalar(), lit(0)) + 1,
            last_run=lit(run_time.isoformat(sep=" ", timespec="seconds")),
            committed_at=timestamp_ntz_literal(committed_at),
        )
        self.table.overwrite(entries.unionByName(new_entry))


def run_state_advance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Commit the current run to the log and return the time window of every run.

    A new log is seeded from the source run history. The commit time is ``duration`` after the
    run's start. The operation is idempotent: repeated calls record the run only once.
    """
    run_log = RunLog(spark, output or new_shared_path(spark, "run_state"))
    if not run_log.table.version:
        run_log.table.write(Tables(spark, source).run_state)
    start_utc = settings.now.replace(tzinfo=ZoneInfo(settings.zone)).astimezone(UTC)
    run_log.commit(settings.now, start_utc.replace(tzinfo=None) + duration)
    entries = run_log.table.read()
    current_run_id = _get_latest_run(entries).select("run_id").scalar()
    return _build_run_windows(entries).withColumn(
        "is_current", col("run_id") == current_run_id
    )


def run_state_latest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest run and the counts of changes pending for the next run.

    Before the first run, ``run_id`` is null and the window starts from ``settings.now``.
    """
    pending = window_cutoff(spark, source, settings).filter("in_window")

    def count_rows(table: str) -> Column:
        return pending.filter(col("table_name") == table).select(count("*")).scalar()

    latest_run = _get_latest_run(Tables(spark, source).run_state).select(
        F.max("run_id").alias("run_id"),
        coalesce(F.max("run_ts"), timestamp_ntz_literal(settings.now)).alias(
            "last_run"
        ),
        F.max("committed_at").alias("committed_at"),
    )
    return latest_run.withColumns(
        {
            "n_listing_changes": count_rows("listings"),
            "n_price_changes": count_rows("schedule_prices"),
        }
    )


def window_cutoff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing or price change with its report's cutoff, flagging those after it.

    Cutoffs are derived from the last recorded run. Use this to see why a change is or is not
    reported.
    """
    tables = Tables(spark, source)
    settings = replace(
        settings, last_run=get_last_run_time(tables.run_state) or settings.now
    )
    last_run = timestamp_ntz_literal(settings.last_run)

    def read_changes(table: str, key: str, cutoff: Column) -> DataFrame:
        return tables.read(table).select(
            lit(table).alias("table_name"),
            col(key).alias("changed_id"),
            "last_modified",
            cutoff.alias("cutoff"),
            (col("last_modified") > cutoff).eqNullSafe(True).alias("in_window"),
        )

    listings = read_changes(
        "listings", "listing_id", deactivation_cutoff(last_run, settings)
    )
    prices = read_changes(
        "schedule_prices", "schedule_id", price_cutoff(last_run, settings)
    )
    return listings.unionByName(prices)


def parse_valid_runs(entries: DataFrame) -> DataFrame:
    """Parse each entry's local run time into ``run_ts`` and drop malformed entries."""
    run_ts = parse_run_time(col("last_run")).alias("run_ts")
    return entries.select("run_id", run_ts, "committed_at").filter(
        col("run_ts").isNotNull()
    )


def get_last_run_time(entries: DataFrame) -> datetime | None:
    """Return the local run time of the latest valid entry, if any."""
    latest_run = _get_latest_run(entries).first()
    return latest_run.run_ts if latest_run else None


def _get_latest_run(entries: DataFrame) -> DataFrame:
    return parse_valid_runs(entries).orderBy(_COMMIT_ORDER, ascending=False).limit(1)


def _build_run_windows(entries: DataFrame) -> DataFrame:
    runs = with_previous(
        parse_valid_runs(entries), [], _COMMIT_ORDER, "run_ts", RUN_BLOCK
    )
    return runs.select(
        "run_id",
        coalesce("previous", "run_ts").alias("from_ts"),
        col("run_ts").alias("to_ts"),
    )
