"""On-demand change reports that run between scheduled runs without updating the run state."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwatch.plans.alerts.attachments import with_run_window
from lotwatch.plans.alerts.deactivations import deactivated_lots
from lotwatch.plans.alerts.price_updates import (
    price_update_detail,
    price_update_summary,
)
from lotwatch.plans.alerts.run import get_source_last_run, get_run_log
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

CHANGE_REPORTS = {
    job.__name__: job
    for job in (deactivated_lots, price_update_detail, price_update_summary)
}


def run_report_on_demand(
    spark: SparkSession,
    source: Source,
    report: str,
    now: datetime,
    last_run: datetime | None = None,
    alerts: str | None = None,
    base_settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run one of the ``CHANGE_REPORTS`` and return all of its rows with the run window.

    The window starts at ``last_run``, which defaults to the result of ``stored_last_run``.
    """
    window_start = last_run or stored_last_run(Tables(spark, source), now, alerts)
    settings = replace(base_settings, now=now, last_run=window_start)
    return with_run_window(CHANGE_REPORTS[report](spark, source, settings), settings)


def stored_last_run(
    tables: Tables, now: datetime, alerts: str | None = None
) -> datetime:
    """Return the last run time in the ``alerts`` folder, falling back to the source, then ``now``."""
    logged_last_run = get_run_log(tables.spark, alerts).last_run() if alerts else None
    return logged_last_run or get_source_last_run(tables) or now
