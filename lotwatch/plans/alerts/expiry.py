"""Cleanup of alert outputs superseded by a newer run.

The library deletes only folders that it wrote in the current process, so a long-running service
can clean up after its own runs. Folders left by other processes are only listed, for the owner's
retention tool to delete.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from lotwatch.files import FileSystem
from lotwatch.plans.alerts.run import RUN_FOLDER_FORMAT, AlertRun, get_run_log
from lotwatch.sinks.versions import VersionedOutput


def expire_superseded_outputs(runs: Iterable[AlertRun]) -> None:
    """Delete outputs of these runs that a later completed run or attempt has superseded.

    The run state, the latest completed run's outputs and all outputs of incomplete runs are kept.
    Each output is unpublished before its files are deleted, so this is idempotent and safe to
    interrupt.
    """
    for run in runs:
        if run.is_complete():
            is_superseded = run.stored_last_run() != run.settings.now
            # Remove the message first because it references the attachments.
            for output in reversed(run.outputs):
                if is_superseded:
                    output.withdraw_own()
                output.remove_own_superseded()


def list_expirable_folders(spark: SparkSession, output: str) -> list[str]:
    """List the folders of superseded runs and superseded versions in the latest completed run."""
    run_log = get_run_log(spark, output)
    fs = FileSystem(spark, output)
    last_run = run_log.last_run()
    expirable = run_log.table.superseded_folders()
    for run_name in fs.names(f"{output}/runs"):
        run_folder = f"{output}/runs/{run_name}"
        try:
            run_time = datetime.strptime(run_name, RUN_FOLDER_FORMAT)
        except ValueError:
            continue
        if run_time == last_run:
            for output_name in fs.names(run_folder):
                expirable += VersionedOutput(
                    spark, f"{run_folder}/{output_name}"
                ).superseded_folders()
        elif run_log.holds(run_time):
            expirable.append(run_folder)
    return expirable
