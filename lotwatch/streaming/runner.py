"""Run streaming queries that persist their state in stored tables.

Updates can arrive days late and must still be applied, so no watermark could safely evict their
state. The jobs therefore keep state in partitioned Parquet tables instead of the executors' state
stores, and each micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwatch.files import FileSystem
from lotwatch.session import scratch_scope
from lotwatch.sinks.table import PartitionSplit, StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and cleanup options for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch. Unlimited if omitted.
        every: Processing-time trigger interval. If omitted, the stream processes all available
            input and stops, and the next run resumes from there.
        expire: After each batch, delete the directories that this run wrote and has since
            superseded. Readers still using one of those versions will fail.
    """

    files_per_batch: int | None = None
    every: timedelta | None = None
    expire: bool = False


AVAILABLE_NOW = Pace()

# Approximate number of dates and weeks in a streaming table. Used only to estimate bucket counts.
USUAL_DATES, USUAL_WEEKS = 100, 50


class TableChange(NamedTuple):
    """A micro-batch's changes to a table, expressed as arguments to ``StoredTable.write``."""

    rows: DataFrame
    replacing: Collection[str] = ()
    carried: DataFrame | None = None
    notes: Mapping | None = None


def replace_matching_rows(split: PartitionSplit, df: DataFrame) -> TableChange:
    """Build a change that replaces the split's matching rows with ``df`` and preserves the rest."""
    return TableChange(df, split.partitions, split.others)


def run_stream(
    stream: DataFrame,
    output_dir: str,
    trigger_config: Pace,
    handlers: Mapping[StoredTable, Callable[[DataFrame], TableChange]],
) -> None:
    """Apply each micro-batch to each table exactly once, in the order of ``handlers``.

    Each table commits the batch ID atomically with its rows. When Spark replays a batch after a
    restart, tables that have already committed it are skipped.
    """
    checkpoint = f"{output_dir}/checkpoint"
    has_checkpoint = FileSystem(stream.sparkSession, checkpoint).exists(checkpoint)
    if not has_checkpoint and any(table.version for table in handlers):
        raise RuntimeError(
            f"the tables in {output_dir} cannot be continued without {checkpoint}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for table, handler in handlers.items():
            if table.notes.get("batch", -1) < batch_id:
                with scratch_scope(table.spark):
                    change = handler(batch)
                    metadata = {**(change.notes or {}), "batch": batch_id}
                    table.write(change.rows, change.replacing, metadata, change.carried)
                if trigger_config.expire:
                    table.remove_own_superseded()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    if trigger_config.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_config.every.total_seconds()} seconds"
        )
    writer.start().awaitTermination()
