"""Spark session setup and shared scratch storage for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from lotwatch.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

# Performance settings only: results do not depend on the session config, including its time zone.
# STARTUP_CONFIG must be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A run or micro-batch compiles more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled counts compress well, so a small partition can still justify its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, split skewed partitions well below the default threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Sketches per airport and weekday exceed the 128 groups that trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Status values are ASCII, and loading the ICU case mappings takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar(
    "scratch tables made in the open scope"
)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Omit ``master`` when using ``spark-submit``.

    Values set in ``config`` or by the cluster take precedence over the tuning defaults.
    """
    builder = SparkSession.builder.appName("lotwatch").config(
        map=STARTUP_CONFIG | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, (config or {}).get(key, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/lotwatch/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch table that survives executor loss, and read it back.

    Unlike a checkpoint, the table has size statistics that Spark can use to plan later joins.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "scratch")
    _scoped_scratch_tables.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that meet ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(lit(condition)).alias("n"))
    )
    return materialized_df, observation.get["n"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block.

    Use this for work whose results are persisted by then, such as a micro-batch.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""

    def submit(pool: ThreadPoolExecutor, item: Item) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), item
        )

    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, item) for item in items]
        return [future.result() for future in futures]
