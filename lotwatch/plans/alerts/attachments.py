"""CSV attachments for the two detail reports, with the run window added to each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.functions.clock import timestamp_ntz_literal
from lotwatch.plans.alerts.price_updates import price_update_detail
from lotwatch.plans.alerts.soldout import soldout_detail
from lotwatch.session import new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.attachment import (
    PRICE_FIELDS,
    SOLDOUT_FIELDS,
    CsvAttachment,
    CsvField,
)
from lotwatch.sources.tables import Source

_WINDOW_FIELDS = [
    CsvField(name, name, "timestamp_ntz") for name in ("from_ts", "to_ts")
]


def price_update_csv_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the price attachment, replacing any previous version, and read it back."""
    attachment = price_attachment(
        spark, output or new_shared_path(spark, "price_attachment")
    )
    attachment.write(
        with_run_window(price_update_detail(spark, source, settings), settings)
    )
    return attachment.read()


def soldout_csv_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the sold-out attachment, replacing any previous version, and read it back."""
    attachment = soldout_attachment(
        spark, output or new_shared_path(spark, "soldout_attachment")
    )
    attachment.write(with_run_window(soldout_detail(spark, source, settings), settings))
    return attachment.read().withColumn(
        "utilization", col("utilization").cast("double")
    )


def price_attachment(spark: SparkSession, path: str) -> CsvAttachment:
    """Return the price attachment stored at ``path``."""
    return CsvAttachment(spark, path, PRICE_FIELDS + _WINDOW_FIELDS)


def soldout_attachment(spark: SparkSession, path: str) -> CsvAttachment:
    """Return the sold-out attachment stored at ``path``."""
    return CsvAttachment(spark, path, SOLDOUT_FIELDS + _WINDOW_FIELDS)


def with_run_window(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the local timestamps of the last and current runs as ``from_ts`` and ``to_ts``."""
    return df.withColumns(
        {
            "from_ts": timestamp_ntz_literal(settings.last_run),
            "to_ts": timestamp_ntz_literal(settings.now),
        }
    )
