"""Operational alerts and analytics for a parking marketplace, built on Spark.

Every job is a function ``job(spark, source, ...) -> DataFrame``, where ``source`` is a directory of
Parquet tables or a mapping from table name to DataFrame.
"""

from lotwatch.session import build_session
from lotwatch.settings import Settings
from lotwatch.sources.tables import Source, Tables

__all__ = ["Settings", "Source", "Tables", "build_session"]
