"""Pivot listing attributes from key-value rows to typed columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lower, when

from lotwatch.functions.text import is_yes
from lotwatch.operators.listings import get_counting_rules
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# Attribute keys defined by the marketplace.
AMENITY_KEYS = {"covered": 11, "valet": 12, "charger": 39}
SHUTTLE_MINUTES_KEY = 17


def listing_attr_pivot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot attributes to one typed row per listing and count keys with conflicting values."""
    return parse_listing_attributes(Tables(spark, source).listing_attrs, settings)


def attr_lookup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the counting rules used by the sold-out reports, one row per stored attribute."""
    return get_counting_rules(
        Tables(spark, source).listing_attrs, settings.counting_rule_key
    )


def parse_listing_attributes(attrs: DataFrame, settings: Settings) -> DataFrame:
    """Return each listing's boolean flags, minimum shuttle wait and number of conflicting keys.

    A flag is true if any row for its key has a yes value.
    """
    value = col("param_value")
    is_number = value.rlike(r"\A[0-9]{1,9}\z")
    per_key = attrs.groupBy("listing_id", "service_key_id").agg(
        bool_or(is_yes(value)).alias("yes"),
        F.min(when(is_number, value.try_cast("int"))).alias("number"),
        (F.min(lower(value)) != F.max(lower(value))).alias("conflict"),
    )

    def pivot_key(key: int, column: str) -> Column:
        return F.max(when(col("service_key_id") == key, col(column)))

    flag_keys = {"optimistic": settings.counting_rule_key, **AMENITY_KEYS}
    return per_key.groupBy("listing_id").agg(
        *(pivot_key(key, "yes").alias(name) for name, key in flag_keys.items()),
        pivot_key(SHUTTLE_MINUTES_KEY, "number").alias("shuttle_minutes"),
        count_if("conflict").alias("n_conflicts"),
    )
