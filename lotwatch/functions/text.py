"""Column expressions for status values and display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    when,
)

# Marketplace status and attribute values, and the separator used in its report labels.
ACTIVE = "active"
INACTIVE = "in-active"
YES = "yes"
LABEL_SEPARATOR = " -  "


def is_active(status: str | Column) -> Column:
    """Check whether a status is active (case-insensitive). Return null for a null status."""
    return lower(status) == ACTIVE


def is_inactive(status: str | Column) -> Column:
    """Check whether a status is inactive (case-insensitive). Return null for a null status."""
    return lower(status) == INACTIVE


def is_yes(value: str | Column) -> Column:
    """Check whether an attribute value is "yes" (case-insensitive). Return false for null."""
    return lower(value).eqNullSafe(YES)


def display_label(location_name: str | Column, lot_name: str | Column) -> Column:
    """Concatenate the location and lot names into a label. Return null if either is null."""
    return concat(location_name, lit(LABEL_SEPARATOR), lot_name)


def to_ascii(text: str | Column) -> Column:
    """Replace each non-ASCII code point with a single question mark."""
    return regexp_replace(text, r"[^\x00-\x7F]", "?")


def concat_distinct(value: str | Column) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string, or null if there are none.

    Intended for low-cardinality columns, such as airport codes or dates within a horizon.
    """
    values = sort_array(collect_set(value))
    return when(size(values) > 0, array_join(values.cast("array<string>"), ", "))
