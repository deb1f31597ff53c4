"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, struct, transform, when

from lotwatch.operators.frames import unique_column_name


def document_key() -> Column:
    """Return the document join key, which is never null even if the id or the text is.

    Rows with the same id and text count as one document. Rows that only share an id do not.
    """
    # Match the nullable fields of a stored key, or a join would add a cast and an extra shuffle.
    return struct("doc_id", when(isnotnull("text"), F.hash("text")).alias("variant"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns of the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
    join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup`` and add fields derived from the match.

    ``build_fields`` receives the other lookup columns as a struct, or null if no row matches.
    ``join`` optionally replaces the default left join.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    lookup_key, *value_cols = lookup.columns
    left = df.withColumn(key_col, key)
    right = lookup.select(
        col(lookup_key).alias(key_col), struct(*value_cols).alias(match_col)
    )
    joined = (
        join(left, right, [key_col], "left")
        if join
        else left.join(right, key_col, "left")
    )
    return with_struct_fields(joined, build_fields(col(match_col))).drop(
        key_col, match_col
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def collect_languages(per_language: DataFrame, max_languages: int) -> list[Row]:
    """Collect a model's per-language rows sorted by ``lang``, raising above ``max_languages``."""
    rows = per_language.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")
    return rows
