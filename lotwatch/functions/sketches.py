"""Approximate aggregates that use bounded-size sketches instead of buffering a group's rows."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_percentiles(column: str, *percents: int) -> list[Column]:
    """Return aggregates ``p10``, ``p50``, etc., computed from one sketch to keep them monotonic."""
    values = percentile_approx(column, [p / 100 for p in percents], PERCENTILE_ACCURACY)
    return [
        values[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
