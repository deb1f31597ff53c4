"""Exact price ranks and medians, computed from frequency counts instead of sorting all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from lotwatch.operators.ordered import with_running_total
from lotwatch.session import materialize

# Prices are whole cents, so a band of this width holds at most 10,000 distinct values.
_BAND_WIDTH = 100


def build_price_distribution(
    df: DataFrame, key: str, price_col: str, weight: Column | int = 1
) -> DataFrame:
    """Count each key's weighted rows at each price (``n``), below it (``before``) and in ``total``."""
    counts = materialize(df.groupBy(key, price_col).agg(F.sum(lit(weight)).alias("n")))
    return with_running_total(
        counts, [key], price_col, floor(col(price_col) / _BAND_WIDTH), "n"
    )


def compute_median_prices(
    distribution: DataFrame, key: str, price_col: str
) -> DataFrame:
    """Compute each key's ``median_price`` as an exact decimal from its price distribution."""

    def price_at(rank: Column) -> Column:
        contains_rank = rank.between(col("before") + 1, col("before") + col("n"))
        return F.max(when(contains_rank, col(price_col)))

    median_rank = (col("total") + 1) / 2
    median = (price_at(floor(median_rank)) + price_at(ceil(median_rank))) / 2
    return distribution.groupBy(key).agg(median.alias("median_price"))
