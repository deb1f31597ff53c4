"""Seasonal sold-out trends derived from archived alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    lit,
    trunc,
    try_divide,
    upper,
    when,
)

from lotwatch.sources.old_attachments import FORMATS, parse_attachments
from lotwatch.sources.tables import Source, Tables


def soldout_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sold-out lot-days, alert lead times and prior-year counts per airport and month.

    Each lot-day is also counted under the same month of the next year to avoid a self-join.
    """
    attachments = Tables(spark, source).report_attachments
    alerts = parse_attachments(
        attachments.filter(attachments.file_name == FORMATS["soldout_detail"].file_name)
    )
    lot_days = (
        alerts.filter(col("soldout_date").isNotNull())
        .groupBy(
            upper(coalesce("iata", lit(""))).alias("iata"), "lot_id", "soldout_date"
        )
        .agg(datediff("soldout_date", F.min("to_ts").cast("date")).alias("lead"))
    )
    month = add_months(trunc("soldout_date", "month"), col("months_later"))
    is_current_year = col("months_later") == 0
    n_current = col("n_own")
    n_prior = col("n_prior")
    return (
        lot_days.withColumn("months_later", explode(lit([0, 12])))
        .groupBy("iata", month.alias("month_start"), "lot_id")
        .agg(
            count_if(is_current_year).alias("n_own"),
            count_if(~is_current_year).alias("n_prior"),
            F.sum(when(is_current_year, col("lead"))).alias("leads"),
        )
        .groupBy("iata", "month_start")
        .agg(
            F.sum(n_current).alias("n_lot_days"),
            count_if(n_current > 0).alias("n_lots"),
            try_divide(F.sum("leads"), F.sum(n_current)).alias("mean_lead_days"),
            F.sum(n_prior).alias("prior_year_lot_days"),
            count_if((n_current > 0) & (n_prior > 0)).alias("n_returning_lots"),
        )
        .filter(col("n_lot_days") > 0)
    )
