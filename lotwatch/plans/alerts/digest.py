"""Alert digest: the message's three titled sections, each included even when empty."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from lotwatch.operators.frames import create_single_row_df, union_by_name
from lotwatch.operators.listings import with_location_details
from lotwatch.plans.alerts.deactivations import (
    build_deactivation_rows,
    get_newly_deactivated,
)
from lotwatch.plans.alerts.price_updates import (
    build_price_summary,
    get_repriced_lot_ids,
)
from lotwatch.plans.alerts.soldout import (
    get_soldout_candidates,
    get_upcoming_soldout_days,
    build_soldout_summary,
)
from lotwatch.session import (
    run_concurrently,
    materialize,
    new_shared_path,
    scratch_scope,
)
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables


class Section(NamedTuple):
    """A message section, its source report and the column that identifies its items."""

    number: int
    report: str
    item: str
    title: str
    subject: str


# Titles and wording match what recipients are used to.
SECTIONS = [
    Section(
        1, "deactivated_lots", "lot_id", "Deactivated Lots Report", "deactivated lots"
    ),
    Section(
        2, "price_update_summary", "lot_id", "Pricing Updates Summary", "Price Updates"
    ),
    Section(
        3,
        "soldout_summary",
        "location_id",
        "Soldout Lots {days} day Summary",
        "soldout lots",
    ),
]
_EMPTY_REPORT_TEMPLATE = "There are no {subject} since {last_run:%Y-%m-%d %H:%M:%S}"

_SCHEMA = (
    "section int, title string, item_id bigint, n_rows bigint, iata string, airport string, "
    "location_id bigint, lot_id bigint, listing string, status string, "
    "deactivated_at timestamp_ntz, soldout_dates string, message string"
)
# Columns missing from a report are null, so these keys preserve each report's own sort order.
ENTRY_ORDER = ["iata", "location_id", "item_id"]


def alert_digest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return the digest, with a placeholder row for each empty section."""
    tables = Tables(spark, source)
    digest_table = get_digest_table(spark, output or new_shared_path(spark, "digest"))
    with scratch_scope(spark):
        digest = digest_table.overwrite(
            build_digest(get_soldout_candidates(tables, settings), tables, settings)
        )
    return digest.orderBy("section", *ENTRY_ORDER)


def get_digest_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the digest table at ``path``, partitioned by section and sorted in report order."""
    return StoredTable(spark, path, _SCHEMA, col("section"), ENTRY_ORDER)


def build_digest(
    soldout_candidates: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Compute the three section reports once and add the title and row count to each row."""
    reports = _build_section_reports(soldout_candidates, tables, settings)
    combined = union_by_name(
        reports[section.report].withColumns(
            {"section": lit(section.number), "item_id": col(section.item)}
        )
        for section in SECTIONS
    )
    observation = Observation()
    count_exprs = [
        count_if(col("section") == s.number).alias(s.report) for s in SECTIONS
    ]
    entries = materialize(combined.observe(observation, *count_exprs))
    n_rows = {section: observation.get[section.report] for section in SECTIONS}
    placeholders = [
        create_single_row_df(tables.spark, section=lit(s.number))
        for s in SECTIONS
        if not n_rows[s]
    ]
    header = coalesce(
        *(_section_header(section, n_rows[section], settings) for section in SECTIONS)
    )
    return (
        union_by_name([entries, *placeholders])
        .withColumn("heading", header)
        .select("*", "heading.*")
    )


def _build_section_reports(
    soldout_candidates: DataFrame, tables: Tables, settings: Settings
) -> dict[str, DataFrame]:
    """Build each section's rows. Both summaries share the joins that add location details."""
    lots = union_by_name(
        [
            get_repriced_lot_ids(tables, settings),
            get_upcoming_soldout_days(soldout_candidates, tables, settings),
        ]
    )
    shared_inputs = [
        get_newly_deactivated(tables.listings, settings),
        with_location_details(
            lots, tables.listings, tables.near_me, tables.near_me_listings
        ),
    ]
    deactivated, enriched_lots = run_concurrently(
        tables.spark, materialize, shared_inputs
    )
    is_sold_out = col("avail_date").isNotNull()
    return {
        "deactivated_lots": build_deactivation_rows(deactivated, tables.listings),
        "price_update_summary": build_price_summary(enriched_lots.filter(~is_sold_out)),
        "soldout_summary": build_soldout_summary(enriched_lots.filter(is_sold_out)),
    }


def _section_header(section: Section, n_rows: int, settings: Settings) -> Column:
    """Return the section's title, row count and message as a struct; null for other sections."""
    empty_message = _EMPTY_REPORT_TEMPLATE.format(
        subject=section.subject, last_run=settings.last_run
    )
    header = struct(
        lit(section.title.format(days=settings.horizon_days)).alias("title"),
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(None if n_rows else empty_message).cast("string").alias("message"),
    )
    return when(col("section") == section.number, header)
