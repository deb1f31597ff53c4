"""The alert message: a subject, the digest as an HTML body, and the attachments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
)

from lotwatch.operators.frames import create_single_row_df, union_by_name
from lotwatch.operators.ordered import with_running_total
from lotwatch.plans.alerts.digest import ENTRY_ORDER, SECTIONS, alert_digest
from lotwatch.session import new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.versions import StoredFolder
from lotwatch.sources.tables import Source

# The subject, null placeholder and column headers match what recipients are used to.
SUBJECT = "ALERT: Price Update + Sold Out Report"
_NULL = "None"
_COLUMNS = {
    1: {
        "location_id": "ParentId",
        "lot_id": "ChildId",
        "listing": "Listing",
        "status": "Status",
        "deactivated_at": "Last Modified Time",
    },
    2: {
        "iata": "IATA",
        "airport": "Airport",
        "lot_id": "ListingId",
        "listing": "Listing",
    },
    3: {
        "iata": "IATA",
        "airport": "Airport",
        "location_id": "ParentId",
        "lot_id": "ChildId",
        "listing": "Listing",
        "soldout_dates": "Date",
    },
}
_PAGE_START = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Parking alerts</title>'
    "</head><body><h1>Parking alerts</h1><p>The attachments hold the details.</p>"
)
_PAGE_END = "</body></html>"
# Escape line breaks too, so that each table row stays on a single line of HTML.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}


class AlertMessage(StoredFolder):
    """A ready-to-send message, published atomically.

    The body is the files in ``current``, concatenated in filename order. ``notes`` contains the
    ``subject``, the run window (``from_ts`` to ``to_ts``) and the folders of the ``attachments``.
    """

    def write(
        self, digest: DataFrame, settings: Settings, attachments: Mapping[str, str]
    ) -> None:
        """Publish the message for the run given by ``settings``, replacing any previous version."""
        metadata = {
            "subject": SUBJECT,
            "from_ts": settings.last_run.isoformat(),
            "to_ts": settings.now.isoformat(),
            "attachments": dict(attachments),
        }
        with self.replacing(metadata) as folder:
            render_html_lines(digest, settings).write.text(folder)

    def lines(self) -> DataFrame:
        """Read the stored body as ``html`` lines with 1-based ``line`` numbers."""
        raw_lines = self.spark.read.text(self.current).select(
            col("value").alias("html"),
            struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            lit(1).alias("one"),
        )
        numbered_lines = with_running_total(raw_lines, [], "place", col("split"), "one")
        return numbered_lines.select((col("before") + 1).alias("line"), "html")

    def table_rows(self) -> DataFrame:
        """Parse the table rows in the stored body, returning their ``cells`` as plain text."""

        def extract_group(pattern: str) -> Column:
            return regexp_extract("html", pattern, 1)

        html = col("html")
        lines = self.lines().withColumn(
            "section", extract_group(r'data-section="(\d+)"').try_cast("int")
        )
        section_headers = lines.filter(html.startswith("<h2")).select(
            "section",
            extract_group(">([^<]*)</h2>").alias("title"),
            col("line").alias("opening"),
        )
        cells = regexp_extract_all(html, lit("<td[^>]*>([^<]*)</td>"))
        # Safe to broadcast: there is one header for each of the three sections.
        rows = lines.filter(html.startswith("<tr")).join(
            broadcast(section_headers), "section"
        )
        return rows.select(
            "section",
            "title",
            extract_group(r'\A<tr [^>]*data-item="(-?\d+)"')
            .try_cast("bigint")
            .alias("item_id"),
            (col("line") - col("opening")).alias("position"),
            transform(cells, _unescape_html).alias("cells"),
        )


def alert_digest_html(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the digest as an HTML page without a full alert run, and return its lines in order."""
    message = AlertMessage(spark, output or new_shared_path(spark, "message"))
    message.write(
        alert_digest(spark, source, settings, f"{message.path}/digest"), settings, {}
    )
    return message.lines().orderBy("line")


def render_html_lines(digest: DataFrame, settings: Settings) -> DataFrame:
    """Render a digest as the ordered lines of an HTML page."""
    static_lines = [
        (min(_COLUMNS) - 1, 0, _PAGE_START),
        (max(_COLUMNS) + 1, 0, _PAGE_END),
    ]
    cell_exprs = []
    for section in SECTIONS:
        number, columns = section.number, _COLUMNS[section.number]
        title = section.title.format(days=settings.horizon_days)
        header_cells = "".join(f"<th>{header}</th>" for header in columns.values())
        section_header = f'<h2 data-section="{number}">{title}</h2><table border="1"><tr>{header_cells}</tr>'
        static_lines += [(number, -1, section_header), (number, 1, "</table>")]
        cells = format_string("<td>%s</td>" * len(columns), *map(_escape_html, columns))
        placeholder = concat(
            lit(f'<td colspan="{len(columns)}">'), "message", lit("</td>")
        )
        cell_exprs.append(when(col("section") == number, coalesce(placeholder, cells)))
    row_html = format_string(
        '<tr data-section="%d" data-item="%s">%s</tr>',
        "section",
        coalesce(col("item_id").cast("string"), lit("")),
        coalesce(*cell_exprs),
    )
    truncated_ts = substring(col("deactivated_at").cast("string"), 1, 19)
    entries = digest.withColumn("deactivated_at", truncated_ts).select(
        "section", lit(0).alias("place"), *ENTRY_ORDER, row_html.alias("html")
    )
    static_array = array(*(struct(*map(lit, line)) for line in static_lines))
    static_rows = create_single_row_df(digest.sparkSession, lines=static_array).select(
        inline("lines").alias("section", "place", "html")
    )
    return (
        union_by_name([static_rows, entries])
        .orderBy("section", "place", *ENTRY_ORDER)
        .select("html")
    )


def _escape_html(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit(_NULL))
    for character, entity in _ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape_html(text: Column) -> Column:
    for character, entity in reversed(_ESCAPES.items()):
        text = replace(text, lit(entity), lit(character))
    return text
