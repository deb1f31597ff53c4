"""Import legacy price and sold-out attachments that predate this library.

A legacy file has a title with the run's time window, a header row, and records with unquoted
fields delimited by a comma and a space, with ``None`` for null. A record consists of an airport
code and name, IDs, a label and five typed fields. Names may contain the delimiter, the label may
also contain line feeds, and an empty code is written without a delimiter.

Files are email-sized, so each is split into records by the task that reads it. Every line
belongs to exactly one record, with one of the following ``status`` values:

- ``loaded``: a valid row for the history table.
- ``heading`` or ``empty``: the title and header row, or an empty line.
- ``duplicate``: an earlier file contains the same run with the same content.
- ``conflict``: files contain the same run with different content, so all are rejected.
- ``unreadable``: an entire file with an unknown name, or a missing title or header row.
- ``malformed``: truncated, or containing a value that is invalid or does not fit its type.
- ``ambiguous``: has several possible parses that the rest of the archive cannot resolve.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    decode,
    flatten,
    get,
    is_valid_utf8,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trunc,
    when,
    zeroifnull,
)

from lotwatch.operators.frames import union_by_name
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, new_shared_path
from lotwatch.sinks.attachment import PRICE_FIELDS, SOLDOUT_FIELDS, CsvField
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.tables import Source, Tables

# Legacy file format conventions.
_NULL = "None"
_CODE_PATTERN = "[A-Za-z0-9]{3,4}"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"
_VALUE_PATTERNS = {
    "int": r"-?\d+",
    "decimal(12,2)": r"-?\d+\.\d\d",
    "decimal(18,4)": r"-?\d+\.\d{4}",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}
_N_TYPED_FIELDS = 5

_RUN_KEY = ["report", "from_ts", "to_ts"]
_REJECTED_STATUSES = ["conflict", "unreadable", "malformed", "ambiguous"]


class LegacyFormat(NamedTuple):
    """A legacy attachment format and the regex patterns for parsing its records."""

    file_name: str
    headings: str
    fields: Sequence[CsvField]

    @property
    def ids(self) -> str:
        """Regex for the IDs between the airport and the label."""
        return r"(\d+), " * sum(field.type == "bigint" for field in self.fields)

    @property
    def typed(self) -> str:
        """Regex for the typed fields after the label."""
        return "".join(
            f", ({_VALUE_PATTERNS[field.type]}|{_NULL})"
            for field in self.fields[-_N_TYPED_FIELDS:]
        )

    @property
    def whole_line(self) -> str:
        """Regex for a complete single-line record."""
        return rf"(?:[^\n]*?, )?{self.ids}[^\n]*{self.typed}(?:\n|\z)"

    @property
    def record(self) -> str:
        """Regex for a multiline record, falling back to a single line.

        A match never extends into the start of another record, so truncated records stay separate.
        """
        start = rf"(?:[^\n]*?, )?{self.ids}"
        end = rf"[^\n]*{self.typed}\n"
        line = r"[^\n]*+\n"
        next_record = f"(?={_CODE_PATTERN}, ){self.whole_line}"
        middle = f"(?:(?!{start}|{end}){line})*+"
        return f"(?!{end})(?={start}){line}{middle}(?!{next_record}){end}|{line}"


FORMATS = {
    "price_update_detail": LegacyFormat(
        "priceUpdate.csv",
        "Iata, Airport, ListingID,Listing,From,To,Base Price,Price,Updated At",
        PRICE_FIELDS,
    ),
    "soldout_detail": LegacyFormat(
        "soldOutAlert.csv",
        ",".join(field.heading for field in SOLDOUT_FIELDS),
        SOLDOUT_FIELDS,
    ),
}


def report_archive_import(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load legacy attachments into typed history tables and return all records with their status.

    Writes one table per report and a ``rejected`` table of raw text to ``output``. Reimporting
    a run replaces its existing rows.
    """
    return _write_history(
        parse_attachments(Tables(spark, source).report_attachments), output
    )


def import_old_attachments(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Import the UTF-8 or Latin-1 files under ``archive``. See ``report_archive_import``."""
    text = col("content").cast("string")
    content = when(is_valid_utf8(text), text).otherwise(decode("content", "ISO-8859-1"))
    files_df = spark.read.load(archive, "binaryFile", recursiveFileLookup=True).select(
        col("path").alias("attachment_id"),
        "_metadata.file_name",
        content.alias("content"),
    )
    return _write_history(parse_attachments(files_df), output)


def parse_attachments(attachments_df: DataFrame) -> DataFrame:
    """Return each record's line range and status, with its values if loaded, else its raw text."""
    files_df = materialize(_parse_files(attachments_df))
    headers_df = files_df.filter(col("n_head_lines").isNotNull()).withColumns(
        {"text": col("head"), "n_lines": col("n_head_lines"), "status": lit("heading")}
    )
    unreadable_df = files_df.filter(col("n_head_lines").isNull()).withColumns(
        {
            "text": col("body"),
            "n_lines": _count_line_feeds("body"),
            "status": lit("unreadable"),
        }
    )
    readable_df = _with_run_status(files_df.filter(col("n_head_lines").isNotNull()))
    records_df = materialize(
        union_by_name(
            _parse_records(
                _split_records(readable_df.filter(col("report") == report), fmt), fmt
            )
            for report, fmt in FORMATS.items()
        )
    )
    file_level_df = union_by_name([headers_df, unreadable_df]).withColumn(
        "line", lit(1)
    )
    field_names = dict.fromkeys(
        field.name for fmt in FORMATS.values() for field in fmt.fields
    )
    is_loaded = col("status") == "loaded"
    return union_by_name(
        [_resolve_ambiguous_records(records_df), file_level_df]
    ).select(
        "attachment_id",
        "line",
        "n_lines",
        "status",
        *_RUN_KEY,
        *(when(is_loaded, col(name)).alias(name) for name in field_names),
        when(~is_loaded, col("text")).alias("text"),
    )


def get_history_table(spark: SparkSession, output: str, report: str) -> StoredTable:
    """Return the table of a report's imported rows and run windows, partitioned by quarter."""
    columns = ", ".join(
        f"{field.name} {field.type}" for field in FORMATS[report].fields
    )
    schema = f"{columns}, from_ts timestamp_ntz, to_ts timestamp_ntz"
    quarter = trunc(col("to_ts").cast("date"), "quarter")
    return StoredTable(spark, f"{output}/{report}", schema, quarter)


def _write_history(parsed_df: DataFrame, output: str | None) -> DataFrame:
    spark = parsed_df.sparkSession
    records_df = materialize(parsed_df)
    output = output or new_shared_path(spark, "attachment_history")
    status = col("status")
    by_run = records_df.filter(status != "unreadable").groupBy(*_RUN_KEY)
    valid_runs_df = materialize(
        by_run.agg(bool_and(status != "conflict").alias("ok")).filter("ok")
    )
    for report in FORMATS:
        table = get_history_table(spark, output, report)
        matches_report = col("report") == report
        existing = table.split_by(
            valid_runs_df.filter(matches_report), ["from_ts", "to_ts"]
        )
        loaded_df = records_df.filter(matches_report & (status == "loaded"))
        table.write(loaded_df, existing.partitions, carried=existing.others)
    rejected_df = records_df.filter(status.isin(_REJECTED_STATUSES))
    StoredTable(spark, f"{output}/rejected").overwrite(
        rejected_df.select("attachment_id", "line", "status", "text")
    )
    return records_df


def _count_line_feeds(text: str | Column) -> Column:
    return length(text) - length(replace(text, lit("\n"), lit("")))


def _parse_files(attachments_df: DataFrame) -> DataFrame:
    """Extract each file's run key, ``head`` and ``body``.

    For unreadable files, ``n_head_lines`` is null and ``body`` holds the entire content.
    """
    content = regexp_replace(coalesce("content", lit("")), r"(?<=[^\n])\z", "\n")
    header, from_ts, to_ts, column_headers = (
        regexp_extract(
            "content",
            rf"\ADATE:,({_TIMESTAMP_PATTERN})\n? to ({_TIMESTAMP_PATTERN})\n([^\n]*)\n",
            group,
        )
        for group in range(4)
    )
    report_cases = (
        when(
            (col("file_name") == fmt.file_name) & (column_headers == fmt.headings),
            report,
        )
        for report, fmt in FORMATS.items()
    )
    parsed_df = attachments_df.withColumn("content", content).withColumns(
        {
            "report": coalesce(*report_cases),
            "from_ts": from_ts.try_cast("timestamp_ntz"),
            "to_ts": to_ts.try_cast("timestamp_ntz"),
        }
    )
    is_readable = isnotnull("report") & isnotnull("from_ts") & isnotnull("to_ts")
    return parsed_df.withColumn("head", when(is_readable, header)).select(
        "attachment_id",
        *_RUN_KEY,
        "head",
        _count_line_feeds("head").alias("n_head_lines"),
        substr("content", zeroifnull(length("head")) + 1).alias("body"),
    )


def _with_run_status(files_df: DataFrame) -> DataFrame:
    """Add a ``status`` column that flags duplicate or conflicting files for the same run."""
    digest = sha2("body", 256)
    duplicate_runs_df = (
        files_df.groupBy(*_RUN_KEY)
        .agg(
            count("*").alias("n_files"),
            F.min("attachment_id").alias("original"),
            (F.min(digest) != F.max(digest)).alias("differ"),
        )
        .filter("n_files > 1")
    )
    is_duplicate = col("attachment_id") != col("original")
    status = when(col("differ"), "conflict").when(is_duplicate, "duplicate")
    return salted_join(
        files_df, materialize(duplicate_runs_df), _RUN_KEY, "left"
    ).withColumn("status", status)


def _split_records(files_df: DataFrame, fmt: LegacyFormat) -> DataFrame:
    """Split files into records with their line range and ``text``, minus the final line feed."""
    # Pad to one element per line, so each record's index is the offset of its first line.
    padded = transform(
        regexp_extract_all("body", lit(fmt.record), 0),
        lambda text: concat(
            array(text), array_repeat(lit(""), _count_line_feeds(text) - 1)
        ),
    )
    lines_df = files_df.select(
        "*", posexplode(flatten(padded)).alias("index", "record")
    )
    return lines_df.filter(col("record") != "").select(
        "attachment_id",
        *_RUN_KEY,
        "status",
        (col("n_head_lines") + col("index") + 1).alias("line"),
        _count_line_feeds("record").alias("n_lines"),
        left("record", length("record") - 1).alias("text"),
    )


def _parse_records(records_df: DataFrame, fmt: LegacyFormat) -> DataFrame:
    """Parse and validate field values, assuming the airport name ends at the first IDs.

    The ``could`` column flags records where the IDs could also start at a later position.
    """
    text = col("text")
    ids_pattern = fmt.ids
    fields = fmt.fields
    tail = substring_index(text, ", ", -_N_TYPED_FIELDS)
    head = left(text, length(text) - length(tail) - len(", "))
    head_pattern = rf"(?s)\A(?:({_CODE_PATTERN}), )?+([^\n]*?), {ids_pattern}(.*)\z"
    head_values = (
        regexp_extract("head", head_pattern, n + 1)
        for n in range(len(fields) - _N_TYPED_FIELDS)
    )
    split_df = records_df.withColumn("head", head).withColumn(
        "texts", concat(array(*head_values), split(tail, ", "))
    )
    values = {}
    is_valid = concat(lit(", "), tail).rlike(rf"\A{fmt.typed}\z")
    for position, field in enumerate(fields):
        raw_value = get("texts", position)
        values[field.name] = when(raw_value != _NULL, raw_value).try_cast(field.type)
        # If head_pattern does not match, the IDs are empty strings and also fail this check.
        is_valid &= values[field.name].isNotNull() | raw_value.eqNullSafe(_NULL)
    status = (
        when(col("status").isNotNull(), col("status"))
        .when(text == "", "empty")
        .when(~is_valid, "malformed")
        .when(text.rlike(rf"\n{fmt.whole_line}"), "ambiguous")
        .otherwise("loaded")
    )
    is_ambiguous = col("head").rlike(
        rf"\A(?:{_CODE_PATTERN}, )?+(?>[^\n]*?, (?={ids_pattern}))[^\n]*?, {ids_pattern}"
    )
    return split_df.withColumns(
        {**values, "status": status, "could": is_ambiguous}
    ).drop("head", "texts")


def _resolve_ambiguous_records(records_df: DataFrame) -> DataFrame:
    """Mark records with several parses as ambiguous unless an unambiguous one has that airport."""
    is_loaded = col("status") == "loaded"
    is_ambiguous = col("could")
    keyed_df = records_df.withColumn("place", struct("iata", "airport"))
    known_airports_df = keyed_df.filter(is_loaded & ~is_ambiguous).select(
        "place", lit(True).alias("attested")
    )
    ambiguous_df = keyed_df.filter(is_loaded & is_ambiguous).join(
        known_airports_df.distinct(), "place", "left"
    )
    status = when(col("attested"), "loaded").otherwise("ambiguous")
    return union_by_name(
        [
            keyed_df.filter(~(is_loaded & is_ambiguous)),
            ambiguous_df.withColumn("status", status),
        ]
    )
