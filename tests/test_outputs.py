"""Tests for stored tables, CSV attachments and the HTML digest."""

import csv
from datetime import date
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, nullif

from lotwatch import jobs
from lotwatch.plans.alerts.message import AlertMessage
from lotwatch.sinks import attachment, table
from lotwatch.sinks.attachment import CsvAttachment, CsvField
from lotwatch.sinks.table import BucketedTable, StoredTable
from lotwatch.sinks.versions import ConcurrentWriteError, StoredFolder
from tests.odd_marketplace import EDGE_CASE_NAMES
from tests.support import assert_same_rows, nulls_first, collect_rows


def make_parity_table(spark, path):
    return StoredTable(spark, path, "id bigint", col("id") % 2)


def ids(df):
    return sorted(
        (row.id for row in df.collect()), key=lambda n: -1 if n is None else n
    )


def read_csv_files(spark, path):
    contents = []
    for file in sorted(Path(StoredFolder(spark, path).current).glob("*.csv")):
        with file.open(encoding="utf-8", newline="") as handle:
            contents.append(list(csv.reader(handle)))
    return contents


def test_write_replaces_only_specified_partitions(spark, output):
    stored_table = make_parity_table(spark, output)
    stored_table.overwrite(spark.range(4))
    odd_folders = stored_table.parts["1"]
    stored_table.write(
        spark.range(10, 11), replacing=stored_table.partitions_of(spark.range(1))
    )
    assert stored_table.parts["1"] == odd_folders
    assert ids(StoredTable(spark, output).read()) == [1, 3, 10]


def test_null_key_is_written_to_null_partition(spark, output):
    stored_table = make_parity_table(spark, output)
    stored_table.overwrite(spark.range(2).select(nullif("id", lit(0)).alias("id")))
    assert ids(stored_table.read([table.NULL_PARTITION])) == [None]


def test_failed_write_leaves_table_unchanged(spark, output):
    make_parity_table(spark, output).write(spark.range(3), notes={"step": 1})
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        make_parity_table(spark, output).write(
            failing_df, replacing=["0", "1"], notes={"step": 2}
        )
    reopened = StoredTable(spark, output)
    assert (ids(reopened.read()), reopened.notes["step"]) == ([0, 1, 2], 1)


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, output):
    first_writer = make_parity_table(spark, output)
    snapshot_df = first_writer.overwrite(spark.range(2))
    second_writer = make_parity_table(spark, output)
    second_writer.overwrite(spark.range(5, 6))
    assert ids(snapshot_df) == [0, 1]
    assert second_writer.superseded_folders() == [
        str(Path(first_writer.folders("0")[0]).parent)
    ]
    with pytest.raises(ConcurrentWriteError):
        first_writer.write(spark.range(9))
    assert ids(StoredTable(spark, output).read()) == [5]


def test_appends_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(table, "MAX_FOLDERS_PER_PARTITION", 2)
    stored_table = make_parity_table(spark, output)
    for value in (0, 2, 4):
        stored_table.write(spark.range(value, value + 1))
    assert (ids(stored_table.read()), len(stored_table.parts["0"])) == ([0, 2, 4], 1)


def test_bucket_count_is_fixed_by_first_write(spark, output):
    BucketedTable(spark, output, "id bigint", "id", 3).write(spark.range(20))
    reopened = BucketedTable(spark, output, "id bigint", "id", 50)
    lookup_df = spark.range(7, 8)
    assert 7 in ids(reopened.read(reopened.partitions_of(lookup_df)))


def test_writer_removes_only_its_own_superseded_folders(spark, output):
    make_parity_table(spark, output).overwrite(spark.range(2))
    writer = make_parity_table(spark, output)
    for n_rows in (3, 4):
        writer.overwrite(spark.range(n_rows))
    writer.remove_own_superseded()
    assert sorted(folder.name[:7] for folder in Path(output).glob("v*")) == [
        "v000001",
        "v000003",
    ]
    assert ids(StoredTable(spark, output).read()) == [0, 1, 2, 3]


def test_overwrite_allows_schema_change_when_no_schema_is_declared(spark, output):
    StoredTable(spark, output).overwrite(spark.range(1))
    StoredTable(spark, output).overwrite(spark.range(1).withColumn("more", lit(2)))
    assert collect_rows(StoredTable(spark, output).read()) == [(0, 2)]


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_attachment_round_trips_special_characters(spark, output):
    texts = [
        *EDGE_CASE_NAMES,
        "\n",
        "\r",
        '"',
        ",",
        " ",
        "\x00",
        "\ufeffmark",
        '",\n"',
        "First",
    ]
    rows = [(first, second) for first in texts for second in texts]
    csv_attachment = CsvAttachment(
        spark, output, [CsvField("a", "First", "string"), CsvField("b", "B", "string")]
    )
    csv_attachment.write(spark.createDataFrame(rows, "a string, b string"))
    assert_same_rows(csv_attachment.read(), rows)


def test_soldout_export_preserves_sort_order_across_files(
    spark, sample, output, monkeypatch
):
    monkeypatch.setattr(attachment, "ROWS_PER_FILE", 100)
    jobs.soldout_csv_export(spark, sample, output=output)
    files = read_csv_files(spark, output)
    header = (
        "IATA,Airport,ParentId,ChildId,Listing,Capacity,Booked,Available,soldOutDate"
    )
    assert len(files) > 1
    assert {",".join(file[0]) for file in files} == {
        f"{header},Utilization,from_ts,to_ts"
    }
    actual = [
        (row[0], int(row[2]), date.fromisoformat(row[8]))
        for f in files
        for row in f[1:]
    ]
    report_rows = collect_rows(
        jobs.soldout_detail(spark, sample).select("iata", "location_id", "soldout_date")
    )
    assert actual == [
        (iata or "", *rest) for iata, *rest in sorted(report_rows, key=nulls_first)
    ]
    assert {len(row[9].partition(".")[2]) for file in files for row in file[1:]} == {4}


def test_empty_export_overwrites_previous_export_with_header_only(
    spark, odd, empty, output
):
    assert not jobs.price_update_csv_export(spark, odd, output=output).isEmpty()
    assert jobs.price_update_csv_export(spark, empty, output=output).isEmpty()
    header = "Iata,Airport,ListingID,Listing,From,To,Base Price,Price,Updated At,from_ts,to_ts"
    assert read_csv_files(spark, output) == [[header.split(",")]]


class TableCellParser(HTMLParser):
    """Collect the text of each HTML table cell, grouped by table and row."""

    def __init__(self):
        super().__init__()
        self.tables, self.in_cell = [], False

    def handle_starttag(self, tag, attrs):
        self.in_cell = tag == "td"
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag == "td":
            self.tables[-1][-1].append("")

    def handle_endtag(self, tag):
        self.in_cell = False

    def handle_data(self, data):
        if self.in_cell:
            self.tables[-1][-1][-1] += data


def read_page_tables(spark, source, output):
    lines = collect_rows(jobs.alert_digest_html(spark, source, output=output))
    files = sorted(Path(StoredFolder(spark, output).current).glob("part-*"))
    page = "".join(file.read_text(encoding="utf-8") for file in files)
    assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    assert lines == list(enumerate(page.split("\n")[:-1], start=1))
    parser = TableCellParser()
    parser.feed(page)
    return [rows[1:] for rows in parser.tables]


def test_html_digest_renders_all_three_reports(spark, odd, output):
    report_jobs = [
        jobs.deactivated_lots,
        jobs.price_update_summary,
        jobs.soldout_summary,
    ]
    expected = []
    for report_df in (job(spark, odd) for job in report_jobs):
        rows = report_df.collect()
        expected.append(
            [[str(v)[: 19 if isinstance(v, date) else None] for v in r] for r in rows]
        )
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert read_page_tables(no_coalesce_session, odd, output) == expected
    assert len(list(Path(StoredFolder(spark, output).current).glob("part-*"))) > 3
    stored_df = AlertMessage(spark, output).table_rows().orderBy("section", "position")
    assert collect_rows(stored_df.select("position", "cells")) == [
        numbered_row for rows in expected for numbered_row in enumerate(rows, start=1)
    ]


def test_html_digest_shows_placeholders_for_empty_reports(spark, empty, output):
    assert read_page_tables(spark, empty, output) == [
        [[f"There are no {subject} since 2025-03-09 15:00:00"]]
        for subject in ("deactivated lots", "Price Updates", "soldout lots")
    ]
