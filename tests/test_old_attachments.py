"""Tests for importing legacy attachments. All files here, including malformed ones, are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

from lotwatch import jobs
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.old_attachments import (
    FORMATS,
    get_history_table,
    import_old_attachments,
)
from tests.odd_marketplace import EDGE_CASE_NAMES
from tests.support import run_query, assert_same_rows, at, collect_rows

PRICES, SOLD = FORMATS.values()
WINDOW = at("2021-05-01 06:00"), at("2021-05-01 11:00")
LATER_WINDOW = WINDOW[1], at("2021-05-01 15:00")
COUNTS = 10, 9, 1, date(2021, 5, 3), Decimal("90.0000")
SOLD_OUT = ("AAA", "Bay", 1, 2, "Inn", *COUNTS)


def make_legacy_file(legacy_format, rows, window=WINDOW):
    lines = [
        r if isinstance(r, str) else ", ".join(map(str, r)).removeprefix(", ")
        for r in rows
    ]
    header = [f"DATE:,{window[0]} to {window[1]}", legacy_format.headings]
    return legacy_format.file_name, "".join(f"{line}\n" for line in header + lines)


def make_archive(source_of, *files):
    return source_of(report_attachments=[(n, *file) for n, file in enumerate(files)])


def assert_accounts_for_every_line(records_df, source):
    covered = Counter(
        (file_id, line)
        for file_id, first_line, n_lines in collect_rows(
            records_df.select("attachment_id", "line", "n_lines")
        )
        for line in range(first_line, first_line + n_lines)
    )
    files = run_query(
        source,
        "SELECT attachment_id, content FROM report_attachments WHERE content <> ''",
    )
    line_counts = {
        file_id: content.removesuffix("\n").count("\n") + 1
        for file_id, content in files
    }
    assert covered == Counter(
        (file_id, line + 1)
        for file_id in line_counts
        for line in range(line_counts[file_id])
    )


def test_parses_names_with_delimiters_and_line_breaks(spark, source_of, output):
    airports = [
        ("AAA", "Bay, North"),
        (None, None),
        ("", "Aéroport"),
        ("", ""),
        ("1G4", "Canyon"),
    ]
    names = [
        *EDGE_CASE_NAMES,
        "Gates, 5, 6, East",
        "blank\n\nline",
        "many\n" * 5000 + "Level 2",
    ]
    times = at("2021-05-01 09:30"), None
    prices = [
        (*airport, 2, name, *times, None, Decimal("-1.50"), times[0])
        for airport in airports
        for name in names
    ]
    sold_out = [
        (*airport, 1, 2, name, *COUNTS) for airport in airports for name in names
    ] * 2
    multiline_window = (f"{WINDOW[0]}\n", WINDOW[1])
    source = make_archive(
        source_of,
        make_legacy_file(PRICES, prices, multiline_window),
        make_legacy_file(SOLD, sold_out),
    )
    jobs.report_archive_import(spark, source, output)
    for report, rows in {
        "price_update_detail": prices,
        "soldout_detail": sold_out,
    }.items():
        assert_same_rows(
            get_history_table(spark, output, report).read(),
            [row + WINDOW for row in rows],
        )


def test_rejects_bad_records_with_reason_and_loads_valid_rows(spark, source_of, output):
    status_by_row = {
        "AAA, Bay, 3, 4, cut of": "malformed",
        SOLD_OUT: "loaded",
        "": "empty",
        (*SOLD_OUT[:8], "2021-02-30", COUNTS[-1]): "malformed",
        (*SOLD_OUT[:5], 2**31, *COUNTS[1:]): "malformed",
        ("BBB", "Pier", 1, 2, "Gates, 3, 4, East", *COUNTS): "ambiguous",
        (*SOLD_OUT[:4], "Inn\nAnnex, 5, 6, West", *COUNTS): "ambiguous",
    }
    source = make_archive(
        source_of,
        make_legacy_file(SOLD, status_by_row),
        make_legacy_file(SOLD, status_by_row),
        make_legacy_file(SOLD, [SOLD_OUT] * 2, LATER_WINDOW),
        make_legacy_file(SOLD, [SOLD_OUT], LATER_WINDOW),
        make_legacy_file(PRICES, []),
        (SOLD.file_name, "shopping list\nmilk"),
        (None, None),
    )
    records_df = jobs.report_archive_import(spark, source, output)
    assert [
        row.status for row in records_df.orderBy("attachment_id", "line").collect()
    ] == [
        *["heading", *status_by_row.values()],
        *["heading", *["duplicate"] * len(status_by_row)],
        *["heading", "conflict", "conflict", "heading", "conflict"],
        *["heading", "unreadable", "unreadable"],
    ]
    assert_accounts_for_every_line(records_df, source)
    assert collect_rows(get_history_table(spark, output, "soldout_detail").read()) == [
        SOLD_OUT + WINDOW
    ]
    assert StoredTable(spark, f"{output}/rejected").read().count() == 10


def test_every_line_of_the_sample_is_accounted_for(spark, sample):
    records_df = jobs.report_archive_import(spark, sample)
    assert_accounts_for_every_line(records_df, sample)
    assert records_df.filter("status = 'loaded'").count() > 0.85 * records_df.count()


def test_reimporting_run_overwrites_its_rows(spark, source_of, tmp_path, output):
    files = (
        make_legacy_file(SOLD, [SOLD_OUT] * 2, window)
        for window in (WINDOW, LATER_WINDOW)
    )
    jobs.report_archive_import(spark, make_archive(source_of, *files), output)
    corrected = (*SOLD_OUT[:4], "Café", *COUNTS)
    folder = tmp_path / "mail"
    folder.mkdir()
    (folder / SOLD.file_name).write_text(
        make_legacy_file(SOLD, [corrected], LATER_WINDOW)[1], "latin-1"
    )
    import_old_attachments(spark, str(folder), output)
    history_df = get_history_table(spark, output, "soldout_detail").read()
    assert_same_rows(history_df, [SOLD_OUT + WINDOW] * 2 + [corrected + LATER_WINDOW])


def test_compares_monthly_sellouts_year_over_year(spark, source_of):
    def make_alert(iata, lot, day):
        return iata, "Bay", 1, lot, "Inn", *COUNTS[:3], day, COUNTS[-1]

    def make_report(day, *alerts):
        return make_legacy_file(SOLD, alerts, (at(day), at(day)))

    source = make_archive(
        source_of,
        make_report(
            "2021-05-01",
            make_alert("AAA", 2, "2021-05-03"),
            make_alert("aaa", 3, "2021-05-06"),
        ),
        make_report(
            "2021-05-02",
            make_alert("AAA", 2, "2021-05-03"),
            make_alert(None, 2, "2021-05-01"),
        ),
        make_report(
            "2022-05-01",
            make_alert("AAA", 2, "2022-05-11"),
            make_alert("AAA", 4, "2022-05-01"),
        ),
    )
    assert_same_rows(
        jobs.soldout_year_over_year(spark, source),
        [
            ("", date(2021, 5, 1), 1, 1, -1.0, 0, 0),
            ("AAA", date(2021, 5, 1), 2, 2, 3.5, 0, 0),
            ("AAA", date(2022, 5, 1), 2, 2, 5.0, 2, 1),
        ],
    )
