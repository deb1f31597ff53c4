"""Tests for the business rules of the five reports, using small handwritten datasets."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from lotwatch import Tables, jobs
from lotwatch.settings import DEFAULTS
from lotwatch.sources.schemas import SNAPSHOT_TABLES
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    nulls_first,
    collect_rows,
)

TODAY = date(2025, 3, 10)
LONG_AGO = at("2025-01-01")
RECENTLY = at("2025-03-10 01:00")
LOCATION = (1, None, "Inn", "Active", 45, LONG_AGO)
LOT = (2, 1, "Valet", "Active", 45, LONG_AGO)


def slot(capacity, booked, days_ahead=0, end_time="12:00:00", schedule=7):
    available = None if None in (capacity, booked) else capacity - booked
    return (
        schedule,
        TODAY + timedelta(days_ahead),
        end_time,
        capacity,
        booked,
        available,
    )


@pytest.fixture
def one_lot(source_of):
    """Return a source factory with complete data for one lot and optional table overrides."""
    default_tables = {
        "listings": [LOCATION, LOT],
        "listing_prices": [(2, Decimal(10))],
        "schedules": [(7, 2, LONG_AGO, None)],
        "schedule_prices": [(7, Decimal(12), RECENTLY)],
        "rolling_availability": [slot(10, 10)],
        "listing_attrs": [(2, 38, "No")],
        "near_me": [(1, 100)],
        "near_me_listings": [(100, "BBB", "Bay"), (101, "AAA", "Zenith")],
    }
    return lambda **overrides: source_of(**default_tables | overrides)


def test_soldout_threshold_is_inclusive_and_utilization_is_capped(spark, one_lot):
    counts = [
        (10, 9),
        (1000, 899),
        (10, 15),
        (0, 3),
        (0, 0),
        (1, 1),
        (None, 5),
        (5, None),
        (30, 28),
    ]
    slots = [slot(*pair, days_ahead=day) for day, pair in enumerate(counts)]
    report_df = jobs.soldout_detail(spark, one_lot(rolling_availability=slots))
    assert collect_rows(report_df.select("capacity", "booked", "utilization")) == [
        (10, 9, 90.0),
        (10, 15, 100.0),
        (0, 3, 100.0),
        (30, 28, 93.3333),
    ]


def test_soldout_excludes_all_day_slots_and_past_dates(spark, one_lot):
    slots = [
        slot(10, 10, end_time="23:59:00"),
        slot(10, 10, end_time=None),
        slot(10, 10, -1),
    ]
    assert jobs.soldout_detail(
        spark, one_lot(rolling_availability=[*slots, slot(10, 2)])
    ).isEmpty()


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["YES"], [(9, 1)]),
        ([None], [(10, 0)]),
        ([" Yes"], [(10, 0)]),
        ([], []),
        (["Yes", "No", "No"], [(9, 1), (10, 0), (10, 0)]),
    ],
)
def test_counting_rule_selects_booked_and_available_counts(
    spark, one_lot, values, expected
):
    source = one_lot(
        rolling_availability=[slot(10, 9), slot(10, 10, end_time="18:00:00")],
        listing_attrs=[(2, 39, "Yes"), *((2, 38, value) for value in values)],
    )
    assert_same_rows(
        jobs.soldout_detail(spark, source).select("booked", "available"), expected
    )


@pytest.mark.parametrize(
    ("location", "lot", "n_rows"),
    [("ACTIVE", "in-active", 1), ("Pending", "Active", 0)],
)
def test_soldout_filters_on_location_status_not_lot_status(
    spark, one_lot, location, lot, n_rows
):
    listings = [
        (1, None, "Inn", location, 45, LONG_AGO),
        (2, 1, "Valet", lot, 45, LONG_AGO),
    ]
    assert jobs.soldout_detail(spark, one_lot(listings=listings)).count() == n_rows


def test_soldout_summary_aggregates_dates_across_lots_within_horizon(spark, one_lot):
    source = one_lot(
        listings=[
            LOCATION,
            (2, 1, "Café \U0001f697", "Active", 45, None),
            (3, *LOT[1:]),
        ],
        schedules=[(7, 2, None, None), (8, 3, None, None)],
        listing_attrs=[(2, 38, "No"), (3, 38, "No")],
        near_me=[(1, 100), (1, 101)],
        rolling_availability=[
            slot(5, 5, 10),
            slot(5, 5, 11),
            slot(5, 5, 0, schedule=8),
        ],
    )
    assert collect_rows(jobs.soldout_summary(spark, source)) == [
        ("AAA", "Zenith", 1, 2, "Inn -  Caf? ?", "2025-03-10, 2025-03-20")
    ]
    detail_df = jobs.soldout_detail(spark, source).filter("lot_id = 2")
    assert (
        collect_rows(detail_df.select("listing")) == [("Inn -  Café \U0001f697",)] * 4
    )


def test_price_cutoff_is_exclusive_and_shifted_only_on_request(spark, one_lot):
    times = [
        "2025-03-09 03:00",
        "2025-03-09 03:00:01",
        "2025-03-09 10:00",
        "2030-01-01",
    ]
    source = one_lot(schedule_prices=[(7, Decimal(12), at(time)) for time in times])
    local_times = [
        (at("2025-03-08 19:00:01"),),
        (at("2025-03-09 03:00"),),
        (at("2029-12-31 16:00"),),
    ]
    assert (
        collect_rows(jobs.price_update_detail(spark, source).select("updated_at"))
        == local_times
    )
    shifted_df = jobs.price_update_detail_shifted(spark, source)
    assert collect_rows(shifted_df.select("updated_at")) == local_times[2:]


def test_duplicate_join_keys_fan_out_price_detail_but_not_summary(spark, one_lot):
    source = one_lot(
        listing_prices=[(2, None)] * 2, near_me=[(1, 100), (1, 100), (1, 101), (1, 9)]
    )
    assert jobs.price_update_detail(spark, source).count() == 6
    assert collect_rows(jobs.price_update_summary(spark, source)) == [
        ("AAA", "Zenith", 2, "Inn -  Valet")
    ]


def test_deactivations_are_reported_at_lot_or_location_level(spark, source_of):
    listings = [
        LOCATION,
        (2, 1, "Closed alone", "In-Active", 45, RECENTLY),
        (3, 1, "Closed at the cutoff", "in-active", 45, at("2025-03-09 20:00")),
        (4, 1, "Other service", "in-active", 46, RECENTLY),
        (10, None, "Just closed", "in-Active", 45, RECENTLY),
        (11, 10, "Closed with it", "Active", None, None),
        (20, None, "Closed long ago", "in-active", 45, LONG_AGO),
        (21, 20, "Already off sale", "in-active", 45, RECENTLY),
        (30, None, "No status", None, 45, LONG_AGO),
        (31, 30, "Under no status", "in-active", 45, RECENTLY),
    ]
    assert collect_rows(jobs.deactivated_lots(spark, source_of(listings=listings))) == [
        (1, 2, "Inn -  Closed alone", "In-Active", RECENTLY),
        (10, 11, "Just closed", "in-Active", RECENTLY),
    ]


def test_custom_settings_override_soldout_rules(spark, one_lot):
    source = one_lot(
        rolling_availability=[slot(10, 5, 20)], listing_attrs=[(2, 5, "No")]
    )
    settings = replace(DEFAULTS, threshold=50, horizon_days=20, counting_rule_key=5)
    assert jobs.soldout_summary(spark, source).isEmpty()
    assert (
        jobs.soldout_summary(spark, source, settings).first().soldout_dates
        == "2025-03-30"
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.deactivated_lots, ["location_id"]),
        (jobs.price_update_detail, ["iata"]),
        (jobs.price_update_summary, ["iata"]),
        (jobs.soldout_detail, ["iata", "location_id", "soldout_date"]),
        (jobs.soldout_summary, ["iata", "location_id"]),
    ],
)
def test_reports_are_sorted(spark, sample, job, order):
    sort_keys = [
        [row[column] for column in order] for row in job(spark, sample).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys, key=nulls_first)


def test_reports_read_date_partitioned_availability(spark, odd, tmp_path):
    for name in SNAPSHOT_TABLES:
        partition_cols = ["avail_date"] if name == "rolling_availability" else []
        Tables(spark, odd).read(name).write.partitionBy(partition_cols).parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for job in (jobs.soldout_detail, jobs.source_snapshot_load):
        assert_matches_sql_definition(job(spark, tmp_path), job, odd)


def test_dst_gap_and_overlap_use_pre_transition_offset(spark, source_of):
    source = source_of(
        schedules=[(1, 1, at("2024-11-03 01:30"), at("2025-03-09 02:30"))]
    )
    window = jobs.schedule_windows_gmt(spark, source).first()
    assert (window.start_gmt, window.end_gmt) == (
        at("2024-11-03 08:30"),
        at("2025-03-09 10:30"),
    )
