"""The models beat their baselines on held-out data, with no target leakage."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from lotwatch import Tables, jobs
from lotwatch.models.recommendation import (
    PriceLimits,
    fit_elasticities,
    fit_pace,
    compute_price_recommendations,
)
from lotwatch.sinks.versions import StoredFolder
from lotwatch.sources.schemas import SCHEMAS
from tests.support import run_query, assert_same_rows, at, collect_rows

TODAY = date(2025, 3, 10)
PROFILES_SQL = """
    SELECT lot_id, sum(n), list(mean ORDER BY weekday)
    FROM (
        SELECT lot_id, isodow(avail_date) AS weekday, count(*) AS n, avg(utilization) AS mean
        FROM counted_days WHERE avail_date < '2025-03-10' GROUP BY ALL
    )
    GROUP BY lot_id HAVING count(*) = 7 AND sum(mean) > 0 ORDER BY lot_id
"""
OUTCOMES_SQL = """
    SELECT schedule_id, avail_date, end_time, last(is_full ORDER BY changed_at, update_id)
    FROM usable_readings GROUP BY ALL HAVING bool_or(changed_at::DATE <= avail_date - 7)
"""


def override_column_values(spark, source, table, column, condition, value):
    tables = {name: Tables(spark, source).read(name) for name in SCHEMAS}
    override_expr = when(expr(condition), value).otherwise(col(column))
    return tables | {
        table: tables[table].withColumn(column, override_expr).repartition(3)
    }


def test_forecast_covers_holdout_days_and_beats_mean_baseline(
    spark, any_source, sample
):
    expected_sql = """
        SELECT lot_id, avail_date, utilization,
               avg(utilization) FILTER (avail_date < '2025-02-27')
                   OVER (PARTITION BY lot_id) AS mean
        FROM counted_days
        QUALIFY avail_date BETWEEN '2025-02-27' AND '2025-03-09' AND mean IS NOT NULL
    """
    rows = collect_rows(jobs.occupancy_forecast(spark, any_source))
    assert_same_rows([row[:4] for row in rows], run_query(any_source, expected_sql))
    assert all(0 <= row[4] <= 100 for row in rows)
    if any_source == sample:
        actual, baseline, predicted = np.array([row[2:] for row in rows]).T
        assert (
            np.abs(predicted - actual).mean() < 0.6 * np.abs(baseline - actual).mean()
        )


def test_forecast_ignores_holdout_bookings(spark, odd):
    holdout_filter = "avail_date >= '2025-02-27' AND booked >= 0"
    modified_tables = override_column_values(
        spark, odd, "rolling_availability", "booked", holdout_filter, 1
    )
    original_df, modified_df = (
        jobs.occupancy_forecast(spark, s).drop("actual") for s in (odd, modified_tables)
    )
    assert sorted(collect_rows(original_df)) == sorted(collect_rows(modified_df))


def test_outlook_captures_weekly_seasonality(spark, source_of):
    days = [TODAY + timedelta(offset) for offset in range(-56, 15)]
    booked = {
        day: 10 if day >= TODAY else 100 if day.weekday() == 5 else 40 for day in days
    }
    source = source_of(
        schedules=[(7, 2, None, None)],
        rolling_availability=[
            (7, day, "12:00:00", 100, n, 0) for day, n in (booked | {TODAY: 95}).items()
        ],
    )
    outlook = {
        row.avail_date.day: row
        for row in jobs.occupancy_outlook(spark, source).collect()
    }
    assert sorted(outlook) == list(range(10, 21))
    assert [day for day, row in outlook.items() if row.heading_for_sellout] == [15]
    assert (outlook[10].expected, outlook[11].expected) == pytest.approx(
        (95, 40), abs=1
    )


def test_outlook_covers_missing_dates_and_new_lots(spark, source_of):
    past_dates = [TODAY - timedelta(n) for n in range(1, 15)]
    history = [(7, day, "12:00:00", 100, 10 * day.weekday(), 0) for day in past_dates]
    source = source_of(
        listings=[(4, 1, "Not on sale yet", "Active", 45, None)],
        schedules=[(7, 2, None, None), (8, 3, None, None)],
        rolling_availability=[*history, (8, TODAY, "12:00:00", 100, 5, 95)],
    )
    rows = sorted(collect_rows(jobs.occupancy_outlook(spark, source)))
    dates = [TODAY + timedelta(n) for n in range(11)]
    assert [(*r[:2], r[-1]) for r in rows] == [
        (n, day, n > 2) for n in (2, 3, 4) for day in dates
    ]
    weekday_baseline = [10 * day.weekday() for day in dates]
    assert [row[3] for row in rows[11:]] == [
        5,
        *weekday_baseline[1:],
        *weekday_baseline,
    ]


def test_segments_are_compact_and_deterministic(spark, any_source, sample):
    rows = sorted(collect_rows(jobs.lot_demand_segments(spark, any_source)))
    lots = run_query(any_source, PROFILES_SQL)
    assert [row[:2] for row in rows] == [lot[:2] for lot in lots]
    if not rows:
        return
    profiles = np.array(
        [np.array(weekday_means) / np.mean(weekday_means) for *_, weekday_means in lots]
    )
    segments, distances = (np.array([row[column] for row in rows]) for column in (2, 3))
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    centroid_distances = {
        segment: np.linalg.norm(profiles - centroid, axis=1)
        for segment, centroid in centroids.items()
    }
    assert distances == pytest.approx(
        [centroid_distances[s][n] for n, s in enumerate(segments)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.99
    )
    if any_source == sample:
        assert sorted(centroids, key=lambda segment: centroids[segment][5:].sum()) == [
            0,
            1,
            2,
            3,
        ]
        assert (distances**2).sum() < 0.4 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()
        repartitioned = override_column_values(
            spark, sample, "rolling_availability", "booked", "false", 0
        )
        assert_same_rows(jobs.lot_demand_segments(spark, repartitioned), rows)


def test_fewer_distinct_profiles_than_segments(spark, source_of):
    peak_day_by_lot = {1: 3, 2: 3, 3: 8}
    source = source_of(
        schedules=[(lot, lot, None, None) for lot in peak_day_by_lot],
        rolling_availability=[
            (lot, date(2025, 3, day), "12:00:00", 10, 9 if day == peak_day else 1, 0)
            for lot, peak_day in peak_day_by_lot.items()
            for day in range(3, 10)
        ],
    )
    expected = [(1, 7, 0, 0.0), (2, 7, 0, 0.0), (3, 7, 1, 0.0)]
    assert_same_rows(jobs.lot_demand_segments(spark, source), expected)


def test_base_price_model_covers_all_lots_and_beats_median_baseline(
    spark, any_source, sample
):
    expected_sql = """
        SELECT listing_id, base_price FROM listings LEFT JOIN base_prices ON lot_id = listing_id
        WHERE parent_listing_id IS NOT NULL
    """
    rows = collect_rows(jobs.base_price_model(spark, any_source))
    assert_same_rows([row[:2] for row in rows], run_query(any_source, expected_sql))
    assert all(0 < row[2] < np.inf for row in rows)
    if any_source == sample:
        actual, predicted = np.log(
            np.array([row[1:] for row in rows if row[1]], dtype=float)
        ).T
        assert (
            np.abs(predicted - actual).mean()
            < 0.65 * np.abs(np.median(actual) - actual).mean()
        )


def test_base_price_model_learns_rare_term_in_large_vocabulary(spark, source_of):
    words = map("".join, product(ascii_lowercase, repeat=3))
    names = [" ".join(islice(words, 6)) for _ in range(300)] * 9 + ["palace"] * 8
    source = source_of(
        listings=[
            (lot, -1, name, "Active", 45, None) for lot, name in enumerate(names)
        ],
        listing_prices=[
            (lot, Decimal(60 if lot >= 2700 else 10)) for lot in range(len(names))
        ],
    )
    for _, actual, predicted in collect_rows(jobs.base_price_model(spark, source)):
        assert predicted == pytest.approx(float(actual), rel=0.15)


def test_lot_price_does_not_leak_into_its_prediction(spark, odd):
    modified_tables = override_column_values(
        spark, odd, "listing_prices", "listing_price", "listing_id = 20", 5000
    )
    original, modified = (
        {
            lot: price
            for lot, _, price in collect_rows(jobs.base_price_model(spark, source))
        }
        for source in (odd, modified_tables)
    )
    assert original[20] == modified[20] and original != modified


def test_risk_model_covers_holdout_slots_and_beats_base_rate(spark, any_source, sample):
    slots = run_query(any_source, OUTCOMES_SQL)
    rows = collect_rows(jobs.sellout_risk_model(spark, any_source))
    holdout_slots = [slot for slot in slots if date(2025, 2, 24) <= slot[1] < TODAY]
    assert_same_rows([row[:4] for row in rows], holdout_slots)
    assert all(0 <= row[4] <= 1 for row in rows)
    if any_source == sample:
        base_rate = np.mean([slot[3] for slot in slots if slot[1] < date(2025, 2, 24)])
        outcome, risk = np.array([row[3:] for row in rows], dtype=float).T
        assert ((risk - outcome) ** 2).mean() < 0.6 * (
            (base_rate - outcome) ** 2
        ).mean()


def test_risk_model_ignores_holdout_readings_after_cutoff(spark, sample):
    after_cutoff = "avail_date >= '2025-02-24' AND datediff(avail_date, changed_at) < 7"
    modified_tables = override_column_values(
        spark, sample, "availability_updates", "booked", after_cutoff, 0
    )
    original_df, modified_df = (
        jobs.sellout_risk_model(spark, s).drop("sold_out")
        for s in (sample, modified_tables)
    )
    assert sorted(collect_rows(original_df)) == sorted(collect_rows(modified_df))


def test_warnings_score_upcoming_open_slots_with_saved_model(spark, sample, output):
    scored = collect_rows(
        jobs.sellout_risk_warnings(spark, sample, output=output, min_risk=0.0)
    )
    open_slots_sql = """
        SELECT schedule_id, avail_date, end_time, avail_date - changed_at::DATE,
               100 * booked // capacity
        FROM usable_readings WHERE avail_date >= '2025-03-10' AND changed_at <= '2025-03-10 13:00'
        QUALIFY NOT is_full AND 1 = row_number() OVER (
            PARTITION BY schedule_id, avail_date, end_time ORDER BY changed_at DESC, update_id DESC)
    """
    assert_same_rows([row[:5] for row in scored], run_query(sample, open_slots_sql))
    warnings_df = jobs.sellout_risk_warnings(spark, sample, output=output)
    assert_same_rows(warnings_df, [row for row in scored if row[-1] >= 0.5])
    assert StoredFolder(spark, output).version == 1


def test_warnings_include_new_slot_and_ignore_future_readings(spark, sample, source_of):
    slot = (-1, date(2025, 3, 14), "12:00:00")
    yesterday = "2025-03-09"
    tomorrow = "2025-03-11"
    past_readings = run_query(
        sample, "FROM availability_updates WHERE changed_at <= '2025-03-10 13:00'"
    )
    future_readings = run_query(
        sample, "FROM availability_updates WHERE changed_at > '2025-03-10 13:00'"
    )
    past_readings.append((-1, *slot, 100, 89, 11, at(yesterday), at(yesterday)))
    future_readings.append((-2, *slot, 100, 100, 0, at(tomorrow), at(tomorrow)))
    without_future, with_future = (
        collect_rows(
            jobs.sellout_risk_warnings(spark, source_of(availability_updates=readings))
        )
        for readings in (past_readings, past_readings + future_readings)
    )
    assert (*slot, 5, 89) in [row[:5] for row in without_future]
    assert_same_rows(without_future, with_future)


@pytest.mark.parametrize("elasticity", [-0.4, -0.9, -2.5])
def test_recommended_price_maximizes_revenue_within_step_limit(spark, elasticity):
    rng = random.Random(1)
    lot_days = [
        (
            lot,
            TODAY,
            100,
            rng.randrange(110),
            Decimal(20),
            rng.choice([0.0, rng.uniform(1, 60)]),
        )
        for lot in range(150)
    ]
    base_schema = "lot_id bigint, avail_date date, capacity int, booked int"
    df = spark.createDataFrame(
        lot_days, f"{base_schema}, current_price decimal(12,2), demand double"
    )

    def compute_revenue(lot, price):
        *_, booked, _, demand = lot_days[lot]
        adjusted_demand = demand * max(1 + elasticity * (price / 20 - 1), 0)
        return price * min(adjusted_demand, max(100 - booked, 0))

    limits = PriceLimits(step=0.1, surge=0.5)
    for row in compute_price_recommendations(
        df.withColumn("elasticity", lit(elasticity)), limits
    ).collect():
        price = float(row.recommended_price)
        # Within a cent, the price limits demand to remaining capacity, unless even the price cap cannot.
        adjusted_demand = lot_days[row.lot_id][-1] * (
            1 + elasticity * ((price + 0.01) / 20 - 1)
        )
        if row.sells_out_early:
            assert row.reason == "full" or price == 30
        else:
            assert adjusted_demand <= 100 - row.booked
        assert 18 <= price <= (30 if row.reason == "scarce" else 22)
        max_revenue = max(
            compute_revenue(row.lot_id, cents / 100) for cents in range(1800, 2201)
        )
        assert compute_revenue(row.lot_id, price) >= 0.999 * max_revenue
        gain = compute_revenue(row.lot_id, price) - compute_revenue(row.lot_id, 20)
        assert row.expected_gain == pytest.approx(gain, abs=1e-6) and gain >= 0


def test_recommendations_cover_upcoming_lot_days_with_base_price(spark, any_source):
    rows = jobs.price_recommendation(spark, any_source).collect()
    keys = {(row.lot_id, row.avail_date) for row in rows}
    upcoming_sql = "SELECT lot_id, avail_date FROM counted_days {} WHERE avail_date >= '2025-03-10'"
    assert (
        set(
            run_query(
                any_source, upcoming_sql.format("JOIN base_prices USING (lot_id)")
            )
        )
        <= keys
    )
    assert keys <= set(run_query(any_source, upcoming_sql.format(""))) and len(
        keys
    ) == len(rows)
    assert all(row.recommended_price > 0 and row.expected_gain >= -1e-9 for row in rows)
    daily_prices = {
        row[:2]: row[-1]
        for row in collect_rows(jobs.effective_daily_price(spark, any_source))
    }
    for row in rows:
        if (
            row.price_basis != "mistyped_schedule"
            and row.avail_date <= TODAY + timedelta(10)
        ):
            assert row.current_price == daily_prices[row.lot_id, row.avail_date]


def test_recovers_booking_pace_and_per_airport_elasticity(spark, source_of):
    day = date(2025, 3, 8)
    lots = range(200)
    true_elasticities = [-0.4, -2.0]
    prices = [Decimal(5 + lot // 2 % 16) for lot in lots]
    booked = [
        round(1000 * (float(prices[lot]) / 10) ** true_elasticities[lot % 2])
        for lot in lots
    ]
    updated_at = at("2025-01-27 09:00")
    source = source_of(
        listings=[(lot, 1000 + lot % 2, "Inn", "Active", 45, None) for lot in lots],
        near_me=[(1000, 1), (1001, 2)],
        near_me_listings=[(1, "AAA", "Bay"), (2, "BBB", "Pier")],
        listing_prices=[(lot, Decimal(10)) for lot in lots],
        schedules=[(lot, lot, None, None) for lot in lots],
        schedule_prices=[(lot, prices[lot], updated_at) for lot in lots],
        rolling_availability=[
            (lot, day, "12:00:00", 9000, booked[lot], 0) for lot in lots
        ]
        + [(lot, TODAY + timedelta(50), "12:00:00", 9000, 100, 0) for lot in (0, 1)],
        availability_updates=[
            (
                lot,
                lot,
                day,
                "12:00:00",
                9000,
                booked[lot] // 20,
                0,
                updated_at,
                updated_at,
            )
            for lot in lots
        ],
    )
    tables = Tables(spark, source)
    assert fit_pace(tables, TODAY) == pytest.approx([1] * 40 + [0.05], abs=0.002)
    assert fit_elasticities(tables, TODAY)[1] == pytest.approx(-1.2, abs=0.01)
    rows = jobs.price_recommendation(spark, source).orderBy("lot_id").collect()
    assert [row.elasticity for row in rows] == pytest.approx(
        true_elasticities, abs=0.02
    )
    assert [round(row.recommended_price) for row in rows] == [11, 9]
