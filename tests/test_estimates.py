"""The sketch-based jobs stay within their error bounds."""

import pytest

from lotwatch import jobs
from tests.support import run_query, append_source_file, collect_rows


def assert_percentiles(estimates, quantiles, values):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )


def test_utilization_percentiles(spark, any_source):
    exact_sql = """
        SELECT near_id, isodow(avail_date), list(utilization)
        FROM counted_days JOIN lot_airports USING (lot_id) GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(collect_rows(jobs.utilization_quantiles_approx(spark, any_source)))
    for row, (*key, values) in zip(
        actual, run_query(any_source, exact_sql), strict=True
    ):
        assert row[:3] == (*key, len(values))
        assert_percentiles(row[3:], [0.1, 0.5, 0.9], values)


def test_delay_percentiles(spark, any_source):
    exact_sql = """
        SELECT feed, received_at::DATE, list(date_sub('second', changed_at, received_at))
        FROM (
            SELECT 'availability_updates' AS feed, update_id, changed_at, received_at
            FROM availability_updates
            UNION
            SELECT 'listing_updates', update_id, last_modified, received_at FROM listing_updates
        ) GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(collect_rows(jobs.feed_delay_quantiles_approx(spark, any_source)))
    for row, (*key, delays) in zip(
        actual, run_query(any_source, exact_sql), strict=True
    ):
        late_counts = [
            sum(delay > threshold for delay in delays) for threshold in (7200, 43200)
        ]
        assert row[:5] == (*key, len(delays), *late_counts)
        assert_percentiles(row[5:], [0.5, 0.9, 0.98], delays)


def test_repriced_lot_distinct_counts(spark, any_source):
    exact_sql = """
        SELECT near_id, unnest([date_trunc('week', last_modified)::DATE, NULL]) AS week, lot_id
        FROM schedule_prices JOIN owners USING (schedule_id) JOIN lot_airports USING (lot_id)
        WHERE last_modified IS NOT NULL
    """
    counts = run_query(
        any_source,
        f"SELECT near_id, week, count(DISTINCT lot_id) FROM ({exact_sql}) GROUP BY ALL",
    )
    actual = collect_rows(jobs.repriced_lots_approx(spark, any_source))
    assert len(actual) == len(counts)
    expected = pytest.approx({row[:2]: row[2] for row in counts}, rel=0.05)
    assert {row[:2]: row[2] for row in actual} == expected


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    estimates = {schedule: n for _, schedule, n, _ in actual}
    assert len(estimates) == len(actual) and all(row[3] == total for row in actual)
    assert {
        schedule for schedule, n in counts.items() if n > 0.001 * total
    } <= estimates.keys()
    for schedule, estimate in estimates.items():
        assert counts[schedule] >= 0.0005 * total >= abs(estimate - counts[schedule])


def test_schedule_heavy_hitters(spark, any_source):
    actual = collect_rows(jobs.heavy_schedules_approx(spark, any_source))
    for table in ("rolling_availability", "schedule_prices", "availability_updates"):
        counts = dict(
            run_query(
                any_source, f"SELECT schedule_id, count(*) FROM {table} GROUP BY ALL"
            )
        )
        assert_heavy_hitters([row for row in actual if row[0] == table], counts)


def test_schedule_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, source_of
):
    counts = {-1: 100_000, -2: 403, -3: 199} | dict.fromkeys(range(300_000), 1)
    price_updates = [
        (schedule, None, None) for schedule, n in counts.items() for _ in range(n)
    ]
    source = source_of()
    for file_index in range(5):
        append_source_file(source, "schedule_prices", price_updates[file_index::5])
    result_df = jobs.heavy_schedules_approx(spark, source)
    assert_heavy_hitters(
        collect_rows(result_df.filter("table_name = 'schedule_prices'")), counts
    )
