"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, groupby, pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwatch import jobs
from lotwatch.operators import ordered
from lotwatch.operators.graph import connected_components, find_roots
from lotwatch.operators.intervals import (
    join_periods,
    merge_intervals,
    find_overlapping_pairs,
)
from lotwatch.operators.matching import match_spaces
from lotwatch.operators.ordered import asof_join, value_periods, with_previous
from lotwatch.operators.ranking import compute_median_prices, build_price_distribution
from tests.support import run_query, assert_same_rows, at, collect_rows

EVENTS_SCHEMA = "key bigint, time timestamp_ntz, id bigint, value string"


def at_minute(minute):
    return at("2025-03-09") + timedelta(minutes=minute)


def generate_events(seed, count=400):
    """Generate events sorted by key and time, with one hot key and both dense and empty hours."""
    rng = random.Random(seed)
    keys = [1] * 12 + [2, 2, 3]
    values = ["a"] * 12 + ["b", None, None]
    rows = [
        (
            rng.choice(keys),
            at_minute(int(rng.expovariate(1 / 300))),
            n,
            rng.choice(values),
        )
        for n in range(count)
    ]
    return sorted([*rows, (4, at_minute(0), count, None)])


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("tie_bits", [7, 16])
def test_with_previous_across_block_boundaries(spark, monkeypatch, tie_bits):
    monkeypatch.setattr(ordered, "_TIE_BITS", tie_bits)
    rows = generate_events(seed=1)
    expected = [
        (*row, prev_row and prev_row[3])
        for group in group_by_key(rows)
        for prev_row, row in pairwise([None, *group])
    ]
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    assert_same_rows(with_previous(df, ["key"], ["time", "id"], "value"), expected)


def test_rows_with_same_timestamp_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_TIE_BITS", 6)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(
        [(1, at_minute(0), n, str(n // 3)) for n in range(3000)], EVENTS_SCHEMA
    )
    for operator, step in [(with_previous, 1), (value_periods, 3)]:
        result_df = operator(df, ["key"], ["time", "id"], "value")
        result_pdf = result_df.selectExpr(
            "id", "previous", "spark_partition_id() AS task"
        ).toPandas()
        expected_previous = [str((n - 1) // 3) for n in range(step, 3000, step)]
        assert list(result_pdf.sort_values("id").previous) == [None, *expected_previous]
        assert result_pdf.task.value_counts(normalize=True).max() < 0.4


@pytest.mark.parametrize("block_minutes", [1, 20, 100_000])
def test_value_periods_are_independent_of_block_size(spark, block_minutes):
    rows, expected = generate_events(seed=2), []
    for group in group_by_key(rows):
        runs = [
            None,
            *(list(run) for _, run in groupby(group, key=lambda row: row[3])),
            None,
        ]
        for prev_run, run, next_run in zip(runs, runs[1:], runs[2:], strict=False):
            prev_value = prev_run and prev_run[0][3]
            expected.append(
                (
                    *run[0],
                    next_run and next_run[0][1],
                    len(run),
                    not prev_run,
                    prev_value,
                )
            )
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    block_size = timedelta(minutes=block_minutes)
    assert_same_rows(
        value_periods(df, ["key"], ["time", "id"], "value", block_size), expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event(spark, forward):
    lookups = [row[:2] for row in generate_events(seed=3)] + [(9, at_minute(5))]
    events = generate_events(seed=4, count=120)

    def find_nearest(key, time):
        candidates = [e[1:] for e in events if e[0] == key and (e[1] > time) == forward]
        return min(
            candidates, key=lambda e: (abs(e[0] - time), -e[1]), default=(None,) * 3
        )

    left_df = spark.createDataFrame(lookups, "key bigint, asked timestamp_ntz")
    right_df = spark.createDataFrame(events, EVENTS_SCHEMA)
    joined_df = asof_join(left_df, right_df, ["key"], "asked", ["time", "id"], forward)
    assert_same_rows(joined_df, [(*row, *find_nearest(*row)) for row in lookups])


def test_join_periods_excludes_the_start_and_includes_the_end(spark):
    times = [at_minute(720 * n) for n in range(-1, 9)]
    periods = [
        (times[1], times[6]),
        (times[5], times[7]),
        (times[3], times[3]),
        (times[8], times[2]),
    ]
    joined_df = join_periods(
        spark.createDataFrame([(time,) for time in times], "time timestamp_ntz"),
        "time",
        spark.createDataFrame(periods, "after timestamp_ntz, until timestamp_ntz"),
    )
    assert_same_rows(
        joined_df, [(t, a, b) for t in times for a, b in periods if a < t <= b]
    )


def test_merge_intervals_handles_nested_intervals_and_max_gap(spark):
    intervals = [(0, 200), (10, 20), (100, 110), (230, 230), (261, 261)]
    df = spark.createDataFrame(
        [(1, at_minute(start), at_minute(end), 1) for start, end in intervals],
        "key bigint, start timestamp_ntz, end timestamp_ntz, n bigint",
    )
    merged_df = merge_intervals(
        df, "key", "start", "end", timedelta(minutes=30), F.sum("n").alias("n")
    )
    assert_same_rows(
        merged_df,
        [(1, at_minute(0), at_minute(230), 4), (1, at_minute(261), at_minute(261), 1)],
    )


def test_finds_overlapping_pairs_across_interval_lengths(spark):
    rng = random.Random(5)
    periods = []
    for n in range(300):
        start = at_minute(rng.randrange(3000))
        length = rng.choice([0.001, 1, 1, 2, 30, 1000, 10**8, None])
        periods.append(
            (rng.randint(1, 3), n, start, length and start + timedelta(minutes=length))
        )
    expected = [
        (a[1], b[1])
        for a, b in combinations(sorted(periods, key=lambda p: (p[2], p[1])), 2)
        if a[0] == b[0] and (a[3] is None or b[2] < a[3])
    ]
    df = spark.createDataFrame(
        periods, "key bigint, id int, a timestamp_ntz, b timestamp_ntz"
    )
    pairs_df = find_overlapping_pairs(df, "key", "id", "a", "b")
    assert_same_rows(
        pairs_df.select(col("earlier.id").alias("first"), "later.id"), expected
    )


def test_medians_are_exact_across_price_bands(spark):
    rng = random.Random(6)
    prices_by_key = {
        key: [
            Decimal(rng.choice([1, 9999, rng.randrange(100_000)])) / 100
            for _ in range(key)
        ]
        for key in range(1, 30)
    }
    rows = [(key, price) for key, prices in prices_by_key.items() for price in prices]
    distribution = build_price_distribution(
        spark.createDataFrame(rows, "key int, price decimal(12,2)"), "key", "price"
    )
    expected = [(key, median(prices)) for key, prices in prices_by_key.items()]
    assert_same_rows(compute_median_prices(distribution, "key", "price"), expected)


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 300))]
    orphans = [(500, 999), (501, 500)]
    cycles = [
        (600, 600),
        (601, 600),
        *((700 + n, 700 + (n + 1) % 64) for n in range(64)),
    ]
    edges_df = spark.createDataFrame(
        chain + orphans + cycles, "node bigint, parent bigint"
    )
    expected = [(n, 0, n) for n, _ in chain] + [(500, 500, 0), (501, 500, 1)]
    assert_same_rows(
        find_roots(edges_df), expected + [(n, None, None) for n, _ in cycles]
    )


def test_connected_components_of_shuffled_paths(spark):
    nodes = random.Random(7).sample(range(200), 200)
    paths = [nodes[:150], nodes[150:199], nodes[199:] * 2]
    edges_df = spark.createDataFrame(
        [e for path in paths for e in pairwise(path)], "a bigint, b bigint"
    )
    expected = {(node, min(path)) for path in paths for node in path}
    assert_same_rows(connected_components(edges_df), expected)


def assert_complete_plan(moves, balances):
    """Assert that moves respect lot-day balances, stay within an airport and form a maximal plan."""
    remaining, airports = {}, defaultdict(set)
    for lot, day, airport, balance in balances:
        remaining[lot, day] = balance
        airports[lot, day].add(airport)
    assert max(Counter(move[:3] for move in moves).values(), default=1) == 1
    for day, from_lot, to_lot, spaces in moves:
        assert spaces > 0 and airports[from_lot, day] & airports[to_lot, day]
        remaining[from_lot, day] += spaces
        remaining[to_lot, day] -= spaces
        assert remaining[from_lot, day] <= 0 <= remaining[to_lot, day]
    with_overflow, with_capacity = (
        {
            (day, a)
            for (lot, day), n in remaining.items()
            if n * sign > 0
            for a in airports[lot, day]
        }
        for sign in (-1, 1)
    )
    assert not with_overflow & with_capacity


def test_match_spaces_across_airports_with_shared_lots(spark):
    rng = random.Random(8)
    balances = []
    for lot in range(400):
        balance = rng.choice([-1, 1]) * rng.choice([1, 7, 50, 4096, 30_000])
        airport = rng.choice([0, rng.randrange(40)])
        balances += [
            (lot, date(2025, 3, 10), airport + n, balance) for n in range(1 + lot % 3)
        ]
    schema = "lot_id bigint, avail_date date, near_id bigint, balance bigint"
    assert_complete_plan(
        collect_rows(match_spaces(spark.createDataFrame(balances, schema))), balances
    )


def test_overflow_relocation_plan_is_maximal(spark, any_source):
    balances_sql = """
        SELECT lot_id, avail_date, near_id,
               CASE WHEN 'in-active' IN (lower(lot.status), lower(loc.status)) THEN -booked
                    WHEN lower(lot.status) = 'active' AND lower(loc.status) = 'active'
                        THEN capacity - booked
                    ELSE least(capacity - booked, 0) END
        FROM lot_days JOIN lot_airports USING (lot_id) JOIN listings lot ON lot.listing_id = lot_id
        LEFT JOIN listings loc ON loc.listing_id = lot.parent_listing_id
        WHERE avail_date >= '2025-03-10' AND capacity >= 0 AND booked >= 0
    """
    moves = collect_rows(jobs.overflow_relocation(spark, any_source))
    assert_complete_plan(moves, run_query(any_source, balances_sql))
