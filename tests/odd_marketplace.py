"""Synthetic low-cardinality marketplace data with many ties, duplicates and boundary values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import at

# Synthetic names that exercise CSV quoting, HTML escaping and non-ASCII handling.
EDGE_CASE_NAMES = [
    "Plain Lot",
    "Park, Fly & <Save>",
    'The "Blue" Lot',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "return\ronly",
    " outer blanks ",
    "\ttab",
    "#1",
    "Aéroport Cafe\u0301",
    "Car \U0001f697 Park",
    "null",
    "\\N",
    "x" * 5000,
    "",
    None,
]
_STATUSES = ["Active"] * 8 + [
    "ACTIVE",
    "in-active",
    "In-Active",
    "in-Active",
    " Active",
    "",
    None,
]
_PRICES = [
    None,
    *map(
        Decimal, ["-5", "0", "0.01", "3.33", "10", "10", "10.01", "12.5", "30", "999"]
    ),
]
_CAPACITIES = [None, -5, 0, 1, 2, 10, 10, 10, 10, 20, 3000]
_BOOKINGS = [None, -1, 0, 1, 5, 5, 8, 9, 9, 10, 12, 18, 2700]
_END_TIMES = [
    None,
    "23:59:00",
    "24:00:00",
    "8:00",
    "12:00:00\n",
    *["12:00:00", "18:00:00"] * 6,
]
_DAY_OFFSETS = [-40, -21, *range(-16, 4), 9, 10, 10, 11, 30]
_ATTRIBUTES = [
    "Yes",
    "Yes",
    "YES",
    "No",
    "No",
    "Y",
    " Yes",
    "",
    None,
    "15",
    "007",
    "5\n",
    "1" * 10,
]
# Covers cutoffs, the snapshot time, run times and both DST transitions.
_TIMESTAMPS = [
    "2024-11-03 01:30",
    "2024-11-03 08:30",
    "2024-11-03 09:30",
    "2025-02-16 23:45",
    "2025-03-01 12:00",
    "2025-03-09 02:30",
    "2025-03-09 03:00",
    "2025-03-09 10:00",
    "2025-03-09 20:00",
    "2025-03-09 22:00",
    "2025-03-10 00:00",
    "2025-03-10 12:00",
    "2025-03-10 13:00",
    "2025-03-11 13:00",
    "2025-03-20 12:00",
]
_SECOND_OFFSETS = [
    0,
    0,
    0,
    0.000001,
    -0.000001,
    1,
    1800,
    1800.000001,
    3600,
    43200,
    86400,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. Keys are unique and non-null where they are in real tables."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return at(pick(_TIMESTAMPS)) + timedelta(seconds=pick(_SECOND_OFFSETS))

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_listing_id() -> int:
        return rng.randint(1, 42)

    def random_schedule_id() -> int:
        return 1 if rng.random() < 0.3 else rng.randint(1, 62)

    def random_listing(listing_id: int) -> tuple:
        parent_id = (
            None
            if listing_id <= 5
            else pick([1, 1, 2, 3, 4, 5, 6, random_listing_id(), listing_id])
        )
        return (
            listing_id,
            parent_id,
            pick(EDGE_CASE_NAMES),
            pick(_STATUSES),
            pick([45] * 6 + [7, None]),
        )

    def random_slot() -> tuple:
        capacity = pick(_CAPACITIES)
        booked = pick(_BOOKINGS)
        free = (capacity or 0) - (booked or 0)
        day = date(2025, 3, 10) + timedelta(days=pick(_DAY_OFFSETS))
        available = pick([free, free, max(free, 0), 3, None])
        return (
            random_schedule_id(),
            maybe_null(day),
            pick(_END_TIMES),
            capacity,
            booked,
            available,
        )

    def random_run_time() -> str | None:
        text = random_timestamp().isoformat(sep=" ", timespec="seconds")
        malformed = [None, "", text[:12], text.replace(" ", "T"), "2025-02-30 06:00:00"]
        return pick([text, text, f"{text}\n", f" \t{text}\r\n", pick(malformed)])

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    iata_codes = ["AAA", "AAA", "bbb", "CCC", "", None]
    attribute_keys = [38, 38, 38, 11, 12, 39, 17, 64]
    return {
        "listings": [
            (*random_listing(n), maybe_null(random_timestamp())) for n in range(1, 41)
        ],
        "listing_prices": with_duplicates(
            [(random_listing_id(), pick(_PRICES)) for _ in range(70)]
        ),
        "schedules": [
            (
                n,
                random_listing_id(),
                maybe_null(random_timestamp()),
                maybe_null(random_timestamp()),
            )
            for n in range(1, 61)
        ],
        "schedule_prices": with_duplicates(
            [
                (random_schedule_id(), pick(_PRICES), maybe_null(random_timestamp()))
                for _ in range(500)
            ]
        ),
        "rolling_availability": with_duplicates([random_slot() for _ in range(1500)]),
        "listing_attrs": with_duplicates(
            [
                (random_listing_id(), pick(attribute_keys), pick(_ATTRIBUTES))
                for _ in range(200)
            ]
        ),
        "near_me": with_duplicates(
            [(rng.randint(1, 9), rng.randint(1, 9)) for _ in range(14)]
        ),
        "near_me_listings": [
            (n, pick(iata_codes), pick(EDGE_CASE_NAMES)) for n in range(1, 9)
        ],
        "run_state": [(n, random_run_time(), random_timestamp()) for n in range(1, 25)],
        "listing_updates": with_duplicates(
            [
                (
                    n,
                    *random_listing(random_listing_id()),
                    random_timestamp(),
                    random_timestamp(),
                )
                for n in range(300)
            ]
        ),
        "availability_updates": with_duplicates(
            [
                (n, *random_slot(), random_timestamp(), random_timestamp())
                for n in range(1500)
            ]
        ),
    }
