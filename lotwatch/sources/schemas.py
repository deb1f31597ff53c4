"""Input table schemas. Change timestamps are GMT; schedule periods are in local time."""

_LISTING_SCHEMA = (
    "listing_id bigint, parent_listing_id bigint, listing_name string, status string, "
    "service_id int, last_modified timestamp_ntz"
)
_AVAILABILITY_SCHEMA = "schedule_id bigint, avail_date date, end_time string, capacity int, booked int, available int"

SNAPSHOT_SCHEMAS = {
    "listings": _LISTING_SCHEMA,
    "listing_prices": "listing_id bigint, listing_price decimal(12,2)",
    "schedules": (
        "schedule_id bigint, listing_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"
    ),
    "schedule_prices": (
        "schedule_id bigint, listing_price decimal(12,2), last_modified timestamp_ntz"
    ),
    "rolling_availability": _AVAILABILITY_SCHEMA,
    "listing_attrs": "listing_id bigint, service_key_id int, param_value string",
    "near_me": "listing_id bigint, near_id bigint",
    "near_me_listings": "near_id bigint, iata string, airport string",
}

SCHEMAS = SNAPSHOT_SCHEMAS | {
    "run_state": "run_id bigint, last_run string, committed_at timestamp_ntz",
    "listing_updates": f"update_id bigint, {_LISTING_SCHEMA}, received_at timestamp_ntz",
    "availability_updates": (
        f"update_id bigint, {_AVAILABILITY_SCHEMA}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "report_attachments": "attachment_id bigint, file_name string, content string",
}

# The tables of the operational database, as opposed to change feeds and run state.
SNAPSHOT_TABLES = tuple(SNAPSHOT_SCHEMAS)


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping from column name to declared type, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(", "))
