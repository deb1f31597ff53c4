WITH
-- Each lot beside its location.
pairs AS (
    SELECT lot.listing_id AS lot_id, loc.listing_id AS location_id,
           lot.listing_name AS lot_name, loc.listing_name AS location_name,
           lot.status AS lot_status, loc.status AS location_status,
           loc.listing_name || ' -  ' || lot.listing_name AS listing,
           regexp_replace(listing, '[^\x00-\x7F]', '?', 'g') AS listing_ascii
    FROM listings lot JOIN listings loc ON loc.listing_id = lot.parent_listing_id
),
-- Stored links from locations to known airports, repeats included.
links AS (
    SELECT listing_id AS location_id, near_id, iata, airport
    FROM near_me JOIN near_me_listings USING (near_id)
),
first_airports AS (
    SELECT location_id, iata, airport FROM links
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY iata NULLS FIRST, airport NULLS FIRST) = 1
),
lot_airports AS (
    SELECT DISTINCT listing_id AS lot_id, near_id, iata
    FROM listings JOIN links ON location_id = parent_listing_id
),
owners AS (
    SELECT schedule_id, listing_id AS lot_id FROM schedules
),
counting_rules AS (
    SELECT listing_id AS lot_id, coalesce(lower(param_value) = 'yes', false) AS optimistic
    FROM listing_attrs WHERE service_key_id = 38
),
base_prices AS (
    SELECT listing_id AS lot_id, min(listing_price) AS base_price
    FROM listing_prices WHERE listing_price > 0 GROUP BY ALL
),
edits AS (
    SELECT DISTINCT schedule_id, last_modified, listing_price AS new_price
    FROM schedule_prices WHERE last_modified IS NOT NULL AND listing_price IS NOT NULL
),
current_prices AS (
    SELECT schedule_id, new_price AS current_price, last_modified FROM edits
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id ORDER BY last_modified DESC, new_price DESC) = 1
),
horizon AS (
    SELECT DATE '2025-03-10' + days::INT AS avail_date FROM range(11) AS ahead(days)
),
-- Schedules by the dates of the horizon on whose noon they are on sale.
on_sale AS (
    SELECT listing_id AS lot_id, avail_date, schedule_id, start_ts
    FROM schedules JOIN horizon
      ON start_ts <= avail_date + INTERVAL 12 HOUR
     AND avail_date + INTERVAL 12 HOUR < coalesce(end_ts, 'infinity')
),
-- The newest reading of each slot since the snapshot.
applied_readings AS (
    SELECT schedule_id, avail_date, end_time, capacity, booked, available, changed_at
    FROM availability_updates
    WHERE changed_at > '2025-03-10 13:00:00' AND avail_date IS NOT NULL AND end_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id, avail_date, end_time ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_slots AS (
    SELECT * FROM applied_readings
    UNION ALL BY NAME
    SELECT * FROM rolling_availability
    ANTI JOIN applied_readings USING (schedule_id, avail_date, end_time)
),
usable_readings AS (
    SELECT DISTINCT *, 10 * booked::BIGINT >= 9 * capacity::BIGINT AS is_full
    FROM availability_updates
    WHERE avail_date IS NOT NULL AND end_time <> '23:59:00' AND capacity > 1 AND booked >= 0
),
-- Slots as of the snapshot, after the readings since, and by the readings alone.
slot_versions AS (
    SELECT 'snapshot' AS basis, * FROM rolling_availability
    UNION ALL BY NAME
    SELECT 'updated' AS basis, * FROM updated_slots
    UNION ALL BY NAME
    SELECT 'readings' AS basis, * FROM availability_updates
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id, avail_date, end_time ORDER BY changed_at DESC, update_id DESC) = 1
),
envelopes AS (
    SELECT basis, lot_id, avail_date, max(capacity) AS capacity,
           max(booked) AS max_booked, min(booked) AS min_booked,
           max(available) AS max_available, min(available) AS min_available,
           max(changed_at) AS changed_at
    FROM slot_versions JOIN owners USING (schedule_id)
    WHERE avail_date IS NOT NULL AND end_time <> '23:59:00'
    GROUP BY ALL
),
lot_days AS (
    SELECT lot_id, avail_date, capacity, max_booked AS booked
    FROM envelopes WHERE basis = 'snapshot'
),
counted_days AS (
    SELECT *, least(booked, capacity) AS occupied, 100 * occupied::DOUBLE / capacity AS utilization
    FROM lot_days WHERE capacity > 1 AND booked >= 0
),
-- Lot-days under each stored counting rule of their lot, repeats included.
ruled_days AS (
    SELECT *,
           if(optimistic, min_booked, max_booked) AS booked,
           if(optimistic, max_available, min_available) AS available,
           coalesce(100 * booked::DOUBLE / nullif(if(capacity < booked, booked, capacity), 0), 0)
               AS utilization
    FROM envelopes JOIN counting_rules USING (lot_id)
),
soldout_rows AS (
    SELECT * FROM ruled_days JOIN pairs USING (lot_id)
    WHERE lower(location_status) = 'active' AND capacity <> 1 AND utilization >= 90
),
soldout_days AS (
    SELECT DISTINCT lot_id, location_id, avail_date FROM soldout_rows WHERE basis = 'snapshot'
),
-- Every price edit with all that the price reports say about it, repeats included.
described_edits AS (
    SELECT schedule_id, edit.last_modified, near_id, iata, airport, lot_id, listing,
           start_ts, end_ts, base.listing_price AS base_price, edit.listing_price AS new_price,
           edit.last_modified AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS updated_at
    FROM schedule_prices edit
    JOIN schedules USING (schedule_id)
    JOIN listing_prices base USING (listing_id)
    JOIN pairs ON lot_id = listing_id
    JOIN links USING (location_id)
    WHERE edit.last_modified IS NOT NULL
),
just_deactivated AS (
    SELECT listing_id, status, last_modified AS deactivated_at FROM listings
    WHERE lower(status) = 'in-active' AND service_id = 45 AND last_modified > '2025-03-09 20:00:00'
),
-- The five reports of a run.
deactivation_report AS (
    SELECT 'lot' AS cause, location_id, lot_id, listing, status, deactivated_at
    FROM pairs JOIN just_deactivated ON listing_id = lot_id
    WHERE lower(location_status) <> 'in-active'
    UNION ALL
    SELECT 'location', location_id, lot_id, location_name, status, deactivated_at
    FROM pairs JOIN just_deactivated ON listing_id = location_id
),
price_detail_report AS (
    SELECT * EXCLUDE (schedule_id, last_modified, near_id)
    FROM described_edits WHERE last_modified > '2025-03-09 03:00:00'
),
price_summary_report AS (
    SELECT iata, airport, lot_id, listing_ascii AS listing
    FROM pairs JOIN first_airports USING (location_id)
    WHERE lot_id IN (SELECT lot_id FROM price_detail_report)
),
soldout_detail_report AS (
    SELECT iata, airport, location_id, lot_id, listing, capacity, booked, available,
           avail_date AS soldout_date, round(utilization, 4) AS utilization
    FROM soldout_rows JOIN links USING (location_id)
    WHERE basis = 'snapshot' AND avail_date >= '2025-03-10'
),
soldout_locations AS (
    SELECT location_id, min(lot_id) AS lot_id,
           array_to_string(list_sort(list(DISTINCT avail_date)), ', ') AS soldout_dates
    FROM soldout_days JOIN horizon USING (avail_date) GROUP BY location_id
),
soldout_summary_report AS (
    SELECT iata, airport, location_id, lot_id, listing_ascii AS listing, soldout_dates
    FROM soldout_locations
    JOIN pairs USING (location_id, lot_id)
    JOIN first_airports USING (location_id)
),
readable_runs AS (
    SELECT run_id, committed_at,
           try_strptime(
               regexp_extract(last_run, '^\s*(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\s*$', 1),
               '%Y-%m-%d %H:%M:%S') AS run_ts
    FROM run_state WHERE run_ts >= '0001-01-01'
),
-- A local time is on summer time if that offset leads back to it.
runs AS (
    SELECT run_ts, coalesce(lag(run_ts) OVER (ORDER BY run_ts), run_ts) AS last_run,
           run_ts + to_hours(if(
               (run_ts + INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles'
                   = run_ts, 7, 8)) AS run_gmt
    FROM (SELECT DISTINCT run_ts FROM readable_runs)
)
