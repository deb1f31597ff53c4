WITH pointers(table_name, column_name, target, missing_id) AS (
    SELECT 'listings', 'parent_listing_id', 'listing', parent_listing_id FROM listings
    UNION ALL SELECT 'listing_prices', 'listing_id', 'listing', listing_id FROM listing_prices
    UNION ALL SELECT 'schedules', 'listing_id', 'listing', listing_id FROM schedules
    UNION ALL SELECT 'listing_attrs', 'listing_id', 'listing', listing_id FROM listing_attrs
    UNION ALL SELECT 'near_me', 'listing_id', 'listing', listing_id FROM near_me
    UNION ALL SELECT 'schedule_prices', 'schedule_id', 'schedule', schedule_id FROM schedule_prices
    UNION ALL SELECT 'rolling_availability', 'schedule_id', 'schedule', schedule_id
              FROM rolling_availability
    UNION ALL SELECT 'near_me', 'near_id', 'airport', near_id FROM near_me
),
known(target, missing_id) AS (
    SELECT 'listing', listing_id FROM listings
    UNION ALL SELECT 'schedule', schedule_id FROM schedules
    UNION ALL SELECT 'airport', near_id FROM near_me_listings
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM pointers ANTI JOIN known USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
