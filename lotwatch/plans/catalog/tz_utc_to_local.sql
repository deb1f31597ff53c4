SELECT schedule_id, listing_price, last_modified,
       last_modified AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS updated_at
FROM schedule_prices
