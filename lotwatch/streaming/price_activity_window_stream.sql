SELECT near_id, time_bucket(INTERVAL 4 HOUR, last_modified) - to_hours(hours_back) AS window_start,
       count(*) AS n_updates, min(listing_price) AS min_price, max(listing_price) AS max_price
FROM (SELECT *, unnest([0, 4, 8]) AS hours_back FROM schedule_prices)
JOIN owners USING (schedule_id) JOIN lot_airports USING (lot_id)
WHERE last_modified IS NOT NULL
GROUP BY ALL
