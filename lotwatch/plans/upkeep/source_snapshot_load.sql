WITH distinct_rows(table_name, loaded, copies) AS (
    SELECT 'listings', t.listing_id IS NOT NULL, count(*) FROM listings t GROUP BY t, 2
    UNION ALL
    SELECT 'listing_prices', t.listing_id IS NOT NULL, count(*) FROM listing_prices t GROUP BY t, 2
    UNION ALL
    SELECT 'schedules', t.schedule_id IS NOT NULL AND t.listing_id IS NOT NULL, count(*)
    FROM schedules t GROUP BY t, 2
    UNION ALL
    SELECT 'schedule_prices', t.schedule_id IS NOT NULL AND t.last_modified IS NOT NULL, count(*)
    FROM schedule_prices t GROUP BY t, 2
    UNION ALL
    SELECT 'rolling_availability',
           t.schedule_id IS NOT NULL AND t.avail_date IS NOT NULL AND t.end_time IS NOT NULL,
           count(*)
    FROM rolling_availability t GROUP BY t, 2
    UNION ALL
    SELECT 'listing_attrs', t.listing_id IS NOT NULL AND t.service_key_id IS NOT NULL, count(*)
    FROM listing_attrs t GROUP BY t, 2
    UNION ALL
    SELECT 'near_me', t.listing_id IS NOT NULL AND t.near_id IS NOT NULL, count(*)
    FROM near_me t GROUP BY t, 2
    UNION ALL
    SELECT 'near_me_listings', t.near_id IS NOT NULL, count(*) FROM near_me_listings t GROUP BY t, 2
),
names AS (
    SELECT unnest(['listings', 'listing_prices', 'schedules', 'schedule_prices',
                   'rolling_availability', 'listing_attrs', 'near_me', 'near_me_listings'])
               AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_read,
       coalesce(sum(copies) FILTER (loaded), 0)::BIGINT AS n_loaded,
       n_read - n_loaded AS n_rejected, n_loaded - count(*) FILTER (loaded) AS n_repeated
FROM names LEFT JOIN distinct_rows USING (table_name)
GROUP BY table_name
