SELECT run_id, run_ts AS last_run, committed_at,
       (SELECT count(*) FROM listings
        WHERE last_modified > (run_ts - INTERVAL 2 HOUR)
                                  AT TIME ZONE 'America/Los_Angeles' AT TIME ZONE 'UTC')
           AS n_listing_changes,
       (SELECT count(*) FROM schedule_prices WHERE last_modified > run_ts - INTERVAL 12 HOUR)
           AS n_price_changes
FROM (
    SELECT max(run_id) AS run_id, coalesce(max(run_ts), '2025-03-10 06:00:00') AS run_ts,
           max(committed_at) AS committed_at
    FROM (SELECT * FROM readable_runs ORDER BY committed_at DESC, run_id DESC LIMIT 1)
)
