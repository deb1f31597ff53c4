WITH last AS (
    SELECT coalesce(arg_max(run_ts, (committed_at, run_id)), '2025-03-10 06:00:00') AS run_ts
    FROM readable_runs
),
changes AS (
    SELECT 'listings' AS table_name, listing_id AS changed_id, last_modified,
           (SELECT run_ts - INTERVAL 2 HOUR FROM last)
               AT TIME ZONE 'America/Los_Angeles' AT TIME ZONE 'UTC' AS cutoff
    FROM listings
    UNION ALL
    SELECT 'schedule_prices', schedule_id, last_modified,
           (SELECT run_ts - INTERVAL 12 HOUR FROM last)
    FROM schedule_prices
)
SELECT *, coalesce(last_modified > cutoff, false) AS in_window FROM changes
