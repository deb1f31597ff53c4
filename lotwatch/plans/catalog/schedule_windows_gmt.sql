-- DuckDB reads a repeated local time as its second pass. Converting the time an hour earlier and
-- adding the hour back gives the first pass, and is never earlier than the true time otherwise.
WITH converted AS (
    SELECT schedule_id, listing_id AS lot_id,
           least(
               COLUMNS('(start|end)_ts') AT TIME ZONE 'America/Los_Angeles' AT TIME ZONE 'UTC',
               (COLUMNS('(start|end)_ts') - INTERVAL 1 HOUR)
                   AT TIME ZONE 'America/Los_Angeles' AT TIME ZONE 'UTC' + INTERVAL 1 HOUR
           ) AS '\1_gmt'
    FROM schedules
)
SELECT *, date_sub('second', start_gmt, end_gmt) AS elapsed_seconds FROM converted
