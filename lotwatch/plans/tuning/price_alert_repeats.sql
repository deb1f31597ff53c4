WITH trials AS (
    SELECT last_modified, n_edits, lookback_hours, unnest(['as_is', 'shifted']) AS cutoff_rule
    FROM (
        SELECT last_modified, count(*) AS n_edits, unnest([0, 2, 6, 12, 24]) AS lookback_hours
        FROM schedule_prices WHERE last_modified IS NOT NULL GROUP BY last_modified
    )
),
-- Summer time applies to a local time if it leads back to that time, which settles both the
-- repeated and the skipped hour in favour of the offset before the change.
windows AS (
    SELECT lookback_hours, run_gmt, last_run - to_hours(lookback_hours) AS local,
           (local + INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' = local
               AS in_summer,
           local + to_hours(if(in_summer, 7, 8)) AS gmt
    FROM (SELECT *, unnest([0, 2, 6, 12, 24]) AS lookback_hours FROM runs)
),
cutoffs AS (
    SELECT lookback_hours, 'as_is' AS cutoff_rule, local AS cutoff, run_gmt FROM windows
    UNION ALL
    SELECT lookback_hours, 'shifted', gmt, run_gmt FROM windows
),
reports AS (
    SELECT last_modified, lookback_hours, cutoff_rule, count(*) AS n_runs
    FROM (SELECT DISTINCT last_modified FROM schedule_prices)
    JOIN cutoffs ON last_modified > cutoff AND last_modified <= run_gmt
    GROUP BY ALL
)
SELECT lookback_hours, cutoff_rule, coalesce(n_runs, 0) AS times_reported,
       sum(n_edits)::BIGINT AS n_updates
FROM trials LEFT JOIN reports USING (last_modified, lookback_hours, cutoff_rule)
GROUP BY ALL
