WITH tried AS (
    SELECT schedule_id, start_ts,
           (start_ts + INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles'
               = start_ts AS in_summer,
           (start_ts + INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles'
               = start_ts AS in_winter
    FROM schedules
)
SELECT schedule_id, start_ts, start_ts + to_hours(if(in_summer, 7, 8)) AS start_gmt,
       CASE in_summer::INT + in_winter::INT WHEN 0 THEN 'skipped' WHEN 2 THEN 'repeated' END
           AS clock_change
FROM tried
