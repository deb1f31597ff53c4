SELECT slot.*,
       CASE WHEN avail_date IS NULL OR end_time IS NULL OR capacity IS NULL OR booked IS NULL
                 OR available IS NULL THEN 'missing_value'
            WHEN NOT regexp_full_match(end_time, '([01]\d|2[0-3])(:[0-5]\d){2}') THEN 'bad_end_time'
            WHEN capacity < 0 OR booked < 0 THEN 'negative_count'
            WHEN lot_id IS NULL THEN 'unknown_schedule'
            WHEN available NOT IN (capacity::BIGINT - booked, greatest(capacity::BIGINT - booked, 0))
                THEN 'counts_disagree' END AS reason
FROM rolling_availability slot LEFT JOIN owners USING (schedule_id)
WHERE reason IS NOT NULL
