SELECT update_id, schedule_id, avail_date, end_time, changed_at,
       if(is_full, 'sold_out', 'reopened') AS transition, capacity, booked
FROM usable_readings
QUALIFY is_full <> lag(is_full, 1, false) OVER (
    PARTITION BY schedule_id, avail_date, end_time ORDER BY changed_at, update_id)
